"""Vector operators against brute force, and archives by their round trip."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lifebook.llm import vector_duplicates, vector_search, warc


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(60, 16))
    points = np.concatenate([base, base[:40] + random.normal(size=(40, 16), scale=0.08), np.repeat(base[:1], 30, axis=0)])
    rows = [(k, [float(x) for x in v], k % 2 if k < 60 else (k - 60) % 2 if k < 100 else 0, "x") for k, v in enumerate(points)]
    rows += [(900, None, 1, "x"), (901, [0.0] * 16, 1, "x"), (902, [float("nan")] + [1.0] * 15, 1, "x"), (903, [None] + [1.0] * 15, 1, "x"),
             (904, rows[0][1], None, "x"), (None, rows[1][1], 1, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")


def usable(vector) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


@pytest.mark.parametrize("together", [6_000, 20])
def test_vector_duplicates_match_all_pairs(vectors, monkeypatch, together):
    monkeypatch.setattr(vector_duplicates, "MOST_TOGETHER", together)
    monkeypatch.setattr(vector_duplicates, "LEAF", 40)
    rows = vectors.collect()
    good = [usable(r.embedding) and r.label is not None for r in rows]
    unit = np.array([np.array(r.embedding) / np.linalg.norm(r.embedding) if g else np.zeros(16) for r, g in zip(rows, good)])
    label = np.array([-1 if r.label is None else r.label for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([min(root[k], *root[near[k]], root[k]) if near[k].any() else root[k] for k in range(len(rows))])
    smallest = [min((r.vec_id for r, x in zip(rows, root) if x == own and r.vec_id is not None), default=None) for own in root]
    expected = sorted(str((r.vec_id, int(n.sum()), c)) for r, n, c in zip(rows, near, smallest))
    found = vector_duplicates.vector_duplicates(vectors).collect()
    assert expected == sorted(str((r.vec_id, r.n_links, r.component_id)) for r in found)


def test_search_recalls_nearest(vectors):
    rows = [r for r in vectors.collect() if usable(r.embedding) and r.vec_id is not None]
    points, ids = np.array([r.embedding for r in rows]), np.array([r.vec_id for r in rows])
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 10 = 0")).collect()
    hits = 0
    for query in ids[ids % 10 == 0]:
        distance = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(np.isclose(s, distance[ids == v][0], rtol=1e-12) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
    assert hits >= 0.9 * len(found)


def test_few_vectors_and_none(vectors):
    few = vectors.filter("vec_id in (0, 1, 2)")
    assert vector_search.nearest_vectors(few, few).count() == 6
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert vector_duplicates.vector_duplicates(vectors.limit(0)).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>ü</p>" * 200_000
    rows = [(3, "http://a.example/ü?q=1", "<p>same</p>" * 20), (1, "http://b.example", "<p>same</p>" * 20), (2, None, long),
            (4, "x", None), (5, "y", ""), (6, "line\r\nbreak", "short"), (7, "z", "short")]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, payload string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder).collect()
    records = warc.read_archives(spark, folder)
    found = {r.record_id: r for r in records.collect()}
    assert found["urn:page:3"].record_type == "revisit" and found["urn:page:3"].refers_to == "urn:page:1"
    for page, _, html in rows:
        r, payload = found[f"urn:page:{page}"], (html or "").encode()
        assert r.http_length == len(payload) and r.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    wanted = records.filter("record_type = 'revisit'")
    assert wanted.count() == 1
    # the comparison itself happens in the reader, not in a filter above it
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "= revisit" not in plan.partition("Filter")[2].partition("\n")[0]
    assert warc.read_archives(spark, folder, payload=False).filter("payload is not null").count() == 0
