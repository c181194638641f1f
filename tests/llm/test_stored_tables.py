"""The jobs over stored tables, each column against a plain computation of the same thing."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lifebook.llm import languages, mixing, near_duplicates, subwords, vector_duplicates, vector_search, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the house and river of green every morning quiet with".split(),
         "de": "der Fluss und das Haus immer grün jeden Morgen mit".split()}


def _text(k, lang, n=60):
    return " ".join(random.Random(k).choices(WORDS[lang], k=n)) + f" {k}"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Invented documents, their labels and vectors, with nulls, empty texts and copies."""
    folder = tmp_path_factory.mktemp("stored")
    rows = [(k, _text(k, lang), lang, f"s{k % 4}" if k % 7 else None) for k in range(120) for lang in [("en", "de")[k % 2]]]
    rows += [(200, rows[3][1], "de", "s1"), (201, re.sub("[a-z]", lambda m: m[0].upper(), rows[3][1]), "de", "s1"), (202, None, None, "s2"), (203, "", "en", "s2"), (204, " \n", None, None)]
    # one made-up word stands for abuse
    toxic = list(range(300, 312))
    rows += [(k, _text(k, "en") + " zorgblat you zorgblat", "en", "s3") for k in toxic]
    docs = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i, *_ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 16))
    vectors[200:220] = vectors[:20] + draw.normal(size=(20, 16)) * 0.02
    cells = [(k, v.astype(np.float32).tolist(), "a" if k % 2 == 0 or k < 20 else None) for k, v in enumerate(vectors)]
    cells += [(500, None, "a"), (600, [0.0] * 16, "a"), (700, [math.nan] + [1.0] * 15, "a")]
    spark.createDataFrame(cells, "vec_id long, embedding array<float>, label string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder), {r[0]: r for r in docs}, cells


def _split(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages(spark, stored):
    folder, docs, _ = stored
    found = languages.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    for r in found:
        text, lang = docs[r.doc_id][1:3]
        assert r.held_out == _split(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert r.lang_pred == (lang if re.search(r"[^\W\d_]", text or "") else "und")


def test_near_duplicates(spark, stored):
    folder, docs, _ = stored
    found = {r.doc_id: r for r in near_duplicates.document_near_duplicates(spark, folder).collect()}
    assert sorted(found) == sorted(docs)
    for i, r in found.items():
        words = WORD.findall((docs[i][1] or "").lower())
        assert r.n_shingles == len({tuple(words[k:k + 3]) for k in range(len(words) - 2)})
        assert r.component_id == (3 if i in (200, 201) else i) and r.kept == (r.component_id == i)


def test_subwords(spark, stored):
    from tokenizers import Tokenizer

    folder, docs, _ = stored
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = subwords.document_subwords(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert len(found) == len(docs)
    for i, n, ids_digest, text_digest in found:
        ids = tokenizer.encode(docs[i][1] or "", add_special_tokens=False).ids
        assert n == len(ids) and ids_digest == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert text_digest == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_mix(spark, stored):
    folder, docs, _ = stored
    found = {r.doc_id: r for r in mixing.document_mix(spark, folder).collect()}
    sizes = {i: len(WORD.findall(d[1] or "")) for i, d in docs.items()}
    sources = sorted({d[3] for d in docs.values()}, key=lambda s: (s is None, s))
    total = {s: sum(sizes[i] for i, d in docs.items() if d[3] == s) for s in sources}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    target, free, left = {}, list(sources), float(sum(total.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if share[s] > 3 * total[s]]
        target.update({s: 3.0 * total[s] for s in full} if full else share)
        left -= sum(3.0 * total[s] for s in full)
        free = [s for s in free if s not in full] if full else []
    assert sorted(found) == sorted(docs)
    for i, r in found.items():
        source = docs[i][3]
        assert (r.size, r.source_size) == (sizes[i], total[source]) and math.isclose(r.target, target[source], rel_tol=1e-9)
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    for s in sources:
        assert abs(sum(r.taken for i, r in found.items() if docs[i][3] == s) - target[s]) <= max(sizes.values())


def _usable(cells):
    return {k: np.array(v, np.float64) for k, v, _ in cells if v and np.isfinite(v).all() and np.any(v)}


def test_vector_duplicates(spark, stored):
    folder, _, cells = stored
    vectors, labels = _usable(cells), {k: label for k, _, label in cells}
    unit = {k: v / np.linalg.norm(v) for k, v in vectors.items() if labels[k]}
    links = {k: {j for j in unit if j != k and k in unit and unit[k] @ unit[j] >= 0.98} for k in labels}
    assert any(links.values())
    found = vector_duplicates.embedding_duplicates(spark, folder).collect()
    assert sorted(r.vec_id for r in found) == sorted(labels)
    for r in found:
        reached = {r.vec_id}
        while (more := reached.union(*(links[k] for k in reached))) != reached:
            reached = more
        assert (r.n_links, r.component_id, r.kept) == (len(links[r.vec_id]), min(reached), min(reached) == r.vec_id)


def test_vector_search(spark, stored):
    folder, _, cells = stored
    vectors = _usable(cells)
    found = vector_search.embedding_neighbours(spark, folder).collect()
    queries = [k for k in vectors if k % 100 == 0]
    assert sorted((r.query_id, r.rank) for r in found) == [(q, n) for q in queries for n in range(1, 11)]
    hits = 0
    for q in queries:
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert all(math.isclose(s, np.linalg.norm(vectors[q] - vectors[v]), rel_tol=1e-12) for _, v, s in rows)
        assert [(s, v) for _, v, s in rows] == sorted((s, v) for _, v, s in rows)
        nearest = sorted((np.linalg.norm(vectors[q] - v), k) for k, v in vectors.items() if k != q)[:10]
        hits += len({k for _, k in nearest} & {v for _, v, _ in rows})
    assert hits >= 9 * len(queries)


def test_archived_pages(spark, tmp_path):
    bodies = {1: "a" * 99, 2: "a" * 99, 5: "ü" * 60, 4: "ü" * 60, 9: None, 8: "", 7: "<p>long</p>" * 5000, 6: "<p>long</p>" * 5000}
    spark.createDataFrame([(k, f"http://h.example/{k}", v) for k, v in bodies.items()], "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, warc.archived_pages(spark, str(tmp_path)).collect()))
    payloads = {k: (v or "").encode() for k, v in sorted(bodies.items())}
    first = {k: min(j for j, q in payloads.items() if q == p) if len(p) >= 100 else k for k, p in payloads.items()}
    assert found == [(k, len(p), hashlib.sha256(p).hexdigest(), "response" if first[k] == k else "revisit", None if first[k] == k else first[k])
                     for k, p in payloads.items()]


def test_pipeline_stages(spark, stored):
    folder, docs, _ = stored
    table = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, table, folder)
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} == {i for i in docs if i < 300}
    single = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert single.columns == table.columns and {r.doc_id for r in single.collect()} == {i for i in docs if i < 300} - {200, 201}
    kept = corpus_pipeline.hide_secrets(spark, single, folder)
    assert kept.columns == table.columns and kept.count() == single.count()
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "source", "ids"]
    assert 0 < encoded.select("doc_id").distinct().count() and encoded.filter(F.col("doc_id") >= 200).filter("size(ids) > 0").isEmpty()
