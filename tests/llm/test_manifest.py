"""The Merkle manifest against trees built one row at a time, and its proofs against tampering."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from lifebook.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_digest("".join(last[k:k + 16])) for k in range(0, len(last), 16)])
    return levels


def _siblings(levels, k):
    out = []
    for level in levels[:-1]:
        begin = k // 16 * 16
        out.append(("".join(level[begin:k]), "".join(level[k + 1:begin + 16])))
        k //= 16
    return out


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: r[0])
    trees = [_tree([_leaf(r) for r in groups[name]]) for name in names]
    top = _tree([t[-1][0] for t in trees])
    out = []
    for g, name in enumerate(names):
        for k, row in enumerate(groups[name]):
            path = _siblings(trees[g], k) + _siblings(top, g)
            back = _leaf(row)
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                back = _leaf((*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])))
            for left, right in path:
                back = _digest(left + back + right)
            out.append((row[0], _leaf(row), trees[g][-1][0], top[-1][0], _digest("".join(a + b for a, b in path)), back,
                        back == top[-1][0]))
    return sorted(out)


def _rows(sizes):
    rng = random.Random(5)
    texts = [None, "", "Ärger im Büro", "all small", "CAPS 中文", "x" * 70_000]
    return [(1000 * g + 7 * k - 50, source, rng.choice(["en", None]), rng.choice([None, k]), rng.choice(texts))
            for g, (source, n) in enumerate(sizes.items()) for k in range(n)]


@pytest.mark.parametrize("sizes", [
    {None: 3, "": 1, "a": 16, "B": 17, "é": 300, "z": 2}, {"one": 1}, {"one": 40}, {str(k): 1 + k % 2 for k in range(35)}])
def test_equals_trees_built_row_by_row(spark, tmp_path, sizes):
    rows = _rows(sizes)
    # other columns of the table do not matter, whatever their names
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", tree int, digest int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = M.document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert M.document_manifest(spark, str(tmp_path)).count() == 0


def test_repeated_rows_and_keys_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([("g", 1, "aa"), ("g", 1, "aa"), ("g", None, "cc"), ("g", 1, "ab")], "group string, order int, digest string")
    rows = M.merkle_manifest(leaves).withColumn("back", M.folded("digest")).collect()
    root = _digest("cc" + "aa" + "aa" + "ab")
    assert len(rows) == 4 and {r.root for r in rows} == {r.back for r in rows} == {root}
