"""Spelling variants against a comparison through deleted letters, in plain Python."""

from __future__ import annotations

import collections
import random
import re
import zlib

from lifebook.llm import spelling as S


def one_edit_apart(words):
    """Each word's neighbours, by the words that are alike once one place is blanked or deleted."""
    near, alike = collections.defaultdict(set), collections.defaultdict(set)
    for word in words:
        for k in range(len(word)):
            alike[word[:k], word[k + 1:]].add(word)
            shorter = word[:k] + word[k + 1:]
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in alike.values():
        for word in group:
            near[word] |= group - {word}
    return near


def variants(counts):
    near, form = one_edit_apart(counts), {}
    for word in counts:
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_small_vocabulary_in_large_blocks(spark):
    # few letters make most words neighbours, and blocks larger than a tile
    rng = random.Random(3)
    words = {"".join(rng.choice("abcdefghijklmnopqrstuvwxyzàöÿ") for _ in range(2)) + "ing" for _ in range(700)}
    words |= {"".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(900)}
    long = "x" * 700
    words |= {long, long + "y", "y" + long, long[:350] + "y" + long[351:], "a" + long[:-1] + "b"}
    counts = {w: rng.choice([5, 5, 30, 200, 1500]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert _rows(S.spelling_variants(table)) == variants(counts)


def test_stored_documents(spark, tmp_path):
    # invented texts with letters beyond the alphabet, capitals and no text at all
    rng = random.Random(4)
    stems = ["wonder", "wander", "wandern", "größer", "grösser", "naïvely", "naively", "İstanbul", "WONDER", "Ünderdog", "ab", "a×b÷cde"]
    docs = [(k, " ".join(rng.choices(stems, k=60)) + rng.choice(["", "!", " -x", "\n"])) for k in range(300)] + [(900, None), (901, "")]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n").write.parquet(f"{tmp_path}/documents.parquet")
    counts = collections.Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 6
    counts = {w: n for w, n in counts.items() if n >= 5}
    found = S.document_spellings(spark, str(tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert _rows(found) == variants(counts) and len(counts) > 5


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    lone = S.spelling_variants(spark.createDataFrame([("single", 7)], "word string, n long"))
    assert _rows(lone) == [("single", None, "single", 7, 0, None)]
