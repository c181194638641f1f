"""Odd tables: empty ones, repeated rows, few labels and columns whose names clash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifebook.llm import credentials, languages, mixing, near_duplicates, subwords, toxicity, warc

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def _pages(spark, folder, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return sorted(map(tuple, warc.archived_pages(spark, str(folder)).collect()), key=str)


def test_archives_of_no_pages_and_of_repeated_pages(spark, tmp_path):
    assert _pages(spark, tmp_path / "none", []) == []
    page = "x" * 200
    rows = _pages(spark, tmp_path / "twice", [(1, "http://a.example", page), (1, "http://a.example", page), (2, None, page), (3, None, None)])
    assert [(r[0], r[1], r[3], r[4]) for r in rows] == [(1, 200, "response", None), (1, 200, "revisit", 1), (2, 200, "revisit", 1), (3, 0, "response", None)]


def test_mixing_keeps_a_column_of_its_own_name(spark):
    docs = spark.createDataFrame([(k, "ab"[k % 2], f"word {k}") for k in range(50)], "doc_id long, source string, text string").withColumn("mixing", F.col("doc_id") * 2)
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() > 0 and taken.filter("mixing != 2 * doc_id").isEmpty()
    assert mixing.mix(docs).select("mixing.draws").count() == 50


def test_few_toxic_labels_still_make_a_model(spark):
    # invented texts in which one word stands for abuse
    rows = [(f"a calm day number {k} by the river", 0) for k in range(200)] + [(f"zorgblat you number {k} zorgblat", 1) for k in range(3)]
    model = toxicity.fit_severity(spark.createDataFrame(rows, "text string, grade int"))
    found = spark.createDataFrame([("you zorgblat",), ("a calm river",), (None,), ("",)], "text string").select(toxicity.severity(model).alias("s")).select("s.toxic").collect()
    assert [r.toxic for r in found] == [True, False, False, False]
    same = [("the same words", 0)] * 5 + [("the same words again", 1), ("the same words", 0)]
    assert toxicity.fit_severity(spark.createDataFrame([r for r in same if not r[1]], "text string, grade int")) is None


def test_dictionary_counts_every_text(spark):
    docs = spark.createDataFrame([("aaa bbb",)] * 3000 + [("qqqqqq qqqqqq",)] * 2000, "text string").repartition(4)
    assert set(credentials.common_groups(docs)) == {"aaa", "bbb", "qqq"}


def test_languages_are_learned_from_the_whole_text(spark):
    # every text opens with the same long notice in another alphabet
    notice = "ΩΨΧ " * 400
    rows = [(k, notice + " ".join(["the house and the river"] * 80), "en") for k in range(20)]
    rows += [(k + 100, notice + " ".join(["das Haus und der Fluss"] * 80), "de") for k in range(20)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    df = spark.createDataFrame([("and the house",), ("und der Fluss",)], "text string")
    assert [r[0] for r in df.select(languages.language(model)["lang_pred"]).collect()] == ["en", "de"]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (languages.document_languages, near_duplicates.document_near_duplicates, subwords.document_subwords, mixing.document_mix):
        assert job(spark, str(tmp_path)).count() == 0


def test_possible_members_loses_none(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    others = spark.range(5000, 105000).select(F.xxhash64("id").alias("key"))
    member = near_duplicates.possible_members(keys, "key")
    assert keys.filter(member).count() == 5000 and others.filter(member).count() < 100
