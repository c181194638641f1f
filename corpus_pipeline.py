"""The corpus pipeline: from stored documents to subword ids for training.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last one returns subword ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.llm.mixing import mixed_documents
from lifebook.llm.near_duplicates import near_duplicates, row_key
from lifebook.llm.credentials import mask_secrets
from lifebook.llm.subwords import default_tokenizer, encoded
from lifebook.llm.toxicity import fit_severity, labelled_sample, severity
from lifebook.sources.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    model = fit_severity(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    found = severity(model, "row.text").alias("found")
    return docs.select(F.struct(*docs.columns).alias("row")).select("row", found).filter("not found.toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, once if its row is repeated.

    A document without id is kept unless its class has one with an id.
    """
    gone = near_duplicates(docs).filter("not kept").select(F.col("row_key").alias("gone")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (rows.join(gone, F.col("key") == F.col("gone"), "left_anti")
            .withColumn("copy", copy).filter("copy = 1").select("row.*"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret in its text."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, in shuffled order."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of each document taken: doc_id, source, ids."""
    return docs.select("doc_id", "source", encoded(default_tokenizer()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("subwords", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages in order to the stored documents, each to the saved result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
