"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by which words and word beginnings occur in it.  One set
of weights serves every threshold between neighbouring grades, so the chance
of reaching a grade falls from one grade to the next; the expected grade is
the text's severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.shared import output_batch, text_bytes, text_slices
from lifebook.llm.words import word_hashes, word_spans

TRAINING_ROWS = 20_000   # labelled texts that the model is fitted on, at most about
FEATURES = 5_000         # words and beginnings with a weight, at most
LEAST_TEXTS = 5          # toxic texts that a feature must occur in
BEGINNINGS = (4, 5, 6)   # bytes of a word's beginning that count as features
STEPS = 400
SHRINKAGE = 1e-4

# letters only: ASCII other than letters stands between words, bytes above it belong to letters
_OTHER = np.ones(256, bool)
_OTHER[128:] = False
for _first, _last in (("a", "z"), ("A", "Z")):
    _OTHER[ord(_first): ord(_last) + 1] = False

_SCHEMA = "feature long, texts double, toxic double, seen long"


@dataclass
class SeverityModel:
    """Feature hashes in ascending order, their shared weights and the grades' thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, sums: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade above the lowest (rows x thresholds)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))


def _features(text: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of the texts; with ``known``, only those features, as positions in it."""
    data, offsets = text_bytes(text)
    starts, ends, rows = word_spans(data, offsets, _OTHER)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    if known is not None:
        maybe = np.zeros(1 << 16, bool)
        maybe[known & 0xFFFF] = True
    found_rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for kind, size in enumerate((None, *BEGINNINGS)):
        long = slice(None) if size is None else np.flatnonzero(ends - starts >= size)
        begin = starts[long]
        hashes = word_hashes(data, begin, ends[long] if size is None else begin + size)
        hashes = (hashes ^ np.uint64(kind)).view(np.int64)
        own = row[long]
        if known is not None:
            hit = np.flatnonzero(maybe[hashes & 0xFFFF])
            place = np.minimum(np.searchsorted(known, hashes[hit]), len(known) - 1)
            exact = known[place] == hashes[hit]
            hashes, own = place[exact], own[hit[exact]]
        found_rows.append(own)
        found.append(hashes)
    own, found = np.concatenate(found_rows), np.concatenate(found)
    order = np.lexsort((found, own))
    own, found = own[order], found[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (found[1:] != found[:-1])
    return own[new], found[new]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows, features = _features(batch.column("text"))
        toxic = (batch.column("grade").to_numpy() > 0)[rows]
        weight = batch.column("weight").to_numpy()[rows]
        values, place = np.unique(features, return_inverse=True)
        yield output_batch({
            "feature": (values, pa.int64()),
            "texts": (np.bincount(place, weight, len(values)), pa.float64()),
            "toxic": (np.bincount(place, weight * toxic, len(values)), pa.float64()),
            "seen": (np.bincount(place, toxic, len(values)).astype(np.int64), pa.int64())})


def _describe(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows, features = _features(batch.column("text"), known)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield output_batch({
                "grade": (batch.column("grade"), None), "weight": (batch.column("weight"), None),
                "features": (pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.astype(np.int32))), None)})
    return run


def _minimise(rows: np.ndarray, features: np.ndarray, n: int, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient steps with momentum."""
    steps = int(grades.max())
    reached = grades[:, None] > np.arange(steps)
    weights = np.zeros(n)
    # thresholds start at the grades' overall shares and keep their order through positive gaps
    share = np.clip(reached.mean(axis=0), 1e-6, 1 - 1e-6)
    raw = np.log(1 / share - 1)
    raw[1:] = np.log(np.maximum(np.diff(raw), 1e-3))
    state = [np.zeros(n + steps), np.zeros(n + steps)]
    for step in range(1, STEPS + 1):
        gaps = np.exp(raw[1:])
        thresholds = raw[0] + np.concatenate(([0.0], np.cumsum(gaps)))
        sums = np.bincount(rows, weights[features], len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -50, 50)))
        ladder = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        at = np.arange(len(grades))
        chance = np.maximum(ladder[at, grades] - ladder[at, grades + 1], 1e-12)
        slope = np.column_stack([np.zeros(len(grades)), above * (1 - above), np.zeros(len(grades))])
        low, high = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_sum = high - low  # of the negative log likelihood
        by_threshold = np.array([low[grades == k + 1].sum() - high[grades == k].sum() for k in range(steps)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(features, by_sum[rows], n), tail[:1], tail[1:] * gaps]) / len(grades)
        gradient[:n] += SHRINKAGE * weights
        state[0] += 0.1 * (gradient - state[0])
        state[1] += 0.001 * (gradient ** 2 - state[1])
        move = 0.1 * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.999 ** step)) + 1e-8)
        weights -= move[:n]
        raw -= move[n:]
    return weights, raw[0] + np.concatenate(([0.0], np.cumsum(np.exp(raw[1:]))))


def fit_severity(labelled: DataFrame) -> SeverityModel | None:
    """Fit the model on texts with a ``grade`` (0: clean, above: toxic, ever more severe).

    Repeated texts count once.  Where the labels tell only clean from toxic,
    toxic texts with more marked words and beginnings than the median toxic
    text form a second, severe grade.  A column ``weight`` tells how many texts
    a drawn one stands for.  With few toxic texts a feature needs the support of
    half of them.  Returns None if no grade is above 0; toxic labels that nothing
    explains are an error, since a model without features would pass every text.
    """
    if "weight" not in labelled.columns:
        labelled = labelled.withColumn("weight", F.lit(1.0))
    labelled = labelled.filter("text is not null and grade is not null").groupBy("text").agg(
        F.max("grade").cast("int").alias("grade"), F.max("weight").alias("weight"))
    total, toxic, examples = labelled.agg(F.sum("weight"), F.sum(F.when(F.col("grade") > 0, F.col("weight"))),
                                          F.count_if(F.col("grade") > 0)).first()
    if not toxic:
        return None
    rate = toxic / total
    counts = labelled.mapInArrow(_count, _SCHEMA).groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    # features much more common in toxic texts, the best supported first
    marked = (counts.filter((F.col("seen") >= min(LEAST_TEXTS, (examples + 1) // 2)) & (F.col("toxic") > F.col("texts") * (1 + rate) / 2))
              .withColumn("gain", F.col("toxic") * F.log(F.col("toxic") / F.col("texts") / rate))
              .orderBy(F.desc("gain"), "feature").limit(FEATURES).select("feature").toPandas())
    known = np.sort(marked["feature"].to_numpy(np.int64))
    if not len(known):
        raise ValueError(f"nothing tells the {examples} texts labelled toxic from the clean ones")
    table = labelled.mapInArrow(_describe(known), "grade int, weight double, features array<int>").toArrow()
    grades = table.column("grade").to_numpy().astype(np.int64)
    lists = table.column("features").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if grades.max() == 1:
        grades = grades + ((grades == 1) & (sizes > np.median(sizes[grades == 1])))
    weights, thresholds = _minimise(np.repeat(np.arange(len(grades)), sizes), lists.flatten().to_numpy().astype(np.int64),
                                    len(known), grades)
    # the fit saw the grades as often as they were drawn: move the thresholds to how often they occur
    weight = table.column("weight").to_numpy()
    drawn = [np.log(weight[grades <= k].mean() / weight[grades > k].mean()) if (grades <= k).any() else 0.0 for k in range(len(thresholds))]
    thresholds = np.maximum.accumulate(thresholds + drawn)
    return SeverityModel(known, weights, thresholds)


def severity(model: SeverityModel | None, text: str = "text"):
    """Column expression: struct of severity (expected grade) and toxic (reaching a grade above 0 is likelier than not).

    A null or empty text, and every text if there is no model, has severity 0.
    """
    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def score(column: pa.Array) -> pa.Array:
        grade, toxic = [np.zeros(0)], [np.zeros(0, bool)]
        for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], "text"):
            if model is None:
                above = np.zeros((part.num_rows, 1))
            else:
                rows, features = _features(part.column("text"), model.features)
                above = model.expected(np.bincount(rows, model.weights[features], part.num_rows))
                above[np.diff(text_bytes(part.column("text"))[1]) == 0] = 0
            grade.append(above.sum(axis=1))
            toxic.append(above[:, 0] > 0.5)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(grade)), pa.array(np.concatenate(toxic))],
                                          names=["severity", "toxic"])
    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of about ``rows`` labelled documents (all, if fewer) with their grade, picked by hash of the id.

    Rare grades are kept whole while they fill no more than an equal part;
    ``weight`` tells how many documents a picked one stands for.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("grade"))
    counts = labels.groupBy("grade").count().orderBy("count", "grade").collect()
    rate, left = F.lit(1.0), rows
    for k, row in enumerate(counts):
        wanted = min(row["count"], left / (len(counts) - k))
        left -= wanted
        rate = F.when(F.col("grade") == row.grade, wanted / row["count"]).otherwise(rate)
    labels = labels.withColumn("rate", rate).filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < F.col("rate") * 1_000_000)
    # bounded by ``rows``: a few hundred kilobytes
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "grade", (1 / F.col("rate")).alias("weight"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every stored document: doc_id, severity and toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_severity(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.select("doc_id", severity(model).alias("found")).select("doc_id", "found.severity", "found.toxic")
