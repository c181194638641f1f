"""Mixing sources to target weights, as exact draws of document blocks.

The documents of a source are dealt into blocks of about equal size by hash.
A source's quota of blocks follows from its target; blocks may be drawn again,
up to three times.  A splitting tree deals the quotas to the output shards:
each node halves its blocks by a multivariate hypergeometric draw over the
sources, so that every shard gets a fair share of each source and the quotas
hold exactly.  Each shard takes its own stretch of a source's shuffled draws
and shuffles its documents locally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.sources.storage import saved

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
MOST_REPEATS = 3           # times that a document may be taken
LEVELS = 6                 # halvings, at least; the mix has 2 ** levels shards
SHARD_WORDS = 100_000_000  # that a shard has at most, about
BLOCKS = 16                # blocks of a source for each shard, at most
SEED = 20_240

_PLAN = "source string, block long, repeat int, shard int"


def word_count(text: str = "text") -> Column:
    """Number of words between blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: pd.DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> np.ndarray:
    """Words wanted from each source: shares by weight of all words, none above ``most`` times its own.

    ``sources`` has source_size, in the order that the weights follow.  What a
    full source cannot take goes to the others by weight.
    """
    size = sources["source_size"].to_numpy(float)
    weight = np.resize(np.array(weights, float), len(size))
    target, full = np.zeros(len(size)), size == 0
    while True:
        rest = size.sum() - target[full].sum()
        if full.all():
            return target
        target[~full] = rest * weight[~full] / weight[~full].sum()
        over = ~full & (target > most * size)
        if not over.any():
            return target
        target[over] = most * size[over]
        full |= over


def split_quotas(quotas: np.ndarray, levels: int, random: np.random.Generator) -> np.ndarray:
    """Deal each source's quota of blocks to 2 ** ``levels`` shards (shards x sources), halving level by level."""
    shards = quotas[None, :]
    for _ in range(levels):
        halves = []
        for node in shards:
            left = np.zeros_like(node)
            if node.sum():
                left = random.multivariate_hypergeometric(node, int(node.sum() // 2), method="marginals")
            halves += [left, node - left]
        shards = np.array(halves)
    return shards


def _draw(quota_words: float, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """How often each block is drawn so that the words drawn come closest to the quota from below, then nearest."""
    total = sizes.sum()
    whole = min(int(quota_words // total), MOST_REPEATS) if total else 0
    times = np.full(len(sizes), whole)
    gap = quota_words - whole * total
    if whole < MOST_REPEATS:
        for k in random.permutation(len(sizes)):
            if 0 < sizes[k] <= gap:
                times[k] += 1
                gap -= sizes[k]
        rest = np.flatnonzero((times == whole) & (sizes > 0))
        if len(rest) and sizes[rest].min() - gap < gap:  # one more block misses the target by less
            times[rest[sizes[rest].argmin()]] += 1
    return times


def _stretches(blocks: pd.DataFrame) -> pd.DataFrame:
    """One source's draws in shuffled order, with the shard that each falls to."""
    blocks = blocks.sort_values("block").reset_index(drop=True)
    random = np.random.default_rng([SEED, int(blocks["position"][0])])
    times = blocks["times"].to_numpy()
    drawn = np.repeat(np.arange(len(blocks)), times)
    repeat = np.arange(len(drawn)) - np.repeat(np.cumsum(times) - times, times)
    order = random.permutation(len(drawn))
    shard = np.repeat(np.arange(len(blocks["shards"][0])), blocks["shards"][0])
    return pd.DataFrame({"source": blocks["source"][0], "block": blocks["block"].to_numpy()[drawn[order]],
                         "repeat": repeat[order], "shard": shard})


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, levels: int | None = None) -> DataFrame:
    """Add to each document how the mix takes it; the same input always gives the same mix.

    ``docs`` has doc_id, source and text.  The result has their columns and
    ``mixing``, a struct of size (words), source_size, target (words wanted
    from the source) and draws (an array with the shard of each time that the
    mix takes the document; empty if it does not).  There are 2 ** ``levels``
    shards, by default as many as the words ask for.  A column of ``docs`` that is
    called mixing is replaced.

    Null is a source of its own, the last one.  Null and empty texts have size
    0 and weigh nothing; they come along with their block.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    sized = saved(docs.select("source", word_count().alias("size"), key.alias("key")), "sizes")
    # one row per source
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).toPandas()
    sources["null"] = sources["source"].isna()
    sources["order"] = [x.encode("utf-32-be") if isinstance(x, str) else b"" for x in sources["source"]]
    sources = sources.sort_values(["null", "order"]).reset_index(drop=True).drop(columns=["null", "order"])
    docs = docs.drop("mixing")
    if levels is None:
        levels = max(LEVELS, int(np.ceil(np.log2(max(sources["source_size"].sum(), 1) / SHARD_WORDS))))
    if sources.empty:
        return docs.withColumn("mixing", F.lit(None).cast(
            "struct<size: bigint, source_size: bigint, target: double, draws: array<int>>"))
    sources["target"] = targets(sources, weights)
    sources["position"] = np.arange(len(sources))
    sources["source"] = sources["source"].astype(object).where(sources["source"].notna(), None)
    spark = docs.sparkSession
    table = F.broadcast(spark.createDataFrame(  # one row per source
        sources, "source string, source_size long, docs long, target double, position int"))

    block = F.pmod("key", F.least(F.col("docs") * 2, F.lit(BLOCKS << levels)))
    blocks = (sized.join(table, sized.source.eqNullSafe(table.source)).select(table.source, "position", "target", block.alias("block"), "size")
              .groupBy("source", "position", "target", "block").agg(F.sum("size").alias("size")))

    def quota(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("block").reset_index(drop=True)
        random = np.random.default_rng([SEED, int(own["position"][0]), 1])
        own["times"] = _draw(float(own["target"][0]), own["size"].to_numpy(), random)
        return own[["source", "position", "block", "times"]]

    # a few rows for each source and shard, however large the source is
    quotas = saved(blocks.groupBy("position").applyInPandas(quota, "source string, position int, block long, times int"), "quotas")
    totals = quotas.groupBy("position").agg(F.sum("times").alias("n")).toPandas().set_index("position")["n"]
    shards = split_quotas(totals.reindex(range(len(sources)), fill_value=0).to_numpy(np.int64), levels,
                          np.random.default_rng(SEED))
    dealt = spark.createDataFrame(pa.table({"at": np.arange(len(sources)), "shards": shards.T.tolist()}))
    draws = (quotas.filter("times > 0").join(F.broadcast(dealt), F.col("position") == F.col("at"))
             .groupBy("position").applyInPandas(_stretches, _PLAN)
             .groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("draws"))  # at most 3
             .select(F.col("source").alias("from"), F.col("block").alias("part"), "draws"))

    names = docs.columns
    row = docs.select(F.struct(*names).alias("row"), key.alias("key"), word_count().alias("size"))
    placed = row.join(table, F.col("row.source").eqNullSafe(table.source)).withColumn("block", block)
    taken = placed.join(draws, F.col("row.source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("part")), "left")
    empty = F.array().cast("array<int>")
    return taken.select("row.*", F.struct("size", "source_size", "target", F.coalesce("draws", empty).alias("draws")).alias("mixing"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, levels: int | None = None) -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard, each shard in shuffled order."""
    whole = F.struct(*docs.columns).alias("row")  # with a column called mixing, if there is one
    taken = mix(docs.select("doc_id", "source", "text", whole), weights, levels)
    # each draw of a document has its own place in the order
    rows = taken.select("row", F.posexplode("mixing.draws").alias("repeat", "shard"))
    place = F.xxhash64("row.doc_id", "row.text", "repeat", F.lit(SEED))
    return (rows.withColumn("place", place).repartition("shard").sortWithinPartitions("shard", "place").select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How the mix takes each stored document: doc_id, size, source_size, target and taken (words, repeats counted) and shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "mixing.size", "mixing.source_size", "mixing.target",
                            (F.col("mixing.size") * F.size("mixing.draws")).alias("taken"), F.col("mixing.draws").alias("shards"))
