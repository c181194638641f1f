"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again by a random direction at the
median.  Vectors close to a split go to both sides, so that a close pair is
seldom parted, and the pairs that one tree parts meet in another.  Vectors are
compared only within leaves, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.graph import components, local_roots
from lifebook.llm.vectors import matrix, sample, usable
from lifebook.sources.storage import saved

TREES = 4
LEAF = 2_000            # vectors that a leaf should hold
SAMPLE = 50_000         # vectors that splits are placed by, at most about
LEAST_SAMPLED = 8       # of them in a leaf
SPILL = 1.0             # width of a split's overlap, in typical distances of a linked pair along a direction
MOST_TOGETHER = 6_000   # vectors compared in one task; a fuller leaf is cut into blocks


@dataclass
class Split:
    direction: np.ndarray
    middle: float
    low: "Split | int"
    high: "Split | int"


def grow(vectors: np.ndarray, least: int, leaves: list[int], random: np.random.Generator) -> Split | int:
    """A tree over sampled unit vectors; its leaves get the next free numbers."""
    if len(vectors) > least:
        direction = random.normal(size=vectors.shape[1])
        direction /= np.linalg.norm(direction)
        place = vectors @ direction
        middle = float(np.median(place))
        low = place <= middle
        if 0 < low.sum() < len(low):
            return Split(direction, middle, grow(vectors[low], least, leaves, random), grow(vectors[~low], least, leaves, random))
    leaves.append(len(leaves))
    return leaves[-1]


def _route(tree: Split | int, vectors: np.ndarray, rows: np.ndarray, margin: float, found: list) -> None:
    if isinstance(tree, int):
        found.append((rows, np.full(len(rows), tree)))
    elif len(rows):
        place = vectors[rows] @ tree.direction
        _route(tree.low, vectors, rows[place <= tree.middle + margin], margin, found)
        _route(tree.high, vectors, rows[place > tree.middle - margin], margin, found)


def _leaves(forest: list, margin: float):
    """Column function: numbers of the leaves that hold a vector, ascending."""
    @F.arrow_udf("array<int>")
    def run(column: pa.Array) -> pa.Array:
        vectors = matrix(column)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        found: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for tree in forest:
            _route(tree, vectors, np.arange(len(vectors)), margin, found)
        rows, leaves = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaves, rows))
        offsets = np.searchsorted(rows[order], np.arange(len(vectors) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaves[order].astype(np.int32)))
    return run


def _compare(threshold: float):
    """Links within one leaf: per vector their number, and the smallest vector it is linked with there."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        leaf, cut = key[0].as_py(), key[2].as_py() != key[3].as_py()
        node = table.column("node").to_numpy()
        weight = table.column("copies").to_numpy().astype(np.float64)
        side = table.column("side").to_numpy()
        vectors = matrix(table.column("embedding"))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        # a pair that shares an earlier leaf is counted there
        lists = table.column("leaves").combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        holder, other = np.repeat(np.arange(len(node)), sizes), lists.flatten().to_numpy()
        earlier, place = np.unique(other[other < leaf], return_inverse=True)
        shared = np.zeros((len(node), max(len(earlier), 1)), np.float32)
        shared[holder[other < leaf], place] = 1
        links, root = np.zeros(len(node)), np.arange(len(node))
        for at in range(0, len(node), 256):
            own = slice(at, at + 256)
            near = vectors[own] @ vectors.T >= threshold
            near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
            if cut:  # two blocks of a leaf: only pairs across them
                near &= side[own, None] != side[None, :]
            a, b = np.nonzero(near & (root[own, None] != root[None, :]))
            if len(a):
                root = np.minimum(root, local_roots(len(node), np.concatenate([a + at, np.arange(len(node))]),
                                                    np.concatenate([b, root])))
            links[own] = (near & (shared[own] @ shared.T == 0)) @ weight
        return pa.table({"node": node, "links": links.astype(np.int64), "root": node[root]})
    return run


def vector_duplicates(vectors: DataFrame, threshold: float = 0.98, trees: int = TREES) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    ``vectors`` has vec_id, embedding and label.  Returns a row for each row:
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links) and kept (vec_id = component_id).

    A vector that is null, zero or has null or non-finite components, or whose
    label is null, is linked with nothing.  Equal vectors are compared once
    and counted as often as they occur; a repeated row is a vector like others.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumn("node", F.when(
        usable() & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    distinct = saved(rows.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "vectors")
    total = distinct.count()
    forest: list = []
    margin = 0.0
    if total:
        sampled = sample(distinct, SAMPLE, total)
        sampled = sampled / np.linalg.norm(sampled, axis=1, keepdims=True)
        margin = SPILL * np.sqrt(2 - 2 * threshold) / np.sqrt(sampled.shape[1])
        numbers: list[int] = []
        least = max(LEAST_SAMPLED, int(LEAF * len(sampled) / total))
        forest = [grow(sampled, least, numbers, np.random.default_rng(t)) for t in range(trees)]
    placed = distinct.withColumn("leaves", _leaves(forest, margin)("embedding"))
    placed = saved(placed.drop("vec_id"), "placed").withColumn("leaf", F.explode("leaves"))

    full = placed.groupBy("leaf", "label").agg(F.ceil(F.count("*") * 2 / MOST_TOGETHER).alias("blocks")).select(
        F.col("leaf").alias("in_leaf"), F.col("label").alias("in_label"), F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")).alias("blocks"))
    block = F.pmod("node", "blocks")
    grouped = (placed.join(full, (F.col("leaf") == F.col("in_leaf")) & (F.col("label") == F.col("in_label")))
               .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("node", "embedding", "copies", "leaves", "leaf", "label", F.least("block", "other").alias("i"),
                       F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side")))
    found = saved(grouped.groupBy("leaf", "label", "i", "j").applyInArrow(_compare(threshold), "node long, links long, root long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(joined, "node", "left").select("node", "vec_id", "copies", F.coalesce("component", "node").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = classes.join(smallest, "component").join(links, "node").select(
        F.col("node").alias("key"), (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(result, rows.node == result.key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).cast("long").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the stored embeddings at a cosine of 0.98."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
