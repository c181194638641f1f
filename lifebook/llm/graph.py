"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.sources.storage import saved

_EDGES = "a long, b long"


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            nearer = root[root]
            if np.array_equal(nearer, root):
                break
            root = nearer
        if np.array_equal(before, root):
            break
    return root


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by one link from every node to its smallest local companion."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.concatenate([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, index = np.unique(ends, return_inverse=True)
        half = batch.num_rows
        root = local_roots(len(nodes), index[:half], index[half:])
        own = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], names=["a", "b"])


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node (those above it, or those below it) to the smallest one."""
    if both_ways:
        sides = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = sides.join(least, sides.a == least.node)
    if both_ways:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(least.filter("node <> m").select(F.col("node").alias("a"), F.col("m").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b) that is not its component's smallest.

    The component is the smallest node reachable.  Alternates two steps until
    nothing changes, which takes a number of rounds logarithmic in the longest
    path: link the larger neighbours of each node to its smallest neighbour,
    then the smaller ones.  Only per-node minima and joins on a node are used,
    so a node with very many links is split by adaptive skew handling and no
    list of neighbours is ever gathered.  Self-links and nulls are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    # saved first: tasks then run one Python step at a time, and an executor holds half as many workers
    links = saved(saved(links, "links").mapInArrow(_contract, _EDGES).distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                        F.sum(F.shiftright(F.xxhash64("b", "a"), 32))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        larger = _to_smallest(links, True).filter("a <> b").distinct()
        links = saved(_to_smallest(larger, False).distinct(), "links")
