"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become 64-bit codes: the signs after a rotation that brings them as
close to the signs as it can.  Codes are cut into substrings, and each
substring is an index of its own.  Two codes that differ in at most r bits
differ in at most r / m of some one of their m substrings, so looking up each
substring with that many bits changed retrieves every code within r.  What is
retrieved is ranked by the distance of the original vectors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lifebook.llm.vectors import matrix, sample, usable
from lifebook.sources.storage import saved

BITS = 64
SAMPLE = 10_000         # vectors that the codes are learned from, at most about
PROBES = 500            # of them whose neighbours set the radius
RECALL = 0.97           # share of their nearest vectors that the radius must cover
TURNS = 30
LEAST_SUBSTRINGS = 6    # bounds an index to 2^11 values
SLICE = 10_000          # vectors of one index value that a task compares, about


def learn_code(vectors: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre and projection of the code, and the radius that covers RECALL of the sample's ``nearest`` vectors."""
    centre = vectors.mean(axis=0)
    random = np.random.default_rng(1)
    own = vectors - centre
    axes = np.linalg.svd(own, full_matrices=False)[2] if len(own) >= own.shape[1] else np.eye(own.shape[1])
    # longer codes than vectors look at the same axes under further rotations
    parts, left = [], BITS
    while left > 0:
        size = min(left, len(axes))
        flat = own @ axes[:size].T
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(TURNS):
            u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
            turn = u @ v
        parts.append(axes[:size].T @ turn)
        left -= size
    projection = np.concatenate(parts, axis=1)
    code = codes(vectors, centre, projection)
    apart = []
    for k in range(min(PROBES, len(vectors))):
        distance = ((vectors - vectors[k]) ** 2).sum(axis=1)
        distance[k] = np.inf
        apart.append(np.bitwise_count(code[np.argsort(distance)[: min(nearest, len(vectors) - 1)]] ^ code[k]))
    apart = np.concatenate(apart)
    return centre, projection, int(np.quantile(apart, RECALL)) if len(apart) else BITS


def codes(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    bits = (vectors - centre) @ projection > 0
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _coded(centre: np.ndarray, projection: np.ndarray):
    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(codes(matrix(column), centre, projection).view(np.int64))
    return run


def _substrings(radius: int) -> list[tuple[int, int, list[int]]]:
    """First bit, width and the changes to try, for each substring; one empty substring if the radius covers all."""
    if radius >= BITS:
        return [(0, 0, [0])]
    count = max(LEAST_SUBSTRINGS, radius // 2 + 1)
    borders = np.linspace(0, BITS, count + 1).astype(int)
    out = []
    for a, b in zip(borders, borders[1:]):
        flips = [sum(1 << k for k in chosen) for n in range(radius // count + 1) for chosen in combinations(range(b - a), n)]
        out.append((int(a), int(b - a), flips))
    return out


def _nearest(radius: int, nearest: int):
    def run(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            ids, vectors, code = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding")), rows.column("code").to_numpy().view(np.uint64)
            squares = (vectors ** 2).sum(axis=1)
            own = zip(queries.column("query_id").to_numpy(), matrix(queries.column("query")), queries.column("query_code").to_numpy().view(np.uint64))
            for query, vector, its in own:
                near = np.flatnonzero((np.bitwise_count(code ^ its) <= radius) & (ids != query))
                if len(near) > nearest:  # leave out what is clearly farther, then measure exactly
                    rough = squares[near] - 2 * (vectors[near] @ vector)
                    last = np.partition(rough, nearest - 1)[nearest - 1]
                    near = near[rough <= last + 1e-9 * (1 + abs(last) + vector @ vector)]
                score = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:nearest]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(ids[near][best])
                found["score"].append(score[best])
        none = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({k: np.concatenate([np.zeros(0, none[k]), *v]) for k, v in found.items()})
    return run


def _within(queries: DataFrame, rows: DataFrame, radius: int, nearest: int) -> DataFrame:
    """The nearest vectors of each query among those whose code is within ``radius``."""
    parts = _substrings(radius)

    def value(code: str, first: int, width: int):
        return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1)) if width else F.lit(0).cast("long")

    struct = "array<struct<part: int, value: bigint>>"
    kept = F.array(*[F.struct(F.lit(k).alias("part"), value("code", a, w).alias("value")) for k, (a, w, _) in enumerate(parts)])
    entries = rows.select("vec_id", "embedding", "code", F.inline(kept.cast(struct)))
    # at most LEAST_SUBSTRINGS * 2^11 index values, each with its number of slices
    sizes = saved(entries.groupBy("part", "value").agg(F.ceil(F.count("*") / SLICE).alias("slices")), "sizes")
    entries = entries.join(F.broadcast(sizes), ["part", "value"]).withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
    tried = F.array(*[F.struct(F.lit(k).alias("part"), value("query_code", a, w).bitwiseXOR(F.lit(x).cast("long")).alias("value"))
                      for k, (a, w, flips) in enumerate(parts) for x in flips])
    probes = (queries.select("query_id", "query", "query_code", F.inline(tried.cast(struct)))
              .join(F.broadcast(sizes.withColumnRenamed("slices", "all")), ["part", "value"])
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1))))
    key = ["part", "value", "slice"]
    found = probes.groupBy(*key).cogroup(entries.groupBy(*key)).applyInArrow(
        _nearest(radius, nearest), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 10) -> DataFrame:
    """The ``nearest`` vectors of each query by Euclidean distance: query_id, rank (from 1), vec_id and score.

    Both inputs have vec_id and embedding, of one length.  A query is not its
    own neighbour; of equal distances the smaller vec_id comes first.  The
    search is approximate: it sees the vectors whose codes lie within a radius
    learned from a sample.  Queries that find too few there are compared with
    all vectors.  Vectors that are null, zero or have null or non-finite
    components take no part, nor do rows without vec_id; repeated rows count once.
    """
    def good(df: DataFrame) -> DataFrame:
        return df.filter(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")

    vectors, queries = good(vectors), good(queries)
    total = vectors.count()
    if not total:
        return vectors.limit(0).selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0d as score")
    centre, projection, radius = learn_code(sample(vectors, SAMPLE, total), nearest)
    coded = _coded(centre, projection)
    rows = saved(vectors.withColumn("code", coded("embedding")), "codes")
    asked = saved(queries.withColumn("code", coded("embedding")).selectExpr(
        "vec_id as query_id", "embedding as query", "code as query_code"), "queries")
    first = saved(_within(asked, rows, radius, nearest), "nearest")
    enough = first.groupBy("query_id").count().filter(F.col("count") >= nearest).select("query_id")
    short = asked.join(enough, "query_id", "left_anti")
    if short.isEmpty():
        return first
    return first.join(enough, "query_id", "left_semi").unionAll(_within(short, rows, BITS, nearest))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest stored embeddings of every hundredth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
