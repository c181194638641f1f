"""Near-duplicate documents by MinHash signatures sorted in several orders.

Each distinct set of word shingles gets one signature of 64 MinHash values,
one byte each.  The signatures are sorted several times, each time with their
bytes in another order.  Documents next to each other in an order share the
longest prefix there is for them, however crowded their region, so the depth
of comparison adapts by itself.  Neighbours whose signatures agree well enough
overall become candidates, and candidates joined by a path are compared in
full on their shingle sets: all pairs of such a family, not only neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.graph import components, local_roots
from lifebook.llm.shared import output_batch, text_bytes, text_slices
from lifebook.llm.words import mix, shingle_sets
from lifebook.sources.storage import saved

VALUES = 64       # MinHash values in a signature
ORDERS = 16       # sorted orders
MIN_PREFIX = 3    # values that neighbours must share from the start of an order
NEIGHBOURS = 2    # following documents that each one is compared with in an order
# standard deviations by which a signature's agreement may fall short of the threshold
SLACK = 3.5
# shingles compared together in one task
GROUP_SHINGLES = 400_000

_RANDOM = np.random.default_rng(7)
_FLIPS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_POSITIONS = np.stack([_RANDOM.permutation(VALUES) for _ in range(ORDERS)])


def set_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row's whole set; 0 for an empty one."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(11)), out=sums[1:])
    keys = mix((sums[offsets[1:]] - sums[offsets[:-1]]) ^ np.diff(offsets).astype(np.uint64))
    return np.where(np.diff(offsets) > 0, keys, np.uint64(0)).view(np.int64)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each row's set, as bytes (rows x VALUES); zeros for an empty set."""
    out = np.zeros((len(offsets) - 1, VALUES), np.uint8)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(VALUES):
            least = np.minimum.reduceat((low ^ _FLIPS[k]) * _FACTORS[k], offsets[full])
            out[full, k] = (mix(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    return out


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, offsets = shingle_sets(*text_bytes(batch.column("text")), width)
            signs = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(VALUES), batch.num_rows, [None, pa.py_buffer(signatures(shingles, offsets).tobytes())])
            yield output_batch({
                "row_key": (batch.column("row_key"), None),
                "doc_id": (batch.column("doc_id"), None),
                "n_shingles": (np.diff(offsets), pa.int64()),
                "set_key": (set_keys(shingles, offsets), pa.int64()),
                "signature": (signs.cast(pa.binary()), None),
            })
    return run


def _sorted_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and order: the order's number, then the signature in that order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
        for order, positions in enumerate(_POSITIONS):
            rows = np.empty((len(signs), VALUES + 1), np.uint8)
            rows[:, 0] = order
            rows[:, 1:] = signs[:, positions]
            yield output_batch({
                "sign": (pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(VALUES + 1), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary()), None),
                "set_key": (batch.column("set_key"), None),
            })


def _pairs(signs: np.ndarray, keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near neighbours in sorted rows that share a prefix and agree in ``least`` values."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, NEIGHBOURS + 1):
        same = signs[step:] == signs[:-step]
        near = same[:, : MIN_PREFIX + 1].all(axis=1) & (same[:, 1:].sum(axis=1) >= least)
        a.append(keys[:-step][near])
        b.append(keys[step:][near])
    return np.concatenate(a), np.concatenate(b)


def _neighbours(least: int):
    """Candidate pairs within a sorted partition, and its outermost rows for the partitions beside it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b, signs=None):
            signs = pa.nulls(len(a), pa.binary()) if signs is None else pa.array([x.tobytes() for x in signs])
            return output_batch({"a": (a, pa.int64()), "b": (b, pa.int64()), "sign": (signs, pa.binary())})

        tail_signs, tail_keys, first = np.zeros((0, VALUES + 1), np.uint8), np.zeros(0, np.int64), True
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column("sign").to_pylist()), np.uint8).reshape(-1, VALUES + 1)
            keys = batch.column("set_key").to_numpy()
            if first:
                yield out(keys[:NEIGHBOURS], keys[:NEIGHBOURS], signs[:NEIGHBOURS])
                first = False
            signs, keys = np.concatenate([tail_signs, signs]), np.concatenate([tail_keys, keys])
            yield out(*_pairs(signs, keys, least))
            tail_signs, tail_keys = signs[-NEIGHBOURS:], keys[-NEIGHBOURS:]
        if len(tail_keys):
            yield out(tail_keys, tail_keys, tail_signs)
    return run


def _candidates(sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of set keys that are neighbours in some sorted order."""
    share = threshold / 100
    least = int(np.floor(VALUES * share - SLACK * np.sqrt(VALUES * share * (1 - share))))
    ordered = (sets.select("set_key", "signature").mapInArrow(_sorted_orders, "sign binary, set_key long")
               .repartitionByRange("sign", "set_key").sortWithinPartitions("sign", "set_key"))
    found = saved(ordered.mapInArrow(_neighbours(least), "a long, b long, sign binary"), "neighbours")
    # a few rows per partition: what stands on either side of a partition's border
    borders = (found.filter("sign is not null").select("sign", F.col("a").alias("set_key")).distinct()
               .coalesce(1).sortWithinPartitions("sign", "set_key")
               .mapInArrow(_neighbours(least), "a long, b long, sign binary"))
    return found.unionAll(borders).filter("sign is null").select("a", "b")


def _compare(width: int, threshold: int):
    """Links between the texts of one group, as (set_key, smallest set key it is linked with in the group)."""
    def run(table: pa.Table) -> pa.Table:
        columns = table.select(["set_key", "text", "side"]).combine_chunks()
        text = columns.column("text").combine_chunks() if columns.num_rows else pa.array([], pa.string())
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        shingles, offsets = shingle_sets(*text_bytes(text), width)
        wanted = columns.column("set_key").to_numpy()
        side = columns.column("side").to_numpy()
        # one row per set: repeated rows and other texts under the same id fall away
        rows = np.flatnonzero(set_keys(shingles, offsets) == wanted)
        rows = rows[np.unique(wanted[rows], return_index=True)[1]]
        keys, sizes = wanted[rows], np.diff(offsets)[rows]
        own = np.repeat(np.arange(len(rows)), sizes)
        picked = np.concatenate([shingles[offsets[r]: offsets[r + 1]] for r in rows]) if len(rows) else shingles[:0]
        order = np.argsort(picked, kind="stable")
        holders, ranked = own[order], picked[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, bool)
        begins = np.flatnonzero(new)
        place = np.empty(len(picked), np.int64)  # of each shingle among the distinct ones
        place[order] = np.cumsum(new) - 1
        counts = np.diff(np.append(begins, len(ranked)))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        a, b = [], []
        for i in range(len(rows)):
            if side[rows[i]] == 2:  # of the second block: met from the first one's side
                continue
            mine = place[bounds[i]: bounds[i + 1]]
            mine = mine[counts[mine] > 1]
            if not len(mine):
                continue
            many = counts[mine]
            steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            shared = np.bincount(holders[np.repeat(begins[mine], many) + steps], minlength=len(rows))
            linked = np.flatnonzero(100 * shared >= threshold * (sizes + sizes[i] - shared))
            linked = linked[linked != i]
            a.append(np.full(len(linked), i))
            b.append(linked)
        none = np.zeros(0, np.int64)
        root = local_roots(len(rows), np.concatenate([none, *a]), np.concatenate([none, *b]))
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pa.table({"a": keys[moved], "b": keys[root[moved]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return run


def _groups(families: DataFrame) -> DataFrame:
    """Deal families (set_key, family, n_shingles) into groups that one task compares.

    Small families share a group.  A family with more shingles than a group
    takes is cut into blocks, and each pair of its blocks makes a group, so
    every pair of its members still meets in exactly one place or more.
    """
    totals = families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    small = totals.filter(F.col("total") <= GROUP_SHINGLES).agg(F.sum("total").alias("all_small"))
    sized = families.join(totals, "family").crossJoin(F.broadcast(small))  # one row: a single sum
    blocks = F.ceil(F.col("total") / GROUP_SHINGLES * 2).cast("int")
    sized = sized.withColumn("blocks", F.when(F.col("total") <= GROUP_SHINGLES, 1).otherwise(blocks))
    alone = sized.filter("blocks = 1").select(
        "set_key", F.lit(None).cast("long").alias("family"),
        F.pmod(F.xxhash64("family"), F.ceil(F.col("all_small") / GROUP_SHINGLES) + 1).alias("i"),
        F.lit(-1).cast("long").alias("j"), F.lit(0).alias("side"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks").cast("long"))
    cut = (sized.filter("blocks > 1").withColumn("block", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
           .select("set_key", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                   F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1)
                   .otherwise(2).alias("side")))
    return alone.unionAll(cut)


def possible_members(keys: DataFrame, column: str) -> Column:
    """Condition that holds for every row whose 64-bit hash ``column`` is in ``keys``, and for few others.

    It spares a join most rows that have no partner, before they are shuffled.
    The table of bits behind it has a fixed size of 16 MB; with very many keys
    it lets more rows through, and none is ever lost.
    """
    places = F.explode(F.array(*[F.shiftrightunsigned(column, 27 * k).bitwiseAND((1 << 27) - 1) for k in (0, 1)]))
    marks = (keys.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << 21, np.int64)
    bits[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()

    @F.arrow_udf("boolean")
    def marked(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy(zero_copy_only=False)
        found = np.ones(len(values), bool)
        for k in (0, 1):
            place = (values >> (27 * k)) & ((1 << 27) - 1)
            found &= (bits[place >> 6] >> (place & 63)) & 1 == 1
        return pa.array(found)
    return marked(column)


def row_key():
    """Column expression: a hash of a document's id and text, the same for repeated rows only."""
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets overlap by ``threshold`` percent or more.

    ``docs`` has doc_id and text; other columns are ignored.  Returns a row for
    each row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, its own included), kept (doc_id = component_id) and
    row_key.

    A text without words is linked with nothing.  Repeated rows have the same
    result each.  A row without doc_id takes part; it is kept only if no row
    of its component has an id.
    """
    docs = docs.select("doc_id", "text").withColumn("row_key", row_key())
    prints = saved(docs.mapInArrow(_fingerprints(width), "row_key long, doc_id long, n_shingles long, set_key long, "
                                                         "signature binary"), "fingerprints")
    sets = saved(prints.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "sets")
    found = components(_candidates(sets, threshold))
    families = found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
    families = sets.join(families, sets.set_key == families.node).select(
        "set_key", "row_key", "n_shingles", F.col("component").alias("family"))
    families = saved(families, "families")
    # only texts that are compared travel
    texts = (docs.filter(possible_members(families, "row_key")).join(families.select("set_key", "row_key"), "row_key")
             .select("set_key", "text"))
    links = (_groups(families).join(texts, "set_key")
             .groupBy("family", "i", "j").applyInArrow(_compare(width, threshold), "a long, b long"))
    linked = components(links)
    linked = linked.unionAll(linked.select(F.col("component").alias("node"), "component").distinct())
    named = sets.join(linked, sets.set_key == linked.node).select("set_key", "doc_id", "component")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "component").select("set_key", "component_id")
    copies = sets.join(classes, "set_key", "left").select(
        F.col("set_key").alias("key"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return (prints.join(copies, prints.set_key == copies.key, "left")
            .select(prints.doc_id, "n_shingles",
                    F.when(F.col("key").isNull(), prints.doc_id).otherwise(F.col("component_id")).alias("component_id"),
                    prints.row_key)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the stored documents: three-word shingles, 85 percent overlap."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, threshold=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
