"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, in order, of one tree per group; the groups' roots are the
leaves of a last tree.  Each parent is built by a pivot: conditional aggregates
spread its children over ``FANOUT`` slot columns.  Their concatenation is what
the parent digests, and leaving out a child's own slot gives that child's
siblings.  Going down again, the siblings above a parent are joined to it once
and shared by its children, so no long proof is shuffled per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.sources.storage import saved

FANOUT = 16


def digest(*parts: str | Column) -> Column:
    """Hexadecimal SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of one row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(leaves: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``at``, the place of each row within its ``tree`` by ``order`` (from 0), and ``size``, the tree's rows.

    Rows are sorted into ranges, so even a tree with most rows is numbered by
    many tasks; only counts per tree and range are added up across them.
    """
    ranged = saved(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), name)
    pieces = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = pieces.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ranged.join(starts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(nodes: DataFrame, name: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build trees upwards from numbered leaves (tree, at, size, digest, and any more columns).

    Returns the parents of each level with their children in slots s0, s1, ...,
    and, for each level, the trees that end there (tree, digest).
    """
    levels, tops = [], []
    left = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.filter("size = 1").select("tree", "digest"))
        if left <= 1:
            return levels, tops
        child = F.struct(*[c for c in nodes.columns if c not in ("tree", "at", "size")])
        slots = [F.max(F.when(F.col("at") % FANOUT == k, child)).alias(f"s{k}") for k in range(FANOUT)]
        parents = (nodes.filter("size > 1")
                   .groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"))
                   .agg(*slots)
                   .withColumn("digest", digest(F.concat_ws("", *[f"s{k}.digest" for k in range(FANOUT)]))))
        levels.append(saved(parents, f"{name}-{len(levels)}"))
        nodes = levels[-1].select("tree", "at", "size", "digest")
        left = -(-left // FANOUT)


def _proven(levels: list[DataFrame], tops: list[DataFrame], above: DataFrame) -> DataFrame:
    """Go down from the tops to the leaves, adding to each node the siblings at its level and above.

    ``above`` has one row per tree with the ``path`` that leads on from its top
    and any columns to hand down.  A path lists, from the bottom, the digests
    left and right of the node at each level.
    """
    given = [c for c in above.columns if c not in ("tree", "path")]
    first = F.lit(0).cast("long").alias("at")
    reached = tops[-1].join(above, "tree").select("tree", first, "path", *given) if levels else None
    for level in range(len(levels) - 1, -1, -1):
        parents = levels[level].join(reached, ["tree", "at"])
        names = [f"s{k}.digest" for k in range(FANOUT)]
        children = [F.when(F.col(f"s{k}").isNotNull(), F.struct(
            (F.col("at") * FANOUT + k).alias("at"), F.col(f"s{k}").alias("node"),
            F.struct(F.concat_ws("", *names[:k]).alias("left"), F.concat_ws("", *names[k + 1:]).alias("right")).alias("step")))
            for k in range(FANOUT)]
        down = (parents.select("tree", "path", *given, F.explode(F.array_compact(F.array(*children))).alias("c"))
                .select("tree", "c.at", "c.node", F.concat(F.array("c.step"), "path").alias("path"), *given))
        reached = down if level == 0 else down.drop("node").unionByName(
            tops[level].join(above, "tree").select("tree", first, "path", *given))
    return reached


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to: digested with its siblings, level by level."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda x, s: digest(s.left, x, s.right))


def proof(path: str = "path") -> Column:
    """All siblings of a path from the bottom up, as one text."""
    return F.concat_ws("", F.transform(path, lambda s: F.concat(s.left, s.right)))


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Trees over ``leaves`` (group, order, digest, and any more columns): adds subroot, root and path.

    Leaves ascend by ``order`` within their group, nulls first; equal ones go by
    digest, so repeated rows are leaves of their own.  Groups ascend bytewise,
    the null group first.  ``path`` has the siblings of the leaf at each level.
    An empty table gives an empty manifest.
    """
    # a text that sorts like the group and is never null
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    rows = saved(leaves.withColumn("tree", tree), "leaves")
    nodes = _numbered(rows, ["order", "digest"], "numbered")
    levels, tops = _grown(nodes.drop("group"), "nodes")
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], "groups")
    group_levels, group_tops = _grown(groups, "group-nodes")
    top = group_tops[-1].first()
    none = F.array().cast("array<struct<left:string,right:string>>")
    root = F.lit(top.digest if top else None).cast("string").alias("root")
    if group_levels:
        seed = group_tops[-1].select("tree", none.alias("path"))
        above = (_proven(group_levels, group_tops, seed)
                 .select(F.col("node.name").alias("tree"), "path", F.col("node.digest").alias("subroot"), root))
    else:
        above = groups.select(F.col("name").alias("tree"), none.alias("path"), F.col("digest").alias("subroot"), root)
    above = saved(above, "subroots")
    found = nodes.filter("size = 1").drop("at", "size", "group").join(above, "tree")
    if levels:
        found = found.unionByName(_proven(levels, tops, above).select("tree", "node.*", "path", "subroot", "root"))
    group = F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("group")
    return found.select(group, *[c for c in found.columns if c != "tree"])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the stored documents, each checked against it after some texts were tampered with.

    A fifth of the documents, chosen by a checksum of their id, have the letters
    A-Z of their text in lower case when they are checked; those whose text had
    any no longer lead to the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, row_digest(*fields, small))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("order"),
                         row_digest(*fields, "text").alias("digest"), tampered.alias("tampered"))
    seen = merkle_manifest(leaves)
    back = folded(F.coalesce("tampered", "digest"))
    return (seen.select(F.col("order").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                        digest(proof()).alias("proof_sha256"), back.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
