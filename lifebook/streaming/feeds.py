"""Building blocks for the streaming feeds.

A feed is read with Structured Streaming's file source.  Every feed here is
resolved *by key to its latest version* (a claim by claim_id and arrival
time, a submission by policy_id and submission time), which Spark keeps in
its checkpointed state store as a streaming aggregation

    groupBy(key).agg(max(struct(order..., payload...)))

in update mode.  The maximum is commutative, associative and idempotent, so
the resolved state does not depend on batch sizes, arrival order or
replays: exact repeats change nothing, a late-arriving older row never wins.

Each micro-batch's changed keys are appended to a *versions* table, one
batch folder per epoch.  A batch folder is published once, so when a failed
batch is replayed after a restart it neither duplicates nor loses rows.  The
current table is the newest version per key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lifebook.sources.storage import append_table, read_table, table_exists, warehouse

EPOCH = "_epoch"


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet folder (or a single Parquet file)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.isFile(jpath):
        # the file source watches folders; a one-name glob watches exactly this file
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_root(spark: SparkSession, name: str, *sources: str) -> str:
    """Output and checkpoint folder of a feed job, one per job and its sources.

    The file source never reads a path again.  A feed that is a single file
    and has been replaced is therefore a new source, known by its length and
    time of change, and is read from the start.
    """
    known = []
    for source in sources:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jpath) and fs.isFile(jpath):
            status = fs.getFileStatus(jpath)
            source = f"{source}?{status.getLen()}-{status.getModificationTime()}"
        known.append(source)
    digest = hashlib.sha1("\n".join(known).encode("utf-8")).hexdigest()[:16]
    return f"{warehouse(spark)}/streams/{name}/{digest}"


def epoch_batch(epoch: int) -> str:
    return f"{int(epoch):012d}"


def versions_name(name: str) -> str:
    return f"{name}_versions"


def run_latest_versions(stream: DataFrame, key: str, order: Sequence[str], payload: Sequence[str], root: str,
                        name: str, on_batch: Callable[[DataFrame, int], DataFrame] | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the latest-version resolution of ``stream`` by ``key``; see ``run_versions``."""
    latest = F.max(F.struct(*order, *payload)).alias("_v")
    return run_versions(stream.groupBy(key).agg(latest), key, root, name, on_batch, available_now, processing_time)


def run_versions(agg: DataFrame, key: str, root: str, name: str,
                 on_batch: Callable[[DataFrame, int], DataFrame] | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Publish a streaming aggregation by ``key``, whose results are the fields of the struct ``_v``, as versions.

    ``on_batch(changed, epoch)`` receives the changed keys' new latest rows
    before they are published and returns the rows to publish (for example
    with a validation outcome added); it may read the previously published
    versions with ``current_versions(..., before_epoch=epoch)``.  With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on ``processing_time``.
    """
    def each(batch: DataFrame, epoch: int) -> None:
        # the batch is read several times below; keep it instead of re-running the state update
        changed = batch.select(key, "_v.*").withColumn(EPOCH, F.lit(int(epoch)).cast("bigint")).persist()
        try:
            publish = on_batch(changed, int(epoch)) if on_batch is not None else changed
            append_table(publish, root, versions_name(name), epoch_batch(epoch))
            publish.unpersist()
        finally:
            changed.unpersist()

    writer = (agg.writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", f"{root}/_checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def current_versions(spark: SparkSession, root: str, name: str, key: str, before_epoch: int | None = None,
                     keys: DataFrame | None = None) -> DataFrame | None:
    """Newest published version per key (optionally only epochs before ``before_epoch``,
    and only the keys in ``keys``).  None when nothing has been published."""
    if not table_exists(spark, root, versions_name(name)):
        return None
    versions = read_table(spark, root, versions_name(name))
    if before_epoch is not None:
        versions = versions.filter(F.col(EPOCH) < before_epoch)
    if keys is not None:
        versions = versions.join(keys.select(key).distinct(), key, "left_semi")
    other = [c for c in versions.columns if c not in (key, EPOCH)]
    newest = versions.groupBy(key).agg(F.max(F.struct(EPOCH, *other)).alias("_n"))
    return newest.select(key, *[F.col(f"_n.{c}").alias(c) for c in other])


def run_sink(stream: DataFrame, root: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with the exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/_checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
