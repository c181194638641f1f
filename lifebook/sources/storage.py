"""Reading the stored feeds and writing the tables this library produces.

Stored feeds live in one folder as ``<folder>/<table>.parquet``.  Tables the
jobs write go under a *warehouse* folder, resolved from the session so that a
cluster writes to its shared storage:

1. ``spark.lifebook.warehouse`` when set;
2. otherwise ``<spark.checkpoint.dir>/lifebook`` (the cluster's shared folder);
3. otherwise, in local mode only, a fresh folder under the system temporary
   directory, which is also registered as the checkpoint directory.

Writes replace a table by writing the new version to its own folder and then
pointing a small ``_CURRENT`` marker at it, so a job stopped half way leaves
the previous version readable and a rerun produces the same table again.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lifebook.sources.schemas import RAW_SCHEMAS

WAREHOUSE_CONF = "spark.lifebook.warehouse"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one stored feed with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lifebook-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it from there.

    For a result that a job reads several times (several writes, or several
    passes): its lineage - scans, validation shuffles - runs once, every
    later read sees the same rows, and a lost executor costs a re-read of the
    checkpoint files rather than a recomputation from the feeds.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for an intermediate table in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it from there.

    Unlike a cached table it survives lost executors, and unlike an RDD
    checkpoint it is compressed and later reads take only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # the checkpoint API adds a per-application subfolder; keep tables beside it
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/lifebook"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _read_marker(spark: SparkSession, table_dir: str) -> str | None:
    fs, marker = _fs(spark, f"{table_dir}/_CURRENT")
    if not fs.exists(marker):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(marker), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line.strip() if line else None


def _write_marker(spark: SparkSession, table_dir: str, version: str) -> None:
    fs, marker = _fs(spark, f"{table_dir}/_CURRENT")
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_CURRENT.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    # one step replaces the marker, so a job stopped at any point leaves a published version
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(marker), how)


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


BASE_BATCH = "base"


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` and return its number of rows, counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(path)
    return seen.get["rows"]


def replace_table(df: DataFrame, root: str, name: str, source: str = "") -> int:
    """Write ``df`` as the new version of table ``name`` under ``root``; returns its number of rows.

    The version is written to its own folder first and only then published,
    so readers never see a half-written table.  ``source`` names what the
    table was built from, for ``built_from``.
    """
    base = table_dir(root, name)
    version = f"v-{uuid.uuid4().hex}-{source}"
    rows = _write_counted(df, f"{base}/{version}/batch={BASE_BATCH}")
    _write_marker(df.sparkSession, base, version)
    return rows


def built_from(spark: SparkSession, root: str, name: str, source: str) -> bool:
    """Whether the published version of a table was written with this ``source`` (later appends do not change that)."""
    version = _read_marker(spark, table_dir(root, name))
    return version is not None and version.endswith(f"-{source}")


def feed_stamp(spark: SparkSession, folder: str, *tables: str) -> str:
    """A short text that changes when a feed is at another place or any of its files is added, removed or rewritten."""
    files = []
    for table in tables:
        fs, path = _fs(spark, f"{folder.rstrip('/')}/{table}.parquet")
        found = fs.listStatus(path)
        files += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found)
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


def replace_together(tables: dict[str, DataFrame], root: str, group: str) -> dict[str, int]:
    """Write several tables as the new version of ``group`` and publish them in one step; returns their numbers of rows.

    If any of them fails, all of the previous version stays.
    """
    base = table_dir(root, group)
    version = f"v-{uuid.uuid4().hex}"
    rows = {name: _write_counted(df, f"{base}/{version}/{name}") for name, df in tables.items()}
    _write_marker(next(iter(tables.values())).sparkSession, base, version)
    return rows


def read_together(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    """Read one table of the published version of ``group``."""
    base = table_dir(root, group)
    version = _read_marker(spark, base)
    if version is None:
        raise FileNotFoundError(f"tables {group!r} have not been written under {root}")
    return spark.read.parquet(f"{base}/{version}/{name}")


def append_table(df: DataFrame, root: str, name: str, batch: str) -> str:
    """Append ``df`` to table ``name`` as the named batch.

    A batch folder is published once, when its writer commits; appending a
    batch that was already committed is a no-op, so a restarted job never
    appends a row twice and a half-written batch is simply written again.
    """
    spark = df.sparkSession
    base = table_dir(root, name)
    current = _read_marker(spark, base)
    if current is None:
        current = f"v-{uuid.uuid4().hex}"
        spark.createDataFrame([], df.schema).write.mode("error").parquet(f"{base}/{current}/batch={BASE_BATCH}")
        _write_marker(spark, base, current)
    target = f"{base}/{current}/batch=b{batch}"
    fs, jtarget = _fs(spark, f"{target}/_SUCCESS")
    if fs.exists(jtarget):
        return target
    df.write.mode("overwrite").parquet(target)
    return target


def has_batch(spark: SparkSession, root: str, name: str, batch: str) -> bool:
    """Whether the published version of a table has the appended batch."""
    base = table_dir(root, name)
    fs, done = _fs(spark, f"{base}/{_read_marker(spark, base)}/batch=b{batch}/_SUCCESS")
    return fs.exists(done)


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read the published version of table ``name`` under ``root``."""
    base = table_dir(root, name)
    version = _read_marker(spark, base)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has not been written under {root}")
    df = spark.read.parquet(f"{base}/{version}").drop("batch")
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _read_marker(spark, table_dir(root, name)) is not None
