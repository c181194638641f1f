"""Session helpers.

The library never creates a session behind the caller's back; every operator
works on the session its input DataFrames belong to.  ``local_session`` is a
convenience for scripts and tests run on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (claim arrival times are UTC)
# and adaptive execution, which coalesces small shuffle partitions, splits
# skewed ones and turns joins against small runtime results into broadcasts.
# Jobs that read one derived table several times checkpoint it to the shared
# checkpoint folder; the cleaner removes those files once they are unused.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lifebook") -> SparkSession:
    """Build (or reuse) a single-machine session with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
