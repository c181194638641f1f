"""Streaming rating of new-business submissions.

Weekly batches of requests are resolved to the latest request per policy_id
(by submitted_at, ties to the larger submission_id) in Spark's state store,
so a request travelling in a later batch than its submission time still
wins exactly when it is the latest.  Each micro-batch rates the changed
policies and upserts them by policy_id into the ``rated`` versions table;
a policy whose latest request is invalid drops out and the request goes to
quarantine.  Requests without a policy_id go to quarantine directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions.columns import failed_rules
from lifebook.operators.book import RATED_COLUMNS, rate_submissions, submission_checks
from lifebook.plans.new_business import RATE_NEW_BUSINESS_SQL
from lifebook.sources.schemas import RAW_SCHEMAS
from lifebook.sources.storage import append_table
from lifebook.streaming.feeds import current_versions, epoch_batch, run_latest_versions, run_sink, stream_root, \
    stream_source

RATED = "rated"
PAYLOAD = ("batch_id", "holder_name", "holder_age", "holder_gender", "is_smoker", "sum_assured")


def submission_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_source(spark, path, RAW_SCHEMAS["policy_submissions"], max_files_per_trigger)


def run_submissions_rating(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True):
    """Start the rating job; returns (keyless-request sink, rating query)."""
    keyless = run_sink(stream.filter(F.col("policy_id").isNull()).withColumn(
        "rules", F.array(F.lit("not_null:policy_id"))), root, "keyless_quarantine", available_now)

    def on_batch(changed: DataFrame, epoch: int) -> DataFrame:
        flagged = changed.withColumn("rules", failed_rules(submission_checks())).persist()
        append_table(flagged.filter(F.size("rules") > 0), root, "submissions_quarantine", epoch_batch(epoch))
        return flagged

    rating = run_latest_versions(stream.filter(F.col("policy_id").isNotNull()), "policy_id",
                                 ("submitted_at", "submission_id"), PAYLOAD, root, RATED, on_batch, available_now)
    return keyless, rating


def current_rated(spark: SparkSession, root: str) -> DataFrame:
    """Rated policies: the newest request per policy_id, when valid, rated by the pricing rule."""
    newest = current_versions(spark, root, RATED, "policy_id")
    if newest is None:
        return rate_submissions(spark.createDataFrame([], RAW_SCHEMAS["policy_submissions"])).select(*RATED_COLUMNS)
    return rate_submissions(newest.filter(F.size("rules") == 0)).select(*RATED_COLUMNS)


def submissions_stream_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the submissions feed of ``data_dir`` as a stream; return the rated policies."""
    path = f"{data_dir.rstrip('/')}/policy_submissions.parquet"
    root = stream_root(spark, "submissions_rate", path)
    keyless, rating = run_submissions_rating(spark, submission_feed(spark, path), root)
    keyless.awaitTermination()
    rating.awaitTermination()
    return current_rated(spark, root)


# Reference SQL (DuckDB) of the final rated table, as a batch query over the whole feed.
SUBMISSIONS_STREAM_RATE_SQL = RATE_NEW_BUSINESS_SQL
