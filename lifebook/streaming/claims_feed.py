"""Streaming jobs over the claim feed.

The feed is resolved to the latest version of every claim_id by a streaming
aggregation (see ``lifebook.streaming.feeds``).  Each micro-batch validates
its changed claims against the valid book, used as a fixed lookup, and
publishes them with their failed rules to the ``claims`` versions table: the
claims table upserted by claim_id.  The other jobs turn the same changes into
incremental updates: monthly totals, policy statuses and cohort totals.

Incremental updates need, for the claims a batch changes, the version they
had before the batch.  That is read from the versions table restricted to the
batch's keys (a semi-join against a small key set), so a batch does not
rebuild the table.  It still scans the versions table, so very small batches
cost more than their size suggests.  The book is validated once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions.columns import CLAIMED, age_cohort, exact_date, failed_rules
from lifebook.operators.joins import cell_join
from lifebook.plans.inputs import book as valid_book_of
from lifebook.plans.inputs import VALID_INPUTS_SQL, life_table
from lifebook.sources.loaders import UNKNOWN_POLICY, claim_checks
from lifebook.sources.schemas import RAW_SCHEMAS
from lifebook.sources.storage import append_table, materialize, read_table, replace_table, table_exists
from lifebook.streaming.feeds import (EPOCH, current_versions, epoch_batch, run_latest_versions, run_sink,
                                      stream_root, stream_source)

CLAIMS = "claims"
PAYLOAD = ("policy_id", "claim_amount", "accident_date", "report_delay_days")
LATE_AFTER_DAYS = 365


def claim_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_source(spark, path, RAW_SCHEMAS["claims"], max_files_per_trigger)


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """received_at more than ``days`` days after 00:00 UTC of the accident date.

    Computed on epoch microseconds, so it does not depend on the session time
    zone.  A row whose accident date does not parse is not late; it is
    rejected by validation instead.
    """
    limit = (F.unix_date(exact_date("accident_date")).cast("bigint") + F.lit(int(days))) * F.lit(86_400_000_000)
    return F.coalesce(F.unix_micros(F.col("received_at")) > limit, F.lit(False))


def validate_versions(changed: DataFrame, book: DataFrame) -> DataFrame:
    """Latest claim versions with ``rules``: their failed rules, empty when valid."""
    ids = book.select("policy_id", F.lit(True).alias("_known"))
    flagged = changed.join(ids, "policy_id", "left")
    checks = claim_checks() + [(UNKNOWN_POLICY, F.col("_known").isNull())]
    return flagged.withColumn("rules", failed_rules(checks)).drop("_known")


def canonical(df: DataFrame) -> DataFrame:
    return df.select("claim_id", "policy_id", "claim_amount", exact_date("accident_date").alias("accident_date"),
                     "report_delay_days")


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    """The claims table: newest version per claim_id that is valid."""
    newest = current_versions(spark, root, CLAIMS, "claim_id")
    if newest is None:
        return spark.createDataFrame([], "claim_id string, policy_id string, claim_amount double, "
                                         "accident_date date, report_delay_days int")
    return canonical(newest.filter(F.size("rules") == 0))


def fixed_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid book, built once for a run: every micro-batch looks policies up in it."""
    return materialize(valid_book_of(spark, data_dir))


def _start_claims(spark: SparkSession, stream: DataFrame, book: DataFrame, root: str, hook=None,
                  available_now: bool = True):
    def on_batch(changed: DataFrame, epoch: int) -> DataFrame:
        validated = validate_versions(changed, book).persist()
        invalid = validated.filter(F.size("rules") > 0)
        append_table(invalid, root, "claims_quarantine", epoch_batch(epoch))
        if hook is not None:
            hook(validated, epoch)
        return validated

    return run_latest_versions(stream, "claim_id", ("received_at",), PAYLOAD, root, CLAIMS, on_batch,
                               available_now)


def run_claims_ingest(spark: SparkSession, stream: DataFrame, book: DataFrame, root: str,
                      available_now: bool = True):
    """Upsert the claim feed by claim_id into ``root``; returns the streaming query."""
    return _start_claims(spark, stream, book, root, available_now=available_now)


def claims_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the claim feed of ``data_dir`` as a stream and publish the current claims as the ``claims`` table.

    Each micro-batch adds the new versions of the claims it changes; the table
    of current claims is put together from them once per run."""
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    root = stream_root(spark, "claims_ingest", path)
    run_claims_ingest(spark, claim_feed(spark, path), fixed_book(spark, data_dir), root).awaitTermination()
    replace_table(current_claims(spark, root), root, CLAIMS)
    return read_table(spark, root, CLAIMS)


# --------------------------------------------------------------- monthly totals

def _month_contrib(df: DataFrame, sign: int) -> DataFrame:
    valid = df.filter(F.size("rules") == 0)
    return valid.select(F.trunc(exact_date("accident_date"), "month").alias("month"),
                        F.lit(sign).cast("bigint").alias("claim_count"),
                        (F.lit(float(sign)) * F.col("claim_amount")).alias("claim_amount_total"))


def run_claims_monthly(spark: SparkSession, stream: DataFrame, book: DataFrame, root: str,
                       available_now: bool = True):
    """Start the monthly-totals job: late rows to ``late_claims``, on-time rows
    resolved, validated and folded into per-month deltas.  Returns both queries."""
    late = run_sink(stream.filter(is_late()), root, "late_claims", available_now)
    on_time = stream.filter(~is_late())

    def hook(validated: DataFrame, epoch: int) -> None:
        before = current_versions(spark, root, CLAIMS, "claim_id", before_epoch=epoch, keys=validated)
        delta = _month_contrib(validated, 1)
        if before is not None:
            delta = delta.unionByName(_month_contrib(before, -1))
        totals = delta.groupBy("month").agg(F.sum("claim_count").alias("claim_count"),
                                            F.sum("claim_amount_total").alias("claim_amount_total"))
        append_table(totals, root, "monthly_deltas", epoch_batch(epoch))

    return late, _start_claims(spark, on_time, book, root, hook, available_now)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    if not table_exists(spark, root, "monthly_deltas"):
        return spark.createDataFrame([], "month date, claim_count bigint, claim_amount_total double")
    return (read_table(spark, root, "monthly_deltas").groupBy("month")
            .agg(F.sum("claim_count").cast("bigint").alias("claim_count"),
                 F.sum("claim_amount_total").alias("claim_amount_total"))
            .filter(F.col("claim_count") > 0))


def claims_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim totals maintained from the claim feed, late rows set aside."""
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    root = stream_root(spark, "claims_monthly", path)
    late, main = run_claims_monthly(spark, claim_feed(spark, path), fixed_book(spark, data_dir), root)
    late.awaitTermination()
    main.awaitTermination()
    return monthly_totals(spark, root)


def late_claims(spark: SparkSession, root: str) -> DataFrame:
    """The rows the monthly job set aside as late, one per (claim_id, received_at),
    with how many whole days after the accident each arrived."""
    day_us = 86_400_000_000
    schema = RAW_SCHEMAS["claims"]
    rows = spark.read.schema(schema).parquet(f"{root}/late_claims").dropDuplicates(["claim_id", "received_at"])
    accident = exact_date("accident_date")
    after = F.floor((F.unix_micros("received_at") - F.unix_date(accident).cast("bigint") * F.lit(day_us))
                    / F.lit(float(day_us))).cast("bigint")
    return rows.select("claim_id", "policy_id", accident.alias("accident_date"), "received_at",
                       after.alias("days_after_accident"),
                       (after - F.lit(LATE_AFTER_DAYS)).alias("days_over_limit"))


def claims_stream_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims the monthly stream set aside for arriving more than a year after
    the accident, with how late each arrived.

    Runs (or resumes) the monthly job on the same checkpoint, so the report
    lists exactly what that job excluded from its totals.
    """
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    root = stream_root(spark, "claims_monthly", path)
    late, main = run_claims_monthly(spark, claim_feed(spark, path), fixed_book(spark, data_dir), root)
    late.awaitTermination()
    main.awaitTermination()
    return late_claims(spark, root)


# ---------------------------------------------------------- claimed-policy flags

def claimed_flag_changes(spark: SparkSession, root: str, validated: DataFrame, epoch: int) -> DataFrame:
    """(policy_id, before, after): whether each policy touched by the batch had,
    and now has, a valid claim."""
    before = current_versions(spark, root, CLAIMS, "claim_id", before_epoch=epoch, keys=validated)
    touched = validated.select("policy_id")
    if before is not None:
        touched = touched.unionByName(before.select("policy_id"))
    touched = touched.distinct()

    def holders(include_batch: bool) -> DataFrame:
        """Policies in ``touched`` with a valid newest claim, before or after the batch."""
        if not table_exists(spark, root, "claims_versions"):
            old = None
        else:
            old = read_table(spark, root, "claims_versions").filter(F.col(EPOCH) < epoch)
        parts = [] if old is None else [old.select("claim_id", "policy_id", "rules", EPOCH)]
        if include_batch:
            parts.append(validated.select("claim_id", "policy_id", "rules", EPOCH))
        if not parts:
            return spark.createDataFrame([], "policy_id string")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        # only claims that ever pointed at a touched policy can change its flag
        cand = rows.join(touched, "policy_id", "left_semi").select("claim_id").distinct()
        newest = (rows.join(cand, "claim_id", "left_semi").groupBy("claim_id")
                  .agg(F.max(F.struct(EPOCH, "policy_id", "rules")).alias("_n")))
        return (newest.filter(F.size("_n.rules") == 0).select(F.col("_n.policy_id").alias("policy_id"))
                .join(touched, "policy_id", "left_semi").distinct())

    flags = (touched.join(holders(False).withColumn("before", F.lit(True)), "policy_id", "left")
             .join(holders(True).withColumn("after", F.lit(True)), "policy_id", "left"))
    return flags.select("policy_id", F.coalesce("before", F.lit(False)).alias("before"),
                        F.coalesce("after", F.lit(False)).alias("after"))


def run_claims_mark_claimed(spark: SparkSession, stream: DataFrame, book: DataFrame, root: str,
                            available_now: bool = True):
    """Start the status job: each batch upserts the changed statuses of book policies."""

    def hook(validated: DataFrame, epoch: int) -> None:
        flags = claimed_flag_changes(spark, root, validated, epoch).filter(F.col("before") != F.col("after"))
        stored = book.select("policy_id", "status")
        updates = flags.join(stored, "policy_id").select(
            "policy_id", F.when(F.col("after"), F.lit(CLAIMED)).otherwise(F.col("status")).alias("status"),
            F.lit(epoch).cast("bigint").alias(EPOCH))
        append_table(updates, root, "status_updates", epoch_batch(epoch))

    return _start_claims(spark, stream, book, root, hook, available_now)


def current_statuses(spark: SparkSession, root: str, book: DataFrame) -> DataFrame:
    """Every book policy with its current status."""
    if not table_exists(spark, root, "status_updates"):
        return book.select("policy_id", "status")
    latest = (read_table(spark, root, "status_updates").groupBy("policy_id")
              .agg(F.max(F.struct(EPOCH, "status")).alias("_u")))
    joined = book.select("policy_id", "status").join(latest, "policy_id", "left")
    return joined.select("policy_id", F.when(F.col("_u").isNotNull(), F.col("_u.status"))
                         .otherwise(F.col("status")).alias("status"))


def claims_stream_mark_claimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy statuses kept current from the claim feed; the book with them is published as the ``policies`` table."""
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    root = stream_root(spark, "claims_mark_claimed", path)
    book = fixed_book(spark, data_dir)
    run_claims_mark_claimed(spark, claim_feed(spark, path), book, root).awaitTermination()
    replace_table(book.drop("status").join(current_statuses(spark, root, book), "policy_id"), root, "policies")
    return read_table(spark, root, "policies").select("policy_id", "status")


# ------------------------------------------------------------- cohort totals

def cohort_base(book: DataFrame, life: DataFrame) -> DataFrame:
    """Joined book policies with their cohort and qx."""
    return cell_join(book, life).select("policy_id", age_cohort("holder_age").alias("age_cohort"), "qx")


def run_claims_actual_vs_expected(spark: SparkSession, stream: DataFrame, book: DataFrame, life: DataFrame,
                                  root: str, available_now: bool = True):
    """Start the cohort job: each batch appends the change in actual deaths per
    cohort and a snapshot of the running cohort totals."""
    base = cohort_base(book, life)
    static = base.groupBy("age_cohort").agg(F.count(F.lit(1)).alias("total_policies"),
                                            F.sum("qx").alias("expected_deaths"))

    def hook(validated: DataFrame, epoch: int) -> None:
        flags = claimed_flag_changes(spark, root, validated, epoch).filter(F.col("before") != F.col("after"))
        delta = (flags.join(base, "policy_id")
                 .groupBy("age_cohort")
                 .agg(F.sum(F.when(F.col("after"), 1).otherwise(-1)).cast("bigint").alias("actual_deaths")))
        append_table(delta, root, "cohort_deltas", epoch_batch(epoch))
        append_table(cohort_totals(spark, root, static).withColumn(EPOCH, F.lit(epoch).cast("bigint")), root,
                     "cohort_snapshots", epoch_batch(epoch))

    return static, _start_claims(spark, stream, book, root, hook, available_now)


def cohort_totals(spark: SparkSession, root: str, static: DataFrame) -> DataFrame:
    if table_exists(spark, root, "cohort_deltas"):
        deaths = read_table(spark, root, "cohort_deltas").groupBy("age_cohort") \
            .agg(F.sum("actual_deaths").alias("actual_deaths"))
    else:
        deaths = spark.createDataFrame([], "age_cohort string, actual_deaths bigint")
    return (static.join(deaths, "age_cohort", "left")
            .select("age_cohort", "total_policies", "expected_deaths",
                    F.coalesce("actual_deaths", F.lit(0)).cast("bigint").alias("actual_deaths")))


def claims_stream_actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running actual against expected deaths by age cohort from the claim feed."""
    path = f"{data_dir.rstrip('/')}/claims.parquet"
    root = stream_root(spark, "claims_actual_vs_expected", path)
    static, query = run_claims_actual_vs_expected(spark, claim_feed(spark, path), fixed_book(spark, data_dir),
                                                  life_table(spark, data_dir), root)
    query.awaitTermination()
    return cohort_totals(spark, root, static)


# Reference SQL (DuckDB) of the final tables of the claim-feed jobs, stated
# as batch queries over the whole feed.
CLAIMS_STREAM_INGEST_SQL = VALID_INPUTS_SQL + "SELECT * FROM valid_claims"

CLAIMS_STREAM_MARK_CLAIMED_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, CASE WHEN policy_id IN (SELECT policy_id FROM valid_claims) THEN 'Claimed' ELSE status END AS status
FROM valid_book
"""

CLAIMS_STREAM_ACTUAL_VS_EXPECTED_SQL = VALID_INPUTS_SQL + """
SELECT CASE WHEN holder_age BETWEEN 20 AND 34 THEN '20-34' WHEN holder_age BETWEEN 35 AND 49 THEN '35-49'
            WHEN holder_age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END AS age_cohort,
       count(*) AS total_policies, sum(qx) AS expected_deaths,
       count(*) FILTER (WHERE policy_id IN (SELECT policy_id FROM valid_claims)) AS actual_deaths
FROM joined_book GROUP BY 1
"""

CLAIMS_STREAM_MONTHLY_SQL = VALID_INPUTS_SQL + """,
on_time AS (
    SELECT * FROM claims
    WHERE NOT coalesce(
        CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN epoch_us(received_at) > epoch_us(CAST(CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE)
                                                        AS TIMESTAMP)) + 365 * 86400000000 END, false)),
on_time_latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM on_time)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC,
                               policy_id, claim_amount, accident_date, report_delay_days) = 1),
on_time_valid AS (
    SELECT claim_amount, CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE) AS accident_date
    FROM on_time_latest
    WHERE policy_id IN (SELECT policy_id FROM valid_book)
      AND claim_amount > 0 AND (isfinite(claim_amount) OR isinf(claim_amount))
      AND regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL
      AND report_delay_days >= 0)
SELECT CAST(date_trunc('month', accident_date) AS DATE) AS month, count(*) AS claim_count,
       sum(claim_amount) AS claim_amount_total
FROM on_time_valid GROUP BY 1
"""

_LATE_ROWS_SQL = """
WITH dated AS (
    SELECT *, CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE) AS accident_day FROM claims
    WHERE regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
late AS (
    SELECT DISTINCT claim_id, policy_id, accident_day, received_at,
           CAST(floor((epoch_us(received_at) - epoch_us(CAST(accident_day AS TIMESTAMP))) / 86400000000) AS BIGINT)
               AS days_after_accident
    FROM dated
    WHERE epoch_us(received_at) > epoch_us(CAST(accident_day AS TIMESTAMP)) + 365 * 86400000000)
"""

CLAIMS_STREAM_LATE_REPORT_SQL = _LATE_ROWS_SQL + """
SELECT claim_id, policy_id, accident_day AS accident_date, received_at, days_after_accident,
       days_after_accident - 365 AS days_over_limit
FROM late
"""
