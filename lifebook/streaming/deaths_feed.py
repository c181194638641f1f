"""Death notices watched together with the claim feed.

A notice is unanswered when no claim for its policy arrives up to 90 days
after it.  Both feeds are reduced to one small state per policy: its earliest
valid notice and the arrival of its earliest claim.  Minima do not depend on
the order of rows, so neither batch sizes, restarts nor which feed runs ahead
change the outcome.

Time is told by the claim feed: a notice is decided once a claim, of any
policy, has arrived after its 90 days.  Each micro-batch looks at the policies
it changed and at those whose time ran out with it, and adds what changed to
the list: a new unanswered death, or the withdrawal of one after a row that
arrived late.  The state keeps one row per policy named by a notice or claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions.columns import exact_date
from lifebook.plans.inputs import VALID_INPUTS_SQL
from lifebook.sources.schemas import RAW_SCHEMAS
from lifebook.sources.storage import append_table, read_table, table_exists
from lifebook.streaming.claims_feed import claim_feed, fixed_book
from lifebook.streaming.feeds import (EPOCH, current_versions, epoch_batch, run_sink, run_versions, stream_root,
                                      stream_source, versions_name)

DAY_US = 86_400_000_000
ANSWER_DAYS = 90
WATCHED, LISTED, CLOCK = "watched", "unanswered", "claim_clock"


def notice_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_source(spark, path, RAW_SCHEMAS["death_notices"], max_files_per_trigger)


def possible_death() -> F.Column:
    """Whether the death date is a real date, not after the UTC date on which the notice arrived."""
    notified = F.floor(F.unix_micros("notified_at") / F.lit(DAY_US))
    return F.coalesce(F.unix_date(exact_date("death_date")) <= notified, F.lit(False))


def due() -> F.Column:
    """The moment until which a claim answers the notice, in microseconds."""
    return F.unix_micros("notice.notified_at") + F.lit(ANSWER_DAYS * DAY_US)


def run_unclaimed_deaths(spark: SparkSession, notices: DataFrame, claims: DataFrame, book: DataFrame, root: str,
                         available_now: bool = True):
    """Start the watch; returns (quarantine sink of invalid notices, watching query)."""
    ids = book.select("policy_id", F.lit(True).alias("known"))
    rules = F.array_compact(F.array(F.when(~possible_death(), F.lit("domain:death_date")),
                                    F.when(F.col("known").isNull(), F.lit("foreign_key:policy_id"))))
    invalid = (notices.join(ids, "policy_id", "left").withColumn("rules", rules).drop("known")
               .filter(F.size("rules") > 0))
    quarantine = run_sink(invalid, root, "notices_quarantine", available_now)

    notice = F.struct("notified_at", "notice_id", "death_date").alias("notice")
    arrivals = notices.filter(possible_death()).select("policy_id", notice).unionByName(
        claims.select("policy_id", F.col("received_at").alias("claimed_at")), allowMissingColumns=True)
    watched = arrivals.groupBy("policy_id").agg(
        F.struct(F.min("notice").alias("notice"), F.min("claimed_at").alias("first_claim"),
                 F.max("claimed_at").alias("last_claim")).alias("_v"))

    def on_batch(changed: DataFrame, epoch: int) -> DataFrame:
        before = _clock(spark, root, epoch)
        arrived = changed.agg(F.max(F.unix_micros("last_claim"))).first()[0]
        now = max((t for t in (before, arrived) if t is not None), default=None)
        told = spark.createDataFrame([(epoch, now)], f"{EPOCH} bigint, clock bigint")
        append_table(told, root, CLOCK, epoch_batch(epoch))
        noticed = changed.filter(F.col("notice").isNotNull())  # the others wait in the state for their notice
        if now is not None:
            updates = _list_changes(spark, root, noticed, book, before, now, epoch)
            append_table(updates, root, versions_name(LISTED), epoch_batch(epoch))
        return noticed

    return quarantine, run_versions(watched, "policy_id", root, WATCHED, on_batch, available_now)


def _clock(spark: SparkSession, root: str, epoch: int) -> int | None:
    """The latest arrival of a claim before this batch, in microseconds."""
    if not table_exists(spark, root, CLOCK):
        return None
    return read_table(spark, root, CLOCK).filter(F.col(EPOCH) < epoch).agg(F.max("clock")).first()[0]


def _list_changes(spark: SparkSession, root: str, noticed: DataFrame, book: DataFrame, before: int | None, now: int,
                  epoch: int) -> DataFrame:
    """Policies whose unanswered notice is new or another one since the last batch, or gone (then ``notice`` is null)."""
    touched = noticed.drop(EPOCH)
    earlier = current_versions(spark, root, WATCHED, "policy_id", before_epoch=epoch)
    if earlier is not None:
        ran_out = earlier.filter(due() <= now)
        if before is not None:
            ran_out = ran_out.filter(due() > before)
        touched = touched.unionByName(ran_out.join(noticed.select("policy_id"), "policy_id", "left_anti"))
    answered = F.coalesce(F.unix_micros("first_claim") <= due(), F.lit(False))
    unanswered = F.when((due() <= now) & ~answered, F.col("notice"))
    updates = (touched.join(book.select("policy_id", "sum_assured"), "policy_id")
               .select("policy_id", unanswered.alias("notice"), "sum_assured"))
    listed = current_versions(spark, root, LISTED, "policy_id", before_epoch=epoch)
    if listed is None:
        updates = updates.filter(F.col("notice").isNotNull())
    else:
        updates = (updates.join(listed.select("policy_id", F.col("notice").alias("was")), "policy_id", "left")
                   .filter(~F.col("notice").eqNullSafe(F.col("was"))).drop("was"))
    return updates.withColumn(EPOCH, F.lit(epoch).cast("bigint"))


def unclaimed_deaths(spark: SparkSession, root: str) -> DataFrame:
    """The notices that no claim has answered in time, one per policy."""
    listed = current_versions(spark, root, LISTED, "policy_id")
    if listed is None:
        return spark.createDataFrame([], "policy_id string, notice_id bigint, notified_at timestamp, death_date date, "
                                         "sum_assured double")
    return listed.filter(F.col("notice").isNotNull()).select(
        "policy_id", "notice.notice_id", "notice.notified_at", exact_date("notice.death_date").alias("death_date"),
        "sum_assured")


def unclaimed_deaths_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each notified death of a book policy that no claim follows within 90 days; invalid notices go to quarantine."""
    folder = data_dir.rstrip("/")
    notices, claims = f"{folder}/death_notices.parquet", f"{folder}/claims.parquet"
    root = stream_root(spark, "unclaimed_deaths", notices, claims)
    quarantine, watch = run_unclaimed_deaths(spark, notice_feed(spark, notices), claim_feed(spark, claims),
                                             fixed_book(spark, data_dir), root)
    quarantine.awaitTermination()
    watch.awaitTermination()
    return unclaimed_deaths(spark, root)


# Reference SQL (DuckDB) of the final list, as a batch query over both whole feeds.
UNCLAIMED_DEATHS_SQL = VALID_INPUTS_SQL + """
SELECT n.policy_id, notice_id, notified_at, CAST(try_strptime(death_date, '%Y-%m-%d') AS DATE) AS death_date, b.sum_assured
FROM death_notices n JOIN valid_book b ON b.policy_id = n.policy_id
WHERE regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND CAST(try_strptime(death_date, '%Y-%m-%d') AS DATE) <= CAST(notified_at AT TIME ZONE 'UTC' AS DATE)
QUALIFY row_number() OVER (PARTITION BY n.policy_id ORDER BY notified_at, notice_id) = 1
    AND notified_at + INTERVAL 2160 HOUR <= (SELECT max(received_at) FROM claims)
    AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.policy_id = n.policy_id AND c.received_at <= notified_at + INTERVAL 2160 HOUR)
"""
