"""The dated history of the policy book, replayed from its events.

Every event is one row: the opening entry of a policy, a rated submission, a
claim or a deletion.  The state of a policy after each event follows from
running windows over the policy's own events, so the whole book is replayed in
one shuffle on policy_id, whatever the number of events or their order in the
feeds.  All events of one policy pass through one task; it sorts and spills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import CLAIMED
from lifebook.operators.book import BOOK_COLUMNS

HISTORY_COLUMNS = ("policy_id", "version", "valid_from", "valid_to") + BOOK_COLUMNS[1:]
OPENING, SUBMISSION, CLAIM, DELETION = range(4)  # the order of events at the same instant


def book_events(book: DataFrame, rated: DataFrame, claims: DataFrame, deletions: DataFrame) -> DataFrame:
    """All events in one table: the opening book, rated submissions (with submission_id and
    submitted_at), claims (with received_at) and deletion requests (with requested_at).

    ``entry`` holds the policy's details where the event brings any; ``turn``
    orders submissions of the same instant.
    """
    entry = F.struct(*BOOK_COLUMNS[1:]).alias("entry")
    events = rated.select("policy_id", F.col("submitted_at").alias("at"), F.lit(SUBMISSION).alias("kind"),
                          F.col("submission_id").alias("turn"), entry)
    parts = (book.select("policy_id", F.lit(OPENING).alias("kind"), entry),
             claims.select("policy_id", F.col("received_at").alias("at"), F.lit(CLAIM).alias("kind")),
             deletions.select("policy_id", F.col("requested_at").alias("at"), F.lit(DELETION).alias("kind")))
    for part in parts:
        events = events.unionByName(part, allowMissingColumns=True)
    return events.filter(F.col("policy_id").isNotNull())


def replay(events: DataFrame) -> DataFrame:
    """One row per policy and unbroken period in which none of its columns changes.

    A submission adds a policy as Active, or changes its details and keeps its
    status.  A claim marks a policy of the opening book Claimed; a deletion
    removes the policy, which a later submission adds anew.  Claims and
    deletions of policies that are not in the book at that time do nothing.
    Only the state after all events of an instant counts.
    """
    order = ("at", "kind", "turn")
    policy = Window.partitionBy("policy_id").orderBy(*order)
    # each deletion opens a new life of the policy, which is empty until a submission fills it
    deletions = F.count(F.when(F.col("kind") == DELETION, 1)).over(policy.rowsBetween(Window.unboundedPreceding, 0))
    lives = events.select("*", deletions.alias("life"), (F.first("kind").over(policy) == OPENING).alias("from_opening"),
                          F.coalesce(F.lead("at").over(policy) != F.col("at"), F.lit(True)).alias("settled"))
    so_far = Window.partitionBy("policy_id", "life").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    entered = lives.select("*", F.last("entry", ignorenulls=True).over(so_far).alias("details"),
                           F.first("entry", ignorenulls=True).over(so_far).alias("entered"))
    counts = (F.col("kind") == CLAIM) & F.col("from_opening") & F.col("entered").isNotNull()
    status = F.when(F.max(counts).over(so_far), F.lit(CLAIMED)).otherwise(F.col("entered.status"))
    state = F.when(F.col("details").isNotNull(), F.col("details").withField("status", status))
    states = entered.select("policy_id", "life", "at", "settled", state.alias("state")).filter("settled")

    in_time = Window.partitionBy("policy_id").orderBy("life", "at")
    changes = (states.withColumn("before", F.lag("state").over(in_time))
               .filter(~F.col("state").eqNullSafe(F.col("before"))))
    periods = changes.withColumn("valid_to", F.lead("at").over(in_time)).filter(F.col("state").isNotNull())
    return (periods.withColumn("version", F.row_number().over(in_time))
            .select("policy_id", "version", F.col("at").alias("valid_from"), "valid_to", "state.*"))


def untouched(book: DataFrame) -> DataFrame:
    """The history of policies without any event: one period that holds their opening entry."""
    ever = F.lit(None).cast("timestamp")
    return book.select("policy_id", F.lit(1).alias("version"), ever.alias("valid_from"), ever.alias("valid_to"), *BOOK_COLUMNS[1:])


def as_of(history: DataFrame, moment) -> DataFrame:
    """The book as it stood at ``moment`` (a timestamp), from its history."""
    at = F.lit(moment).cast("timestamp")
    held = (F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True)))
    return history.filter(held).select(*BOOK_COLUMNS)
