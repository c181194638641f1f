"""New business and book maintenance: rating submissions, appending, merging.

Plain Parquet has no UPDATE or MERGE, so every change produces a new
DataFrame (a new snapshot of the book) that the caller writes to a new table
version.  Joins are on policy_id, the book's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import DEFAULT_STATUS, GENDERS, failed_rules, passes_rules, rated_premium, rule_risk_class

BOOK_COLUMNS = ("policy_id", "holder_name", "holder_age", "holder_gender", "is_smoker", "sum_assured",
                "annual_premium", "risk_class", "status")
RATED_COLUMNS = ("policy_id", "submission_id") + BOOK_COLUMNS[1:]
SUBMISSION_FIELDS = ("holder_name", "holder_age", "holder_gender", "is_smoker", "sum_assured")


def submission_checks() -> list[tuple[str, F.Column]]:
    """Failure conditions of a new-business request (null fails every rule)."""
    def bad(ok):
        return ~F.coalesce(ok, F.lit(False))
    return [
        ("not_null:holder_name", F.col("holder_name").isNull()),
        ("domain:holder_age", bad(F.col("holder_age").between(18, 80))),
        ("domain:holder_gender", bad(F.col("holder_gender").isin(*GENDERS))),
        ("domain:is_smoker", bad(F.col("is_smoker").isin(0, 1))),
        ("domain:sum_assured", bad((F.col("sum_assured") > 0) & ~F.isnan(F.col("sum_assured")))),
    ]


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """The latest request per policy_id (by submitted_at, ties to the larger submission_id).

    Requests without a policy_id are not resolved here; they are rejected.
    """
    other = [c for c in submissions.columns if c not in ("policy_id", "submitted_at", "submission_id")]
    latest = (submissions.filter(F.col("policy_id").isNotNull()).groupBy("policy_id")
              .agg(F.max(F.struct("submitted_at", "submission_id", *other)).alias("r")))
    return latest.select("policy_id", "r.*")


def rate_submissions(latest: DataFrame, *also: str) -> DataFrame:
    """Rate valid requests: rule class, rated premium, status Active; ``also`` names columns to keep besides."""
    valid = latest.filter(passes_rules(submission_checks()))
    smoker = F.col("is_smoker") == 1
    return valid.select(
        "policy_id", "submission_id", "holder_name", "holder_age", "holder_gender", smoker.alias("is_smoker"),
        "sum_assured",
        rated_premium("holder_age", "holder_gender", smoker, "sum_assured").alias("annual_premium"),
        rule_risk_class("holder_age", smoker).alias("risk_class"),
        F.lit(DEFAULT_STATUS).alias("status"), *also)


def rate_new_business(submissions: DataFrame):
    """Returns (rated, rejected) for a batch of submissions.

    ``rejected`` holds requests without a policy_id and latest requests that
    fail a rule, each with the names of the rules it fails.
    """
    latest = latest_submissions(submissions)
    rated = rate_submissions(latest)
    cols = submissions.columns
    no_key = (submissions.filter(F.col("policy_id").isNull()).dropDuplicates()
              .withColumn("rules", F.array(F.lit("not_null:policy_id"))))
    failing = (latest.withColumn("rules", failed_rules(submission_checks()))
               .filter(F.size("rules") > 0).select(*cols, "rules"))
    return rated, no_key.select(*cols, "rules").unionByName(failing)


def append_new_business(book: DataFrame, rated: DataFrame):
    """Returns (new_rows, rejected): rated rows whose key is new, and those whose key exists."""
    keys = book.select("policy_id")
    new_rows = rated.join(keys, "policy_id", "left_anti").select(*BOOK_COLUMNS)
    rejected = rated.join(keys, "policy_id", "left_semi")
    return new_rows, rejected


def policy_upsert_merge(book: DataFrame, rated: DataFrame) -> DataFrame:
    """Merge rated rows into the book by policy_id.

    Existing policies take the rated holder, sum, premium and class and keep
    their status; new ones are added as Active; other book rows stay.
    """
    r = rated.select("policy_id", *[F.col(c).alias(f"_r_{c}") for c in BOOK_COLUMNS[1:-1]],
                     F.lit(True).alias("_rated"))
    merged = book.withColumn("_in_book", F.lit(True)).join(r, "policy_id", "full_outer")
    cols = [F.when(F.col("_rated"), F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c) for c in BOOK_COLUMNS[1:-1]]
    status = F.when(F.col("_in_book"), F.col("status")).otherwise(F.lit(DEFAULT_STATUS))
    return merged.select("policy_id", *cols, status.alias("status"))


def with_default_status(df: DataFrame, default: str = DEFAULT_STATUS) -> DataFrame:
    """Add the declared default status when the column is omitted; never fill a null."""
    return df if "status" in df.columns else df.withColumn("status", F.lit(default))
