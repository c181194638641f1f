"""New-business jobs: rating submissions, appending them and merging them into the book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import book as B
from lifebook.plans.inputs import VALID_INPUTS_SQL, book, raw
from lifebook.sources.storage import (append_table, built_from, feed_stamp, has_batch, materialize, read_table,
                                      replace_table, warehouse)


def rated_submissions(spark: SparkSession, data_dir: str):
    return B.rate_new_business(raw(spark, data_dir, "policy_submissions"))


def rate_new_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the latest valid request per policy; write rejected requests to
    ``submissions_quarantine``."""
    rated, rejected = rated_submissions(spark, data_dir)
    replace_table(rejected, warehouse(spark), "submissions_quarantine")
    return rated.select(*B.RATED_COLUMNS)


def append_new_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rated requests with new keys to the ``policies`` table, list the others in
    ``new_business_rejected`` and return the new book.

    The valid book is written once per feed of policies; after that each feed of
    submissions adds one batch and leaves the files before it as they are.  A
    batch that was appended already adds nothing."""
    root = warehouse(spark)
    source, batch = feed_stamp(spark, data_dir, "policies"), feed_stamp(spark, data_dir, "policy_submissions")
    if not built_from(spark, root, "policies", source):
        replace_table(book(spark, data_dir), root, "policies", source)
    if not has_batch(spark, root, "policies", batch):
        rated = materialize(rated_submissions(spark, data_dir)[0])
        new_rows, rejected = B.append_new_business(read_table(spark, root, "policies"), rated)
        replace_table(rejected, root, "new_business_rejected")
        append_table(new_rows, root, "policies", batch)
    return read_table(spark, root, "policies").select(*B.BOOK_COLUMNS)


def policy_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rated submissions into the book by policy_id and write the merged
    book as the ``policies`` table.  Merging the same submissions again gives
    the same table."""
    rated, _ = rated_submissions(spark, data_dir)
    merged = B.policy_upsert_merge(book(spark, data_dir), rated)
    root = warehouse(spark)
    replace_table(merged, root, "policies")
    return read_table(spark, root, "policies").select(*B.BOOK_COLUMNS)


# Reference SQL (DuckDB) of the new-business jobs.
RATED_SUBMISSIONS_SQL = """,
sub_latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM policy_submissions) WHERE policy_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY submitted_at DESC, submission_id DESC) = 1),
sub_valid AS (
    SELECT *, is_smoker = 1 AS smoker,
           0.00035 * exp((holder_age - 18) * 0.075) * CASE WHEN holder_gender = 'Male' THEN 1.2 ELSE 1 END
           * CASE WHEN is_smoker = 1 THEN 2.3 ELSE 1 END * sum_assured AS net
    FROM sub_latest
    WHERE holder_name IS NOT NULL AND holder_age BETWEEN 18 AND 80 AND holder_gender IN ('Male', 'Female')
      AND is_smoker IN (0, 1) AND sum_assured > 0 AND (isfinite(sum_assured) OR isinf(sum_assured))),
rated AS (
    SELECT policy_id, submission_id, holder_name, holder_age, holder_gender, smoker AS is_smoker, sum_assured,
           round_even((net + 120) + net * 0.15, 0) AS annual_premium,
           CASE WHEN NOT smoker AND holder_age < 35 THEN 'Preferred'
                WHEN smoker OR holder_age > 55 THEN 'Substandard' ELSE 'Standard' END AS risk_class,
           'Active' AS status
    FROM sub_valid)
"""

RATE_NEW_BUSINESS_SQL = VALID_INPUTS_SQL + RATED_SUBMISSIONS_SQL + "SELECT * FROM rated"

APPEND_NEW_BUSINESS_SQL = VALID_INPUTS_SQL + RATED_SUBMISSIONS_SQL + """
SELECT * FROM valid_book
UNION ALL
SELECT policy_id, holder_name, holder_age, holder_gender, is_smoker, sum_assured, annual_premium, risk_class, status
FROM rated WHERE policy_id NOT IN (SELECT policy_id FROM valid_book)
"""

POLICY_UPSERT_MERGE_SQL = VALID_INPUTS_SQL + RATED_SUBMISSIONS_SQL + """
SELECT coalesce(r.policy_id, b.policy_id) AS policy_id,
       CASE WHEN r.policy_id IS NOT NULL THEN r.holder_name ELSE b.holder_name END AS holder_name,
       CASE WHEN r.policy_id IS NOT NULL THEN r.holder_age ELSE b.holder_age END AS holder_age,
       CASE WHEN r.policy_id IS NOT NULL THEN r.holder_gender ELSE b.holder_gender END AS holder_gender,
       CASE WHEN r.policy_id IS NOT NULL THEN r.is_smoker ELSE b.is_smoker END AS is_smoker,
       CASE WHEN r.policy_id IS NOT NULL THEN r.sum_assured ELSE b.sum_assured END AS sum_assured,
       CASE WHEN r.policy_id IS NOT NULL THEN r.annual_premium ELSE b.annual_premium END AS annual_premium,
       CASE WHEN r.policy_id IS NOT NULL THEN r.risk_class ELSE b.risk_class END AS risk_class,
       CASE WHEN b.policy_id IS NOT NULL THEN b.status ELSE 'Active' END AS status
FROM valid_book b FULL OUTER JOIN rated r ON r.policy_id = b.policy_id
"""
