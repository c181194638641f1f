"""Shared inputs of the jobs: the stored feeds and their validated forms.

The validated tables are built lazily from the feeds on every call, so each
job is one Spark plan from the Parquet scans to its result and Catalyst can
prune columns and push filters through the validation into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.sources import loaders
from lifebook.sources.storage import read_raw


def raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, data_dir, table)


def life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated life table."""
    return loaders.valid_life_table(raw(spark, data_dir, "mortality_life_table"))


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid book."""
    return loaders.valid_book(raw(spark, data_dir, "policies"))


def claims(spark: SparkSession, data_dir: str, valid_book: DataFrame | None = None) -> DataFrame:
    """The valid claims, checked against the valid book."""
    vb = book(spark, data_dir) if valid_book is None else valid_book
    return loaders.valid_claims(raw(spark, data_dir, "claims"), vb)


# Reference SQL (DuckDB) for the validated tables, used by the tests as an
# independent statement of the rules.  Views are the stored tables by name.
VALID_INPUTS_SQL = """
WITH
pol_distinct AS (SELECT DISTINCT * FROM policies),
pol_single AS (SELECT policy_id FROM pol_distinct WHERE policy_id IS NOT NULL
               GROUP BY policy_id HAVING count(*) = 1),
valid_book AS (
    SELECT p.policy_id, holder_name, holder_age, holder_gender, is_smoker = 1 AS is_smoker,
           sum_assured, annual_premium, risk_class, status
    FROM pol_distinct p JOIN pol_single USING (policy_id)
    WHERE holder_name IS NOT NULL AND holder_age BETWEEN 18 AND 80
      AND holder_gender IN ('Male', 'Female') AND is_smoker IN (0, 1)
      AND sum_assured > 0 AND (isfinite(sum_assured) OR isinf(sum_assured))
      AND annual_premium > 0 AND (isfinite(annual_premium) OR isinf(annual_premium))
      AND risk_class IN ('Preferred', 'Standard', 'Substandard')
      AND (status IS NULL OR status IN ('Active', 'Expired', 'Claimed'))),
life_distinct AS (SELECT DISTINCT * FROM mortality_life_table),
life_single AS (SELECT age, gender, is_smoker FROM life_distinct
                GROUP BY age, gender, is_smoker HAVING count(*) = 1),
valid_life AS (
    SELECT l.age, l.gender, l.is_smoker = 1 AS is_smoker, qx, ex
    FROM life_distinct l JOIN life_single s
      ON l.age = s.age AND l.gender = s.gender AND l.is_smoker = s.is_smoker
    WHERE l.gender IN ('Male', 'Female') AND l.is_smoker IN (0, 1)
      AND qx IS NOT NULL AND qx BETWEEN 0 AND 1 AND (isfinite(qx) OR isinf(qx))
      AND ex IS NOT NULL AND ex >= 0 AND (isfinite(ex) OR isinf(ex))),
claim_latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM claims)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC,
                               policy_id, claim_amount, accident_date, report_delay_days) = 1),
valid_claims AS (
    SELECT claim_id, policy_id, claim_amount,
           CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE) AS accident_date, report_delay_days
    FROM claim_latest
    WHERE policy_id IN (SELECT policy_id FROM valid_book)
      AND claim_amount > 0 AND (isfinite(claim_amount) OR isinf(claim_amount))
      AND regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL
      AND report_delay_days >= 0),
joined_book AS (
    SELECT b.*, l.qx FROM valid_book b JOIN valid_life l
      ON l.age = b.holder_age AND l.gender = b.holder_gender AND l.is_smoker = b.is_smoker)
"""

# Reference SQL: the death probabilities of each age and the two after it, where
# the life table holds all three (a gap in a segment leaves no row before it).
CONSECUTIVE_RATES_SQL = """,
three AS (
    SELECT age, gender, is_smoker, qx AS q0, second AS q1, third AS q2
    FROM (SELECT *, lead(qx) OVER segment AS second, lead(qx, 2) OVER segment AS third, lead(age, 2) OVER segment AS last_age
          FROM valid_life WINDOW segment AS (PARTITION BY gender, is_smoker ORDER BY age))
    WHERE last_age - age = 2)
"""
