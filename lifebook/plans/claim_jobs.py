"""Jobs over the claim log, death notices and deletion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import claims as C
from lifebook.operators import experience as E
from lifebook.operators.graduation import mortality_graduation as _graduation
from lifebook.plans.inputs import VALID_INPUTS_SQL, book, claims, life_table, raw
from lifebook.sources import loaders
from lifebook.sources.conform import conform_claims
from lifebook.sources.storage import (append_table, built_from, feed_stamp, has_batch, materialize, read_table,
                                      replace_table, warehouse)


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each claim, validate it against the valid
    book, write the valid claims as the ``claims`` table and the rejected
    latest versions as ``claims_quarantine``."""
    result = loaders.load_claims(raw(spark, data_dir, "claims"), book(spark, data_dir)).once("claims")
    root = warehouse(spark)
    replace_table(result.valid, root, "claims")
    replace_table(result.rejected, root, "claims_quarantine")
    return read_table(spark, root, "claims")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_claims(raw(spark, data_dir, "claims"))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_claims(claims(spark, data_dir))


def experience_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    vb = book(spark, data_dir)
    return E.experience_by_cell(vb, life_table(spark, data_dir), claims(spark, data_dir, vb))


def experience_by_accident_year(spark: SparkSession, data_dir: str) -> DataFrame:
    vb = materialize(book(spark, data_dir).select("policy_id", "holder_age", "holder_gender", "is_smoker"))
    return E.experience_by_accident_year(claims(spark, data_dir, vb), vb, life_table(spark, data_dir))


def report_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.report_delay_triangle(claims(spark, data_dir))


def claims_by_accident_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.claims_by_accident_month(claims(spark, data_dir))


def report_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.report_delay_fit(claims(spark, data_dir))


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_report_delay_quantiles(claims(spark, data_dir))


def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_distinct_claimants(claims(spark, data_dir))


def claim_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    vb = book(spark, data_dir)
    return C.claim_status_reconciliation(vb, claims(spark, data_dir, vb))


def mark_claimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every policy with a valid claim as Claimed; write the new book
    snapshot as the ``policies`` table and return (policy_id, status)."""
    vb = book(spark, data_dir)
    marked = C.mark_claimed(vb, claims(spark, data_dir, vb))
    root = warehouse(spark)
    replace_table(marked, root, "policies")
    return read_table(spark, root, "policies").select("policy_id", "status")


def claims_from_deaths(spark: SparkSession, data_dir: str, start: int = 2001) -> DataFrame:
    return C.claims_from_deaths(raw(spark, data_dir, "deaths"), book(spark, data_dir), start)


def book_update_from_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append claims for new deaths to the ``claims`` table, write the marked
    book as a new ``policies`` snapshot, and return each policy's final status
    and claim count.

    The valid claims are written once per feed of claims; after that each feed
    of deaths adds one batch, for policies without a claim so far, and leaves
    the files before it as they are."""
    root = warehouse(spark)
    source, batch = feed_stamp(spark, data_dir, "claims", "policies"), feed_stamp(spark, data_dir, "deaths")
    vb = materialize(book(spark, data_dir))
    if not built_from(spark, root, "claims", source):
        replace_table(claims(spark, data_dir, vb), root, "claims", source)
    if not has_batch(spark, root, "claims", batch):
        logged = raw(spark, data_dir, "claims").select("claim_id")
        before = read_table(spark, root, "claims")
        new_claims = C.claims_from_deaths(raw(spark, data_dir, "deaths"), vb, exclude=before.select("policy_id").distinct(),
                                          start=C.next_claim_number(logged.unionByName(before.select("claim_id"))))
        append_table(new_claims, root, "claims", batch)
    written = read_table(spark, root, "claims")
    replace_table(C.mark_claimed(vb, written), root, "policies")
    return C.policy_claim_counts(read_table(spark, root, "policies"), written)


def cascade_delete_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each requested policy and its claims; write the book and claims
    without them and the unmatched requests; return the removed policies.

    The deletion checks the claims against the book, so the book is validated once."""
    removed, book_after, claims_after, unmatched = C.cascade_delete(
        raw(spark, data_dir, "policy_deletions"), book(spark, data_dir),
        loaders.well_formed_claims(raw(spark, data_dir, "claims")).select(*loaders.CLAIM_COLUMNS))
    root = warehouse(spark)
    replace_table(book_after, root, "policies")
    replace_table(claims_after, root, "claims")
    replace_table(unmatched, root, "deletions_unmatched")
    return removed


def mortality_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    vb = book(spark, data_dir)
    return _graduation(vb, claims(spark, data_dir, vb))


# Reference SQL (DuckDB) of the claim jobs at their default parameters.
LOAD_CLAIMS_SQL = VALID_INPUTS_SQL + "SELECT * FROM valid_claims"

CONFORM_TYPES_SQL = """
SELECT claim_id, policy_id, claim_amount,
       CASE WHEN regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE) END AS accident_date,
       report_delay_days, received_at
FROM claims
"""

DUPLICATE_CLAIMS_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, count(*) AS claim_count, sum(claim_amount) AS total_claim_amount,
       min(accident_date) AS first_accident_date, max(accident_date) AS last_accident_date
FROM valid_claims GROUP BY policy_id HAVING count(*) >= 2
"""

EXPERIENCE_BY_CELL_SQL = VALID_INPUTS_SQL + """
SELECT holder_age AS age, holder_gender AS gender, is_smoker, count(*) AS policy_count,
       sum(qx) AS expected_deaths,
       count(*) FILTER (WHERE policy_id IN (SELECT policy_id FROM valid_claims)) AS actual_deaths,
       CASE WHEN sum(qx) <> 0 THEN count(*) FILTER (WHERE policy_id IN (SELECT policy_id FROM valid_claims))
            / sum(qx) END AS ae_ratio
FROM joined_book GROUP BY 1, 2, 3
"""

EXPERIENCE_BY_ACCIDENT_YEAR_SQL = VALID_INPUTS_SQL + """
SELECT CAST(year(accident_date) AS INTEGER) AS accident_year, count(*) AS claim_count,
       count(DISTINCT policy_id) AS claimed_policies, sum(claim_amount) AS amount_total,
       (SELECT coalesce(sum(qx), 0) FROM joined_book) AS expected_deaths,
       CASE WHEN (SELECT coalesce(sum(qx), 0) FROM joined_book) <> 0
            THEN count(DISTINCT policy_id) / (SELECT sum(qx) FROM joined_book) END AS ae_ratio
FROM valid_claims GROUP BY 1
"""

REPORT_DELAY_TRIANGLE_SQL = VALID_INPUTS_SQL + """
SELECT CAST(year(accident_date) AS INTEGER) AS accident_year,
       CAST(year(accident_date + report_delay_days) - year(accident_date) AS INTEGER) AS development_year,
       count(*) AS claim_count, sum(claim_amount) AS claim_amount
FROM valid_claims GROUP BY 1, 2
"""

CLAIMS_BY_ACCIDENT_MONTH_SQL = VALID_INPUTS_SQL + """
SELECT CAST(date_trunc('month', accident_date) AS DATE) AS month, count(*) AS claim_count,
       sum(claim_amount) AS claim_amount_total, avg(report_delay_days) AS mean_report_delay
FROM valid_claims GROUP BY 1
"""

REPORT_DELAY_FIT_SQL = VALID_INPUTS_SQL + """
SELECT CAST(year(accident_date) AS INTEGER) AS accident_year, count(*) AS claim_count,
       avg(report_delay_days) AS mean_delay,
       CASE WHEN avg(report_delay_days) > 0 THEN ln(1 + 1 / avg(report_delay_days)) END AS rate,
       CASE WHEN avg(report_delay_days) > 0 THEN ln(2) / ln(1 + 1 / avg(report_delay_days)) END AS median_days
FROM valid_claims GROUP BY 1
"""

CLAIM_STATUS_RECONCILIATION_SQL = VALID_INPUTS_SQL + """,
counted AS (
    SELECT b.policy_id, b.status, count(c.claim_id) AS claim_count
    FROM valid_book b LEFT JOIN valid_claims c USING (policy_id) GROUP BY b.policy_id, b.status)
SELECT policy_id, status, claim_count,
       CASE WHEN status = 'Claimed' AND claim_count = 0 THEN 'claimed_without_claim'
            ELSE 'claim_not_marked' END AS issue
FROM counted
WHERE (status = 'Claimed' AND claim_count = 0) OR (status IS DISTINCT FROM 'Claimed' AND claim_count > 0)
"""

MARK_CLAIMED_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, CASE WHEN policy_id IN (SELECT policy_id FROM valid_claims) THEN 'Claimed' ELSE status END AS status
FROM valid_book
"""

_VALID_DEATHS_SQL = """,
dated AS (
    SELECT policy_id, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS accident_date,
           report_delay_days
    FROM (SELECT DISTINCT * FROM deaths)
    WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31),
first_death AS (
    SELECT d.policy_id, b.sum_assured AS claim_amount, d.accident_date, d.report_delay_days
    FROM dated d JOIN valid_book b USING (policy_id)
    WHERE d.accident_date IS NOT NULL AND d.report_delay_days >= 0
    QUALIFY row_number() OVER (PARTITION BY d.policy_id ORDER BY d.accident_date, d.report_delay_days) = 1)
"""

CLAIMS_FROM_DEATHS_SQL = VALID_INPUTS_SQL + _VALID_DEATHS_SQL + """
SELECT 'CLM-' || CAST(2000 + row_number() OVER (ORDER BY CAST(substr(policy_id, 5) AS BIGINT), policy_id) AS VARCHAR)
       AS claim_id, policy_id, claim_amount, accident_date, report_delay_days
FROM first_death
"""

BOOK_UPDATE_FROM_DEATHS_SQL = VALID_INPUTS_SQL + _VALID_DEATHS_SQL + """,
new_claims AS (SELECT policy_id FROM first_death WHERE policy_id NOT IN (SELECT policy_id FROM valid_claims)),
all_claims AS (SELECT policy_id FROM valid_claims UNION ALL SELECT policy_id FROM new_claims),
counted AS (SELECT policy_id, count(*) AS n FROM all_claims GROUP BY policy_id)
SELECT b.policy_id, CASE WHEN c.n > 0 THEN 'Claimed' ELSE b.status END AS status, coalesce(c.n, 0) AS claim_count
FROM valid_book b LEFT JOIN counted c USING (policy_id)
"""

CASCADE_DELETE_POLICIES_SQL = VALID_INPUTS_SQL + """
SELECT b.policy_id, (SELECT count(*) FROM valid_claims c WHERE c.policy_id = b.policy_id) AS claims_removed
FROM valid_book b WHERE b.policy_id IN (SELECT policy_id FROM policy_deletions WHERE policy_id IS NOT NULL)
"""
