"""Jobs over the policy book: loading, rating, audits and exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.operators import experience as E
from lifebook.operators import pricing as P
from lifebook.plans.inputs import CONSECUTIVE_RATES_SQL, VALID_INPUTS_SQL, book, life_table, raw
from lifebook.plans.reports import AGE_COHORT_SQL
from lifebook.sources import loaders
from lifebook.sources.conform import conform_exact_profile as _conform_exact_profile
from lifebook.sources.storage import materialize, read_table, replace_table, warehouse


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw book, write the valid book as the ``policies`` table and
    the rejected rows (with their failed rules) as ``policies_quarantine``."""
    result = loaders.load_policies(raw(spark, data_dir, "policies")).once("policies")
    root = warehouse(spark)
    replace_table(result.valid, root, "policies")
    replace_table(result.rejected, root, "policies_quarantine")
    return read_table(spark, root, "policies")


def conform_exact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid book in exact decimal money; rows that do not fit go to
    ``policies_exact_quarantine`` with the reason."""
    kept, quarantined = _conform_exact_profile(materialize(book(spark, data_dir)))
    replace_table(quarantined, warehouse(spark), "policies_exact_quarantine")
    return kept


def mortality_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.mortality_lookup(book(spark, data_dir), life_table(spark, data_dir))


def unmatched_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unmatched_policies(book(spark, data_dir), life_table(spark, data_dir))


def net_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.net_pure_premium(book(spark, data_dir), life_table(spark, data_dir))


def claim_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.claim_moments(book(spark, data_dir), life_table(spark, data_dir))


def policy_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.policy_loading(book(spark, data_dir), life_table(spark, data_dir))


def negative_loading_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.negative_loading_policies(book(spark, data_dir), life_table(spark, data_dir))


def stress_test_report(spark: SparkSession, data_dir: str, factors=(1.0, 2.0, 8.0)) -> DataFrame:
    return E.stress_test_report(book(spark, data_dir), life_table(spark, data_dir), factors)


def portfolio_term_valuation(spark: SparkSession, data_dir: str, n: int = 3, interest: float = 0.04) -> DataFrame:
    return E.portfolio_term_valuation(book(spark, data_dir), life_table(spark, data_dir), n, interest)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.portfolio_summary(book(spark, data_dir))


def sum_assured_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sum_assured_by_segment(book(spark, data_dir))


def approx_sum_assured_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_sum_assured_quantiles(book(spark, data_dir))


def parametric_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parametric_mortality(book(spark, data_dir))


def risk_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.risk_classification(book(spark, data_dir))


def office_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.office_premium(book(spark, data_dir))


def stressed_claim_probability(spark: SparkSession, data_dir: str, factor: float = 8.0) -> DataFrame:
    return P.stressed_claim_probability(book(spark, data_dir), factor)


def risk_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.risk_class_audit(book(spark, data_dir))


def premium_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.premium_audit(book(spark, data_dir))


# Reference SQL (DuckDB) of the book jobs at their default parameters.
_PARAMETRIC_Q_SQL = """(0.00035 * exp((holder_age - 18) * 0.075) * CASE WHEN holder_gender = 'Male' THEN 1.2 ELSE 1 END
       * CASE WHEN is_smoker THEN 2.3 ELSE 1 END)"""
_RATED_PREMIUM_SQL = f"""round_even(({_PARAMETRIC_Q_SQL} * sum_assured + 120) + {_PARAMETRIC_Q_SQL} * sum_assured * 0.15, 0)"""
_RULE_CLASS_SQL = """CASE WHEN NOT is_smoker AND holder_age < 35 THEN 'Preferred'
     WHEN is_smoker OR holder_age > 55 THEN 'Substandard' ELSE 'Standard' END"""

LOAD_POLICIES_SQL = VALID_INPUTS_SQL + "SELECT * FROM valid_book"

MORTALITY_LOOKUP_JOIN_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, holder_age, holder_gender, is_smoker, sum_assured, qx FROM joined_book
"""

UNMATCHED_POLICIES_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, holder_age, holder_gender, is_smoker FROM valid_book
WHERE policy_id NOT IN (SELECT policy_id FROM joined_book)
"""

NET_PURE_PREMIUM_SQL = VALID_INPUTS_SQL + "SELECT policy_id, qx * sum_assured AS net_pure_premium FROM joined_book"

CLAIM_MOMENTS_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, sum_assured * qx AS expected_claim, sum_assured * sum_assured * qx * (1 - qx) AS var_claim
FROM joined_book
"""

POLICY_LOADING_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, annual_premium AS office_premium, qx * sum_assured AS net_pure_premium,
       annual_premium - qx * sum_assured AS loading, (annual_premium - qx * sum_assured) / annual_premium AS margin
FROM joined_book
"""

NEGATIVE_LOADING_POLICIES_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, risk_class, annual_premium AS office_premium, qx * sum_assured AS net_pure_premium,
       annual_premium - qx * sum_assured AS loading
FROM joined_book WHERE annual_premium < qx * sum_assured
"""

STRESS_TEST_REPORT_SQL = VALID_INPUTS_SQL + f"""
SELECT {AGE_COHORT_SQL} AS age_cohort, f.factor, count(*) AS policy_count,
       sum(least(qx * f.factor, 1)) AS expected_deaths, sum(sum_assured * least(qx * f.factor, 1)) AS expected_claim_total
FROM joined_book, (VALUES (1.0::DOUBLE), (2.0::DOUBLE), (8.0::DOUBLE)) f(factor) GROUP BY 1, 2
"""

PORTFOLIO_TERM_VALUATION_SQL = VALID_INPUTS_SQL + CONSECUTIVE_RATES_SQL + """,
unit AS (
    SELECT age, gender, is_smoker, q0 / 1.04::DOUBLE + (1 - q0) * q1 / pow(1.04::DOUBLE, 2)
           + (1 - q0) * (1 - q1) * q2 / pow(1.04::DOUBLE, 3) AS nsp FROM three)
SELECT b.policy_id, b.sum_assured * u.nsp AS nsp
FROM valid_book b JOIN unit u ON u.age = b.holder_age AND u.gender = b.holder_gender AND u.is_smoker = b.is_smoker
"""

PORTFOLIO_SUMMARY_SQL = VALID_INPUTS_SQL + """
SELECT status, risk_class, count(*) AS policy_count, sum(sum_assured) AS sum_assured_total,
       sum(annual_premium) AS premium_total
FROM valid_book GROUP BY ALL
"""

SUM_ASSURED_BY_SEGMENT_SQL = VALID_INPUTS_SQL + f"""
SELECT holder_gender, CASE WHEN is_smoker THEN 'Smoker' ELSE 'Non-Smoker' END AS smoking_status,
       {AGE_COHORT_SQL} AS age_cohort, count(*) AS policy_count, sum(sum_assured) AS sum_assured_total,
       avg(sum_assured) AS sum_assured_mean, max(sum_assured) AS sum_assured_max
FROM valid_book GROUP BY 1, 2, 3
"""

PARAMETRIC_MORTALITY_SQL = VALID_INPUTS_SQL + f"SELECT policy_id, least({_PARAMETRIC_Q_SQL}, 0.99) AS qx FROM valid_book"

RISK_CLASSIFICATION_SQL = VALID_INPUTS_SQL + f"SELECT policy_id, {_RULE_CLASS_SQL} AS risk_class FROM valid_book"

OFFICE_PREMIUM_SQL = VALID_INPUTS_SQL + f"SELECT policy_id, {_RATED_PREMIUM_SQL} AS rated_premium FROM valid_book"

STRESSED_CLAIM_PROBABILITY_SQL = VALID_INPUTS_SQL + f"""
SELECT policy_id, least({_PARAMETRIC_Q_SQL} * 8.0, 1.0) AS claim_prob FROM valid_book
"""

RISK_CLASS_AUDIT_SQL = VALID_INPUTS_SQL + f"""
SELECT policy_id, risk_class AS recorded_class, {_RULE_CLASS_SQL} AS rule_class FROM valid_book
WHERE risk_class IS DISTINCT FROM {_RULE_CLASS_SQL}
"""

PREMIUM_AUDIT_SQL = VALID_INPUTS_SQL + f"""
SELECT policy_id, annual_premium, {_RATED_PREMIUM_SQL} AS rated_premium,
       annual_premium - {_RATED_PREMIUM_SQL} AS difference
FROM valid_book WHERE annual_premium <> {_RATED_PREMIUM_SQL}
"""

CONFORM_EXACT_PROFILE_SQL = VALID_INPUTS_SQL + """
SELECT policy_id, holder_name, holder_age, holder_gender, is_smoker,
       CAST(round(sum_assured, 2) AS DECIMAL(12, 2)) AS sum_assured,
       CAST(round(annual_premium, 2) AS DECIMAL(10, 2)) AS annual_premium, risk_class, status
FROM valid_book
WHERE TRY_CAST(round(sum_assured, 2) AS DECIMAL(12, 2)) IS NOT NULL
  AND TRY_CAST(round(annual_premium, 2) AS DECIMAL(10, 2)) IS NOT NULL
  AND length(policy_id) <= 50 AND length(holder_name) <= 100 AND length(holder_gender) <= 10
  AND length(risk_class) <= 20 AND (status IS NULL OR length(status) <= 20)
"""
