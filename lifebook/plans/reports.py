"""The four standard reports and the job that runs them together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.functions.columns import smoking_status
from lifebook.operators import experience as E
from lifebook.operators import mortality as M
from lifebook.plans.inputs import CONSECUTIVE_RATES_SQL, VALID_INPUTS_SQL, book, life_table
from lifebook.sources.storage import replace_table, warehouse

STANDARD_AGES = (25, 45, 65)


def survival_report_of(life: DataFrame, ages: Sequence[int] = STANDARD_AGES) -> DataFrame:
    """One-year survival at x, x+1, x+2 and three-year survival, for the chosen starting ages."""
    rates = M.forward_rates(life, 3, ages)
    p = [F.lit(1.0) - F.col(f"q_x{k}") for k in range(3)]
    return (rates.select("gender", smoking_status("is_smoker").alias("smoking_status"),
                         F.col("age").alias("starting_age"),
                         F.round(p[0], 5).alias("px"), F.round(p[1], 5).alias("p_x_plus_1"),
                         F.round(p[2], 5).alias("p_x_plus_2"),
                         F.round(p[0] * p[1] * p[2], 5).alias("cumulative_3_px"), "is_smoker")
            .orderBy("starting_age", "is_smoker", "gender").drop("is_smoker"))


def term_pricing_report_of(life: DataFrame, interest: float = 0.04, sum_assured: float = 100_000.0,
                           ages: Sequence[int] = STANDARD_AGES) -> DataFrame:
    """EPV of each year's claims and the net single premium of a three-year term assurance."""
    sched = M.epv_schedule(life, 3, interest, ages)
    return (sched.select(F.col("age").alias("issue_age"), "gender",
                         smoking_status("is_smoker").alias("smoking_status"),
                         *[F.round(f"epv_year_{t}", 6).alias(f"epv_year_{t}") for t in (1, 2, 3)],
                         F.round(F.lit(float(sum_assured)) * F.col("epv_total"), 2).alias("net_single_premium_100k"),
                         "is_smoker")
            .orderBy("issue_age", "is_smoker", "gender").drop("is_smoker"))


def survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probabilities over three years from ages 25, 45 and 65, per segment."""
    return survival_report_of(life_table(spark, data_dir))


def term_pricing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year term assurance of 100,000 at 4% for issue ages 25, 45 and 65."""
    return term_pricing_report_of(life_table(spark, data_dir))


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against actual claim cost and deaths by age cohort."""
    return E.actual_vs_expected(book(spark, data_dir), life_table(spark, data_dir))


def loading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office against net pure premiums by risk class and smoking status."""
    return E.loading_report(book(spark, data_dir), life_table(spark, data_dir))


REPORTS = {
    "survival_report": survival_report,
    "term_pricing_report": term_pricing_report,
    "actual_vs_expected": actual_vs_expected,
    "loading_report": loading_report,
}


def run_all_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the four standard reports, write each under ``reports/<name>`` and
    return (report, row_count) per report.

    Any failure propagates: nothing is announced and no counts are returned
    unless every report was written.  Rows are counted as they are written.
    """
    root = target or f"{warehouse(spark)}/reports"
    counts = [(name, replace_table(job(spark, data_dir), root, name)) for name, job in REPORTS.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")


# Reference SQL (DuckDB) of the reports.
SURVIVAL_REPORT_SQL = VALID_INPUTS_SQL + CONSECUTIVE_RATES_SQL + """
SELECT gender, CASE WHEN is_smoker THEN 'Smoker' ELSE 'Non-Smoker' END AS smoking_status,
       age AS starting_age, round(1 - q0, 5) AS px, round(1 - q1, 5) AS p_x_plus_1,
       round(1 - q2, 5) AS p_x_plus_2, round((1 - q0) * (1 - q1) * (1 - q2), 5) AS cumulative_3_px
FROM three WHERE age IN (25, 45, 65) ORDER BY starting_age, is_smoker, gender
"""

TERM_PRICING_REPORT_SQL = VALID_INPUTS_SQL + CONSECUTIVE_RATES_SQL + """,
epv AS (
    SELECT *, q0 / 1.04::DOUBLE AS e1, (1 - q0) * q1 / pow(1.04::DOUBLE, 2) AS e2,
           (1 - q0) * (1 - q1) * q2 / pow(1.04::DOUBLE, 3) AS e3
    FROM three WHERE age IN (25, 45, 65))
SELECT age AS issue_age, gender, CASE WHEN is_smoker THEN 'Smoker' ELSE 'Non-Smoker' END AS smoking_status,
       round(e1, 6) AS epv_year_1, round(e2, 6) AS epv_year_2, round(e3, 6) AS epv_year_3,
       round(100000 * (e1 + e2 + e3), 2) AS net_single_premium_100k
FROM epv ORDER BY issue_age, is_smoker, gender
"""

AGE_COHORT_SQL = """CASE WHEN holder_age BETWEEN 20 AND 34 THEN '20-34' WHEN holder_age BETWEEN 35 AND 49 THEN '35-49'
     WHEN holder_age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END"""

ACTUAL_VS_EXPECTED_SQL = VALID_INPUTS_SQL + f"""
SELECT {AGE_COHORT_SQL} AS age_cohort, count(policy_id) AS total_policies,
       round(sum(sum_assured * qx), 2) AS expected_claim_total,
       round(sum(CASE WHEN status = 'Claimed' THEN sum_assured ELSE 0 END), 2) AS actual_claim_total,
       round(sqrt(sum(sum_assured * sum_assured * qx * (1 - qx))), 2) AS std_dev_expected,
       round(sum(qx), 2) AS expected_deaths,
       CAST(count(*) FILTER (WHERE status = 'Claimed') AS BIGINT) AS actual_deaths
FROM joined_book GROUP BY 1 ORDER BY 1
"""

LOADING_REPORT_SQL = VALID_INPUTS_SQL + """
SELECT risk_class, CASE WHEN is_smoker THEN 'Smoker' ELSE 'Non-Smoker' END AS smoking_status,
       count(policy_id) AS policy_count, round(avg(annual_premium), 2) AS avg_office_premium,
       round(avg(qx * sum_assured), 2) AS avg_net_pure_premium,
       round(avg(annual_premium - qx * sum_assured), 2) AS avg_loading_dollars,
       round(avg((annual_premium - qx * sum_assured) / annual_premium) * 100, 1) AS loading_margin_percentage
FROM joined_book GROUP BY 1, 2 ORDER BY loading_margin_percentage DESC, risk_class, smoking_status
"""
