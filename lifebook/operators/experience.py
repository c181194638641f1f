"""Experience analysis: expected against actual claims, loadings and exposure.

The policy book is the large side; the life table is a bounded dimension and
is broadcast after a size check (``cell_join``).  Every report aggregates with
partial (map-side) aggregation before its single shuffle, so a cell that holds
a large share of the book costs one partial row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import CLAIMED, age_cohort, smoking_status
from lifebook.operators.joins import cell_join, small_side
from lifebook.operators.mortality import term_assurance_nsp


def mortality_lookup(book: DataFrame, life: DataFrame) -> DataFrame:
    """Each policy that has a cell, with that cell's qx."""
    return (cell_join(book, life)
            .select("policy_id", "holder_age", "holder_gender", "is_smoker", "sum_assured", "qx"))


def unmatched_policies(book: DataFrame, life: DataFrame) -> DataFrame:
    """Policies with no life-table cell."""
    return cell_join(book, life, "left_anti").select("policy_id", "holder_age", "holder_gender", "is_smoker")


def _net(df: DataFrame) -> DataFrame:
    return df.withColumn("net_pure_premium", F.col("qx") * F.col("sum_assured"))


def net_pure_premium(book: DataFrame, life: DataFrame) -> DataFrame:
    return _net(cell_join(book, life)).select("policy_id", "net_pure_premium")


def claim_moments(book: DataFrame, life: DataFrame) -> DataFrame:
    """Bernoulli mean S q and variance S^2 q (1 - q) of each policy's claim."""
    s = F.col("sum_assured").cast("double")
    q = F.col("qx")
    return cell_join(book, life).select("policy_id", (s * q).alias("expected_claim"),
                                        (s * s * q * (F.lit(1.0) - q)).alias("var_claim"))


def policy_loading(book: DataFrame, life: DataFrame) -> DataFrame:
    """Loading (office - net) and margin (loading / office) per policy."""
    df = _net(cell_join(book, life)).withColumn("office_premium", F.col("annual_premium"))
    loading = F.col("office_premium") - F.col("net_pure_premium")
    return df.select("policy_id", "office_premium", "net_pure_premium", loading.alias("loading"),
                     F.try_divide(loading, F.col("office_premium")).alias("margin"))


def negative_loading_policies(book: DataFrame, life: DataFrame) -> DataFrame:
    """Policies charged less than their one-year net cost."""
    df = _net(cell_join(book, life))
    return (df.filter(F.col("annual_premium") < F.col("net_pure_premium"))
            .select("policy_id", "risk_class", F.col("annual_premium").alias("office_premium"), "net_pure_premium",
                    (F.col("annual_premium") - F.col("net_pure_premium")).alias("loading")))


def actual_vs_expected(book: DataFrame, life: DataFrame, bands=None) -> DataFrame:
    """Expected and actual claim cost and deaths by age cohort (status-based actuals)."""
    df = cell_join(book, life)
    s, q = F.col("sum_assured").cast("double"), F.col("qx")
    claimed = F.col("status").eqNullSafe(F.lit(CLAIMED))
    cohort = age_cohort("holder_age") if bands is None else age_cohort("holder_age", bands)
    return (df.groupBy(cohort.alias("age_cohort"))
            .agg(F.count("policy_id").alias("total_policies"),
                 F.round(F.sum(s * q), 2).alias("expected_claim_total"),
                 F.round(F.coalesce(F.sum(F.when(claimed, s).otherwise(F.lit(0.0))), F.lit(0.0)), 2)
                 .alias("actual_claim_total"),
                 F.round(F.sqrt(F.sum(s * s * q * (F.lit(1.0) - q))), 2).alias("std_dev_expected"),
                 F.round(F.sum(q), 2).alias("expected_deaths"),
                 F.count(F.when(claimed, F.lit(1))).alias("actual_deaths"))
            .orderBy("age_cohort"))


def experience_all_levels(book: DataFrame, life: DataFrame) -> DataFrame:
    """Expected and actual deaths and cost by age cohort, gender and smoker flag, with every subtotal and the total.

    A column that a group does not split by is null.  The book is aggregated
    once to its finest groups; only those few rows are then repeated per level.
    """
    s, q = F.col("sum_assured"), F.col("qx")
    claimed = F.col("status").eqNullSafe(F.lit(CLAIMED))
    split = ["age_cohort", "gender", "is_smoker"]
    finest = (cell_join(book, life)
              .groupBy(age_cohort("holder_age").alias("age_cohort"), F.col("holder_gender").alias("gender"), "is_smoker")
              .agg(F.count(F.lit(1)).alias("policy_count"), F.sum(q).alias("expected_deaths"),
                   F.count_if(claimed).alias("actual_deaths"), F.sum(s * q).alias("expected_claim_total"),
                   F.sum(F.when(claimed, s).otherwise(0.0)).alias("actual_claim_total"),
                   F.sum(s * s * q * (1 - q)).alias("variance")))
    sums = [F.sum(c).alias(c) for c in finest.columns if c not in split]
    return finest.cube(*split).agg(*sums).withColumn("std_dev_expected", F.sqrt("variance")).drop("variance")


def loading_report(book: DataFrame, life: DataFrame) -> DataFrame:
    """Mean office premium, net premium, loading and margin by risk class and smoking status."""
    df = _net(cell_join(book, life))
    office, net = F.col("annual_premium"), F.col("net_pure_premium")
    return (df.groupBy("risk_class", smoking_status("is_smoker").alias("smoking_status"))
            .agg(F.count("policy_id").alias("policy_count"),
                 F.round(F.avg(office), 2).alias("avg_office_premium"),
                 F.round(F.avg(net), 2).alias("avg_net_pure_premium"),
                 F.round(F.avg(office - net), 2).alias("avg_loading_dollars"),
                 F.round(F.avg(F.try_divide(office - net, office)) * F.lit(100.0), 1).alias("loading_margin_percentage"))
            .orderBy(F.desc("loading_margin_percentage"), "risk_class", "smoking_status"))


def stress_test_report(book: DataFrame, life: DataFrame, factors: Sequence[float] = (1.0, 2.0, 8.0)) -> DataFrame:
    """Expected deaths and claim cost by cohort under each mortality stress factor."""
    df = cell_join(book, life).select(age_cohort("holder_age").alias("age_cohort"), "sum_assured", "qx")
    stressed = df.select("age_cohort", "sum_assured", "qx",
                         F.explode(F.array(*[F.lit(float(f)) for f in factors])).alias("factor"))
    q = F.least(F.col("qx") * F.col("factor"), F.lit(1.0))
    return (stressed.groupBy("age_cohort", "factor")
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum(q).alias("expected_deaths"),
                 F.sum(F.col("sum_assured") * q).alias("expected_claim_total")))


def claimed_policies(claims: DataFrame) -> DataFrame:
    """Distinct policy ids with at least one claim, with their claim count."""
    return claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("claim_count"))


def experience_by_cell(book: DataFrame, life: DataFrame, claims: DataFrame) -> DataFrame:
    """Actual (from the claim log) against expected deaths per rating cell."""
    joined = cell_join(book, life).select("policy_id", "holder_age", "holder_gender", "is_smoker", "qx")
    flagged = joined.join(claimed_policies(claims).select("policy_id", F.lit(1).alias("_dead")), "policy_id", "left")
    out = (flagged.groupBy(F.col("holder_age").alias("age"), F.col("holder_gender").alias("gender"), "is_smoker")
           .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("qx").alias("expected_deaths"),
                F.count("_dead").alias("actual_deaths")))
    return out.withColumn("ae_ratio", F.when(F.col("expected_deaths") != 0,
                                             F.col("actual_deaths") / F.col("expected_deaths")))


def experience_by_accident_year(claims: DataFrame, book: DataFrame, life: DataFrame) -> DataFrame:
    """Claims and claimed policies per accident year against the book's one-year expected deaths."""
    by_year = (claims.groupBy(F.year("accident_date").alias("accident_year"))
               .agg(F.count(F.lit(1)).alias("claim_count"), F.countDistinct("policy_id").alias("claimed_policies"),
                    F.sum("claim_amount").alias("amount_total")))
    # Σ qx over the joined book is one number: aggregate it, then use it as a literal
    expected = cell_join(book, life).agg(F.sum("qx")).first()[0] or 0.0
    e = F.lit(float(expected))
    return by_year.select("accident_year", "claim_count", "claimed_policies", "amount_total",
                          e.alias("expected_deaths"),
                          F.when(e != 0, F.col("claimed_policies") / e).alias("ae_ratio"))


def portfolio_summary(book: DataFrame) -> DataFrame:
    return (book.groupBy("status", "risk_class")
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("sum_assured").alias("sum_assured_total"),
                 F.sum("annual_premium").alias("premium_total")))


def sum_assured_by_segment(book: DataFrame) -> DataFrame:
    return (book.groupBy("holder_gender", smoking_status("is_smoker").alias("smoking_status"),
                         age_cohort("holder_age").alias("age_cohort"))
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("sum_assured").alias("sum_assured_total"),
                 F.avg("sum_assured").alias("sum_assured_mean"), F.max("sum_assured").alias("sum_assured_max")))


def approx_sum_assured_quantiles(book: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of sum assured per risk class with rank error at most count / accuracy."""
    qs = F.percentile_approx("sum_assured", [0.25, 0.5, 0.75], accuracy)
    return (book.groupBy("risk_class").agg(F.count(F.lit(1)).alias("policy_count"), qs.alias("_q"))
            .select("risk_class", "policy_count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def portfolio_term_valuation(book: DataFrame, life: DataFrame, n: int = 3, interest: float = 0.04) -> DataFrame:
    """Each policy valued as an n-year term assurance: S times its cell's per-unit NSP."""
    unit = term_assurance_nsp(life, n, interest, 1.0)
    cells = small_side(unit.withColumnRenamed("is_smoker", "_cell_smoker"))
    cond = ((book["holder_age"] == cells["age"]) & (book["holder_gender"] == cells["gender"])
            & (book["is_smoker"] == cells["_cell_smoker"]))
    return book.join(cells, cond).select("policy_id", (F.col("sum_assured") * F.col("nsp")).alias("nsp"))

