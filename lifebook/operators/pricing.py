"""Underwriting and rating rules applied to policies.

These are narrow, row-local projections: no join, no shuffle.  The rating
rule uses the uncapped parametric mortality rate, never the life table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import (EXPENSE_LOADING, PREFERRED_BELOW, PROFIT_LOADING, SUBSTANDARD_ABOVE,
                                        parametric_qx, rated_premium, rule_risk_class)


def with_rule_class(df: DataFrame, preferred_below: int = PREFERRED_BELOW,
                    substandard_above: int = SUBSTANDARD_ABOVE, name: str = "rule_class") -> DataFrame:
    return df.withColumn(name, rule_risk_class("holder_age", "is_smoker", preferred_below, substandard_above))


def risk_classification(book: DataFrame, preferred_below: int = PREFERRED_BELOW,
                        substandard_above: int = SUBSTANDARD_ABOVE) -> DataFrame:
    """Each policy with the class the underwriting rule gives."""
    return book.select("policy_id", rule_risk_class("holder_age", "is_smoker", preferred_below,
                                                    substandard_above).alias("risk_class"))


def office_premium(book: DataFrame, expense: float = EXPENSE_LOADING, profit: float = PROFIT_LOADING) -> DataFrame:
    """Each policy with the premium the pricing rule gives."""
    return book.select("policy_id", rated_premium("holder_age", "holder_gender", "is_smoker", "sum_assured",
                                                  expense, profit).alias("rated_premium"))


def parametric_mortality(book: DataFrame, base: float = 0.00035, growth: float = 0.075, base_age: int = 18,
                         male: float = 1.2, smoker: float = 2.3, cap: float = 0.99) -> DataFrame:
    """Each policy's one-year death probability from the parametric rule."""
    return book.select("policy_id", parametric_qx("holder_age", "holder_gender", "is_smoker", base, growth,
                                                  base_age, male, smoker, cap).alias("qx"))


def stressed_claim_probability(book: DataFrame, factor: float = 8.0) -> DataFrame:
    """min(q * factor, 1) with q the uncapped parametric rate."""
    q = parametric_qx("holder_age", "holder_gender", "is_smoker", cap=None)
    return book.select("policy_id", F.least(q * F.lit(float(factor)), F.lit(1.0)).alias("claim_prob"))


def risk_class_audit(book: DataFrame) -> DataFrame:
    """Policies whose stored class differs from the rule's class."""
    rule = rule_risk_class("holder_age", "is_smoker")
    return (book.select("policy_id", F.col("risk_class").alias("recorded_class"), rule.alias("rule_class"))
            .filter(~F.col("recorded_class").eqNullSafe(F.col("rule_class"))))


def premium_audit(book: DataFrame) -> DataFrame:
    """Policies whose stored premium differs from the rule's premium."""
    rated = rated_premium("holder_age", "holder_gender", "is_smoker", "sum_assured")
    return (book.select("policy_id", "annual_premium", rated.alias("rated_premium"))
            .filter(F.col("annual_premium") != F.col("rated_premium"))
            .withColumn("difference", F.col("annual_premium") - F.col("rated_premium")))


def rate_policies(df: DataFrame) -> DataFrame:
    """Add the rule class and the rated premium as ``risk_class`` and ``annual_premium``."""
    return (df.withColumn("risk_class", rule_risk_class("holder_age", "is_smoker"))
            .withColumn("annual_premium", rated_premium("holder_age", "holder_gender", "is_smoker", "sum_assured")))
