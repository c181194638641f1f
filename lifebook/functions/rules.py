"""Declared integrity rules of the three core tables.

Each table has required (not-null) columns and per-column value rules.  A
value rule is written as the condition under which a *non-null* value is
acceptable; the loaders treat null in a required column as a failure, while
the integrity checks report nulls and value breaches separately, as the
relational declarations do (a CHECK constraint fails only when false).

Text is compared exactly: no trimming, case folding or normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifebook.functions.columns import GENDERS, RISK_CLASSES, STATUSES, exact_date


def _positive(c: Column) -> Column:
    return (c > 0) & ~F.isnan(c)


# Column order of the stored tables.
POLICY_COLUMNS = ("policy_id", "holder_name", "holder_age", "holder_gender", "is_smoker",
                  "sum_assured", "annual_premium", "risk_class", "status")
CLAIM_COLUMNS = ("claim_id", "policy_id", "claim_amount", "accident_date", "report_delay_days")
LIFE_COLUMNS = ("age", "gender", "is_smoker", "qx", "ex")
TERM_COLUMNS = ("policy_id", "issue_date", "term_years")

# Required columns: every declared column except the policy status.
POLICY_REQUIRED = POLICY_COLUMNS[:-1]
CLAIM_REQUIRED = CLAIM_COLUMNS
LIFE_REQUIRED = LIFE_COLUMNS
TERM_REQUIRED = TERM_COLUMNS


def policy_value_rules() -> dict[str, Column]:
    """Acceptance condition of each policy column that has a value rule."""
    return {
        "holder_age": F.col("holder_age").between(18, 80),
        "holder_gender": F.col("holder_gender").isin(*GENDERS),
        "is_smoker": F.col("is_smoker").isin(0, 1),
        "sum_assured": _positive(F.col("sum_assured")),
        "annual_premium": _positive(F.col("annual_premium")),
        "risk_class": F.col("risk_class").isin(*RISK_CLASSES),
        "status": F.col("status").isin(*STATUSES),
    }


def claim_value_rules() -> dict[str, Column]:
    """Acceptance condition of each claim column that has a value rule."""
    return {
        "claim_amount": _positive(F.col("claim_amount")),
        "accident_date": exact_date(F.col("accident_date")).isNotNull(),
        "report_delay_days": F.col("report_delay_days") >= 0,
    }


def life_value_rules() -> dict[str, Column]:
    """Acceptance condition of each life-table column that has a value rule."""
    return {
        "gender": F.col("gender").isin(*GENDERS),
        "is_smoker": F.col("is_smoker").isin(0, 1),
        "qx": F.col("qx").between(0.0, 1.0) & ~F.isnan(F.col("qx")),
        "ex": (F.col("ex") >= 0.0) & ~F.isnan(F.col("ex")),
    }


def term_value_rules() -> dict[str, Column]:
    """Acceptance condition of each contract-register column that has a value rule."""
    return {
        "issue_date": exact_date(F.col("issue_date")).isNotNull(),
        "term_years": F.col("term_years").between(1, 100),
    }


def row_checks(required: tuple[str, ...], rules: dict[str, Column]) -> list[tuple[str, Column]]:
    """(rule name, failure condition) pairs for a loader.

    A required column fails ``not_null:C`` when null; any column with a value
    rule fails ``domain:C`` when its non-null value is not acceptable.
    """
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in required]
    checks += [(f"domain:{c}", F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False))) for c, ok in rules.items()]
    return checks
