"""Type conformance between the feed profile and the strict relational profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import exact_date

# Strict profile: exact money and bounded text lengths of the relational schema.
EXACT_MONEY = {"sum_assured": (12, 2), "annual_premium": (10, 2)}
TEXT_LIMITS = {"policy_id": 50, "holder_name": 100, "holder_gender": 10, "risk_class": 20, "status": 20}


def conform_claims(raw: DataFrame) -> DataFrame:
    """The claim log in canonical types; dates parse only from exact YYYY-MM-DD text."""
    return raw.select("claim_id", "policy_id", F.col("claim_amount").cast("double"),
                      exact_date("accident_date").alias("accident_date"),
                      F.col("report_delay_days").cast("int"), "received_at")


def conform_exact_profile(book: DataFrame):
    """Returns (kept, quarantined) for the valid book in the strict profile.

    Money is rounded half away from zero to cents and must fit its decimal
    precision; text must fit its declared length in characters.
    """
    money = {c: F.round(F.col(c), s).try_cast(f"decimal({p},{s})") for c, (p, s) in EXACT_MONEY.items()}
    checks = [(f"precision:{c}", F.col(c).isNotNull() & expr.isNull()) for c, expr in money.items()]
    checks += [(f"length:{c}", F.length(F.col(c)) > n) for c, n in TEXT_LIMITS.items()]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    flagged = book.withColumn("reasons", reasons)
    kept = (flagged.filter(F.size("reasons") == 0)
            .select("policy_id", "holder_name", "holder_age", "holder_gender", F.col("is_smoker").cast("boolean"),
                    money["sum_assured"].alias("sum_assured"), money["annual_premium"].alias("annual_premium"),
                    "risk_class", "status"))
    quarantined = flagged.filter(F.size("reasons") > 0)
    return kept, quarantined
