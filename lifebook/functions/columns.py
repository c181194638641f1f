"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
so that it runs inside whole-stage code generation; none of them needs Python
at execution time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared value sets of the book, as the relational schema states them.
GENDERS = ("Male", "Female")
RISK_CLASSES = ("Preferred", "Standard", "Substandard")
STATUSES = ("Active", "Expired", "Claimed")
DEFAULT_STATUS = "Active"
CLAIMED = "Claimed"

# Age cohorts of the experience reports: inclusive bounds and their labels.
# Ages outside every band (including 18 and 19) fall into OTHER_COHORT.
AGE_COHORTS = ((20, 34, "20-34"), (35, 49, "35-49"), (50, 64, "50-64"))
OTHER_COHORT = "65+"

# Parametric mortality rule: q = base * exp((age - base_age) * growth),
# times a male multiplier, then a smoker multiplier, capped at ``cap``.
MORTALITY_BASE = 0.00035
MORTALITY_BASE_AGE = 18
MORTALITY_GROWTH = 0.075
MALE_MULTIPLIER = 1.2
SMOKER_MULTIPLIER = 2.3
MORTALITY_CAP = 0.99

# Linear life-expectancy rule: ex = max(horizon - age + female - smoker, floor).
EX_HORIZON = 85
EX_FEMALE_BONUS = 4
EX_SMOKER_PENALTY = 6
EX_FLOOR = 1.0

# Pricing rule: office premium = net + expense + net * profit, ties to even.
EXPENSE_LOADING = 120.0
PROFIT_LOADING = 0.15

# Underwriting rule thresholds: Preferred below the first, Substandard above the second.
PREFERRED_BELOW = 35
SUBSTANDARD_ABOVE = 55

# Exact ISO calendar date: four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoking_status(flag: str | Column = "is_smoker") -> Column:
    """``Smoker`` for a true (or 1) flag, otherwise ``Non-Smoker``."""
    flag = col(flag)
    return F.when(flag.cast("boolean"), F.lit("Smoker")).otherwise(F.lit("Non-Smoker"))


def age_cohort(age: str | Column = "holder_age", bands: Sequence[tuple[int, int, str]] = AGE_COHORTS,
               other: str = OTHER_COHORT) -> Column:
    """Label an age with the first inclusive band that holds it, else ``other``."""
    age = col(age)
    expr = None
    for lo, hi, label in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def exact_date(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` text into a date, or null.

    Only ten-character strings of that exact shape that name a real calendar
    date parse; ``2025``, ``2024-3-5``, padded text and ``2025-02-30`` give null.
    """
    text = col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date from integer parts, null unless they name a real calendar date
    (months 0 or 13, 30 February, day 0 and null parts all give null)."""
    year, month, day = col(year), col(month), col(day)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.between(1, 9999) & month.between(1, 12) & day.between(1, 31),
                  F.try_to_date(text, "yyyy-MM-dd"))


def anniversary(issue_date: str | Column, years: str | Column) -> Column:
    """The same day and month ``years`` later; 29 February becomes 28 February in a year without it."""
    return F.add_months(col(issue_date), col(years).cast("int") * 12)


def whole_years(issue_date: str | Column, at: Column) -> Column:
    """Anniversaries of ``issue_date`` passed by the date ``at``, one on that day included."""
    years = F.year(at) - F.year(col(issue_date))
    return years - F.when(anniversary(issue_date, years) > at, 1).otherwise(0)


def parametric_qx(age: str | Column, gender: str | Column, smoker: str | Column,
                  base: float = MORTALITY_BASE, growth: float = MORTALITY_GROWTH,
                  base_age: int = MORTALITY_BASE_AGE, male: float = MALE_MULTIPLIER,
                  smoker_multiplier: float = SMOKER_MULTIPLIER, cap: float | None = MORTALITY_CAP) -> Column:
    """One-year death probability from the exponential rule.

    The male multiplier is applied before the smoker multiplier, and both are
    applied in double precision in that order so that results are exactly
    reproducible.  ``cap=None`` leaves the rate uncapped (the pricing rule).
    """
    age, gender, smoker = col(age), col(gender), col(smoker)
    q = F.lit(float(base)) * F.exp((age - F.lit(base_age)) * F.lit(float(growth)))
    q = F.when(gender == F.lit("Male"), q * F.lit(float(male))).otherwise(q)
    q = F.when(smoker.cast("boolean"), q * F.lit(float(smoker_multiplier))).otherwise(q)
    if cap is not None:
        # least() skips nulls, so guard a null rate from becoming the cap
        q = F.when(q.isNotNull(), F.least(q, F.lit(float(cap))))
    return q


def linear_ex(age: str | Column, gender: str | Column, smoker: str | Column,
              horizon: int = EX_HORIZON, female: int = EX_FEMALE_BONUS,
              smoker_penalty: int = EX_SMOKER_PENALTY, floor: float = EX_FLOOR) -> Column:
    """Remaining life expectancy by the linear horizon rule, floored."""
    age, gender, smoker = col(age), col(gender), col(smoker)
    ex = (F.lit(float(horizon)) - age
          + F.when(gender == F.lit("Female"), F.lit(float(female))).otherwise(F.lit(0.0))
          - F.when(smoker.cast("boolean"), F.lit(float(smoker_penalty))).otherwise(F.lit(0.0)))
    return F.when(ex.isNotNull(), F.greatest(ex, F.lit(float(floor))))


def rule_risk_class(age: str | Column, smoker: str | Column, preferred_below: int = PREFERRED_BELOW,
                    substandard_above: int = SUBSTANDARD_ABOVE) -> Column:
    """Underwriting class: Preferred for a non-smoker under ``preferred_below``,
    otherwise Substandard for a smoker or anyone over ``substandard_above``,
    otherwise Standard."""
    age, smoker = col(age), col(smoker).cast("boolean")
    return (F.when(~smoker & (age < preferred_below), F.lit("Preferred"))
            .when(smoker | (age > substandard_above), F.lit("Substandard"))
            .otherwise(F.lit("Standard")))


def rated_premium(age: str | Column, gender: str | Column, smoker: str | Column, sum_assured: str | Column,
                  expense: float = EXPENSE_LOADING, profit: float = PROFIT_LOADING) -> Column:
    """Office premium by the pricing rule.

    net = uncapped parametric q * sum assured; premium = net + expense +
    net * profit, evaluated left to right in double, rounded to a whole unit
    with ties to even.
    """
    net = parametric_qx(age, gender, smoker, cap=None) * col(sum_assured).cast("double")
    return F.bround((net + F.lit(float(expense))) + net * F.lit(float(profit)), 0)


def discount(t: str | Column, interest: float) -> Column:
    """v^t = (1 + i)^(-t) in double precision."""
    return F.pow(F.lit(1.0 + float(interest)), -col(t).cast("double"))


def failed_rules(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose failure condition is true (null counts as pass)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in checks]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def passes_rules(checks: Sequence[tuple[str, Column]]) -> Column:
    """Whether no failure condition is true: ``failed_rules`` is empty, without naming any."""
    passed = F.lit(True)
    for _, cond in checks:
        passed = passed & ~F.coalesce(cond, F.lit(False))
    return passed
