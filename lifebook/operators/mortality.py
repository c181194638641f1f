"""Life-table mathematics over the validated mortality table.

All operators work per segment (gender, smoker flag) along age.  The life
table is a bounded dimension (one row per age and segment), so the look-ahead
over a term is done by an equi-join of every starting cell to the cells at
ages x .. x + n - 1 of its segment (``term_rates``): n rows per cell, never
all pairs of a segment.  A starting cell keeps its rows only when all n later
ages exist, so ages near the end of a segment and ages before a gap give no
row, exactly as an inner self-join at each offset would.

Survival uses a true product of (1 - q), never exp(sum(log)), because q = 1 is
legal and log(0) is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import (GENDERS, discount, linear_ex, parametric_qx)
from lifebook.operators.joins import small_side

SEGMENT = ("gender", "is_smoker")
CELL = ("age", "gender", "is_smoker")


def _check_term(n: int) -> int:
    n = int(n)
    if n < 1:
        raise ValueError("the term must be at least one year")
    return n


def term_rates(life: DataFrame, n: int = 3, ages: Sequence[int] | None = None) -> DataFrame:
    """Rows (age, gender, is_smoker, k, qx_k) for starting cells with the full term.

    ``qx_k`` is the rate at age + k of the same segment, k = 0 .. n - 1.  When
    ``ages`` is given only those starting ages are produced; the later ages
    are still looked up in the whole table.
    """
    n = _check_term(n)
    starts = life.select(*CELL)
    if ages is not None:
        starts = starts.filter(F.col("age").isin(*[int(a) for a in ages]))
    starts = starts.select(*CELL, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    later = small_side(life.select(F.col("age").alias("_at"), *SEGMENT, F.col("qx").alias("qx_k")))
    pairs = starts.withColumn("_at", F.col("age") + F.col("k")).join(later, ["_at", *SEGMENT]).drop("_at")
    full = Window.partitionBy(*CELL)
    return (pairs.withColumn("_m", F.count(F.lit(1)).over(full))
            .filter(F.col("_m") == n).drop("_m"))


def one_year_survival(life: DataFrame) -> DataFrame:
    """Every cell with its qx and px = 1 - qx."""
    return life.select(*CELL, "qx", (F.lit(1.0) - F.col("qx")).alias("px"))


def forward_rates(life: DataFrame, n: int = 3, ages: Sequence[int] | None = None) -> DataFrame:
    """Each full-term cell with q_x0 .. q_x{n-1}, the rates at its next n ages."""
    n = _check_term(n)
    rates = term_rates(life, n, ages)
    cols = [F.max(F.when(F.col("k") == k, F.col("qx_k"))).alias(f"q_x{k}") for k in range(n)]
    return rates.groupBy(*CELL).agg(*cols)


def survival_probabilities(life: DataFrame, n: int = 3, ages: Sequence[int] | None = None) -> DataFrame:
    """n-year survival npx = prod(1 - q) over ages x .. x + n - 1, per full-term cell."""
    n = _check_term(n)
    return (term_rates(life, n, ages).groupBy(*CELL)
            .agg(F.product(F.lit(1.0) - F.col("qx_k")).alias("npx"))
            .select(*CELL, F.lit(n).alias("n_years"), "npx"))


def deferred_mortality(life: DataFrame, n: int = 3, ages: Sequence[int] | None = None) -> DataFrame:
    """Probability of dying in policy year t = 1 .. n, per full-term cell.

    deferred_qx(t) = prod(1 - q) over ages x .. x + t - 2, times q at x + t - 1.
    """
    n = _check_term(n)
    earlier = Window.partitionBy(*CELL).orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    survived = F.coalesce(F.product(F.lit(1.0) - F.col("qx_k")).over(earlier), F.lit(1.0))
    return (term_rates(life, n, ages)
            .select(*CELL, (F.col("k") + 1).alias("t"), (survived * F.col("qx_k")).alias("deferred_qx")))


def epv_by_year(life: DataFrame, n: int = 3, interest: float = 0.04,
                ages: Sequence[int] | None = None) -> DataFrame:
    """EPV per unit sum assured of year t's death benefit, paid at the end of year t."""
    return (deferred_mortality(life, n, ages)
            .select(*CELL, "t", (discount("t", interest) * F.col("deferred_qx")).alias("epv")))


def term_assurance_nsp(life: DataFrame, n: int = 3, interest: float = 0.04, sum_assured: float = 100_000.0,
                       ages: Sequence[int] | None = None) -> DataFrame:
    """Net single premium of an n-year term assurance of ``sum_assured`` per full-term cell."""
    return (epv_by_year(life, n, interest, ages).groupBy(*CELL)
            .agg((F.lit(float(sum_assured)) * F.sum("epv")).alias("nsp")))


def epv_schedule(life: DataFrame, n: int = 3, interest: float = 0.04,
                 ages: Sequence[int] | None = None) -> DataFrame:
    """One row per full-term cell with epv_year_1 .. epv_year_n and their sum."""
    n = _check_term(n)
    cols = [F.max(F.when(F.col("t") == t, F.col("epv"))).alias(f"epv_year_{t}") for t in range(1, n + 1)]
    return (epv_by_year(life, n, interest, ages).groupBy(*CELL)
            .agg(*cols, F.sum("epv").alias("epv_total")))


def discount_factors(life: DataFrame, interest: float = 0.04) -> DataFrame:
    """v = (1 + i)^-t for t = 1 .. the table's age span (max - min + 1)."""
    span = life.agg((F.max("age") - F.min("age") + 1).alias("n"))
    return (span.select(F.explode(F.sequence(F.lit(1), F.col("n"))).alias("t"))
            .select("t", discount("t", interest).alias("v")))


def survival_curve_lx(life: DataFrame, radix: float = 100_000.0) -> DataFrame:
    """lx and dx per segment from ``radix`` lives at the segment's lowest age.

    lx(x + 1) = lx(x) * (1 - qx(x)); rows stop before the segment's first gap.
    """
    seg = Window.partitionBy(*SEGMENT).orderBy("age")
    before = seg.rowsBetween(Window.unboundedPreceding, -1)
    lx = F.lit(float(radix)) * F.coalesce(F.product(F.lit(1.0) - F.col("qx")).over(before), F.lit(1.0))
    steps = (life.withColumn("_i", F.row_number().over(seg))
             .withColumn("_first", F.min("age").over(Window.partitionBy(*SEGMENT)))
             .withColumn("lx", lx))
    return (steps.filter(F.col("age") - F.col("_first") == F.col("_i") - 1)
            .select(*CELL, "lx", (F.col("lx") * F.col("qx")).alias("dx")))


def curtate_expectation(life: DataFrame) -> DataFrame:
    """Curtate expectation e_x = sum over k >= 1 of kpx, up to the segment's last age.

    Only cells from which every age up to the last one exists get a row.  The
    recurrence e_x = p_x * (1 + e_{x+1}) is evaluated over the survival
    probabilities of the cell's remaining ages (a bounded list: at most the
    age span of the table).
    """
    rest = Window.partitionBy(*SEGMENT).orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    last = F.max("age").over(Window.partitionBy(*SEGMENT))
    ahead = (life.withColumn("_p", F.collect_list(F.lit(1.0) - F.col("qx")).over(rest))
             .withColumn("_last", last))
    complete = ahead.filter(F.size("_p") == F.col("_last") - F.col("age") + 1)
    ex = F.aggregate(F.reverse("_p"), F.lit(0.0), lambda acc, p: p * (F.lit(1.0) + acc))
    return complete.select(*CELL, ex.alias("curtate_ex"), F.col("ex").alias("stored_ex"))


def life_expectancy(life: DataFrame, horizon: int = 85, female: int = 4, smoker: int = 6,
                    floor: float = 1.0) -> DataFrame:
    """Linear-rule expectancy of every cell beside the stored value."""
    return life.select(*CELL, linear_ex("age", "gender", "is_smoker", horizon, female, smoker, floor).alias("ex"),
                       F.col("ex").alias("table_ex"))


def cell_grid(spark: SparkSession, min_age: int = 18, max_age: int = 80) -> DataFrame:
    """Every (age, gender, is_smoker) cell for ages min_age .. max_age."""
    ages = spark.range(int(min_age), int(max_age) + 1).select(F.col("id").cast("int").alias("age"))
    return ages.select("age", F.explode(F.array(*[F.lit(g) for g in GENDERS])).alias("gender"),
                       F.explode(F.array(F.lit(False), F.lit(True))).alias("is_smoker"))


def cell_grid_coverage(life: DataFrame, min_age: int = 18, max_age: int = 80) -> DataFrame:
    """The cell grid with ``in_table``: whether the life table holds each cell."""
    grid = cell_grid(life.sparkSession, min_age, max_age)
    held = small_side(life.select(*CELL, F.lit(True).alias("in_table")))
    return (grid.join(held, list(CELL), "left")
            .select(*CELL, F.coalesce("in_table", F.lit(False)).alias("in_table")))


def parametric_life_table(spark: SparkSession, min_age: int = 18, max_age: int = 80, base: float = 0.00035,
                          growth: float = 0.075, base_age: int = 18, male: float = 1.2, smoker: float = 2.3,
                          cap: float = 0.99, horizon: int = 85, female_bonus: int = 4, smoker_penalty: int = 6,
                          floor: float = 1.0) -> DataFrame:
    """A life table built from the parametric q rule and the linear ex rule."""
    grid = cell_grid(spark, min_age, max_age)
    return grid.select(*CELL,
                       parametric_qx("age", "gender", "is_smoker", base, growth, base_age, male, smoker, cap).alias("qx"),
                       linear_ex("age", "gender", "is_smoker", horizon, female_bonus, smoker_penalty, floor).alias("ex"))


def rebuild_life_table(current: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Mark each rebuilt cell ``added``, ``changed`` or ``kept`` against the current table.

    A cell changed when its qx or ex differs from the new value by more than
    ``tolerance`` of the new value, relatively.
    """
    old = small_side(current.select(*CELL, F.col("qx").alias("_old_qx"), F.col("ex").alias("_old_ex"), F.lit(True).alias("_held")))
    joined = rebuilt.join(old, list(CELL), "left")

    def moved(new, prev):
        return F.abs(F.col(prev) - F.col(new)) > F.lit(float(tolerance)) * F.abs(F.col(new))

    change = (F.when(F.col("_held").isNull(), F.lit("added"))
              .when(moved("qx", "_old_qx") | moved("ex", "_old_ex"), F.lit("changed"))
              .otherwise(F.lit("kept")))
    return joined.select(*CELL, "qx", "ex", change.alias("change"))
