"""Jobs over the mortality assumption table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.operators import mortality as M
from lifebook.plans.inputs import CONSECUTIVE_RATES_SQL, VALID_INPUTS_SQL, life_table, raw
from lifebook.sources import loaders
from lifebook.sources.storage import read_table, replace_table, warehouse


def load_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw mortality table, write the clean cells as the
    ``mortality_life_table`` table and the rejected rows (with the rules they
    fail) as ``mortality_life_table_quarantine``; return the clean table."""
    result = loaders.load_life_table(raw(spark, data_dir, "mortality_life_table")).once("life_table")
    root = warehouse(spark)
    replace_table(result.valid, root, "mortality_life_table")
    replace_table(result.rejected, root, "mortality_life_table_quarantine")
    return read_table(spark, root, "mortality_life_table")


def build_life_table(spark: SparkSession, data_dir: str, min_age: int = 18, max_age: int = 80,
                     **rule) -> DataFrame:
    """Rebuild the table from the parametric rule over the age grid, mark each
    cell added / changed / kept against the current table, and write it as the
    ``mortality_life_table`` table."""
    rebuilt = M.parametric_life_table(spark, min_age, max_age, **rule)
    marked = M.rebuild_life_table(life_table(spark, data_dir), rebuilt)
    root = warehouse(spark)
    replace_table(marked.drop("change"), root, "mortality_life_table")
    return marked


def cell_grid(spark: SparkSession, data_dir: str, min_age: int = 18, max_age: int = 80) -> DataFrame:
    """The full grid of rating cells with whether the life table holds each."""
    return M.cell_grid_coverage(life_table(spark, data_dir), min_age, max_age)


def forward_rates(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return M.forward_rates(life_table(spark, data_dir), n)


def one_year_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.one_year_survival(life_table(spark, data_dir))


def survival_probabilities(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return M.survival_probabilities(life_table(spark, data_dir), n)


def deferred_mortality(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return M.deferred_mortality(life_table(spark, data_dir), n)


def discount_factors(spark: SparkSession, data_dir: str, interest: float = 0.04) -> DataFrame:
    return M.discount_factors(life_table(spark, data_dir), interest)


def epv_by_year(spark: SparkSession, data_dir: str, n: int = 3, interest: float = 0.04) -> DataFrame:
    return M.epv_by_year(life_table(spark, data_dir), n, interest)


def term_assurance_nsp(spark: SparkSession, data_dir: str, n: int = 3, interest: float = 0.04,
                       sum_assured: float = 100_000.0) -> DataFrame:
    return M.term_assurance_nsp(life_table(spark, data_dir), n, interest, sum_assured)


def survival_curve_lx(spark: SparkSession, data_dir: str, radix: float = 100_000.0) -> DataFrame:
    return M.survival_curve_lx(life_table(spark, data_dir), radix)


def curtate_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.curtate_expectation(life_table(spark, data_dir))


def life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.life_expectancy(life_table(spark, data_dir))


def nsp_interest_sensitivity(spark: SparkSession, data_dir: str, n: int = 3, sum_assured: float = 100_000.0,
                             ages: Sequence[int] = (25, 45, 65),
                             rates: Sequence[float] = (0.0, 0.02, 0.04, 0.06)) -> DataFrame:
    """NSP of the n-year term assurance at several interest rates for the issue ages.

    The deferred probabilities are computed once; each rate only changes the
    discount factor, applied by exploding the rate list per (cell, year).
    """
    deferred = M.deferred_mortality(life_table(spark, data_dir), n, ages)
    per_rate = deferred.select(*M.CELL, "t", "deferred_qx",
                               F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("interest_rate"))
    v = F.pow(F.lit(1.0) + F.col("interest_rate"), -F.col("t").cast("double"))
    return (per_rate.groupBy("interest_rate", *M.CELL)
            .agg((F.lit(float(sum_assured)) * F.sum(v * F.col("deferred_qx"))).alias("nsp")))


# Reference SQL (DuckDB) of the life-table jobs at their default parameters.
_NEXT_TWO_SQL = CONSECUTIVE_RATES_SQL + """,
deferred AS (
    SELECT age, gender, is_smoker, 1 AS t, q0 AS deferred_qx FROM three
    UNION ALL SELECT age, gender, is_smoker, 2, (1 - q0) * q1 FROM three
    UNION ALL SELECT age, gender, is_smoker, 3, (1 - q0) * (1 - q1) * q2 FROM three)
"""

LOAD_LIFE_TABLE_SQL = VALID_INPUTS_SQL + "SELECT age, gender, is_smoker, qx, ex FROM valid_life"

_GRID_SQL = """,
grid AS (
    SELECT CAST(a.age AS INTEGER) AS age, g.gender, s.is_smoker
    FROM range(18, 81) a(age), (VALUES ('Male'), ('Female')) g(gender), (VALUES (false), (true)) s(is_smoker))
"""

CELL_GRID_SQL = VALID_INPUTS_SQL + _GRID_SQL + """
SELECT g.age, g.gender, g.is_smoker, l.age IS NOT NULL AS in_table
FROM grid g LEFT JOIN valid_life l ON l.age = g.age AND l.gender = g.gender AND l.is_smoker = g.is_smoker
"""

BUILD_LIFE_TABLE_SQL = VALID_INPUTS_SQL + _GRID_SQL + """,
rule AS (
    SELECT age, gender, is_smoker,
           least(0.00035 * exp((age - 18) * 0.075) * CASE WHEN gender = 'Male' THEN 1.2 ELSE 1 END
                 * CASE WHEN is_smoker THEN 2.3 ELSE 1 END, 0.99) AS qx,
           greatest(85.0 - age + CASE WHEN gender = 'Female' THEN 4 ELSE 0 END
                    - CASE WHEN is_smoker THEN 6 ELSE 0 END, 1.0) AS ex
    FROM grid)
SELECT r.age, r.gender, r.is_smoker, r.qx, r.ex,
       CASE WHEN l.age IS NULL THEN 'added'
            WHEN abs(l.qx - r.qx) > 1e-9 * abs(r.qx) OR abs(l.ex - r.ex) > 1e-9 * abs(r.ex) THEN 'changed'
            ELSE 'kept' END AS change
FROM rule r LEFT JOIN valid_life l ON l.age = r.age AND l.gender = r.gender AND l.is_smoker = r.is_smoker
"""

FORWARD_RATES_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT age, gender, is_smoker, q0 AS q_x0, q1 AS q_x1, q2 AS q_x2 FROM three
"""

ONE_YEAR_SURVIVAL_SQL = VALID_INPUTS_SQL + "SELECT age, gender, is_smoker, qx, 1 - qx AS px FROM valid_life"

SURVIVAL_PROBABILITIES_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT age, gender, is_smoker, 3 AS n_years, (1 - q0) * (1 - q1) * (1 - q2) AS npx FROM three
"""

DEFERRED_MORTALITY_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT age, gender, is_smoker, t, deferred_qx FROM deferred
"""

DISCOUNT_FACTORS_SQL = VALID_INPUTS_SQL + """
SELECT CAST(t AS INTEGER) AS t, pow(1.04::DOUBLE, -t) AS v
FROM (SELECT max(age) - min(age) + 1 AS span FROM valid_life) s, range(1, s.span + 1) r(t)
"""

EPV_BY_YEAR_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT age, gender, is_smoker, t, pow(1.04::DOUBLE, -t) * deferred_qx AS epv FROM deferred
"""

TERM_ASSURANCE_NSP_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT age, gender, is_smoker, 100000 * sum(pow(1.04::DOUBLE, -t) * deferred_qx) AS nsp
FROM deferred GROUP BY ALL
"""

NSP_INTEREST_SENSITIVITY_SQL = VALID_INPUTS_SQL + _NEXT_TWO_SQL + """
SELECT r.i AS interest_rate, age, gender, is_smoker, 100000 * sum(pow(1 + r.i, -t) * deferred_qx) AS nsp
FROM deferred, (VALUES (0.0::DOUBLE), (0.02::DOUBLE), (0.04::DOUBLE), (0.06::DOUBLE)) r(i)
WHERE age IN (25, 45, 65) GROUP BY ALL
"""

SURVIVAL_CURVE_LX_SQL = VALID_INPUTS_SQL + """,
steps AS (
    SELECT *, row_number() OVER w AS i, min(age) OVER (PARTITION BY gender, is_smoker) AS first_age,
           100000 * coalesce(product(1 - qx) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS lx
    FROM valid_life WINDOW w AS (PARTITION BY gender, is_smoker ORDER BY age))
SELECT age, gender, is_smoker, lx, lx * qx AS dx FROM steps WHERE age - first_age = i - 1
"""

CURTATE_EXPECTATION_SQL = VALID_INPUTS_SQL + """,
seg_last AS (SELECT gender, is_smoker, max(age) AS w FROM valid_life GROUP BY gender, is_smoker),
complete AS (
    SELECT l.age, l.gender, l.is_smoker, l.ex FROM valid_life l JOIN seg_last s USING (gender, is_smoker)
    WHERE (SELECT count(*) FROM valid_life m WHERE m.gender = l.gender AND m.is_smoker = l.is_smoker
             AND m.age BETWEEN l.age AND s.w) = s.w - l.age + 1),
surv AS (
    SELECT x.age, x.gender, x.is_smoker, y.age AS y, product(1 - m.qx) AS kpx
    FROM complete x
    JOIN valid_life y ON y.gender = x.gender AND y.is_smoker = x.is_smoker AND y.age >= x.age
    JOIN valid_life m ON m.gender = x.gender AND m.is_smoker = x.is_smoker AND m.age BETWEEN x.age AND y.age
    GROUP BY x.age, x.gender, x.is_smoker, y.age)
SELECT c.age, c.gender, c.is_smoker, sum(s.kpx) AS curtate_ex, c.ex AS stored_ex
FROM complete c JOIN surv s USING (age, gender, is_smoker) GROUP BY c.age, c.gender, c.is_smoker, c.ex
"""

LIFE_EXPECTANCY_SQL = VALID_INPUTS_SQL + """
SELECT age, gender, is_smoker,
       greatest(85.0 - age + CASE WHEN gender = 'Female' THEN 4 ELSE 0 END
                - CASE WHEN is_smoker THEN 6 ELSE 0 END, 1.0) AS ex, ex AS table_ex
FROM valid_life
"""
