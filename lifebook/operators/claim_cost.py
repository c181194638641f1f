"""The distribution of a year's total death-claim cost.

Each policy costs its sum assured with probability qx, independently of the
others.  The logarithm of the total's generating function is then a sum over
policies: Spark adds up its coefficients on a grid of amounts, and one Fourier
transform per group turns them into probabilities.  However large the book,
a group sends at most ``GRID`` coefficients to that last step.

Policies whose amount lies between two grid points are dealt to both so that
their mean is kept; a single one goes to the nearer.  A grid spans the levels it serves; a level that comes out too near its
lower end to be exact enough is computed again on a finer grid.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import age_cohort
from lifebook.sources.storage import materialize

GRID = 1 << 18
LEVELS = (0.5, 0.75, 0.9, 0.95, 0.99, 0.995)
WHOLE_BOOK = "All"
LIKELY = 0.4        # from this probability on, the series below converges too slowly and the factor is used as it is
DAMPING = 14.0      # cost beyond the grid counts exp(-DAMPING) of itself where it would wrap around
TOLERANCE = 4e-4    # of the result, for the width of a grid step

QUANTILES = "age_cohort string, reach double, level double, claim_total double"


def _coefficients(amounts: DataFrame, grids: DataFrame) -> DataFrame:
    """Per grid: ``weight`` at each grid point, and the policies with a likely claim as (at, qx, number).

    ln(1 - q + q z^m) = ln(1 - q) + sum over j of (-1)^(j+1) / j * (q / (1 - q))^j * z^(j m).
    The constant part is the weight at point 0.  Points beyond the grid do not
    affect those on it.
    """
    place = F.col("sum_assured") / (F.col("reach") / GRID)
    low = F.floor(place)
    upper = F.round(F.col("policies") * (place - low))
    ends = F.array(F.struct(low.alias("at"), (F.col("policies") - upper).alias("number")),
                   F.struct((low + 1).alias("at"), upper.alias("number")))
    placed = (amounts.join(F.broadcast(grids), "age_cohort").select("age_cohort", "reach", "qx", F.explode(ends).alias("end"))
              .select("age_cohort", "reach", "qx", "end.*").filter("at > 0 and number > 0 and qx > 0"))
    rare = placed.filter(F.col("qx") < LIKELY)
    odds = F.col("qx") / (1 - F.col("qx"))
    enough = F.ceil((F.greatest(F.log("number"), F.lit(0.0)) + 28.0) / -F.log(odds))
    terms = F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(enough, F.floor((GRID - 1) / F.col("at")))).cast("int"))
    power = F.col("j").cast("double")
    weight = F.when(F.col("j") == 0, F.log1p(-F.col("qx"))).otherwise(
        F.when(F.col("j") % 2 == 1, 1.0).otherwise(-1.0) * F.pow(odds, power) / power)
    series = (rare.withColumn("j", F.explode(terms))
              .groupBy("age_cohort", "reach", (F.col("at") * F.col("j")).alias("at"))
              .agg(F.sum(F.col("number") * weight).alias("weight")))
    likely = (placed.filter(F.col("qx") >= LIKELY).groupBy("age_cohort", "reach", "at", "qx")
              .agg(F.sum("number").alias("weight")))
    return series.withColumn("qx", F.lit(None).cast("double")).unionByName(likely)


def total_probabilities(at: np.ndarray, weight: np.ndarray, qx: np.ndarray, size: int = GRID) -> np.ndarray:
    """Probability of each grid point as the total, from the rows of ``_coefficients`` of one grid."""
    fade = np.exp(-DAMPING * np.arange(size) / size)
    series = np.isnan(qx)
    logs = np.zeros(size)
    np.add.at(logs, at[series], weight[series])
    transform = np.fft.rfft(logs * fade)
    turn = -2j * np.pi * np.arange(len(transform)) / size - DAMPING / size
    for m, n, q in zip(at[~series], weight[~series], qx[~series]):
        with np.errstate(divide="ignore"):
            transform += n * np.log(1 - q + q * np.exp(turn * m))
    return np.fft.irfft(np.exp(transform), size) / fade


def _quantiles(levels: Sequence[float]):
    def of_grid(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group, reach = key
        chances = total_probabilities(rows["at"].to_numpy(), rows["weight"].to_numpy(float), rows["qx"].to_numpy(float))
        reached = np.maximum.accumulate(np.cumsum(chances))
        points = np.minimum(np.searchsorted(reached, levels), GRID - 1)
        return pd.DataFrame({"age_cohort": group, "reach": reach, "level": levels, "claim_total": points * (reach / GRID)})
    return of_grid


def claim_cost_distribution(policies: DataFrame, levels: Sequence[float] = LEVELS) -> DataFrame:
    """The claim cost not exceeded with each probability, per age cohort and for the whole book.

    ``policies`` has holder_age, sum_assured and qx.  Returns (age_cohort,
    level, claim_total); a group in which nobody can die costs 0.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this package
    spark = policies.sparkSession
    by_amount = ["age_cohort", "qx", "sum_assured"]
    alike = (policies.groupBy(age_cohort("holder_age").alias("age_cohort"), "qx", "sum_assured")
             .agg(F.count(F.lit(1)).alias("policies")))
    groups = F.explode(F.array("age_cohort", F.lit(WHOLE_BOOK))).alias("age_cohort")
    amounts = materialize(alike.select(groups, "qx", "sum_assured", "policies")
                          .groupBy(*by_amount).agg(F.sum("policies").alias("policies")))
    cost, q = F.col("sum_assured"), F.col("qx")
    possible = F.when(q > 0, cost)
    # one row per age cohort
    sizes = {r.age_cohort: r for r in amounts.groupBy("age_cohort").agg(
        F.sum(F.col("policies") * cost * q).alias("mean"), F.sum(F.col("policies") * cost * cost * q * (1 - q)).alias("variance"),
        F.min(possible).alias("least"), F.max(possible).alias("most")).collect()}
    found = {(g, p): 0.0 for g in sizes for p in levels}
    reach = {}
    for group, size in sizes.items():
        if size.most is not None:
            # Bernstein's bound on how far the total exceeds its mean
            far = math.log(1 / (1 - max(levels))) + 0.5
            step = far * size.most / 3
            top = size.mean + step + math.sqrt(step * step + 2 * far * size.variance)
            reach |= {(group, p): top * 1.001 for p in levels}
    while reach:
        grids = spark.createDataFrame(sorted({(g, r) for (g, _), r in reach.items()}), "age_cohort string, reach double")
        rows = (_coefficients(amounts, grids).groupBy("age_cohort", "reach")
                .applyInPandas(_quantiles(list(levels)), QUANTILES).collect())
        results = {(r.age_cohort, r.level, r.reach): r.claim_total for r in rows}
        nearer = {}
        for (group, level), top in reach.items():
            total, least = results[group, level, top], sizes[group].least
            found[group, level] = total
            step, scale = top / GRID, max(total, least)
            # with few claims the total takes few values, which the grid must not blur
            coarse = step > TOLERANCE * scale / min(math.sqrt(scale / least), 100.0)
            if coarse and total + 4 * step < 0.9 * top:
                nearer[group, level] = total + 4 * step
        reach = nearer
    return spark.createDataFrame([(g, float(p), float(c)) for (g, p), c in sorted(found.items())],
                                 "age_cohort string, level double, claim_total double")
