"""Refitting the pricing formula's mortality constants to the deaths that the book has seen.

A policy's yearly death rate is base * exp(age * growth), times ``male`` for
men and ``smoker`` for smokers.  Deaths under cover then follow a Poisson
model whose likelihood depends on the book only through the exposure and the
deaths per cell (age, gender, smoker flag).  Spark adds those up; the fit sees
one row per cell, at most 252 for the legal ages.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.columns import EXPENSE_LOADING, PROFIT_LOADING, parametric_qx

CONSTANTS = ("base", "growth", "male", "smoker")


def has_single_maximum(x: np.ndarray, deaths: np.ndarray) -> bool:
    """Whether one set of constants attains the largest likelihood over cells with exposure.

    It does unless the rates can change in some direction that leaves every cell
    with deaths as it is and raises no other: then the likelihood never falls
    that way.  Such directions form a cone; if there are any, one of them
    touches as many cells as the dimension left, less one.
    """
    if len(x) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return False
    dead = x[deaths > 0]
    if len(dead) == 0:
        return False
    _, sizes, turns = np.linalg.svd(dead)
    free = turns[np.sum(sizes > 1e-9 * sizes[0]):]  # directions that no cell with deaths feels
    if len(free) == 0:
        return True
    others = np.unique(np.round(x[deaths == 0] @ free.T, 9), axis=0)
    others = others[np.abs(others).max(axis=1) > 1e-7]
    for edge in combinations(range(len(others)), len(free) - 1):
        _, sizes, turns = np.linalg.svd(others[list(edge)].reshape(len(edge), len(free)))
        if np.sum(sizes > 1e-9) < len(edge):
            continue
        for way in (turns[-1], -turns[-1]):
            if np.all(others @ way <= 1e-7):
                return False
    return True


def fit_rates(age, male, smoker, exposure, deaths) -> dict[str, float] | None:
    """The constants that maximise sum(D ln q - E q), or None if no single set does."""
    exposure, deaths = np.asarray(exposure, float), np.asarray(deaths, float)
    centre = 50.0
    x = np.column_stack([np.ones(len(exposure)), (np.asarray(age, float) - centre) / 10, male, smoker]).astype(float)
    if not has_single_maximum(x, deaths):
        return None

    def gain(b):
        return deaths @ (x @ b) - exposure @ np.exp(np.minimum(x @ b, 700.0))

    beta = np.array([np.log(deaths.sum() / exposure.sum()), 0.0, 0.0, 0.0])
    for _ in range(200):
        rate = exposure * np.exp(x @ beta)
        step = np.linalg.solve((x * rate[:, None]).T @ x, x.T @ (deaths - rate))
        size = 1.0
        while gain(beta + size * step) < gain(beta) - 1e-9 * abs(gain(beta)) and size > 1e-9:
            size /= 2
        beta = beta + size * step
        if np.abs(step).max() < 1e-11:
            break
    growth = beta[1] / 10
    return {"base": float(np.exp(beta[0] - centre * growth)), "growth": float(growth),
            "male": float(np.exp(beta[2])), "smoker": float(np.exp(beta[3]))}


def refit_mortality(exposed: DataFrame) -> dict[str, float] | None:
    """Fit the constants to policies with exposure_years and died (``valuation.exposures``)."""
    cells = (exposed.groupBy("holder_age", "holder_gender", "is_smoker")
             .agg(F.sum("exposure_years").alias("exposure"), F.count_if("died").alias("deaths"))
             .filter("exposure > 0 or deaths > 0").orderBy("holder_age", "holder_gender", "is_smoker").collect())
    return fit_rates([c.holder_age for c in cells], [c.holder_gender == "Male" for c in cells],
                     [c.is_smoker for c in cells], [c.exposure for c in cells], [c.deaths for c in cells])


def reprice_book(book: DataFrame, constants: dict[str, float]) -> DataFrame:
    """Each policy's premium beside the one that the refitted rates give, neither capped nor rounded."""
    q = parametric_qx("holder_age", "holder_gender", "is_smoker", constants["base"], constants["growth"], 0,
                      constants["male"], constants["smoker"], cap=None)
    net = q * F.col("sum_assured")
    return book.select("policy_id", "annual_premium", (net + EXPENSE_LOADING + net * PROFIT_LOADING).alias("refitted_premium"))
