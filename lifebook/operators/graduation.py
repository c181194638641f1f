"""Maximum-likelihood graduation of an exponential mortality curve.

Per segment (gender, smoker flag) the book gives, for each age, E policies and
D of them with a claim.  With q(age) = B exp(c (age - 18)) the binomial
log-likelihood  sum D log q + (E - D) log(1 - q)  is concave in (log B, c), so
a damped Newton iteration converges to the unique maximiser.

The heavy part - counting E and D per cell over the whole book and claim log -
is a Spark aggregation with map-side combine.  Only the per-cell totals of a
segment reach one task, and a segment has one row per distinct age of the
valid book (ages 18 to 80), so each fitting task is bounded regardless of the
book's size.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.operators.experience import claimed_policies
from lifebook.sources.storage import materialize

FIT_SCHEMA = "gender string, is_smoker boolean, base double, growth double, policies bigint, deaths bigint"


def cell_exposure(book: DataFrame, claims: DataFrame) -> DataFrame:
    """(gender, is_smoker, age, exposed, deaths) per book cell."""
    dead = claimed_policies(claims).select("policy_id", F.lit(1).alias("_dead"))
    flagged = book.select("policy_id", "holder_age", "holder_gender", "is_smoker").join(dead, "policy_id", "left")
    return (flagged.groupBy(F.col("holder_gender").alias("gender"), "is_smoker", F.col("holder_age").alias("age"))
            .agg(F.count(F.lit(1)).alias("exposed"), F.count("_dead").alias("deaths")))


def _loglik(b, c, a, e, d):
    eta = b + c * a
    if np.any(eta >= 0):
        return -np.inf
    q = np.exp(eta)
    return float(np.sum(d * eta + (e - d) * np.log1p(-q)))


def fit_exponential(age: np.ndarray, exposed: np.ndarray, deaths: np.ndarray, base_age: int = 18,
                    tol: float = 1e-13, max_iter: int = 500) -> tuple[float, float]:
    """Maximise the binomial log-likelihood of q = B exp(c (age - base_age))."""
    a = age.astype(float) - base_age
    e = exposed.astype(float)
    d = deaths.astype(float)
    # start from a weighted least-squares line through the crude log rates
    crude = np.clip((d + 0.5) / (e + 1.0), 1e-12, 0.5)
    w = e + 1.0
    slope, intercept = np.polyfit(a, np.log(crude), 1, w=np.sqrt(w))
    b, c = float(intercept), float(slope)
    if np.any(b + c * a >= 0):
        b = -1.0 - max(0.0, float(np.max(c * a)))
    cur = _loglik(b, c, a, e, d)
    for _ in range(max_iter):
        eta = b + c * a
        q = np.exp(eta)
        r = q / (1.0 - q)
        resid = d - (e - d) * r
        g = np.array([resid.sum(), (a * resid).sum()])
        h_w = (e - d) * r / (1.0 - q)
        H = -np.array([[h_w.sum(), (a * h_w).sum()], [(a * h_w).sum(), (a * a * h_w).sum()]])
        try:
            step = -np.linalg.solve(H, g)
        except np.linalg.LinAlgError:
            step = g * 1e-6
        t = 1.0
        while t > 1e-12:
            nb, nc = b + t * step[0], c + t * step[1]
            new = _loglik(nb, nc, a, e, d)
            if new >= cur - 1e-15 * abs(cur):
                break
            t *= 0.5
        if t <= 1e-12:
            break
        moved = max(abs(nb - b), abs(nc - c))
        b, c, cur = nb, nc, new
        if moved < tol * max(1.0, abs(b), abs(c)):
            break
    return float(np.exp(b)), float(c)


def _fit_segment(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("age")
    base, growth = fit_exponential(pdf["age"].to_numpy(), pdf["exposed"].to_numpy(), pdf["deaths"].to_numpy())
    return pd.DataFrame({"gender": [pdf["gender"].iloc[0]], "is_smoker": [bool(pdf["is_smoker"].iloc[0])],
                         "base": [base], "growth": [growth], "policies": [int(pdf["exposed"].sum())],
                         "deaths": [int(pdf["deaths"].sum())]})


def mortality_graduation(book: DataFrame, claims: DataFrame) -> DataFrame:
    """Fitted base and growth per segment with a death and at least two distinct ages."""
    # ship the fitting code with the task, so executors need no copy of this package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # one row per book cell, read twice below: build it once
    cells = materialize(cell_exposure(book, claims))
    seg = ["gender", "is_smoker"]
    stats = cells.groupBy(*seg).agg(F.sum("deaths").alias("_d"), F.countDistinct("age").alias("_ages"))
    eligible = cells.join(stats.filter((F.col("_d") > 0) & (F.col("_ages") >= 2)).select(*seg), seg, "left_semi")
    return eligible.groupBy(*seg).applyInPandas(_fit_segment, FIT_SCHEMA)
