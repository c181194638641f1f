"""Valuation over policy terms, cover, exposure, reserving and claim cost on small hand-built books."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from lifebook.operators import claim_cost, repricing
from lifebook.operators import experience as E
from lifebook.sources import loaders

LIFE = "age int, gender string, is_smoker boolean, qx double, ex double"
POLICY = ("policy_id string, holder_age int, holder_gender string, is_smoker boolean, sum_assured double, "
          "annual_premium double, status string, issue_date date, term_years int, death date")
DAY = dt.date


def _life(spark, rates, start=40, gender="Female"):
    return spark.createDataFrame([(start + k, gender, False, q, 1.0) for k, q in enumerate(rates)], LIFE)


def _policies(spark, *rows):
    """Rows of (id, age, issue date, term, status, death); 1,000 assured for 10 a year."""
    return spark.createDataFrame([(p, age, "Female", False, 1000.0, 10.0, status, issue, term, death)
                                  for p, age, issue, term, status, death in rows], POLICY)


# ------------------------------------------------------------ the contract register

def test_latest_terms_count_even_if_invalid(spark):
    raw = spark.createDataFrame([
        ("A", 1, "2020-02-29", 10), ("A", 1, "2020-02-29", 10),  # repeated
        ("B", 1, "2020-01-01", 10), ("B", 2, "2020-01-01", 0),   # the amended term is invalid
        ("C", 1, "2020-1-1", 10), ("D", 2, "2020-01-01", 100), ("D", 1, "2019-01-01", 5),
        ("E", 1, None, None), ("F", 1, "2020-01-01", 101), ("X", 1, "2020-01-01", 5)],
        "policy_id string, version int, issue_date string, term_years int")
    book = spark.createDataFrame([(p,) for p in "ABCDEF"], "policy_id string")
    result = loaders.load_terms(raw, book)
    assert sorted(map(tuple, result.valid.collect())) == [("A", DAY(2020, 2, 29), 10), ("D", DAY(2020, 1, 1), 100)]
    assert {r.policy_id: set(r.rules) for r in result.rejected.collect()} == {
        "B": {"domain:term_years"}, "C": {"domain:issue_date"}, "E": {"not_null:issue_date", "not_null:term_years"},
        "F": {"domain:term_years"}, "X": {"foreign_key:policy_id"}}


# ------------------------------------------------------------ valuation and reserves


# ------------------------------------------------------------ exposure


# ------------------------------------------------------------ reserving


# ------------------------------------------------------------ claim cost

def _quantile(policies, u):
    """Smallest total reached with probability ``u``, by going through every combination of deaths."""
    chances = {}
    for dead in itertools.product((0, 1), repeat=len(policies)):
        total = sum(s for d, (_, s, _) in zip(dead, policies) if d)
        chances[total] = chances.get(total, 0.0) + math.prod(q if d else 1 - q for d, (_, _, q) in zip(dead, policies))
    reached = 0.0
    for total in sorted(chances):
        reached += chances[total]
        if reached >= u - 1e-12:
            return total
    return max(chances)


@pytest.mark.parametrize("policies", [
    [(30, 1000.0, 0.3), (30, 2500.0, 0.01), (30, 5_000_000.0, 0.004)],
    [(30, 1234.56, 0.6), (30, 77.7, 1.0), (31, 3.0, 0.45), (32, 100.0, 0.2), (33, 100.0, 0.2)],
    [(20 + k, 1000.0 + 37.5 * k, 0.02 * k) for k in range(12)],
    [(30, 1000.0, 0.0)]])
def test_claim_cost_equals_full_enumeration(spark, policies):
    df = spark.createDataFrame(policies, "holder_age int, sum_assured double, qx double")
    rows = claim_cost.claim_cost_distribution(df).filter("age_cohort = 'All'").collect()
    assert len(rows) == 6
    for r in rows:
        low, high = _quantile(policies, r.level - 0.0005), _quantile(policies, r.level + 0.0005)
        assert 0.999 * low - 1e-9 <= r.claim_total <= 1.001 * high + 1e-9, r


# ------------------------------------------------------------ refitting

def test_refit_finds_the_rates_that_made_the_deaths():
    cells = [(age, m, s) for age in range(20, 80, 5) for m in (0, 1) for s in (0, 1)]
    age, male, smoker = map(np.array, zip(*cells))
    exposure = np.full(len(cells), 1000.0)
    deaths = exposure * 0.0004 * np.exp(0.07 * age) * 1.3 ** male * 2.1 ** smoker
    fit = repricing.fit_rates(age, male, smoker, exposure, deaths)
    assert all(math.isclose(fit[k], v, rel_tol=1e-8) for k, v in
               {"base": 0.0004, "growth": 0.07, "male": 1.3, "smoker": 2.1}.items())


@pytest.mark.parametrize("dead, single", [
    ({(30, 0, 0), (50, 1, 0), (70, 0, 1), (40, 1, 1)}, True),
    ({(30, 0, 0), (50, 1, 0), (70, 0, 0)}, False),   # no smoker died: their rate may fall for ever
    ({(50, 0, 0), (50, 1, 1)}, True),                # the oldest and youngest survivors hold the growth, mixed cells the rest
    ({(70, 1, 1)}, False), (set(), False)])
def test_refit_needs_a_single_maximum(dead, single):
    cells = [(age, m, s) for age in (30, 40, 50, 70) for m in (0, 1) for s in (0, 1)]
    age, male, smoker = map(np.array, zip(*cells))
    deaths = np.array([c in dead for c in cells], float)
    assert (repricing.fit_rates(age, male, smoker, np.full(len(cells), 100.0), deaths) is not None) == single
