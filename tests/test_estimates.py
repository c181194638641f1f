"""Jobs whose result is an estimate or a fit, checked against exact answers.

The approximate quantiles and distinct counts are checked against the exact
values DuckDB computes over the same validated tables: every returned
quantile must be a value of its group whose rank lies within the promised
error of the exact rank, and every distinct count within its relative error.

The mortality graduation is checked against a brute-force maximiser of the
same likelihood (a profile search: bisection for the base at each growth,
golden-section search over the growth), on the stored tables and on a small
book built here.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pytest

from conftest import duckdb_rows
from lifebook.operators.graduation import mortality_graduation as fit_graduation
from lifebook.plans import book_jobs as B
from lifebook.plans import claim_jobs as C
from lifebook.plans.inputs import VALID_INPUTS_SQL


def _groups(folder: str, select_sql: str) -> dict:
    """{group: sorted values} from ``SELECT group, value ...`` over the validated tables."""
    _, rows = duckdb_rows(folder, VALID_INPUTS_SQL + select_sql)
    out: dict = {}
    for g, v in rows:
        out.setdefault(g, []).append(v)
    return {g: sorted(vs) for g, vs in out.items()}


def _rank_ok(values: list, got, p: float, slack: float) -> bool:
    """``got`` occurs in ``values`` (sorted) at a rank within ``slack`` of ceil(p * n)."""
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = max(1, math.ceil(p * n))
    # tied values occupy ranks lo+1 .. hi (1-based); any of them is acceptable
    return lo + 1 - slack <= target <= hi + slack


def test_report_delay_quantiles_within_rank_error(spark, sf001):
    exact = _groups(sf001, "SELECT year(accident_date), report_delay_days FROM valid_claims")
    rows = C.approx_report_delay_quantiles(spark, sf001).collect()
    assert C.approx_report_delay_quantiles(spark, sf001).columns == [
        "accident_year", "claim_count", "p50", "p90", "p99"]
    assert {r.accident_year for r in rows} == set(exact)
    for r in rows:
        values = exact[r.accident_year]
        assert r.claim_count == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, p, 0.01 * len(values)), (r.accident_year, p, got)


def test_sum_assured_quantiles_within_rank_error(spark, sf001):
    exact = _groups(sf001, "SELECT risk_class, sum_assured FROM valid_book")
    rows = B.approx_sum_assured_quantiles(spark, sf001).collect()
    assert {r.risk_class for r in rows} == set(exact)
    for r in rows:
        values = exact[r.risk_class]
        assert r.policy_count == len(values)
        for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, got, p, 0.01 * len(values)), (r.risk_class, p, got)


def test_distinct_claimants_within_relative_error(spark, sf001):
    _, rows = duckdb_rows(sf001, VALID_INPUTS_SQL + """
        SELECT date_trunc('month', accident_date)::DATE, count(DISTINCT policy_id) FROM valid_claims GROUP BY 1""")
    exact = dict(rows)
    got = {r.month: r.claimed_policies for r in C.approx_distinct_claimants(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


# ------------------------------------------------------------ graduation

def _profile_base(a, e, d, c):
    """Best log base for a fixed growth: the root of the score in b, by bisection."""
    upper = -float(np.max(c * a)) - 1e-15  # q < 1 at every age present

    def score(b):
        q = np.exp(b + c * a)
        return float(np.sum(d - (e - d) * q / (1.0 - q)))

    lo, hi = upper - 1.0, upper
    while score(lo) < 0:
        lo -= 2 * (upper - lo)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if score(mid) > 0:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _loglik(a, e, d, b, c):
    eta = b + c * a
    return float(np.sum(d * eta + (e - d) * np.log1p(-np.exp(eta))))


def brute_force_fit(age, exposed, deaths, base_age=18):
    """(base, growth) maximising the binomial likelihood, by a profile search."""
    a = np.asarray(age, float) - base_age
    e = np.asarray(exposed, float)
    d = np.asarray(deaths, float)

    def profile(c):
        return _loglik(a, e, d, _profile_base(a, e, d, c), c)

    grid = np.linspace(-1.0, 1.0, 401)
    best = int(np.argmax([profile(c) for c in grid]))
    lo, hi = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    ratio = (math.sqrt(5) - 1) / 2
    x1, x2 = hi - ratio * (hi - lo), lo + ratio * (hi - lo)
    f1, f2 = profile(x1), profile(x2)
    for _ in range(200):
        if f1 < f2:
            lo, x1, f1 = x1, x2, f2
            x2 = lo + ratio * (hi - lo)
            f2 = profile(x2)
        else:
            hi, x2, f2 = x2, x1, f1
            x1 = hi - ratio * (hi - lo)
            f1 = profile(x1)
    c = 0.5 * (lo + hi)
    return math.exp(_profile_base(a, e, d, c)), c


def _check_fits(fits, cells):
    for seg, (age, exposed, deaths) in cells.items():
        base, growth = brute_force_fit(age, exposed, deaths)
        got = fits[seg]
        assert got["policies"] == sum(exposed) and got["deaths"] == sum(deaths)
        assert math.isclose(got["base"], base, rel_tol=1e-4), (seg, got["base"], base)
        assert math.isclose(got["growth"], growth, rel_tol=1e-4), (seg, got["growth"], growth)


def test_graduation_matches_brute_force_on_stored_tables(spark, sf001):
    _, rows = duckdb_rows(sf001, VALID_INPUTS_SQL + """,
        dead AS (SELECT DISTINCT policy_id FROM valid_claims)
        SELECT holder_gender, is_smoker, holder_age, count(*) AS e, count(dead.policy_id) AS d
        FROM valid_book LEFT JOIN dead USING (policy_id)
        GROUP BY ALL ORDER BY holder_age""")
    cells: dict = {}
    for g, s, age, e, d in rows:
        cells.setdefault((g, bool(s)), ([], [], []))
        for lst, v in zip(cells[(g, bool(s))], (age, e, d)):
            lst.append(v)
    cells = {k: v for k, v in cells.items() if sum(v[2]) > 0 and len(set(v[0])) >= 2}
    fits = {(r.gender, r.is_smoker): r.asDict() for r in C.mortality_graduation(spark, sf001).collect()}
    assert set(fits) == set(cells)
    _check_fits(fits, cells)


def test_graduation_on_a_small_built_book(spark):
    """A hand-built book: two fitted segments, one with no death and one with a single age."""
    book, claims = [], []
    n = 0

    def add(gender, smoker, age, policies, dead):
        nonlocal n
        for k in range(policies):
            n += 1
            pid = f"POL-{n}"
            book.append((pid, age, gender, smoker))
            if k < dead:
                claims.append((pid,))
                if k == 0:
                    claims.append((pid,))  # a second claim on one policy counts once

    for age, e, d in ((20, 40, 1), (30, 50, 2), (45, 30, 3), (60, 25, 6), (75, 10, 5)):
        add("Male", True, age, e, d)
    for age, e, d in ((25, 60, 0), (50, 40, 2), (70, 20, 4)):
        add("Female", False, age, e, d)
    for age, e in ((30, 20), (60, 15)):
        add("Female", True, age, e, 0)  # no death: no fit
    add("Male", False, 40, 30, 3)  # one distinct age: no fit
    book_df = spark.createDataFrame(book, "policy_id string, holder_age int, holder_gender string, is_smoker boolean")
    claims_df = spark.createDataFrame(claims, "policy_id string")
    fits = {(r.gender, r.is_smoker): r.asDict() for r in fit_graduation(book_df, claims_df).collect()}
    assert set(fits) == {("Male", True), ("Female", False)}
    _check_fits(fits, {
        ("Male", True): ([20, 30, 45, 60, 75], [40, 50, 30, 25, 10], [1, 2, 3, 6, 5]),
        ("Female", False): ([25, 50, 70], [60, 40, 20], [0, 2, 4]),
    })


# ------------------------------------------------------------ run_all_reports

def test_run_all_reports_writes_every_report(spark, sf001, scratch):
    from lifebook.plans import reports as R
    from lifebook.sources.storage import read_table

    target = str(scratch / "reports-run")
    got = {r.report: r.row_count for r in R.run_all_reports(spark, sf001, target).collect()}
    assert set(got) == set(R.REPORTS)
    for name, job in R.REPORTS.items():
        assert got[name] == job(spark, sf001).count()
        assert read_table(spark, target, name).count() == got[name]


def test_run_all_reports_fails_when_a_report_fails(spark, scratch):
    from lifebook.plans import reports as R

    with pytest.raises(Exception):
        R.run_all_reports(spark, str(scratch / "no-such-tables"), str(scratch / "reports-failed"))
