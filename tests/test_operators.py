"""Operators on small hand-built tables: hand-computed values, edge cases,
invariants, output order and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lifebook.functions import columns as C
from lifebook.operators import experience as E
from lifebook.operators import mortality as M
from lifebook.plans import reports as R
from lifebook.sources import loaders

LIFE_SCHEMA = "age int, gender string, is_smoker int, qx double, ex double"
POLICY_SCHEMA = ("policy_id string, holder_name string, holder_age int, holder_gender string, is_smoker int, "
                 "sum_assured double, annual_premium double, risk_class string, status string")


def _life(spark, rows):
    return loaders.valid_life_table(spark.createDataFrame(rows, LIFE_SCHEMA))


def _book(spark, rows):
    return loaders.valid_book(spark.createDataFrame(rows, POLICY_SCHEMA))


def _policy(pid, age=40, gender="Male", smoker=0, s=100000.0, premium=500.0, risk="Standard", status="Active"):
    return (pid, f"Holder {pid}", age, gender, smoker, s, premium, risk, status)


# ------------------------------------------------------------ hand-computed reports

def test_survival_report_by_hand(spark):
    # one segment, ages 25..27 plus age 28 so that 26 also has a full term
    life = _life(spark, [(25, "Female", 0, 0.001, 60.0), (26, "Female", 0, 0.002, 59.0),
                         (27, "Female", 0, 0.004, 58.0), (28, "Female", 0, 0.008, 57.0)])
    rows = R.survival_report_of(life, ages=(25, 26, 27)).collect()
    assert [r.starting_age for r in rows] == [25, 26]  # 27 lacks ages 28..29
    r = rows[0]
    assert (r.gender, r.smoking_status) == ("Female", "Non-Smoker")
    assert (r.px, r.p_x_plus_1, r.p_x_plus_2) == (0.999, 0.998, 0.996)
    assert r.cumulative_3_px == round(0.999 * 0.998 * 0.996, 5)


def test_term_pricing_report_by_hand(spark):
    life = _life(spark, [(45, "Male", 1, 0.01, 30.0), (46, "Male", 1, 0.02, 29.0), (47, "Male", 1, 0.03, 28.0)])
    r = R.term_pricing_report_of(life, ages=(45,)).collect()[0]
    v = 1 / 1.04
    e1, e2, e3 = v * 0.01, v ** 2 * 0.99 * 0.02, v ** 3 * 0.99 * 0.98 * 0.03
    assert (r.issue_age, r.smoking_status) == (45, "Smoker")
    assert (r.epv_year_1, r.epv_year_2, r.epv_year_3) == (round(e1, 6), round(e2, 6), round(e3, 6))
    assert math.isclose(r.net_single_premium_100k, round(100000 * (e1 + e2 + e3), 2), abs_tol=1e-9)


def test_actual_vs_expected_by_hand(spark):
    life = _life(spark, [(30, "Male", 0, 0.01, 50.0), (50, "Female", 1, 0.1, 20.0)])
    book = _book(spark, [_policy("POL-1", 30, s=1000.0), _policy("POL-2", 30, s=3000.0, status="Claimed"),
                         _policy("POL-3", 50, "Female", 1, s=2000.0, risk="Substandard"),
                         _policy("POL-4", 31, s=5000.0)])  # no cell: dropped by the inner join
    rows = {r.age_cohort: r for r in E.actual_vs_expected(book, life).collect()}
    a = rows["20-34"]
    assert (a.total_policies, a.actual_deaths, a.actual_claim_total) == (2, 1, 3000.0)
    assert a.expected_claim_total == round(0.01 * 4000, 2)
    assert a.std_dev_expected == round(math.sqrt((1000 ** 2 + 3000 ** 2) * 0.01 * 0.99), 2)
    b = rows["50-64"]
    assert (b.total_policies, b.actual_deaths, b.expected_deaths) == (1, 0, 0.1)
    assert b.std_dev_expected == round(math.sqrt(2000 ** 2 * 0.1 * 0.9), 2)


def test_loading_margin_is_a_mean_of_ratios(spark):
    life = _life(spark, [(40, "Male", 0, 0.001, 45.0)])
    book = _book(spark, [_policy("POL-1", s=100000.0, premium=200.0), _policy("POL-2", s=100000.0, premium=1000.0)])
    r = E.loading_report(book, life).collect()[0]
    net = 100.0
    assert r.avg_net_pure_premium == net and r.avg_office_premium == 600.0
    assert r.loading_margin_percentage == round(((200 - net) / 200 + (1000 - net) / 1000) / 2 * 100, 1)


# ------------------------------------------------------------ edge cases

def test_ages_18_and_19_fall_in_the_oldest_band(spark):
    df = spark.createDataFrame([(18,), (19,), (20,), (34,), (35,), (64,), (65,), (None,)], "a int")
    got = [r[0] for r in df.select(C.age_cohort("a")).collect()]
    assert got == ["65+", "65+", "20-34", "20-34", "35-49", "50-64", "65+", "65+"]


def test_premium_rounds_half_to_even_and_reports_half_away(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [2.0, 4.0, -2.0]
    assert [r[0] for r in df.select(F.round("x", 0)).collect()] == [3.0, 4.0, -3.0]


def test_parametric_rate_keeps_a_missing_age_missing(spark):
    df = spark.createDataFrame([(None, "Male", 1), (18, "Male", 1), (18, "Female", 0)], "a int, g string, s int")
    got = [r[0] for r in df.select(C.parametric_qx("a", "g", "s")).collect()]
    assert got[0] is None
    assert got[1] == 0.00035 * 1.2 * 2.3 and got[2] == 0.00035


def test_loader_rejects_bad_values_and_key_conflicts(spark):
    raw = spark.createDataFrame([
        _policy("POL-1"), _policy("POL-1"),                      # exact repeat: loads once
        _policy("POL-2", premium=500.0), _policy("POL-2", premium=501.0),  # conflict: both rejected
        _policy("POL-3", smoker=2),                              # smoker flag outside 0/1
        _policy("POL-4", s=float("nan")),                        # NaN is not positive
        _policy("POL-5", age=81),                                # outside the age range
        _policy("POL-6", status=None),                           # status may be null
        _policy("POL-7", gender="male"),                         # text compares exactly
        _policy(None),                                           # null key
    ], POLICY_SCHEMA)
    result = loaders.load_policies(raw)
    assert sorted(r.policy_id for r in result.valid.collect()) == ["POL-1", "POL-6"]
    rules = {(r.policy_id, r.annual_premium): set(r.rules) for r in result.rejected.collect()}
    assert rules[("POL-2", 500.0)] == {"key_conflict"} and rules[("POL-2", 501.0)] == {"key_conflict"}
    assert rules[("POL-3", 500.0)] == {"domain:is_smoker"}
    assert rules[("POL-4", 500.0)] == {"domain:sum_assured"}
    assert rules[("POL-5", 500.0)] == {"domain:holder_age"}
    assert rules[("POL-7", 500.0)] == {"domain:holder_gender"}
    assert rules[(None, 500.0)] == {"not_null:policy_id"}


def test_exact_dates_only(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2025",), ("2024-3-5",), ("2025-02-30",), (" 2024-01-01",),
                                (None,)], "t string")
    got = [r[0] for r in df.select(C.exact_date("t")).collect()]
    assert str(got[0]) == "2024-02-29" and got[1:] == [None] * 5


def test_term_needs_every_age(spark):
    # a gap at 27: start 25 lacks 27, start 26 lacks 27; 28..30 is complete
    life = _life(spark, [(a, "Male", 0, 0.01, 40.0) for a in (25, 26, 28, 29, 30)])
    assert [r.age for r in M.survival_probabilities(life, 3).collect()] == [28]
    with pytest.raises(ValueError):
        M.survival_probabilities(life, 0)


def test_empty_book_gives_empty_reports(spark):
    life = _life(spark, [(40, "Male", 0, 0.01, 40.0)])
    book = _book(spark, [])
    assert E.actual_vs_expected(book, life).count() == 0
    assert E.loading_report(book, life).count() == 0


# ------------------------------------------------------------ invariants

def test_deferred_mortality_and_survival_sum_to_one(spark, sf001):
    from lifebook.plans.inputs import life_table

    life = life_table(spark, sf001)
    n = 5
    dead = M.deferred_mortality(life, n).groupBy(*M.CELL).agg(F.sum("deferred_qx").alias("d"))
    both = dead.join(M.survival_probabilities(life, n), list(M.CELL))
    worst = both.agg(F.max(F.abs(F.col("d") + F.col("npx") - 1.0))).first()[0]
    assert both.count() > 0 and worst < 1e-12


def test_zero_interest_premium_is_sum_assured_times_death_probability(spark, sf001):
    from lifebook.plans.inputs import life_table

    life = life_table(spark, sf001)
    nsp = M.term_assurance_nsp(life, 3, 0.0, 1000.0)
    both = nsp.join(M.survival_probabilities(life, 3), list(M.CELL))
    worst = both.agg(F.max(F.abs(F.col("nsp") - 1000.0 * (1.0 - F.col("npx"))))).first()[0]
    assert worst < 1e-9


def test_cohort_counts_sum_to_matched_policies(spark, sf001):
    from lifebook.plans import book_jobs

    total = R.actual_vs_expected(spark, sf001).agg(F.sum("total_policies")).first()[0]
    assert total == book_jobs.mortality_lookup_join(spark, sf001).count()


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = R.actual_vs_expected(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = R.actual_vs_expected(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.age_cohort for r in few] == [r.age_cohort for r in many]
    for a, b in zip(few, many):
        for x, y in zip(a, b):
            assert x == y or math.isclose(x, y, abs_tol=0.011)


# ------------------------------------------------------------ order

def test_report_order(spark, sf001):
    surv = R.survival_report(spark, sf001).collect()
    keys = [(r.starting_age, r.smoking_status == "Smoker", r.gender) for r in surv]
    assert keys == sorted(keys)
    loading = R.loading_report(spark, sf001).collect()
    margins = [r.loading_margin_percentage for r in loading]
    assert margins == sorted(margins, reverse=True)
    cohorts = [r.age_cohort for r in R.actual_vs_expected(spark, sf001).collect()]
    assert cohorts == sorted(cohorts)


# ------------------------------------------------------------ plan shape

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [R.actual_vs_expected, R.loading_report])
def test_reports_broadcast_the_life_table_and_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
