"""The replay of a small book, worked out by hand."""

from __future__ import annotations

from datetime import datetime

from lifebook.operators.book import BOOK_COLUMNS
from lifebook.operators.history import as_of, book_events, replay, untouched


def _day(n, hour=0):
    return datetime(2025, 1, n, hour)


def _history(spark, book=(), rated=(), claims=(), deletions=()):
    fields = "holder_name string, holder_age int, holder_gender string, is_smoker boolean, sum_assured double, " \
             "annual_premium double, risk_class string, status string"

    def details(total, status="Active"):
        return ("A", 40, "Male", False, float(total), 10.0, "Standard", status)
    frames = (
        spark.createDataFrame([(p, *details(total, status)) for p, total, status in book], f"policy_id string, {fields}"),
        spark.createDataFrame([(p, n, at, *details(total)) for p, n, at, total in rated],
                              f"policy_id string, submission_id long, submitted_at timestamp, {fields}"),
        spark.createDataFrame(list(claims), "policy_id string, received_at timestamp"),
        spark.createDataFrame(list(deletions), "policy_id string, requested_at timestamp"))
    return replay(book_events(*frames))


def _periods(history):
    return [(r.policy_id, r.version, r.valid_from, r.valid_to, r.sum_assured, r.status)
            for r in history.orderBy("policy_id", "version").collect()]


def test_policy_is_changed_claimed_deleted_and_added_anew(spark):
    history = _history(spark, book=[("P", 100, None)],
                       rated=[("P", 1, _day(2), 200), ("P", 2, _day(8), 300)],
                       claims=[("P", _day(4)), ("P", _day(7)), ("P", _day(9))], deletions=[("P", _day(6)), ("P", _day(7))])
    assert _periods(history) == [
        ("P", 1, None, _day(2), 100.0, None), ("P", 2, _day(2), _day(4), 200.0, None),
        ("P", 3, _day(4), _day(6), 200.0, "Claimed"),
        ("P", 4, _day(8), _day(9), 300.0, "Active"), ("P", 5, _day(9), None, 300.0, "Claimed")]
    assert as_of(history, _day(7)).count() == 0
    book = as_of(history, _day(8)).collect()
    assert len(book) == 1 and book[0].sum_assured == 300.0 and tuple(book[0].asDict()) == BOOK_COLUMNS
    assert as_of(history, datetime(2000, 1, 1)).first().sum_assured == 100.0


def test_events_of_one_instant_count_together(spark):
    history = _history(spark, book=[("P", 100, "Active")],
                       rated=[("P", 2, _day(2), 300), ("P", 1, _day(2), 200), ("Q", 3, _day(3), 100), ("P", 4, _day(5), 300)],
                       claims=[("P", _day(2)), ("Q", _day(4))], deletions=[("Q", _day(3)), (None, _day(3))])
    assert _periods(history) == [("P", 1, None, _day(2), 100.0, "Active"), ("P", 2, _day(2), None, 300.0, "Claimed")]


def test_claims_count_only_for_policies_of_the_opening_book(spark):
    history = _history(spark, rated=[("N", 1, _day(1), 100)], claims=[("N", _day(2)), (None, _day(2))])
    assert _periods(history) == [("N", 1, _day(1), None, 100.0, "Active")]
    assert _history(spark).count() == 0


def test_policy_without_events_keeps_its_opening_entry(spark):
    history = _history(spark, book=[("P", 100, None), ("Q", 200, "Expired")])
    alone = untouched(as_of(history, _day(1)))
    assert alone.columns == history.columns and alone.dtypes == history.dtypes
    assert _periods(alone) == _periods(history) == [("P", 1, None, None, 100.0, None), ("Q", 1, None, None, 200.0, "Expired")]
