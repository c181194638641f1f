"""Loading the book: what is rejected, and how often its rows are shuffled."""

from __future__ import annotations

from lifebook.sources.loaders import KEY_CONFLICT, UNKNOWN_POLICY, load_claims, load_policies
from lifebook.sources.schemas import RAW_SCHEMAS


def _load(spark, rows):
    details = ("A", 40, "Male", 0, 100.0)
    return load_policies(spark.createDataFrame([(p, *details, premium, "Standard", None) for p, premium in rows],
                                               RAW_SCHEMAS["policies"]))


def test_rejected_rows_are_listed_once_and_shuffled_once(spark, capsys):
    nan = float("nan")
    load = _load(spark, [("P", 1.0), ("P", 1.0), ("Q", 1.0), ("Q", 2.0), ("Q", 2.0), ("Q", nan), ("Q", nan), ("R", -1.0),
                         ("R", -1.0), (None, 1.0), (None, 1.0), (None, 2.0)])
    capsys.readouterr()
    load.rejected.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert [r.policy_id for r in load.valid.collect()] == ["P"]
    found = sorted((str(r.policy_id), str(r.annual_premium), sorted(r.rules)) for r in load.rejected.collect())
    assert found == [("None", "1.0", ["not_null:policy_id"]), ("None", "2.0", ["not_null:policy_id"]),
                     ("Q", "1.0", [KEY_CONFLICT]), ("Q", "2.0", [KEY_CONFLICT]),
                     ("Q", "nan", ["domain:annual_premium", KEY_CONFLICT]), ("R", "-1.0", ["domain:annual_premium"])]


def test_results_of_a_load_share_one_judgement(spark, capsys):
    rows = [("C1", "P", 1.0, "2024-01-01", 1, "2024-01-02"), ("C1", "P", 1.0, "2024-01-01", 1, "2024-01-02"),
            ("C1", "P", 2.0, "2024-01-01", 1, "2024-01-03"), ("C2", "Q", 1.0, "2024-01-01", 1, "2024-01-02")]
    claims = spark.createDataFrame(rows, "claim_id string, policy_id string, claim_amount double, accident_date string, "
                                         "report_delay_days int, received_at string")
    claims = claims.withColumn("received_at", claims.received_at.cast("timestamp"))
    load = load_claims(claims, spark.createDataFrame([("P",)], "policy_id string")).once("claims")
    capsys.readouterr()
    load.valid.explain()
    load.rejected.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert load.different_rows() == 3
    assert [(r.claim_id, r.claim_amount) for r in load.valid.collect()] == [("C1", 2.0)]
    assert [(r.claim_id, r.rules) for r in load.rejected.collect()] == [("C2", [UNKNOWN_POLICY])]
