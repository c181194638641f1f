"""Death notices and claims that arrive in pieces, in any order and with restarts."""

from __future__ import annotations

import random

import pytest
from pyarrow import parquet

from conftest import assert_same_rows, duckdb_rows
from lifebook.streaming import deaths_feed as D
from lifebook.streaming.claims_feed import claim_feed, fixed_book


@pytest.mark.parametrize("first", ["death_notices", "claims"])
def test_pieces_and_restarts_change_nothing(spark, sf0001, scratch, first):
    """One feed runs ahead of the other, rows come shuffled, and the job stops after every delivery."""
    home = scratch / f"deaths_{first}"
    root, book = str(home / "out"), fixed_book(spark, sf0001)
    feeds = {name: home / name for name in ("death_notices", "claims")}
    pieces = []
    for name, folder in feeds.items():
        folder.mkdir(parents=True)
        table = parquet.read_table(f"{sf0001}/{name}.parquet")
        rows = list(range(table.num_rows))
        random.Random(5).shuffle(rows)
        pieces += [(name != first and n > 0, n, name, table.take(rows[n::3])) for n in range(3)]
    listed = []
    for _, n, name, piece in sorted(pieces, key=lambda p: p[:3]):
        parquet.write_table(piece, feeds[name] / f"{n}.parquet")
        for query in D.run_unclaimed_deaths(spark, D.notice_feed(spark, str(feeds["death_notices"]), 1),
                                            claim_feed(spark, str(feeds["claims"]), 1), book, root):
            query.awaitTermination()
        listed.append(D.unclaimed_deaths(spark, root).count())
    assert any(listed[:-1])  # deaths are listed while the feeds still run
    names, rows = duckdb_rows(sf0001, D.UNCLAIMED_DEATHS_SQL)
    assert rows
    assert_same_rows(D.unclaimed_deaths(spark, root), names, rows, rel=0.0, abs_=0, key_cols=["policy_id"])
    notices = duckdb_rows(sf0001, "SELECT count(*) FROM death_notices")[1][0][0]
    assert 0 < spark.read.parquet(f"{root}/notices_quarantine").count() < notices
