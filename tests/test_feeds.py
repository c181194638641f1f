"""Replaced feeds, rows without a key, appended batches and interrupted publishing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyarrow import parquet

from lifebook.plans import claim_jobs, new_business, rebuild
from lifebook.sources import loaders, storage
from lifebook.streaming import submissions_feed


def test_replaced_feed_is_read_again(spark, sf0001, scratch):
    folder = scratch / "replaced"
    for table in ("policy_submissions", "policies", "mortality_life_table"):
        folder.mkdir(exist_ok=True)
        (folder / f"{table}.parquet").write_bytes(open(f"{sf0001}/{table}.parquet", "rb").read())
    feed = folder / "policy_submissions.parquet"
    whole = feed.read_bytes()
    table = parquet.read_table(feed)
    parquet.write_table(table.slice(0, table.num_rows // 2), feed)
    first = submissions_feed.submissions_stream_rate(spark, str(folder)).count()
    feed.write_bytes(whole)
    second = submissions_feed.submissions_stream_rate(spark, str(folder)).count()
    assert first < second == new_business.rate_new_business(spark, str(folder)).count()


def test_rows_without_a_key_do_not_conflict(spark):
    columns = "policy_id string, holder_name string, holder_age int, holder_gender string, is_smoker int, sum_assured double, " \
              "annual_premium double, risk_class string, status string"
    rows = [(None, name, 40, "Male", 0, 1000.0, 10.0, "Standard", "Active") for name in ("A", "B")]
    rejected = loaders.load_policies(spark.createDataFrame(rows, columns)).rejected.collect()
    assert len(rejected) == 2
    assert all(loaders.KEY_CONFLICT not in r.rules for r in rejected)


def test_publishing_replaces_the_marker(spark, scratch):
    root = str(scratch / "published")
    for n in (1, 2):
        storage.replace_table(spark.range(n), root, "numbers")
        assert storage.read_table(spark, root, "numbers").count() == n


def _copied(source, folder, *tables):
    folder.mkdir(exist_ok=True)
    for table in tables:
        (folder / f"{table}.parquet").write_bytes(open(f"{source}/{table}.parquet", "rb").read())
    return folder


def _files(root, name):
    return {p: p.stat().st_mtime_ns for p in root.glob(f"{name}/v-*/**/*.parquet")}


def test_new_business_is_appended_once_and_leaves_earlier_files(spark, sf0001, scratch):
    folder = _copied(sf0001, scratch / "appended", "policy_submissions", "policies")
    feed = folder / "policy_submissions.parquet"
    requests = parquet.read_table(feed)
    half = requests.num_rows // 2
    root = Path(storage.warehouse(spark))
    parquet.write_table(requests.slice(0, half), feed)
    first = new_business.append_new_business(spark, str(folder)).count()
    before = _files(root, "policies")
    assert new_business.append_new_business(spark, str(folder)).count() == first and _files(root, "policies") == before
    parquet.write_table(requests.slice(half), feed)  # the next day's batch
    second = new_business.append_new_business(spark, str(folder))
    after = _files(root, "policies")
    assert second.count() > first and before.items() < after.items()
    assert second.select("policy_id").distinct().count() == second.count()


def test_claims_for_deaths_are_appended_once(spark, sf0001, scratch):
    folder = _copied(sf0001, scratch / "deaths", "deaths", "policies", "claims")
    root = Path(storage.warehouse(spark))
    first = sorted(map(tuple, claim_jobs.book_update_from_deaths(spark, str(folder)).collect()))
    before = _files(root, "claims")
    assert sorted(map(tuple, claim_jobs.book_update_from_deaths(spark, str(folder)).collect())) == first
    assert _files(root, "claims") == before


def test_failed_rebuild_keeps_all_tables(spark, sf0001, scratch):
    folder = _copied(sf0001, scratch / "rebuilt", "mortality_life_table", "policies", "claims", "policy_terms")
    root = storage.warehouse(spark)
    for row in rebuild.rebuild_all_tables(spark, str(folder)).collect():
        assert row.rows_read == row.repeated_rows + row.superseded_rows + row.rejected_rows + row.loaded_rows
        assert storage.read_together(spark, root, rebuild.TABLES, row.table_name).count() == row.loaded_rows
    kept = storage.read_together(spark, root, rebuild.TABLES, "policies").count()
    (folder / "policy_terms.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        rebuild.rebuild_all_tables(spark, str(folder))
    assert storage.read_together(spark, root, rebuild.TABLES, "policies").count() == kept
