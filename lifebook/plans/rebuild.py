"""One run that rebuilds the life table, book, claim log and contract register from their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifebook.plans.inputs import VALID_INPUTS_SQL, raw
from lifebook.plans.term_jobs import VALID_TERMS_SQL
from lifebook.sources import loaders
from lifebook.sources.storage import replace_together, warehouse

TABLES = "rebuilt"


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four feeds, publish their tables and quarantines together, and account for every row read.

    Per feed, its rows are repeated, superseded by a later version, rejected or
    loaded.  The tables are published in one step after all are written, so a
    failed load raises its error and leaves the previous ones in place.  Loaded
    and rejected rows are counted as they are written.
    """
    feeds = {name: raw(spark, data_dir, name) for name in ("mortality_life_table", "policies", "claims", "policy_terms")}
    policies = loaders.load_policies(feeds["policies"]).once("policies")
    loads = {"mortality_life_table": loaders.load_life_table(feeds["mortality_life_table"]).once("life_table"),
             "policies": policies,
             "claims": loaders.load_claims(feeds["claims"], policies.valid).once("claims"),
             "policy_terms": loaders.load_terms(feeds["policy_terms"], policies.valid).once("terms")}
    tables = {name: load.valid for name, load in loads.items()}
    quarantines = {f"{name}_quarantine": load.rejected for name, load in loads.items()}
    written = replace_together(tables | quarantines, warehouse(spark), TABLES)
    rows = []
    for name, feed in feeds.items():
        read, loaded, rejected = feed.count(), written[name], written[f"{name}_quarantine"]
        different = loads[name].different_rows()
        rows.append((name, read, read - different, different - loaded - rejected, rejected, loaded))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, repeated_rows bigint, superseded_rows bigint, "
                                       "rejected_rows bigint, loaded_rows bigint")


def _accounts(feed: str, loaded: str, key: str = "") -> str:
    different = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))"
    current = f"(SELECT count(DISTINCT {key}) FROM {feed})" if key else different
    return f"""
SELECT '{feed}' AS table_name, count(*) AS rows_read, count(*) - {different} AS repeated_rows,
       {different} - {current} AS superseded_rows, {current} - (SELECT count(*) FROM {loaded}) AS rejected_rows,
       (SELECT count(*) FROM {loaded}) AS loaded_rows
FROM {feed}"""


# Reference SQL (DuckDB).
REBUILD_ALL_TABLES_SQL = VALID_INPUTS_SQL + VALID_TERMS_SQL.rstrip().rstrip(",") + " UNION ALL ".join([
    _accounts("mortality_life_table", "valid_life"), _accounts("policies", "valid_book"),
    _accounts("claims", "valid_claims", "claim_id"), _accounts("policy_terms", "valid_terms", "policy_id")])
