"""Shared fixtures: one local Spark session, test-data folders and a DuckDB runner."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

FEEDS = ("mortality_life_table", "policies", "claims", "deaths", "policy_submissions", "policy_deletions",
         "policy_terms", "death_notices")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="lifebook-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    from lifebook.session import RECOMMENDED_CONF

    builder = (SparkSession.builder.master("local[4]").appName("lifebook-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.lifebook.warehouse", str(scratch / "warehouse")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the feeds of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in FEEDS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "quantize"):
        return float(v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return a == b
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, names, expected, rel=1e-9, abs_=1e-9, key_cols=None):
    """Compare a Spark DataFrame with DuckDB rows, ignoring order.

    Doubles compare within a relative tolerance: summation order differs
    between engines.  Rows are matched after sorting on the key columns
    (default: every non-float column).
    """
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows against {len(exp)}"
    if key_cols is None:
        sample = got[0] if got else ()
        key_idx = [i for i, v in enumerate(sample) if not isinstance(v, float)]
    else:
        key_idx = [names.index(k) for k in key_cols]
    got.sort(key=lambda r: _sort_key([r[i] for i in key_idx]))
    exp.sort(key=lambda r: _sort_key([r[i] for i in key_idx]))
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b, rel, abs_) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
