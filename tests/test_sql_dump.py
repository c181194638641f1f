"""The written SQL script."""

from __future__ import annotations

import gzip

from lifebook.sources.sql_dump import write_sql_dump


def test_dump_is_compressed_and_in_block_order(spark, tmp_path):
    lines = spark.createDataFrame([("third", 2, "a"), ("second", 1, "b"), ("first", 1, "a")], "line string, block int, key string")
    write_sql_dump(lines, str(tmp_path / "dump"))
    parts = sorted((tmp_path / "dump").glob("part-*"))
    assert "".join(gzip.decompress(p.read_bytes()).decode() for p in parts) == "first\nsecond\nthird\n"
