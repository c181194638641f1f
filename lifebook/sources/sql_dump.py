"""Export of the validated tables as SQL insert lines for a relational database.

Numbers are rendered with ``format_number`` and a plain decimal pattern,
which rounds from the exact binary value of the double (ties to even), so
``qx`` 0.0078125 becomes 0.007812 and 1.005 at two decimals becomes 1.00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIFE_TABLE_COLUMNS = ("age", "gender", "is_smoker", "qx", "ex")
POLICY_COLUMNS = ("policy_id", "holder_name", "holder_age", "holder_gender", "is_smoker", "sum_assured",
                  "annual_premium", "risk_class", "status")
CLAIM_COLUMNS = ("claim_id", "policy_id", "claim_amount", "accident_date", "report_delay_days")


def sql_text(c) -> F.Column:
    """A quoted SQL string literal with inner quotes doubled, or NULL."""
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'")))


def sql_fixed(c, decimals: int) -> F.Column:
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.call_function("format_number", c, F.lit(pattern)))


def sql_int(c) -> F.Column:
    return F.when(c.isNull(), F.lit("NULL")).otherwise(c.cast("string"))


def sql_flag(c) -> F.Column:
    return F.when(c.isNull(), F.lit("NULL")).when(c.cast("boolean"), F.lit("1")).otherwise(F.lit("0"))


def sql_date(c) -> F.Column:
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'")))


def _insert(table: str, columns, values) -> F.Column:
    head = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("
    return F.concat(F.lit(head), F.concat_ws(", ", *values), F.lit(");"))


def export_sql_lines(life: DataFrame, book: DataFrame, claims: DataFrame) -> DataFrame:
    """(table_name, line, block, key) rows; sort by block then key to get the dump order."""
    c = F.col
    life_lines = life.select(
        F.lit("mortality_life_table").alias("table_name"),
        _insert("mortality_life_table", LIFE_TABLE_COLUMNS,
                [sql_int(c("age")), sql_text(c("gender")), sql_flag(c("is_smoker")), sql_fixed(c("qx"), 6),
                 sql_fixed(c("ex"), 1)]).alias("line"),
        F.lit(1).alias("block"),
        F.format_string("%s|%s|%011d", c("gender"), c("is_smoker").cast("int").cast("string"), c("age")).alias("key"))
    book_lines = book.select(
        F.lit("policies").alias("table_name"),
        _insert("policies", POLICY_COLUMNS,
                [sql_text(c("policy_id")), sql_text(c("holder_name")), sql_int(c("holder_age")),
                 sql_text(c("holder_gender")), sql_flag(c("is_smoker")), sql_fixed(c("sum_assured"), 2),
                 sql_fixed(c("annual_premium"), 2), sql_text(c("risk_class")), sql_text(c("status"))]).alias("line"),
        F.lit(2).alias("block"), c("policy_id").alias("key"))
    claim_lines = claims.select(
        F.lit("claims").alias("table_name"),
        _insert("claims", CLAIM_COLUMNS,
                [sql_text(c("claim_id")), sql_text(c("policy_id")), sql_fixed(c("claim_amount"), 2),
                 sql_date(c("accident_date")), sql_int(c("report_delay_days"))]).alias("line"),
        F.lit(3).alias("block"), c("claim_id").alias("key"))
    updates = claims.select(
        F.lit("policies").alias("table_name"),
        F.concat(F.lit("UPDATE policies SET status = 'Claimed' WHERE policy_id = "), sql_text(c("policy_id")),
                 F.lit(";")).alias("line"),
        F.lit(4).alias("block"), c("claim_id").alias("key"))
    return life_lines.unionByName(book_lines).unionByName(claim_lines).unionByName(updates)


def write_sql_dump(lines: DataFrame, path: str) -> None:
    """Write the lines as one text output, blocks in order (a distributed sort).

    The lines repeat the statement and column names, so they are written as
    gzip, about a sixth of the plain text; ``zcat part-*`` gives the script.
    """
    lines.orderBy("block", "key").select("line").write.mode("overwrite").text(path, compression="gzip")
