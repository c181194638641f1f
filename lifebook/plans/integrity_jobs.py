"""Integrity, reconciliation and export jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.operators import integrity as I
from lifebook.operators.book import with_default_status
from lifebook.plans.inputs import VALID_INPUTS_SQL, book, claims, life_table, raw
from lifebook.sources.schemas import STORED_TABLES
from lifebook.sources.sql_dump import export_sql_lines, write_sql_dump
from lifebook.sources.storage import materialize, warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_not_null(raw(spark, data_dir, "policies"), raw(spark, data_dir, "claims"))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_domains(raw(spark, data_dir, "policies"), raw(spark, data_dir, "claims"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_primary_key(raw(spark, data_dir, "policies"), raw(spark, data_dir, "claims"),
                               raw(spark, data_dir, "mortality_life_table"))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_foreign_key(raw(spark, data_dir, "claims"), raw(spark, data_dir, "policies"))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.integrity_report(raw(spark, data_dir, "policies"), raw(spark, data_dir, "claims"),
                              raw(spark, data_dir, "mortality_life_table"))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table as loaded (a global count always yields a row)."""
    out = None
    for table in STORED_TABLES:
        part = raw(spark, data_dir, table).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(table).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def default_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions carry no status column, so each gets the declared default."""
    return with_default_status(raw(spark, data_dir, "policy_submissions")).select("submission_id", "policy_id",
                                                                                   "status")


def export_sql_dump(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """SQL insert lines for the life table, valid book and valid claims, plus a
    status update per claim; also written as one compressed text output ``sql_dump``."""
    vb = materialize(book(spark, data_dir))
    lines = export_sql_lines(life_table(spark, data_dir), vb, materialize(claims(spark, data_dir, vb)))
    write_sql_dump(lines, target or f"{warehouse(spark)}/sql_dump")
    return lines.select("table_name", "line")


# Reference SQL (DuckDB) of the integrity and export jobs.
_POLICY_REQUIRED = ("policy_id", "holder_name", "holder_age", "holder_gender", "is_smoker", "sum_assured",
                    "annual_premium", "risk_class")
_CLAIM_REQUIRED = ("claim_id", "policy_id", "claim_amount", "accident_date", "report_delay_days")
_LIFE_REQUIRED = ("age", "gender", "is_smoker", "qx", "ex")
_EXACT_DATE_OK = ("(regexp_full_match(accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "AND try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL)")
_POLICY_RULES = {
    "holder_age": "holder_age BETWEEN 18 AND 80",
    "holder_gender": "holder_gender IN ('Male', 'Female')",
    "is_smoker": "is_smoker IN (0, 1)",
    "sum_assured": "(sum_assured > 0 AND (isfinite(sum_assured) OR isinf(sum_assured)))",
    "annual_premium": "(annual_premium > 0 AND (isfinite(annual_premium) OR isinf(annual_premium)))",
    "risk_class": "risk_class IN ('Preferred', 'Standard', 'Substandard')",
    "status": "status IN ('Active', 'Expired', 'Claimed')",
}
_CLAIM_RULES = {
    "claim_amount": "(claim_amount > 0 AND (isfinite(claim_amount) OR isinf(claim_amount)))",
    "accident_date": _EXACT_DATE_OK,
    "report_delay_days": "report_delay_days >= 0",
}
_LIFE_RULES = {
    "gender": "gender IN ('Male', 'Female')",
    "is_smoker": "is_smoker IN (0, 1)",
    "qx": "(qx BETWEEN 0 AND 1 AND (isfinite(qx) OR isinf(qx)))",
    "ex": "(ex >= 0 AND (isfinite(ex) OR isinf(ex)))",
}
_CELL_KEY = "CAST(age AS VARCHAR) || '|' || gender || '|' || CAST(is_smoker AS VARCHAR)"


def _violations_sql(table: str, key: str, required, rules, label) -> list[str]:
    out = [f"SELECT '{table}' AS table_name, {key} AS row_key, {label(c, 'not_null')} AS x FROM {table} "
           f"WHERE {c} IS NULL" for c in required]
    out += [f"SELECT '{table}' AS table_name, {key} AS row_key, {label(c, 'domain')} AS x FROM {table} "
            f"WHERE {c} IS NOT NULL AND NOT {ok}"
            for c, ok in rules.items()]
    return out


def _column_label(c, kind):
    return f"'{c}'"


def _rule_label(c, kind):
    return f"'{kind}:{c}'"


CHECK_NOT_NULL_SQL = "SELECT DISTINCT table_name, row_key, x AS column_name FROM (" + " UNION ALL ".join(
    _violations_sql("policies", "policy_id", _POLICY_REQUIRED, {}, _column_label)
    + _violations_sql("claims", "claim_id", _CLAIM_REQUIRED, {}, _column_label)) + ")"

CHECK_DOMAINS_SQL = "SELECT DISTINCT table_name, row_key, x AS column_name FROM (" + " UNION ALL ".join(
    _violations_sql("policies", "policy_id", (), _POLICY_RULES, _column_label)
    + _violations_sql("claims", "claim_id", (), _CLAIM_RULES, _column_label)) + ")"

CHECK_PRIMARY_KEY_SQL = f"""
SELECT 'policies' AS table_name, policy_id AS key_value, count(*) AS row_count FROM policies
GROUP BY policy_id HAVING policy_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'claims', claim_id, count(*) FROM claims GROUP BY claim_id HAVING claim_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'mortality_life_table', k, count(*) FROM (SELECT {_CELL_KEY} AS k FROM mortality_life_table)
GROUP BY k HAVING k IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT claim_id, policy_id FROM claims
WHERE policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)
"""

INTEGRITY_REPORT_SQL = "SELECT DISTINCT table_name, row_key, x AS rule FROM (" + " UNION ALL ".join(
    _violations_sql("policies", "policy_id", _POLICY_REQUIRED, _POLICY_RULES, _rule_label)
    + _violations_sql("claims", "claim_id", _CLAIM_REQUIRED, _CLAIM_RULES, _rule_label)
    + _violations_sql("mortality_life_table", _CELL_KEY, _LIFE_REQUIRED, _LIFE_RULES, _rule_label)
    + ["SELECT 'policies', policy_id, 'primary_key' FROM policies WHERE policy_id IS NOT NULL "
       "GROUP BY policy_id HAVING count(*) > 1",
       "SELECT 'claims', claim_id, 'primary_key' FROM claims WHERE claim_id IS NOT NULL "
       "GROUP BY claim_id HAVING count(*) > 1",
       f"SELECT 'mortality_life_table', k, 'primary_key' FROM (SELECT {_CELL_KEY} AS k FROM mortality_life_table) "
       "WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1",
       "SELECT 'claims', claim_id, 'foreign_key' FROM claims "
       "WHERE policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)"]) + ")"

LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORED_TABLES)

DEFAULT_STATUS_SQL = "SELECT submission_id, policy_id, 'Active' AS status FROM policy_submissions"


def _q(c):
    return f"CASE WHEN {c} IS NULL THEN 'NULL' ELSE '''' || replace({c}, '''', '''''') || '''' END"


def _n(c, d):
    return f"CASE WHEN {c} IS NULL THEN 'NULL' ELSE printf('%.{d}f', {c}) END"


EXPORT_SQL_DUMP_SQL = VALID_INPUTS_SQL + f"""
SELECT 'mortality_life_table' AS table_name,
       'INSERT INTO mortality_life_table (age, gender, is_smoker, qx, ex) VALUES (' || age || ', ' || {_q('gender')}
       || ', ' || CASE WHEN is_smoker THEN '1' ELSE '0' END || ', ' || {_n('qx', 6)} || ', ' || {_n('ex', 1)} || ');'
       AS line FROM valid_life
UNION ALL
SELECT 'policies', 'INSERT INTO policies (policy_id, holder_name, holder_age, holder_gender, is_smoker, sum_assured, '
       || 'annual_premium, risk_class, status) VALUES (' || {_q('policy_id')} || ', ' || {_q('holder_name')} || ', '
       || holder_age || ', ' || {_q('holder_gender')} || ', ' || CASE WHEN is_smoker THEN '1' ELSE '0' END || ', '
       || {_n('sum_assured', 2)} || ', ' || {_n('annual_premium', 2)} || ', ' || {_q('risk_class')} || ', '
       || {_q('status')} || ');' FROM valid_book
UNION ALL
SELECT 'claims', 'INSERT INTO claims (claim_id, policy_id, claim_amount, accident_date, report_delay_days) VALUES ('
       || {_q('claim_id')} || ', ' || {_q('policy_id')} || ', ' || {_n('claim_amount', 2)} || ', '''
       || strftime(accident_date, '%Y-%m-%d') || ''', ' || report_delay_days || ');' FROM valid_claims
UNION ALL
SELECT 'policies', 'UPDATE policies SET status = ''Claimed'' WHERE policy_id = ' || {_q('policy_id')} || ';'
FROM valid_claims
"""
