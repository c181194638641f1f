"""Schemas of the stored feeds (as delivered) and of the validated tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds: flags are 0/1 integers and claim dates are text.
RAW_SCHEMAS: dict[str, StructType] = {
    "mortality_life_table": _schema(
        ("age", IntegerType()), ("gender", StringType()), ("is_smoker", IntegerType()),
        ("qx", DoubleType()), ("ex", DoubleType())),
    "policies": _schema(
        ("policy_id", StringType()), ("holder_name", StringType()), ("holder_age", IntegerType()),
        ("holder_gender", StringType()), ("is_smoker", IntegerType()), ("sum_assured", DoubleType()),
        ("annual_premium", DoubleType()), ("risk_class", StringType()), ("status", StringType())),
    "claims": _schema(
        ("claim_id", StringType()), ("policy_id", StringType()), ("claim_amount", DoubleType()),
        ("accident_date", StringType()), ("report_delay_days", IntegerType()), ("received_at", TimestampType())),
    "deaths": _schema(
        ("policy_id", StringType()), ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
        ("report_delay_days", IntegerType())),
    "policy_submissions": _schema(
        ("submission_id", LongType()), ("batch_id", LongType()), ("submitted_at", TimestampType()),
        ("policy_id", StringType()), ("holder_name", StringType()), ("holder_age", IntegerType()),
        ("holder_gender", StringType()), ("is_smoker", IntegerType()), ("sum_assured", DoubleType())),
    "policy_deletions": _schema(
        ("request_id", LongType()), ("policy_id", StringType()), ("requested_at", TimestampType()),
        ("reason", StringType())),
    "policy_terms": _schema(
        ("policy_id", StringType()), ("version", IntegerType()), ("issue_date", StringType()),
        ("term_years", IntegerType())),
    "death_notices": _schema(
        ("notice_id", LongType()), ("notified_at", TimestampType()), ("policy_id", StringType()),
        ("death_date", StringType())),
}

# Validated (canonical) tables: flags are booleans and dates are dates.
LIFE_TABLE = _schema(("age", IntegerType()), ("gender", StringType()), ("is_smoker", BooleanType()),
                     ("qx", DoubleType()), ("ex", DoubleType()))
BOOK = _schema(("policy_id", StringType()), ("holder_name", StringType()), ("holder_age", IntegerType()),
               ("holder_gender", StringType()), ("is_smoker", BooleanType()), ("sum_assured", DoubleType()),
               ("annual_premium", DoubleType()), ("risk_class", StringType()), ("status", StringType()))
CLAIMS = _schema(("claim_id", StringType()), ("policy_id", StringType()), ("claim_amount", DoubleType()),
                 ("accident_date", DateType()), ("report_delay_days", IntegerType()))
TERMS = _schema(("policy_id", StringType()), ("issue_date", DateType()), ("term_years", IntegerType()))

# the feeds whose rows load reconciliation counts
STORED_TABLES = ("mortality_life_table", "policies", "claims", "deaths", "policy_submissions", "policy_deletions")
