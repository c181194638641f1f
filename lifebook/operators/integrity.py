"""Integrity checks of the stored tables.

Each check returns a DataFrame of violations instead of raising, so a load can
report everything that is wrong in one pass.  Checks read the tables as
stored: text is compared exactly, a null value passes a value rule (as a
relational CHECK constraint does) and NaN fails it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.functions.rules import (CLAIM_REQUIRED, LIFE_REQUIRED, POLICY_REQUIRED, claim_value_rules,
                                      life_value_rules, policy_value_rules)

TABLE_KEYS = {"policies": "policy_id", "claims": "claim_id"}


def cell_key() -> F.Column:
    """``age|gender|is_smoker`` as stored, null when any part is null."""
    return F.concat(F.col("age").cast("string"), F.lit("|"), F.col("gender"), F.lit("|"),
                    F.col("is_smoker").cast("string"))


def _exploded(df: DataFrame, table: str, key, flags: list[tuple[str, F.Column]], label: str) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return (df.select(key.alias("row_key"), F.explode(names).alias(label))
            .select(F.lit(table).alias("table_name"), "row_key", label))


def null_flags(required) -> list[tuple[str, F.Column]]:
    return [(c, F.col(c).isNull()) for c in required]


def domain_flags(rules: dict[str, F.Column]) -> list[tuple[str, F.Column]]:
    return [(c, F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False))) for c, ok in rules.items()]


def check_not_null(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """(table_name, row_key, column_name) for nulls in required columns."""
    p = _exploded(policies, "policies", F.col("policy_id"), null_flags(POLICY_REQUIRED), "column_name")
    c = _exploded(claims, "claims", F.col("claim_id"), null_flags(CLAIM_REQUIRED), "column_name")
    return p.unionByName(c).distinct()


def check_domains(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """(table_name, row_key, column_name) for values that break their rule."""
    p = _exploded(policies, "policies", F.col("policy_id"), domain_flags(policy_value_rules()), "column_name")
    c = _exploded(claims, "claims", F.col("claim_id"), domain_flags(claim_value_rules()), "column_name")
    return p.unionByName(c).distinct()


def _key_counts(df: DataFrame, table: str, key) -> DataFrame:
    """Non-null keys held by two or more rows, plus one row counting null keys."""
    counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "row_count"))


def check_primary_key(policies: DataFrame, claims: DataFrame, life: DataFrame) -> DataFrame:
    return (_key_counts(policies, "policies", F.col("policy_id"))
            .unionByName(_key_counts(claims, "claims", F.col("claim_id")))
            .unionByName(_key_counts(life, "mortality_life_table", cell_key())))


def check_foreign_key(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct (claim_id, policy_id) of claims whose policy_id matches no policy row."""
    ids = policies.select("policy_id").filter(F.col("policy_id").isNotNull())
    return claims.select("claim_id", "policy_id").join(ids, "policy_id", "left_anti") \
        .select("claim_id", "policy_id").distinct()


def integrity_report(policies: DataFrame, claims: DataFrame, life: DataFrame) -> DataFrame:
    """Every declared violation as (table_name, row_key, rule)."""

    def rules_of(df, table, key, required, value_rules):
        flags = [(f"not_null:{c}", cond) for c, cond in null_flags(required)]
        flags += [(f"domain:{c}", cond) for c, cond in domain_flags(value_rules)]
        return _exploded(df, table, key, flags, "rule")

    def dup_keys(df, table, key):
        return (_key_counts(df, table, key).filter(F.col("key_value").isNotNull())
                .select("table_name", F.col("key_value").alias("row_key"), F.lit("primary_key").alias("rule")))

    orphans = (check_foreign_key(claims, policies)
               .select(F.lit("claims").alias("table_name"), F.col("claim_id").alias("row_key"),
                       F.lit("foreign_key").alias("rule")))
    parts = [
        rules_of(policies, "policies", F.col("policy_id"), POLICY_REQUIRED, policy_value_rules()),
        rules_of(claims, "claims", F.col("claim_id"), CLAIM_REQUIRED, claim_value_rules()),
        rules_of(life, "mortality_life_table", cell_key(), LIFE_REQUIRED, life_value_rules()),
        dup_keys(policies, "policies", F.col("policy_id")),
        dup_keys(claims, "claims", F.col("claim_id")),
        dup_keys(life, "mortality_life_table", cell_key()),
        orphans,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
