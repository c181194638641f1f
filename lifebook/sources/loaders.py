"""Validating loaders for the assumption table, the policy book and the claim log.

Each loader resolves repeats and applies the declared rules on rows brought
together by the table's primary key:

* exact repeated rows count once;
* a key that still holds two or more *different* rows is a key conflict and
  all of its rows are rejected (policies, life table), or only its latest
  version counts (claims, keyed by arrival time);
* the surviving row of a key must pass every rule.

Every row is shuffled once, as stored.  For policies and the life table, sorting
the rows of a key then puts repeats side by side: they share a rank, and a key
whose rows all share one has no conflict.  One task sorts the rows of one key
and spills if it must; rows without a key are never valid and are spread by
their content.  Comparison is exact and null- and NaN-safe, so two rows are "the
same" exactly when every field is equal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifebook.functions.columns import exact_date, failed_rules, passes_rules
from lifebook.functions.rules import (CLAIM_COLUMNS, CLAIM_REQUIRED, LIFE_COLUMNS, LIFE_REQUIRED, POLICY_COLUMNS,
                                      POLICY_REQUIRED, TERM_REQUIRED, claim_value_rules, life_value_rules,
                                      policy_value_rules, row_checks, term_value_rules)
from lifebook.sources.storage import saved

KEY_CONFLICT = "key_conflict"
UNKNOWN_POLICY = "foreign_key:policy_id"


@dataclass
class LoadResult:
    """The judged rows of a feed, and what turns valid ones into the loaded form.

    Judged rows have the raw columns, ``rules`` (the names of the failed rules) and
    ``versions`` (the different rows that this one stands for, itself included).
    """

    judged: DataFrame
    canonical: Callable[[DataFrame], DataFrame]

    def once(self, name: str) -> LoadResult:
        """Judge the rows now and keep them, for a job that reads more than one of the results below."""
        return replace(self, judged=saved(self.judged, name))

    @property
    def valid(self) -> DataFrame:
        return self.canonical(self.judged.filter(F.size("rules") == 0))

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows: raw columns and ``rules``."""
        return self.judged.filter(F.size("rules") > 0).drop("versions")

    def different_rows(self) -> int:
        """The number of rows read, exact repeats counted once."""
        return self.judged.agg(F.sum("versions")).first()[0] or 0


def _versions(rows: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Each different row once, with ``conflict``: whether its key holds others.

    The result keeps the partitioning by ``keys``, so a later join on them does
    not shuffle it again.
    """
    of_key = Window.partitionBy(*keys).orderBy(*[c for c in columns if c not in keys])
    ranked = rows.select("*", F.row_number().over(of_key).alias("_number"), F.rank().over(of_key).alias("_rank"),
                         F.cume_dist().over(of_key).alias("_share"))
    return (ranked.filter(F.col("_number") == F.col("_rank"))
            .withColumn("conflict", (F.col("_rank") > 1) | (F.col("_share") < 1)))


def _valid_rows(raw: DataFrame, keys, columns, checks, flag: str = "is_smoker") -> DataFrame:
    resolved = _versions(raw.dropna(subset=list(keys)), keys, columns).filter(~F.col("conflict"))
    return _with_flag(resolved.filter(passes_rules(checks)), columns, flag)


def _with_flag(rows: DataFrame, columns, flag: str = "is_smoker") -> DataFrame:
    return rows.withColumn(flag, F.col(flag) == 1).select(*columns)


def _load(raw: DataFrame, keys, columns, checks) -> LoadResult:
    """Valid and rejected rows of a feed whose keys must be unique."""
    incomplete = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    spread = raw.select(*columns, F.when(incomplete, F.xxhash64(*columns)).alias("_spread"))
    conflict = F.col("conflict") & F.col("_spread").isNull()  # rows without a key share none
    rules = failed_rules([*checks, (KEY_CONFLICT, conflict)])
    judged = _versions(spread, (*keys, "_spread"), columns).select(*columns, rules.alias("rules"), F.lit(1).alias("versions"))
    return LoadResult(judged, lambda rows: _with_flag(rows, columns))


# ---------------------------------------------------------------- life table

def life_table_checks():
    return row_checks(LIFE_REQUIRED, life_value_rules())


def valid_life_table(raw: DataFrame) -> DataFrame:
    """The life table: one row per valid cell (age, gender, is_smoker).

    Gaps in a segment stay gaps; is_smoker becomes a boolean.
    """
    return _valid_rows(raw, ("age", "gender", "is_smoker"), LIFE_COLUMNS, life_table_checks())


def load_life_table(raw: DataFrame) -> LoadResult:
    return _load(raw, ("age", "gender", "is_smoker"), LIFE_COLUMNS, life_table_checks())


# ---------------------------------------------------------------- policy book

def policy_checks():
    checks = row_checks(POLICY_REQUIRED, policy_value_rules())
    return checks


def valid_book(raw: DataFrame) -> DataFrame:
    """The valid book: one row per policy_id whose only distinct row passes every rule."""
    return _valid_rows(raw, ("policy_id",), POLICY_COLUMNS, policy_checks())


def load_policies(raw: DataFrame) -> LoadResult:
    return _load(raw, ("policy_id",), POLICY_COLUMNS, policy_checks())


# ---------------------------------------------------------------- claim log

def claim_checks():
    return row_checks(CLAIM_REQUIRED, claim_value_rules())


def latest_claim_versions(raw: DataFrame) -> DataFrame:
    """The latest received version of every claim_id (raw columns).

    Exact repeats collapse; a later correction supersedes earlier rows.  The
    maximum of (received_at, row) is a deterministic choice even if two
    different rows were ever received at the same instant.
    """
    other = [c for c in raw.columns if c not in ("claim_id", "received_at")]
    latest = (raw.groupBy("claim_id")
              .agg(F.max(F.struct("received_at", *other)).alias("r")))
    return latest.select("claim_id", *[F.col(f"r.{c}").alias(c) for c in other], F.col("r.received_at").alias("received_at"))


def _load_latest(raw: DataFrame, book: DataFrame, key: str, order: str, checks, canonical) -> LoadResult:
    """Valid and rejected rows of a feed of which the latest row of each ``key`` counts, checked against the book.

    Rows are brought together by ``key`` first, so finding the different rows and
    the latest of them needs no further shuffle.
    """
    other = [c for c in raw.columns if c not in (key, order)]
    different = raw.repartition(key).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("repeats"))
    latest = (different.groupBy(key).agg(F.max(F.struct(order, *other)).alias("r"), F.count(F.lit(1)).alias("versions"))
              .select(key, "r.*", "versions"))
    ids = book.select("policy_id", F.lit(True).alias("_known"))
    rules = failed_rules(checks + [(UNKNOWN_POLICY, F.col("_known").isNull())])
    return LoadResult(latest.join(ids, "policy_id", "left").select(*raw.columns, rules.alias("rules"), "versions"), canonical)


def _canonical_claims(df: DataFrame, *also: str) -> DataFrame:
    return df.select("claim_id", "policy_id", "claim_amount",
                     exact_date("accident_date").alias("accident_date"), "report_delay_days", *also)


def well_formed_claims(raw: DataFrame, *also: str) -> DataFrame:
    """The latest version of each claim that passes every rule on its own columns; ``also`` names columns to keep besides.

    Joined to the valid book on policy_id, these are the valid claims; jobs
    that join the book anyway take them from here and read the book once.
    """
    return _canonical_claims(latest_claim_versions(raw).filter(passes_rules(claim_checks())), *also)


def valid_claims(raw: DataFrame, book: DataFrame) -> DataFrame:
    """The valid claims: the latest version of each claim, validated against the book.

    The book side is the valid book, already hash-partitioned by policy_id by
    its own aggregation, so the semi-join only shuffles the claims.
    """
    known = well_formed_claims(raw).join(book.select("policy_id"), "policy_id", "left_semi")
    return known.select(*CLAIM_COLUMNS)


def load_claims(raw: DataFrame, book: DataFrame) -> LoadResult:
    """Valid and rejected latest claim versions."""
    return _load_latest(raw, book, "claim_id", "received_at", claim_checks(), _canonical_claims)


# ---------------------------------------------------------------- contract register

def term_checks():
    return row_checks(TERM_REQUIRED, term_value_rules())


def latest_terms(raw: DataFrame) -> DataFrame:
    """The row with the highest version of each policy (raw columns).

    Earlier versions are superseded, not rejected.  The maximum is a partial
    aggregate, so a policy id repeated many times collapses before the shuffle.
    """
    other = [c for c in raw.columns if c not in ("policy_id", "version")]
    latest = raw.groupBy("policy_id").agg(F.max(F.struct("version", *other)).alias("r"))
    return latest.select("policy_id", "r.*")


def _canonical_terms(df: DataFrame) -> DataFrame:
    return df.select("policy_id", exact_date("issue_date").alias("issue_date"), "term_years")


def well_formed_terms(raw: DataFrame) -> DataFrame:
    """Each policy's latest terms that pass every rule on their own columns.

    An invalid latest row leaves the policy without terms.  Joined to the valid
    book on policy_id, these are the valid terms.
    """
    return _canonical_terms(latest_terms(raw).filter(passes_rules(term_checks())))


def load_terms(raw: DataFrame, book: DataFrame) -> LoadResult:
    """Valid and rejected latest terms."""
    return _load_latest(raw, book, "policy_id", "version", term_checks(), _canonical_terms)


__all__ = ["LoadResult", "valid_life_table", "load_life_table", "valid_book", "load_policies",
           "latest_claim_versions", "well_formed_claims", "valid_claims", "load_claims", "well_formed_terms",
           "load_terms", "KEY_CONFLICT", "UNKNOWN_POLICY",
           "CLAIM_COLUMNS"]
