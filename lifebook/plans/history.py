"""The job that replays the feeds into a dated history of every policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.operators.book import rate_submissions
from lifebook.operators.history import HISTORY_COLUMNS, book_events, replay, untouched
from lifebook.plans.inputs import VALID_INPUTS_SQL, raw
from lifebook.sources.loaders import valid_book, well_formed_claims
from lifebook.sources.storage import read_table, replace_table, warehouse


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions, claims and deletions over the valid book and write the ``book_history`` table.

    Every valid submission counts, not only the latest of its policy.  Read the
    book of any moment from the table with ``operators.history.as_of``.  Most
    policies are named in no feed of events; only the others are replayed."""
    policies = raw(spark, data_dir, "policies")
    submissions = raw(spark, data_dir, "policy_submissions").filter(F.col("policy_id").isNotNull())
    claims, deletions = raw(spark, data_dir, "claims"), raw(spark, data_dir, "policy_deletions")
    named = submissions.select("policy_id").union(claims.select("policy_id")).union(deletions.select("policy_id")).distinct()
    named = named.hint("shuffle_hash")  # ids only: a hash of them spares a sort of all policies
    events = book_events(valid_book(policies.join(named, "policy_id", "left_semi")),
                         rate_submissions(submissions, "submitted_at"), well_formed_claims(claims, "received_at"), deletions)
    quiet = untouched(valid_book(policies.join(named, "policy_id", "left_anti")))
    root = warehouse(spark)
    replace_table(replay(events).unionByName(quiet), root, "book_history")
    return read_table(spark, root, "book_history").select(*HISTORY_COLUMNS)


# Reference SQL (DuckDB): the state after every instant is looked up from the
# last deletion, the submissions after it and the claims since the policy entered.
BOOK_HISTORY_SQL = VALID_INPUTS_SQL + """,
subs AS (
    SELECT DISTINCT policy_id, submission_id, submitted_at AS t, holder_name, holder_age, holder_gender,
           is_smoker = 1 AS is_smoker, sum_assured, round_even((net + 120) + net * 0.15, 0) AS annual_premium,
           CASE WHEN is_smoker = 0 AND holder_age < 35 THEN 'Preferred'
                WHEN is_smoker = 1 OR holder_age > 55 THEN 'Substandard' ELSE 'Standard' END AS risk_class
    FROM (SELECT *, 0.00035 * exp((holder_age - 18) * 0.075) * CASE WHEN holder_gender = 'Male' THEN 1.2 ELSE 1 END
                    * CASE WHEN is_smoker = 1 THEN 2.3 ELSE 1 END * sum_assured AS net FROM policy_submissions)
    WHERE policy_id IS NOT NULL AND holder_name IS NOT NULL AND holder_age BETWEEN 18 AND 80
      AND holder_gender IN ('Male', 'Female') AND is_smoker IN (0, 1)
      AND sum_assured > 0 AND (isfinite(sum_assured) OR isinf(sum_assured))),
claimed AS (SELECT v.policy_id, l.received_at AS t FROM valid_claims v JOIN claim_latest l USING (claim_id)),
removed AS (SELECT DISTINCT policy_id, requested_at AS t FROM policy_deletions WHERE policy_id IS NOT NULL),
instants AS (
    SELECT policy_id, TIMESTAMPTZ '-infinity' AS t FROM valid_book
    UNION SELECT policy_id, t FROM subs UNION SELECT policy_id, t FROM claimed UNION SELECT policy_id, t FROM removed),
gone AS (SELECT i.policy_id, i.t, max(r.t) AS gone_at FROM instants i LEFT JOIN removed r
         ON r.policy_id = i.policy_id AND r.t <= i.t GROUP BY ALL),
latest AS (
    SELECT g.policy_id, g.t, g.gone_at, min(s.t) AS first_sub,
           arg_max(s, {'t': s.t, 'n': s.submission_id}) AS sub
    FROM gone g LEFT JOIN subs s ON s.policy_id = g.policy_id AND s.t <= g.t AND (g.gone_at IS NULL OR s.t > g.gone_at)
    GROUP BY g.policy_id, g.t, g.gone_at),
entered AS (
    SELECT l.*, b.policy_id IS NOT NULL AND gone_at IS NULL AS opening, b AS b,
           CASE WHEN b.policy_id IS NOT NULL AND gone_at IS NULL THEN TIMESTAMPTZ '-infinity' ELSE first_sub END AS since
    FROM latest l LEFT JOIN valid_book b ON b.policy_id = l.policy_id),
states AS (
    SELECT e.policy_id, e.t,
           CASE WHEN since IS NOT NULL THEN {
               'holder_name': CASE WHEN first_sub IS NULL THEN b.holder_name ELSE sub.holder_name END,
               'holder_age': CASE WHEN first_sub IS NULL THEN b.holder_age ELSE sub.holder_age END,
               'holder_gender': CASE WHEN first_sub IS NULL THEN b.holder_gender ELSE sub.holder_gender END,
               'is_smoker': CASE WHEN first_sub IS NULL THEN b.is_smoker ELSE sub.is_smoker END,
               'sum_assured': CASE WHEN first_sub IS NULL THEN b.sum_assured ELSE sub.sum_assured END,
               'annual_premium': CASE WHEN first_sub IS NULL THEN b.annual_premium ELSE sub.annual_premium END,
               'risk_class': CASE WHEN first_sub IS NULL THEN b.risk_class ELSE sub.risk_class END,
               'status': CASE WHEN EXISTS (SELECT 1 FROM claimed c WHERE c.policy_id = e.policy_id AND c.t >= since AND c.t <= e.t)
                              THEN 'Claimed' WHEN opening THEN b.status ELSE 'Active' END} END AS state
    FROM entered e),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_id ORDER BY t)),
periods AS (SELECT *, lead(t) OVER (PARTITION BY policy_id ORDER BY t) AS valid_to FROM changes)
SELECT policy_id, CAST(row_number() OVER (PARTITION BY policy_id ORDER BY t) AS INTEGER) AS version,
       CASE WHEN isfinite(t) THEN t END AS valid_from, valid_to, state.holder_name AS holder_name, state.holder_age AS holder_age,
       state.holder_gender AS holder_gender, state.is_smoker AS is_smoker, state.sum_assured AS sum_assured,
       state.annual_premium AS annual_premium, state.risk_class AS risk_class, state.status AS status
FROM periods WHERE state IS NOT NULL
"""
