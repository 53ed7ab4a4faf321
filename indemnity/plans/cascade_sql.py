"""Reference SQL (DuckDB) for the heal cascade and the reports built on its outcome.

The cascade is restated as a chain of common table expressions over the
typed tables: repairs as ``SELECT * REPLACE``, removals as ``NOT EXISTS``
tests whose offending keys are then removed with ``NOT IN``, and the
overlap rule by enumerating pairs and ranking them. Only counts are
compared, so which of several identical NULL-key rows is removed does
not matter.
"""

from __future__ import annotations

from indemnity.plans.typed_sql import AS_OF, with_typed
from indemnity.plans.reporting import SUMMARY_BODY, TRENDS_BODY


def _removal(name: str, src: str, key: str, offends: str) -> list[tuple[str, str]]:
    # ``offends`` refers to the row as ``r``.
    return [
        (f"{name}_bad", f"SELECT DISTINCT r.{key} AS k FROM {src} r WHERE r.{key} IS NOT NULL AND coalesce({offends}, false)"),
        (
            f"{name}_kept",
            f"""SELECT r.* FROM {src} r WHERE CASE WHEN r.{key} IS NULL THEN NOT coalesce({offends}, false)
                ELSE r.{key} NOT IN (SELECT k FROM {name}_bad) END""",
        ),
    ]


_IN_SET = "EXISTS (SELECT 1 FROM typed_customers d WHERE d.customer_id = c.customer_id AND {cond})"

CASCADE = [
    (
        "cust_flags",
        f"""SELECT c.*,
            CASE WHEN c.customer_id IS NULL THEN coalesce(c.email LIKE 'invalid@%', false)
                 ELSE {_IN_SET.format(cond="d.email LIKE 'invalid@%'")} END AS in_e,
            CASE WHEN c.customer_id IS NULL THEN coalesce(c.risk_score < 0 OR c.risk_score > 100, false)
                 ELSE {_IN_SET.format(cond="(d.risk_score < 0 OR d.risk_score > 100)")} END AS in_r,
            CASE WHEN c.customer_id IS NULL THEN coalesce(c.last_login < c.created_at, false)
                 ELSE {_IN_SET.format(cond="d.last_login < d.created_at")} END AS in_l
        FROM typed_customers c""",
    ),
    (
        "cust_repaired",
        """SELECT * EXCLUDE (in_e, in_r, in_l) REPLACE (
            CASE WHEN in_e THEN NULL WHEN in_r OR in_l THEN lower(email) ELSE email END AS email,
            CASE WHEN in_r THEN NULL ELSE risk_score END AS risk_score,
            CASE WHEN in_l THEN created_at ELSE last_login END AS last_login,
            CASE WHEN (in_e OR in_r OR in_l) AND (phone IS NULL OR phone = '') THEN '000-000-0000' ELSE phone END AS phone)
        FROM cust_flags""",
    ),
    (
        "cust_ranked",
        """SELECT *, CASE WHEN email IS NOT NULL THEN row_number() OVER (PARTITION BY email
               ORDER BY created_at ASC NULLS LAST, customer_id ASC NULLS LAST) END AS rn
           FROM cust_repaired""",
    ),
    ("dedupe_bad", "SELECT DISTINCT customer_id AS k FROM cust_ranked WHERE rn > 1 AND customer_id IS NOT NULL"),
    (
        "dedupe_kept",
        """SELECT * EXCLUDE (rn) FROM cust_ranked WHERE CASE WHEN customer_id IS NULL THEN coalesce(rn, 1) = 1
               ELSE customer_id NOT IN (SELECT k FROM dedupe_bad) END""",
    ),
    (
        "pol_repaired",
        f"""SELECT * REPLACE (
            abs(premium_amount) AS premium_amount,
            CASE WHEN end_date < start_date THEN CAST(start_date + INTERVAL 1 YEAR AS DATE) ELSE end_date END AS end_date,
            CASE WHEN renewal_date < {AS_OF} THEN CAST({AS_OF} + INTERVAL 1 YEAR AS DATE) ELSE renewal_date END AS renewal_date)
        FROM typed_policies""",
    ),
    (
        "cand",
        """SELECT customer_id, policy_id, start_date, end_date FROM pol_repaired
           WHERE status = 'Active' AND customer_id IS NOT NULL AND policy_id IS NOT NULL
             AND start_date IS NOT NULL AND end_date IS NOT NULL""",
    ),
    (
        "pairs",
        """SELECT a.customer_id, a.policy_id AS a_id, a.start_date AS a_start, b.policy_id AS b_id
           FROM cand a JOIN cand b ON a.customer_id = b.customer_id AND a.policy_id < b.policy_id
            AND a.start_date <= b.end_date AND a.end_date >= b.start_date""",
    ),
    ("overlap_bad", """SELECT DISTINCT a_id AS k FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                          ORDER BY a_start, a_id, b_id) AS rn FROM pairs) WHERE rn > 1"""),
    ("overlap_kept", "SELECT * FROM pol_repaired WHERE policy_id IS NULL OR policy_id NOT IN (SELECT k FROM overlap_bad)"),
    *_removal(
        "orphan_pol", "overlap_kept", "policy_id",
        "NOT EXISTS (SELECT 1 FROM dedupe_kept c WHERE c.customer_id = r.customer_id)",
    ),
    (
        "claims_flags",
        """SELECT k.*, pc.cov, pc.policy_id IS NOT NULL AS has_policy
           FROM typed_claims k LEFT JOIN (SELECT policy_id, min(coverage_amount) AS cov FROM orphan_pol_kept
                                          WHERE policy_id IS NOT NULL GROUP BY policy_id) pc ON pc.policy_id = k.policy_id""",
    ),
    (
        "claims_repaired",
        """SELECT * EXCLUDE (cov, has_policy) REPLACE (
            CASE WHEN has_policy AND claim_amount <= 0 THEN abs(claim_amount)
                 WHEN has_policy AND claim_amount > cov THEN cov ELSE claim_amount END AS claim_amount,
            CASE WHEN has_policy AND fraud_flag AND (delay_days <= 30 OR adjusted_amount <= claim_amount) THEN false
                 ELSE fraud_flag END AS fraud_flag)
        FROM claims_flags""",
    ),
    *_removal(
        "orphan_claims", "claims_repaired", "claim_id",
        "NOT EXISTS (SELECT 1 FROM orphan_pol_kept p WHERE p.policy_id = r.policy_id)",
    ),
    *_removal(
        "outside", "orphan_claims_kept", "claim_id",
        """NOT EXISTS (SELECT 1 FROM orphan_pol_kept p WHERE p.policy_id = r.policy_id
                       AND r.claim_date BETWEEN p.start_date AND p.end_date)""",
    ),
    *_removal(
        "bad_pay", "typed_payments", "payment_id",
        """(NOT EXISTS (SELECT 1 FROM orphan_pol_kept p WHERE p.policy_id = r.policy_id AND p.status <> 'Cancelled')
            OR NOT EXISTS (SELECT 1 FROM outside_kept k WHERE k.claim_id = r.claim_id))""",
    ),
    (
        "pay_flags",
        """SELECT y.*, res.res, res.claim_id IS NOT NULL AS has_claim
           FROM bad_pay_kept y LEFT JOIN (SELECT claim_id, max(resolved_date) AS res FROM outside_kept
                                          WHERE claim_id IS NOT NULL GROUP BY claim_id) res ON res.claim_id = y.claim_id""",
    ),
    (
        "counts",
        f"""SELECT
            (SELECT count(*) FROM typed_customers) AS customers_in,
            (SELECT count(*) FROM typed_policies) AS policies_in,
            (SELECT count(*) FROM typed_claims) AS claims_in,
            (SELECT count(*) FROM typed_payments) AS payments_in,
            (SELECT count(*) FROM cust_flags WHERE in_e OR in_r OR in_l) AS repair_customers,
            (SELECT count(*) FROM cust_repaired) - (SELECT count(*) FROM dedupe_kept) AS dedupe_customers,
            (SELECT count(*) FROM typed_policies WHERE premium_amount <= 0 OR end_date < start_date
                 OR renewal_date < {AS_OF}) AS repair_policies,
            (SELECT count(*) FROM pol_repaired) - (SELECT count(*) FROM overlap_kept) AS overlapping_policies,
            (SELECT count(*) FROM overlap_kept) - (SELECT count(*) FROM orphan_pol_kept) AS orphan_policies,
            (SELECT count(*) FROM claims_flags WHERE has_policy AND (claim_amount <= 0 OR claim_amount > cov
                 OR (fraud_flag AND (delay_days <= 30 OR adjusted_amount <= claim_amount)))) AS repair_claims,
            (SELECT count(*) FROM claims_repaired) - (SELECT count(*) FROM orphan_claims_kept) AS orphan_claims,
            (SELECT count(*) FROM orphan_claims_kept) - (SELECT count(*) FROM outside_kept) AS claims_outside_period,
            (SELECT count(*) FROM typed_payments) - (SELECT count(*) FROM bad_pay_kept) AS invalid_payments,
            (SELECT count(*) FROM pay_flags WHERE has_claim AND (transaction_date < CAST(res AS TIMESTAMP)
                 OR success_flag IS NULL)) AS repair_payments,
            (SELECT count(*) FROM dedupe_kept) AS customers_kept,
            (SELECT count(*) FROM orphan_pol_kept) AS policies_kept,
            (SELECT count(*) FROM outside_kept) AS claims_kept,
            (SELECT count(*) FROM bad_pay_kept) AS payments_kept""",
    ),
    (
        "scores",
        """SELECT * FROM (VALUES (1, 'customers'), (2, 'policies'), (3, 'claims'), (4, 'payments')) t(o, table_name),
           LATERAL (SELECT CASE table_name WHEN 'customers' THEN customers_kept WHEN 'policies' THEN policies_kept
                                           WHEN 'claims' THEN claims_kept ELSE payments_kept END AS cleaned,
                           CASE table_name WHEN 'customers' THEN customers_in - customers_kept
                                           WHEN 'policies' THEN policies_in - policies_kept
                                           WHEN 'claims' THEN claims_in - claims_kept
                                           ELSE payments_in - payments_kept END AS quarantined FROM counts)""",
    ),
    (
        "reasons",
        """SELECT * FROM (
             SELECT 'customers' AS table_name, 'duplicate customers by email' AS error_message, dedupe_customers AS records FROM counts
             UNION ALL SELECT 'policies', 'overlapping active policies', overlapping_policies FROM counts
             UNION ALL SELECT 'policies', 'policies with invalid customers', orphan_policies FROM counts
             UNION ALL SELECT 'claims', 'claims with invalid policies', orphan_claims FROM counts
             UNION ALL SELECT 'claims', 'claims outside policy date range', claims_outside_period FROM counts
             UNION ALL SELECT 'payments', 'payments for cancelled policies and invalid claims', invalid_payments FROM counts
           ) WHERE records > 0""",
    ),
]


def _cascade(sql: str, *extra: tuple[str, str]) -> str:
    return with_typed(sql, *CASCADE, *extra)


HEAL_ALL_SQL = _cascade("SELECT table_name, cleaned::BIGINT AS kept, quarantined::BIGINT AS quarantined FROM scores")

HEAL_AUDIT_SQL = _cascade(
    """
SELECT o::INTEGER AS ordinal, step, table_name, n::BIGINT AS rows FROM counts,
LATERAL (VALUES
    (1, 'repair_customers', 'customers', repair_customers), (2, 'dedupe_customers', 'customers', dedupe_customers),
    (3, 'repair_policies', 'policies', repair_policies), (4, 'overlapping_policies', 'policies', overlapping_policies),
    (5, 'orphan_policies', 'policies', orphan_policies), (6, 'repair_claims', 'claims', repair_claims),
    (7, 'orphan_claims', 'claims', orphan_claims), (8, 'claims_outside_period', 'claims', claims_outside_period),
    (9, 'invalid_payments', 'payments', invalid_payments), (10, 'repair_payments', 'payments', repair_payments)
) v(o, step, table_name, n)
"""
)

QUALITY_SCORES_SQL = _cascade(
    """
SELECT table_name, cleaned::BIGINT AS cleaned, quarantined::BIGINT AS quarantined,
    CASE WHEN cleaned + quarantined > 0 THEN cleaned * 100.0 / (cleaned + quarantined) ELSE 0 END::DOUBLE AS quality_score
FROM scores
"""
)

CLEANED_VS_QUARANTINED_SQL = _cascade(
    """
SELECT table_name, 'Cleaned' AS status, cleaned::BIGINT AS records FROM scores
UNION ALL SELECT table_name, 'Quarantined', quarantined::BIGINT FROM scores
"""
)

TOP_QUARANTINE_REASONS_SQL = _cascade(
    """
SELECT row_number() OVER (ORDER BY records DESC, table_name, error_message)::INTEGER AS rank,
    table_name, error_message, records::BIGINT AS records
FROM reasons ORDER BY records DESC, table_name, error_message LIMIT 20
"""
)

QUARANTINE_BY_TABLE_SQL = _cascade(
    "SELECT table_name, sum(records)::BIGINT AS records FROM reasons GROUP BY table_name"
)

QUARANTINE_BREAKDOWN_SQL = _cascade("SELECT table_name, error_message, records::BIGINT AS records FROM reasons")

_HEALED_MARTS = [
    (
        "healed_summary",
        SUMMARY_BODY.replace("typed_customers", "dedupe_kept").replace("typed_policies", "orphan_pol_kept"),
    ),
    ("healed_trends", TRENDS_BODY.replace("typed_claims", "outside_kept")),
]

WAREHOUSE_RUN_SQL = _cascade(
    """
SELECT table_name, cleaned::BIGINT AS rows FROM scores
UNION ALL SELECT 'agents', count(*) FROM agents
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'policy_types', count(*) FROM policy_types
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'currency_rates', count(*) FROM currency_rates
UNION ALL SELECT 'coverage_levels', count(*) FROM coverage_levels
UNION ALL SELECT 'quarantine', sum(quarantined)::BIGINT FROM scores
UNION ALL SELECT 'policy_summary', count(*) FROM healed_summary
UNION ALL SELECT 'claims_trends', count(*) FROM healed_trends
""",
    *_HEALED_MARTS,
)

_RAW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}"
    for t in ("agents", "branches", "claims", "coverage_levels", "currency_rates", "customers", "payment_methods",
              "payments", "policies", "policy_types")
)

WAREHOUSE_LOAD_SQL = _RAW_COUNTS
INGEST_DIRECTORY_SQL = _RAW_COUNTS
INGEST_TOLERANT_SQL = f"SELECT table_name, 'loaded' AS status, rows, NULL::VARCHAR AS error FROM ({_RAW_COUNTS})"

BUILD_MARTS_SQL = with_typed(
    """
SELECT 'policy_summary' AS table_name, count(*)::BIGINT AS rows FROM summary
UNION ALL SELECT 'claims_trends', count(*)::BIGINT FROM trends
""",
    ("summary", SUMMARY_BODY),
    ("trends", TRENDS_BODY),
)

EXPORT_CSV_SQL = with_typed(
    """
SELECT coalesce(customer_id, '') AS customer_id, coalesce(name, '') AS name,
    total_policies::VARCHAR AS total_policies, active_policies::VARCHAR AS active_policies,
    coalesce(total_premium::VARCHAR, '') AS total_premium
FROM summary
""",
    ("summary", SUMMARY_BODY),
)

CLEANED_TOP_CUSTOMERS_SQL = _cascade(
    """
SELECT row_number() OVER (ORDER BY total_premium DESC, customer_id ASC NULLS LAST, name)::INTEGER AS rank,
    customer_id, name, total_premium, active_policies
FROM healed_summary WHERE total_premium IS NOT NULL
ORDER BY total_premium DESC, customer_id ASC NULLS LAST, name LIMIT 10
""",
    *_HEALED_MARTS,
)
