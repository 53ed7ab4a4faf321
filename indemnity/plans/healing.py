"""Healing jobs over a folder of raw extracts: each step alone, and the whole cascade.

Each job reads the raw tables, conforms them to their typed contracts and
runs one heal step, returning the rows the step changed or removed. Steps
that remove rows also write the kept table and the quarantine. Date rules are evaluated at ``as_of``; jobs pin it to
``EXTRACT_DATE`` by default so a rerun over the same extract gives the
same answer on any day.

The ``*_SQL`` constants restate each step in DuckDB SQL over the raw
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.operators import heal as H
from indemnity.operators.quarantine import Split
from indemnity.plans.typed_sql import AS_OF, with_typed
from indemnity.session import scratch_path
from indemnity.sources import storage as S
from indemnity.sources.tables import read_typed

# Business date at which the date rules (future start, past renewal) are judged.
EXTRACT_DATE = dt.date(2026, 1, 1)


def _typed(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_typed(spark, folder, t) for t in tables]


def publish_split(spark: SparkSession, split: Split, dest: str | None = None) -> DataFrame:
    """Write the kept rows as the table under ``dest`` and add the removed ones to its quarantine; return the removed rows.

    ``dest`` is a fresh folder by default.
    """
    split = split.settled()
    base = (dest or scratch_path(spark, "healed")).rstrip("/")
    S.write_table(split.kept, f"{base}/{split.table}")
    S.append_table(split.quarantine(), f"{base}/quarantine", ["table_name"])
    return split.removed


def repair_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers after the customer repair: id and the four repairable columns, one row per input row."""
    (customers,) = _typed(spark, folder, "customers")
    return H.repair_customers(customers).select("customer_id", "email", "risk_score", "last_login", "phone")


REPAIR_CUSTOMERS_SQL = with_typed(
    """
SELECT customer_id,
    CASE WHEN in_e THEN NULL WHEN in_r OR in_l THEN lower(email) ELSE email END AS email,
    CASE WHEN in_r THEN NULL ELSE risk_score END AS risk_score,
    CASE WHEN in_l THEN created_at ELSE last_login END AS last_login,
    CASE WHEN (in_e OR in_r OR in_l) AND (phone IS NULL OR phone = '') THEN '000-000-0000' ELSE phone END AS phone
FROM (
    SELECT c.*,
        CASE WHEN c.customer_id IS NULL THEN coalesce(c.email LIKE 'invalid@%', false)
             ELSE EXISTS (SELECT 1 FROM typed_customers d WHERE d.customer_id = c.customer_id AND d.email LIKE 'invalid@%') END AS in_e,
        CASE WHEN c.customer_id IS NULL THEN coalesce(c.risk_score < 0 OR c.risk_score > 100, false)
             ELSE EXISTS (SELECT 1 FROM typed_customers d WHERE d.customer_id = c.customer_id
                          AND (d.risk_score < 0 OR d.risk_score > 100)) END AS in_r,
        CASE WHEN c.customer_id IS NULL THEN coalesce(c.last_login < c.created_at, false)
             ELSE EXISTS (SELECT 1 FROM typed_customers d WHERE d.customer_id = c.customer_id
                          AND d.last_login < d.created_at) END AS in_l
    FROM typed_customers c
) t
"""
)


def dedupe_customers_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Customers removed as later duplicates of an email, with the reason."""
    (customers,) = _typed(spark, folder, "customers")
    split = H.dedupe_customers(customers)
    return publish_split(spark, split, dest).select("customer_id", "email", "created_at", F.lit(split.reason).alias("error_message"))


DEDUPE_CUSTOMERS_SQL = with_typed(
    """
SELECT customer_id, email, created_at, 'duplicate customers by email' AS error_message
FROM typed_customers
WHERE customer_id IN (SELECT customer_id FROM ranked WHERE rn > 1 AND customer_id IS NOT NULL)
UNION ALL
SELECT customer_id, email, created_at, 'duplicate customers by email' FROM ranked WHERE rn > 1 AND customer_id IS NULL
""",
    (
        "ranked",
        """SELECT *, row_number() OVER (PARTITION BY email
               ORDER BY created_at ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
           FROM typed_customers WHERE email IS NOT NULL""",
    ),
)


def repair_policies_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Policies after the policy repair at ``as_of``: id and the three repairable columns."""
    (policies,) = _typed(spark, folder, "policies")
    return H.repair_policies(policies, as_of).select("policy_id", "premium_amount", "end_date", "renewal_date")


REPAIR_POLICIES_SQL = with_typed(
    f"""
SELECT policy_id, abs(premium_amount) AS premium_amount,
    CASE WHEN end_date < start_date THEN CAST(start_date + INTERVAL 1 YEAR AS DATE) ELSE end_date END AS end_date,
    CASE WHEN renewal_date < {AS_OF} THEN CAST({AS_OF} + INTERVAL 1 YEAR AS DATE) ELSE renewal_date END AS renewal_date
FROM typed_policies
"""
)


def overlapping_policies_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Policies removed by the overlapping-active-policies rule, with the reason."""
    (policies,) = _typed(spark, folder, "policies")
    split = H.overlapping_policies(policies)
    return publish_split(spark, split, dest).select("policy_id", "customer_id", "start_date", F.lit(split.reason).alias("error_message"))


OVERLAP_PAIRS_SQL = """
SELECT a.customer_id, a.policy_id AS a_id, a.start_date AS a_start, b.policy_id AS b_id
FROM cand a JOIN cand b
  ON a.customer_id = b.customer_id AND a.policy_id < b.policy_id
 AND a.start_date <= b.end_date AND a.end_date >= b.start_date
"""

OVERLAPPING_POLICIES_SQL = with_typed(
    """
SELECT policy_id, customer_id, start_date, 'overlapping active policies' AS error_message
FROM typed_policies
WHERE policy_id IN (SELECT a_id FROM ranked WHERE rn > 1)
""",
    (
        "cand",
        """SELECT customer_id, policy_id, start_date, end_date FROM typed_policies
           WHERE status = 'Active' AND customer_id IS NOT NULL AND policy_id IS NOT NULL
             AND start_date IS NOT NULL AND end_date IS NOT NULL""",
    ),
    ("pairs", OVERLAP_PAIRS_SQL),
    ("ranked", "SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY a_start, a_id, b_id) AS rn FROM pairs"),
)


def orphan_policies_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Policies removed because their customer does not exist."""
    policies, customers = _typed(spark, folder, "policies", "customers")
    split = H.orphan_policies(policies, customers)
    return publish_split(spark, split, dest).select("policy_id", "customer_id", F.lit(split.reason).alias("error_message"))


ORPHAN_POLICIES_SQL = with_typed(
    """
SELECT policy_id, customer_id, 'policies with invalid customers' AS error_message
FROM typed_policies p
WHERE (p.policy_id IS NOT NULL AND p.policy_id IN (
          SELECT q.policy_id FROM typed_policies q
          WHERE NOT EXISTS (SELECT 1 FROM typed_customers c WHERE c.customer_id = q.customer_id)))
   OR (p.policy_id IS NULL AND NOT EXISTS (SELECT 1 FROM typed_customers c WHERE c.customer_id = p.customer_id))
"""
)


def repair_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Claims after one pass of the claim repair: id, amount and fraud flag."""
    claims, policies = _typed(spark, folder, "claims", "policies")
    return H.repair_claims(claims, policies).select("claim_id", "claim_amount", "fraud_flag")


_CLAIM_REPAIR_BODY = """
SELECT k.*, pc.cov, pc.policy_id IS NOT NULL AS has_policy
FROM {claims} k LEFT JOIN (
    SELECT policy_id, min(coverage_amount) AS cov FROM typed_policies WHERE policy_id IS NOT NULL GROUP BY policy_id
) pc ON pc.policy_id = k.policy_id
"""

REPAIR_CLAIMS_SQL = with_typed(
    """
SELECT claim_id,
    CASE WHEN has_policy AND claim_amount <= 0 THEN abs(claim_amount)
         WHEN has_policy AND claim_amount > cov THEN cov ELSE claim_amount END AS claim_amount,
    CASE WHEN has_policy AND fraud_flag AND (delay_days <= 30 OR adjusted_amount <= claim_amount) THEN false
         ELSE fraud_flag END AS fraud_flag
FROM j
""",
    ("j", _CLAIM_REPAIR_BODY.format(claims="typed_claims")),
)


def repair_claims_fixpoint_job(spark: SparkSession, folder: str, max_rounds: int = 10) -> DataFrame:
    """The claim repair rerun on its own output until no claim changes, with the number of changing rounds."""
    claims, policies = _typed(spark, folder, "claims", "policies")
    fixed, rounds = H.repair_claims_until_stable(claims, policies, max_rounds)
    return fixed.select("claim_id", "claim_amount", "fraud_flag", F.lit(rounds).cast("int").alias("rounds"))


def orphan_claims_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Claims removed because their policy does not exist."""
    claims, policies = _typed(spark, folder, "claims", "policies")
    split = H.orphan_claims(claims, policies)
    return publish_split(spark, split, dest).select("claim_id", "policy_id", F.lit(split.reason).alias("error_message"))


ORPHAN_CLAIMS_SQL = with_typed(
    """
SELECT claim_id, policy_id, 'claims with invalid policies' AS error_message
FROM typed_claims k
WHERE (k.claim_id IS NOT NULL AND k.claim_id IN (
          SELECT q.claim_id FROM typed_claims q
          WHERE NOT EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = q.policy_id)))
   OR (k.claim_id IS NULL AND NOT EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = k.policy_id))
"""
)


def claims_outside_period_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Claims removed because no period of their policy contains the claim date."""
    claims, policies = _typed(spark, folder, "claims", "policies")
    split = H.claims_outside_period(claims, policies)
    return publish_split(spark, split, dest).select("claim_id", "policy_id", "claim_date", F.lit(split.reason).alias("error_message"))


_OUTSIDE = """NOT EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = {k}.policy_id
               AND {k}.claim_date BETWEEN p.start_date AND p.end_date)"""

CLAIMS_OUTSIDE_PERIOD_SQL = with_typed(
    f"""
SELECT claim_id, policy_id, claim_date, 'claims outside policy date range' AS error_message
FROM typed_claims k
WHERE (k.claim_id IS NOT NULL AND k.claim_id IN (SELECT q.claim_id FROM typed_claims q WHERE {_OUTSIDE.format(k='q')}))
   OR (k.claim_id IS NULL AND {_OUTSIDE.format(k='k')})
"""
)


def invalid_payments_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Payments removed for lacking a non-cancelled policy or an existing claim."""
    payments, policies, claims = _typed(spark, folder, "payments", "policies", "claims")
    split = H.invalid_payments(payments, policies, claims)
    return publish_split(spark, split, dest).select("payment_id", "policy_id", "claim_id", F.lit(split.reason).alias("error_message"))


_BAD_PAYMENT = """(NOT EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = {y}.policy_id AND p.status <> 'Cancelled')
    OR NOT EXISTS (SELECT 1 FROM typed_claims k WHERE k.claim_id = {y}.claim_id))"""

INVALID_PAYMENTS_SQL = with_typed(
    f"""
SELECT payment_id, policy_id, claim_id, 'payments for cancelled policies and invalid claims' AS error_message
FROM typed_payments y
WHERE (y.payment_id IS NOT NULL AND y.payment_id IN (SELECT q.payment_id FROM typed_payments q WHERE {_BAD_PAYMENT.format(y='q')}))
   OR (y.payment_id IS NULL AND {_BAD_PAYMENT.format(y='y')})
"""
)


def repair_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments after the payment repair: id, transaction time and success flag."""
    payments, claims = _typed(spark, folder, "payments", "claims")
    return H.repair_payments(payments, claims).select("payment_id", "transaction_date", "success_flag")


REPAIR_PAYMENTS_SQL = with_typed(
    """
SELECT payment_id,
    CASE WHEN has_claim AND transaction_date < CAST(res AS TIMESTAMP) THEN CAST(res AS TIMESTAMP)
         ELSE transaction_date END AS transaction_date,
    CASE WHEN has_claim AND success_flag IS NULL THEN 0 ELSE success_flag END AS success_flag
FROM (
    SELECT y.*, r.res, r.claim_id IS NOT NULL AS has_claim
    FROM typed_payments y LEFT JOIN (
        SELECT claim_id, max(resolved_date) AS res FROM typed_claims WHERE claim_id IS NOT NULL GROUP BY claim_id
    ) r ON r.claim_id = y.claim_id
) t
"""
)


REPAIR_CLAIMS_FIXPOINT_SQL = with_typed(
    """
SELECT claim_id, amt AS claim_amount, flag AS fraud_flag,
    (SELECT coalesce(max(r), 0) FROM it WHERE r > 0 AND changed)::INTEGER AS rounds
FROM it WHERE r = 6
""",
    (
        "base",
        """SELECT row_number() OVER () AS rid, k.claim_id, k.claim_amount AS amt, k.fraud_flag AS flag, k.delay_days,
               k.adjusted_amount AS adj, pc.cov, pc.policy_id IS NOT NULL AS has
           FROM typed_claims k LEFT JOIN (SELECT policy_id, min(coverage_amount) AS cov FROM typed_policies
                                          WHERE policy_id IS NOT NULL GROUP BY policy_id) pc ON pc.policy_id = k.policy_id""",
    ),
    (
        "it",
        """SELECT 0 AS r, rid, claim_id, amt, flag, delay_days, adj, cov, has, false AS changed FROM base
           UNION ALL
           SELECT r + 1, rid, claim_id, new_amt, new_flag, delay_days, adj, cov, has,
                  (new_amt IS DISTINCT FROM amt) OR (new_flag IS DISTINCT FROM flag)
           FROM (SELECT *,
                   CASE WHEN has AND amt <= 0 THEN abs(amt) WHEN has AND amt > cov THEN cov ELSE amt END AS new_amt,
                   CASE WHEN has AND flag AND (delay_days <= 30 OR adj <= amt) THEN false ELSE flag END AS new_flag
                 FROM it WHERE r < 6) step""",
    ),
).replace("WITH ", "WITH RECURSIVE ", 1)
