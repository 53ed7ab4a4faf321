"""Plan checks: the jobs stay in the JVM, never pair rows wholesale, and read only what they need."""

import pytest

from indemnity.operators import heal as H
from indemnity.operators import marts as M
from indemnity.sources.tables import read_typed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def typed(spark, tiny):
    return {t: read_typed(spark, tiny, t) for t in ("customers", "policies", "claims", "payments")}


def _frames(typed):
    c, p, k, y = typed["customers"], typed["policies"], typed["claims"], typed["payments"]
    return {
        "overlap": H.overlapping_policies(p).removed,
        "dedupe": H.dedupe_customers(c).removed,
        "period": H.claims_outside_period(k, p).removed,
        "payments": H.invalid_payments(y, p, k).removed,
        "summary": M.policy_summary(c, p),
        "per_policy": M.policy_claim_summary(p, k, c),
    }


def test_no_python_udf_and_no_cartesian_product(typed):
    for name, df in _frames(typed).items():
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_scans_prune_columns(typed):
    plan = _plan(M.policy_summary(typed["customers"], typed["policies"]))
    assert "ReadSchema" in plan
    assert "email" not in plan and "notes" not in plan


def test_filters_reach_the_scan(spark, tiny):
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{tiny}/claims.parquet").where(F.col("claim_date") >= "2025-01-01").select("claim_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(claim_date), GreaterThanOrEqual(claim_date" in plan


def test_removals_read_only_what_the_rule_needs(typed):
    p, k, y = typed["policies"], typed["claims"], typed["payments"]
    plans = {
        "transaction_id": H.invalid_payments(y, p, k).removed.select("payment_id"),
        "notes": H.claims_outside_period(k, p).removed.select("claim_id"),
    }
    for unused, df in plans.items():
        scans = [line for line in _plan(df).splitlines() if "ReadSchema" in line]
        assert scans and all(unused not in line for line in scans), unused


def test_healed_rows_are_joined_to_the_findings_once(typed):
    healed = H.heal(*(typed[t] for t in ("customers", "policies", "claims", "payments")), "2026-01-01")
    for df in (*healed.tables.values(), healed.quarantine()):
        assert "Join" not in _plan(df) and "Exchange" not in _plan(df)
