"""Keeping a published warehouse current: new deliveries, and second chances for quarantined rows.

Both jobs publish their result as a new label of the warehouse. Until its
marker is written, readers see the label before, so a failed attempt changes
nothing and can simply be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.operators import heal as H
from indemnity.operators.merge import merge_delivery
from indemnity.operators.quality import quality_scores
from indemnity.operators.quarantine import from_quarantine
from indemnity.plans.warehouse import new_release, publish_healed, publish_marts, run_heal
from indemnity.session import stored
from indemnity.sources import storage as S
from indemnity.sources.tables import LOOKUP_TABLES, MAIN_TABLES

KEYS = {"customers": "customer_id", "policies": "policy_id", "claims": "claim_id", "payments": "payment_id"}

# Removals that a missing parent can cause. Rows removed for other reasons stay in quarantine.
REASONS = {
    "policies": H.REASONS["orphan_policies"],
    "claims": H.REASONS["orphan_claims"],
    "payments": H.REASONS["invalid_payments"],
}
RESOLVED = "quarantine_resolved"


def _retry_policies(policies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return H.orphan_policies(policies, tables["customers"]).kept


def _retry_claims(claims: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    covered = H.orphan_claims(H.repair_claims(claims, tables["policies"]), tables["policies"]).kept
    return H.claims_outside_period(covered, tables["policies"]).kept


def _retry_payments(payments: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return H.repair_payments(H.invalid_payments(payments, tables["policies"], tables["claims"]).kept, tables["claims"])


# Parents first: each table is judged against the others as they are by then.
RETRIES = {"policies": _retry_policies, "claims": _retry_claims, "payments": _retry_payments}


def refresh_warehouse(
    spark: SparkSession, delivery: dict[str, DataFrame], root: str, as_of: dt.date, label: str | None = None
) -> DataFrame:
    """Merge typed deliveries into the warehouse under ``root``, heal it and publish it under a new label.

    ``delivery`` maps table names to changed and new rows of main tables, or
    to whole new lookup tables; what it lacks stays as it is. Removed rows
    join the quarantine, whose earlier rows stay. Returns per main table:
    ``replaced`` and ``inserted`` (delivered ids the table had or lacked),
    ``kept`` (its rows now) and ``quarantined`` (its rows in quarantine now).
    """
    current = S.latest_snapshot(spark, root).tables
    release = new_release(spark, root, label)
    tables, counts = {}, None
    for t in MAIN_TABLES:
        arrived = delivery.get(t, current[t].limit(0))
        merged = merge_delivery(current[t], arrived, KEYS[t])
        tables[t] = stored(merged.table, f"merged-{t}")
        one = merged.ids.agg(F.count_if("known").alias("replaced"), F.count_if(~F.col("known")).alias("inserted"))
        one = one.select(F.lit(t).alias("table_name"), "*")
        counts = one if counts is None else counts.unionByName(one)
    written = publish_healed(release, run_heal(tables, as_of))
    for t in LOOKUP_TABLES:
        if t in delivery:
            release.write(t, delivery[t])
    publish_marts(release, written)
    release.carry_over()
    release.finish()
    scores = quality_scores(written, release.table("quarantine"))
    return counts.join(scores, "table_name").select(
        "table_name", "replaced", "inserted", F.col("cleaned").alias("kept"), "quarantined"
    )


def open_quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """The quarantined rows that no retry has resolved; a row quarantined twice and resolved once is open once."""
    return stored(tables["quarantine"].exceptAll(tables[RESOLVED]), "open-quarantine") if RESOLVED in tables else tables["quarantine"]


def retry_quarantine(spark: SparkSession, customers: DataFrame, root: str, label: str | None = None) -> DataFrame:
    """Bring rows back from quarantine whose missing parents have arrived, and publish the result under a new label.

    ``customers`` are all typed customers, late ones included. They are
    repaired and deduplicated, then open quarantined policies, claims and
    payments that lacked a parent go through their rules again, each table
    against the others as they are by then. Rows that pass return to their
    table and are recorded in ``quarantine_resolved``. The others stay in
    quarantine as they are. Nothing is deleted from it.

    Returns for policies, claims and payments: ``retried``, ``restored`` and
    ``kept`` (rows in the table afterwards).
    """
    current = S.latest_snapshot(spark, root).tables
    release = new_release(spark, root, label)
    waiting = open_quarantine(current)

    deduped = H.dedupe_customers(H.repair_customers(stored(customers, "customers")))
    parents = {"customers": release.write("customers", deduped.kept)}
    # Customers are judged anew: those removed now are compared with those removed before.
    removed = stored(deduped.quarantine(), "removed-customers")
    before = waiting.where((F.col("table_name") == "customers") & (F.col("error_message") == deduped.reason))
    release.extend("quarantine", removed.exceptAll(before))
    resolved, counts = before.exceptAll(removed), []

    for table, retry in RETRIES.items():
        reason = REASONS[table]
        rows = H.numbered(from_quarantine(waiting, table, reason, current[table].schema), f"retried-{table}")
        found = retry(rows.select(H.ROW, *H.RULE_COLUMNS[table]), parents).select(H.ROW, *H.REPAIRED_COLUMNS[table])
        passed = stored(H.with_findings(rows, found), f"restored-{table}")
        release.extend(table, passed.select(*current[table].columns))
        parents[table] = release.table(table)
        resolved = resolved.unionByName(passed.select(F.lit(table).alias("table_name"), "row_data", F.lit(reason).alias("error_message")))
        counts.append((table, rows.count(), passed.count(), parents[table].count()))
    release.extend(RESOLVED, resolved)
    if "policy_summary" in current:
        publish_marts(release, parents)
    release.carry_over()
    release.finish()
    return spark.createDataFrame(counts, "table_name string, retried bigint, restored bigint, kept bigint")
