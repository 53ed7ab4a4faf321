"""A copy of the customers' tables for outsiders, in which nobody can be singled out."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.quarantine import attach, row_json
from indemnity.plans.typed_sql import trim_sql, with_typed
from indemnity.session import scratch_path, stored
from indemnity.sources import storage as S
from indemnity.sources.tables import MAIN_TABLES, read_typed

LEAST_ALIKE = 10  # customers that must share everything shown of them

# What each level shows of a customer, ever less.
LEVELS = [["year", "gender", "state"], ["decade", "gender", "state"], ["decade", "gender"], ["decade"], []]

# Columns that tell nothing about a person. All others stay out: names, contacts, addresses, birth
# dates, free text, and what gives away the place (branch, region) or the moment of a record.
SHARED = {
    "customers": ["customer_status", "segment"],
    "policies": ["policy_type", "coverage_amount", "premium_amount", "start_date", "end_date", "status", "payment_frequency", "currency"],
    "claims": ["claim_date", "claim_type", "claim_amount", "adjusted_amount", "status", "resolved_date", "fraud_flag"],
    "payments": ["transaction_date", "amount", "method", "success_flag", "refunded_amount", "currency"],
}
IDS = {
    "customers": ["customer_id"],
    "policies": ["policy_id", "customer_id", "assigned_agent_id"],
    "claims": ["claim_id", "policy_id"],
    "payments": ["payment_id", "policy_id", "claim_id"],
}


def customer_traits(customers: DataFrame) -> DataFrame:
    """``customer_id, year, decade, gender, state``; a trait in which a customer's rows disagree is NULL."""
    rows = customers.where("customer_id is not null").select(
        "customer_id",
        F.year("dob").alias("year"),
        F.nullif(F.left(F.upper(trimmed("gender")), F.lit(1)), F.lit("")).alias("gender"),
        F.nullif(F.upper(trimmed("state")), F.lit("")).alias("state"),
    )

    def agreed(trait: str) -> Column:
        same = (F.count(trait) == F.count(F.lit(1))) & (F.min(trait) == F.max(trait))
        return F.when(same, F.min(trait)).alias(trait)

    traits = rows.groupBy("customer_id").agg(*[agreed(t) for t in ("year", "gender", "state")])
    return traits.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))


def disclosure_levels(customers: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """``customer_id, level, born, gender, state``: as much of each customer as ``least`` customers share.

    Level by level, customers are placed if enough of those still waiting agree
    in all that the level shows. Who fits nowhere is left out.
    """
    waiting, placed = stored(customer_traits(customers), "waiting"), None
    for level, shown in enumerate(LEVELS, start=1):
        like = waiting.withColumn("alike", row_json(shown) if shown else F.lit(""))
        enough = like.groupBy("alike").count().where(F.col("count") >= least).select("alike", F.lit(True).alias("enough"))
        judged = stored(attach(like, stored(enough, "alike"), ["alike"]), "judged")
        born = next((F.col(c) for c in ("year", "decade") if c in shown), F.lit(None))
        here = judged.where("enough").select(
            "customer_id", F.lit(level).alias("level"), born.cast("int").alias("born"),
            *[(F.col(c) if c in shown else F.lit(None).cast("string")).alias(c) for c in ("gender", "state")],
        )
        placed = here if placed is None else placed.unionByName(here)
        waiting = judged.where("enough is null").select(*waiting.columns)
    return placed


def shareable_copy(spark: SparkSession, typed: dict[str, DataFrame], dest: str, label: str) -> DataFrame:
    """Publish a copy of the typed main tables for outsiders under ``dest``; returns the customers' levels, for use in house.

    The copy holds the customers that a level fits, their policies, and those
    policies' claims and payments. Ids are replaced by digests with a random
    secret that is not kept, equal ids alike, so the tables join as before.
    """
    secret = secrets.token_hex(32)

    def hidden(column: str) -> Column:
        kind = "agent_id" if column == "assigned_agent_id" else column
        return F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), F.col(column).cast("string")), 256).alias(column)

    levels = stored(disclosure_levels(typed["customers"]), "levels")
    latest = typed["customers"].groupBy("customer_id").agg(F.max(F.struct("updated_at", *SHARED["customers"])).alias("row"))
    customers = attach(levels, latest, ["customer_id"])
    release = S.Release(spark, dest, label)
    release.write("customers", customers.select(hidden("customer_id"), "born", "gender", "state", *[f"row.{c}" for c in SHARED["customers"]]))

    parents, key = levels.select("customer_id"), "customer_id"
    for table in ("policies", "claims", "payments"):
        shared = typed[table].join(stored(parents.distinct(), "shared-ids"), key, "left_semi")
        release.write(table, shared.select(*[hidden(c) for c in IDS[table]], *SHARED[table]))
        if table == "policies":
            parents, key = shared.select("policy_id").where("policy_id is not null"), "policy_id"
    release.finish()
    return levels


def shareable_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the main tables for outsiders into a fresh folder; returns what is shown of each customer."""
    typed = {t: read_typed(spark, folder, t) for t in MAIN_TABLES}
    return shareable_copy(spark, typed, scratch_path(spark, "shareable"), S.new_label())


def _level_sql() -> list[tuple[str, str]]:
    steps, waiting = [], "traits"
    for level, shown in enumerate(LEVELS, start=1):
        by = f"PARTITION BY {', '.join(shown)}" if shown else ""
        steps.append((f"level{level}", f"SELECT *, count(*) OVER ({by}) >= {LEAST_ALIKE} AS placed FROM {waiting}"))
        waiting = f"(SELECT * EXCLUDE (placed) FROM level{level} WHERE NOT placed)"
    return steps


SHAREABLE_COPY_SQL = with_typed(
    """
SELECT customer_id, 1 AS level, year AS born, gender, state FROM level1 WHERE placed
UNION ALL SELECT customer_id, 2, decade, gender, state FROM level2 WHERE placed
UNION ALL SELECT customer_id, 3, decade, gender, NULL FROM level3 WHERE placed
UNION ALL SELECT customer_id, 4, decade, NULL, NULL FROM level4 WHERE placed
UNION ALL SELECT customer_id, 5, NULL, NULL, NULL FROM level5 WHERE placed
""",
    (
        "traits",
        f"""
SELECT customer_id, CASE WHEN len(y) = 1 THEN y[1] END AS year, CASE WHEN len(y) = 1 THEN y[1] // 10 * 10 END AS decade,
    CASE WHEN len(g) = 1 THEN g[1] END AS gender, CASE WHEN len(s) = 1 THEN s[1] END AS state
FROM (
    SELECT customer_id, list_distinct(list(coalesce(year(dob), -1))) AS ys, list_distinct(list(coalesce(left(upper({trim_sql("gender")}), 1), ''))) AS gs,
        list_distinct(list(coalesce(upper({trim_sql("state")}), ''))) AS ss,
        CASE WHEN ys <> [-1] THEN ys END AS y, CASE WHEN gs <> [''] THEN gs END AS g, CASE WHEN ss <> [''] THEN ss END AS s
    FROM typed_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
""",
    ),
    *_level_sql(),
)
