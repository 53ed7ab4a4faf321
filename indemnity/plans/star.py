"""A star schema for reporting tools: facts for policies, claims and payments, and the dimensions they point to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.quarantine import attach
from indemnity.plans.typed_sql import trim_sql, with_typed
from indemnity.session import scratch_path, stored
from indemnity.sources import storage as S
from indemnity.sources.tables import read_typed

# Dimension: its table and key column.
DIMENSIONS = {
    "customer": ("customers", "customer_id"),
    "agent": ("agents", "agent_id"),
    "branch": ("branches", "branch_id"),
    "policy_type": ("policy_types", "type_id"),
    "payment_method": ("payment_methods", "method_id"),
}
# Where a policy names its dimensions; in the order in which ties between a policy's rows are broken.
POLICY_LINKS = {"customer": "customer_id", "agent": "assigned_agent_id", "branch": "branch_code", "policy_type": "policy_type"}
UNKNOWN = ""  # no key is blank


def link(column: str | Column) -> Column:
    """A key as it is compared: text in upper case without white space at the ends; blank for NULL."""
    return F.coalesce(F.upper(trimmed((F.col(column) if isinstance(column, str) else column).cast("string"))), F.lit(UNKNOWN))


def dimension(table: DataFrame, name: str, key: str) -> DataFrame:
    """One row per key with the table's columns as last updated, and a row for unknown whose ``<name>_key`` is blank."""
    columns = ["updated_at", *[c for c in table.columns if c != "updated_at"]]
    rows = table.groupBy(link(key).alias(f"{name}_key")).agg(F.max(F.struct(*columns)).alias("row"))
    known = rows.where(F.col(f"{name}_key") != UNKNOWN).select(f"{name}_key", *[f"row.{c}" for c in table.columns])
    unknown = table.sparkSession.createDataFrame([(UNKNOWN,)], f"{name}_key string")
    return known.unionByName(unknown, allowMissingColumns=True)


def star_schema(spark: SparkSession, tables: dict[str, DataFrame], root: str, label: str) -> DataFrame:
    """Publish five dimensions and three facts under ``root``; returns how many rows of each fact point to unknown.

    Facts hold the typed rows, exact repeats once, with a ``<dimension>_key``
    for each dimension. Claims and payments take these from their policy.
    Every key is found in its dimension.
    """
    release = S.Release(spark, root, label)
    known = {}
    for name, (table, key) in DIMENSIONS.items():
        written = release.write(f"dim_{name}", dimension(tables[table], name, key))
        known[name] = written.select(f"{name}_key", F.lit(True).alias("found"))

    def resolved(rows: DataFrame, names: list[str]) -> DataFrame:
        for name in names:
            key = F.when(F.col("found"), F.col(f"{name}_key")).otherwise(UNKNOWN)
            rows = attach(rows, known[name], [f"{name}_key"]).withColumn(f"{name}_key", key).drop("found")
        return rows

    own = [link(column).alias(f"{name}_key") for name, column in POLICY_LINKS.items()]
    policies = tables["policies"]
    facts = {"policies": resolved(policies.distinct().select("*", *own), list(POLICY_LINKS))}
    newest = policies.where("policy_id is not null").groupBy("policy_id").agg(F.max(F.struct("updated_at", *POLICY_LINKS.values())).alias("row"))
    links = [link(F.col("row")[column]).alias(f"{name}_key") for name, column in POLICY_LINKS.items()]
    of_policy = stored(resolved(newest.select("policy_id", *links), list(POLICY_LINKS)), "links-of-policies")
    for fact in ("claims", "payments"):
        joined = attach(tables[fact].distinct(), of_policy, ["policy_id"])
        facts[fact] = joined.na.fill(UNKNOWN, [f"{name}_key" for name in POLICY_LINKS])
    facts["payments"] = resolved(facts["payments"].withColumn("payment_method_key", link("method")), ["payment_method"])

    counts = []
    for fact, rows in facts.items():
        written = release.write(f"fact_{fact}", rows)
        names = [n for n in DIMENSIONS if f"{n}_key" in rows.columns]
        unknown = written.agg(*[F.count_if(F.col(f"{n}_key") == UNKNOWN).alias(n) for n in names]).first()
        counts += [(fact, n, release.rows[f"fact_{fact}"], unknown[n]) for n in names]
    release.finish()
    return spark.createDataFrame(counts, "fact string, dimension string, rows bigint, unknown bigint")


def star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema of the typed tables, in a fresh folder."""
    names = ["policies", "claims", "payments", *[table for table, _ in DIMENSIONS.values()]]
    return star_schema(spark, {t: read_typed(spark, folder, t) for t in names}, scratch_path(spark, "star"), S.new_label())


def _links_sql(fact: str, row: str, names: dict[str, str]) -> str:
    def unknown(name: str, column: str) -> str:
        table, key = DIMENSIONS[name]
        key, own = (f"upper({trim_sql(f'CAST({c} AS VARCHAR)')})" for c in (key, f"{row}.{column}"))
        return f"coalesce({own} IN (SELECT {key} FROM typed_{table} WHERE {key} <> ''), false)"

    source = f"(SELECT DISTINCT * FROM typed_{fact}) f"
    if row == "p":
        source += " LEFT JOIN newest p ON p.policy_id = f.policy_id"
    return " UNION ALL ".join(
        f"SELECT '{fact}' AS fact, '{name}' AS dimension, count(*) AS rows, count(*) FILTER (NOT {unknown(name, column)}) AS unknown FROM {source}"
        for name, column in names.items()
    )


STAR_SCHEMA_SQL = with_typed(
    " UNION ALL ".join([
        _links_sql("policies", "f", POLICY_LINKS), _links_sql("claims", "p", POLICY_LINKS), _links_sql("payments", "p", POLICY_LINKS),
        _links_sql("payments", "f", {"payment_method": "method"}),
    ]),
    (
        "newest",
        f"""
SELECT DISTINCT ON (policy_id) * FROM typed_policies WHERE policy_id IS NOT NULL
ORDER BY policy_id, updated_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in POLICY_LINKS.values())}
""",
    ),
)
