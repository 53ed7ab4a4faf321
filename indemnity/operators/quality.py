"""Data-quality reports over healed tables and the quarantine.

The quarantine is read with a filter on ``table_name`` wherever one is
given; written partitioned by that column, the filter prunes whole
partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indemnity.functions.columns import safe_ratio

HEALED_TABLES = ("customers", "policies", "claims", "payments")
TOP_REASONS = 20


def quality_scores(healed: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Per healed table: rows kept, rows quarantined, and the kept share in percent."""
    kept = None
    for name in HEALED_TABLES:
        one = healed[name].agg(F.count(F.lit(1)).alias("cleaned")).select(F.lit(name).alias("table_name"), "cleaned")
        kept = one if kept is None else kept.unionByName(one)
    removed = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("quarantined"))
    joined = kept.join(removed, "table_name", "left").select(
        "table_name", "cleaned", F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined")
    )
    total = F.col("cleaned") + F.col("quarantined")
    return joined.select(
        "*", F.coalesce(safe_ratio(F.col("cleaned") * 100, total), F.lit(0.0)).alias("quality_score")
    )


def cleaned_vs_quarantined(scores: DataFrame) -> DataFrame:
    """The kept and quarantined counts in long form: ``table_name, status, records``."""
    return scores.select(
        "table_name",
        F.col("cleaned").alias("Cleaned"),
        F.col("quarantined").alias("Quarantined"),
    ).unpivot("table_name", ["Cleaned", "Quarantined"], "status", "records")


def _reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "error_message").agg(F.count(F.lit(1)).alias("records"))


def top_quarantine_reasons(quarantine: DataFrame, n: int = TOP_REASONS) -> DataFrame:
    """The ``n`` most frequent (table, reason) pairs, ranked."""
    order = [F.desc("records"), F.asc("table_name"), F.asc("error_message")]
    top = _reason_counts(quarantine).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "table_name", "error_message", "records"
    )


def quarantine_by_table(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per source table, largest first."""
    return (
        quarantine.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("table_name"))
    )


def quarantine_breakdown(quarantine: DataFrame, table: str | None = None) -> DataFrame:
    """Reason counts by table, optionally for one table, by table then count descending."""
    if table is not None:
        quarantine = quarantine.where(F.col("table_name") == table)
    return _reason_counts(quarantine).orderBy(F.asc("table_name"), F.desc("records"), F.asc("error_message"))


def quarantine_records(quarantine: DataFrame, table: str | None = None, n: int = 50) -> DataFrame:
    """Up to ``n`` (10 to 100) quarantined rows for inspection, optionally of one table."""
    if not 10 <= n <= 100:
        raise ValueError("n must lie between 10 and 100")
    if table is not None:
        quarantine = quarantine.where(F.col("table_name") == table)
    return quarantine.select("table_name", "row_data", "error_message").limit(n)
