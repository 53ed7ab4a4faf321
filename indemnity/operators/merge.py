"""Merging a delivery of changed and new rows into a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indemnity.operators.quarantine import attach, marker
from indemnity.session import stored


@dataclass
class Merged:
    """A table after a merge; ``ids`` holds each delivered id and whether the table had it before (``known``)."""

    table: DataFrame
    ids: DataFrame


def newest_versions(delivery: DataFrame, key: str) -> DataFrame:
    """Per id the rows updated last, exact repeats once; rows without id all stay.

    A row without ``updated_at`` counts from its ``created_at``, and one with
    neither is older than any other. Different rows of the same time all stay.
    """
    version = F.coalesce("updated_at", "created_at")
    keyed = delivery.where(F.col(key).isNotNull()).withColumn("_version", version)
    last = keyed.groupBy(key).agg(F.max("_version").alias("_last"))
    newest = attach(keyed, stored(last, "newest"), [key]).where(F.col("_version").eqNullSafe(F.col("_last")))
    return newest.select(*delivery.columns).distinct().unionByName(delivery.where(F.col(key).isNull()))


def merge_delivery(table: DataFrame, delivery: DataFrame, key: str) -> Merged:
    """``table`` with its rows of delivered ids replaced, and rows of new ids or without id added."""
    fresh = stored(newest_versions(delivery, key), "delivery")
    delivered = stored(marker(fresh.select(key), "_delivered"), "delivered-ids")
    kept = attach(table, delivered, [key]).where(F.col("_delivered").isNull()).select(*table.columns)
    had = attach(delivered, marker(table.select(key), "_had"), [key])
    return Merged(kept.unionByName(fresh), had.select(key, F.col("_had").isNotNull().alias("known")))
