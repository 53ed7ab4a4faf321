"""Filters, sorts and previews behind the interactive explorers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _customer_filter(min_policies: int, min_premium) -> Column:
    return (F.col("total_policies") >= F.lit(min_policies)) & (F.col("total_premium") >= F.lit(min_premium))


def explore_customers(summary: DataFrame, min_policies: int = 0, min_premium=0) -> DataFrame:
    """Customers with at least ``min_policies`` policies and ``min_premium`` premium, by premium descending.

    A missing premium fails the test, so customers without policies are
    dropped even at the defaults.
    """
    return summary.where(_customer_filter(min_policies, min_premium)).orderBy(
        F.desc("total_premium"), F.asc_nulls_last("customer_id"), F.asc("name")
    )


def explore_bounds(summary: DataFrame, min_policies: int = 0, min_premium=0) -> DataFrame:
    """Slider maxima and how many customers the current filter matches (one row)."""
    return summary.agg(
        F.max("total_policies").cast("bigint").alias("max_policies"),
        F.max("total_premium").cast("bigint").alias("max_premium"),
        F.count_if(_customer_filter(min_policies, min_premium)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )


def _day(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def explore_claims(trends: DataFrame, start=None, end=None, claim_type: str | None = None) -> DataFrame:
    """Trend rows, optionally within a month range and of one exact claim type, newest month first."""
    if start is not None:
        trends = trends.where(F.col("claim_month") >= F.lit(_day(start)))
    if end is not None:
        trends = trends.where(F.col("claim_month") <= F.lit(_day(end)))
    if claim_type is not None:
        trends = trends.where(F.col("claim_type") == F.lit(claim_type))
    return trends.orderBy(F.desc_nulls_first("claim_month"), F.asc_nulls_last("claim_type"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column as text, compared exactly."""
    return (
        df.select(F.col(column).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("value")
    )


def preview(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` (10 to 500) rows of a table; the first ``n`` in ``order_by`` when given."""
    if not 10 <= n <= 500:
        raise ValueError("n must lie between 10 and 500")
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
