"""Dashboard metrics over the two marts.

``summary`` is the ``policy_summary`` mart (one row per customer and
name) and ``trends`` the ``claims_trends`` mart (one row per month and
claim type). Every metric uses all rows. Sums that a report shows as a
number default to 0 when there is nothing to add; means and medians of
nothing are NULL.

Global metrics are one-row aggregates; combining two of them is a
cross join of two single rows, which Spark runs as a broadcast of one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.columns import round_half_even, safe_ratio
from indemnity.operators.stats import approx_median, equal_width_histogram, exact_median_value, mean_of

DEFAULT_RANGE = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
PREMIUM_BINS = 30
ACTIVATION_BINS = 20
TOP_N = 10

# Segment labels by number of policies, as the dashboard shows them.
SEGMENT_ONE = "1 Policy"
SEGMENT_TWO = "2 Policies"
SEGMENT_FEW = "3-5 Policies"
SEGMENT_MANY = "5+ Policies"


def _sum_or_zero(column: str, out_type: T.DataType) -> Column:
    return F.coalesce(F.sum(column).cast(out_type), F.lit(0).cast(out_type))


def _premium_total_type(summary: DataFrame) -> T.DataType:
    t = summary.schema["total_premium"].dataType
    return T.DecimalType(min(t.precision + 10, 38), t.scale) if isinstance(t, T.DecimalType) else T.DoubleType()


def executive_kpis(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Customers, policies, active policies and their share, total premium, total claims."""
    s = summary.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("total_policies"), F.lit(0)).cast("bigint").alias("total_policies"),
        F.coalesce(F.sum("active_policies"), F.lit(0)).cast("bigint").alias("active_policies"),
        _sum_or_zero("total_premium", _premium_total_type(summary)).alias("total_premium"),
    )
    t = trends.agg(F.coalesce(F.sum("claim_count"), F.lit(0)).cast("bigint").alias("total_claims"))
    return s.crossJoin(t).select(
        "total_customers",
        "total_policies",
        "active_policies",
        F.when(
            F.col("total_policies") > 0, F.col("active_policies").cast("double") / F.col("total_policies") * 100.0
        )
        .otherwise(F.lit(0.0))
        .alias("active_pct"),
        "total_premium",
        "total_claims",
    )


def premium_histogram(summary: DataFrame, bins: int = PREMIUM_BINS) -> DataFrame:
    """Customers per equal-width bin of total premium."""
    return equal_width_histogram(summary, "total_premium", bins)


def premium_stats(summary: DataFrame) -> DataFrame:
    """Count, exact mean and exact median of the non-NULL total premiums (one row)."""
    median = exact_median_value(summary, "total_premium")
    base = summary.agg(
        F.count("total_premium").alias("customers_with_premium"), mean_of("total_premium").alias("mean_premium")
    )
    return base.select("*", F.lit(median).cast("double").alias("median_premium"))


def premium_stats_approx(summary: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Count, exact mean and an approximate median with bounded rank error (one row)."""
    values = summary.select("total_premium", F.col("total_premium").cast("double").alias("_v"))
    return values.agg(
        F.count("total_premium").alias("customers_with_premium"),
        mean_of("total_premium").alias("mean_premium"),
        approx_median("_v", rank_error).alias("approx_median"),
    )


def activation_rate_column() -> Column:
    """Active share of a customer's policies in percent, one decimal, halves to even."""
    x = safe_ratio(F.col("active_policies"), F.col("total_policies")) * 100.0
    return round_half_even(x, 1)


def activation_rate(summary: DataFrame) -> DataFrame:
    """Per customer: the percentage of policies that are active, NULL without policies."""
    return summary.select("customer_id", "name", activation_rate_column().alias("activation_rate"))


def activation_histogram(summary: DataFrame, bins: int = ACTIVATION_BINS) -> DataFrame:
    """Customers per equal-width bin of activation rate."""
    return equal_width_histogram(activation_rate(summary), "activation_rate", bins)


def average_activation(summary: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded per-customer activation rates."""
    return activation_rate(summary).agg(F.avg("activation_rate").alias("average_activation"))


def _ranked(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    # Top-n first (a bounded TakeOrderedAndProject), then number the n rows.
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_by_premium(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customers with the largest total premium; NULL premiums are never listed."""
    order = [F.desc("total_premium"), F.asc_nulls_last("customer_id"), F.asc("name")]
    return _ranked(
        summary.where(F.col("total_premium").isNotNull()),
        order,
        n,
        ["customer_id", "name", "total_premium", "active_policies"],
    )


def top_by_policies(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customers with the most policies."""
    order = [F.desc("total_policies"), F.asc_nulls_last("customer_id"), F.asc("name")]
    return _ranked(summary, order, n, ["customer_id", "name", "total_policies", "active_policies"])


def claims_in_range(trends: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Trend rows whose month lies in the closed range; a mid-month start drops that month."""
    return trends.where(F.col("claim_month").between(F.lit(_day(start)), F.lit(_day(end))))


def _day(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def claims_by_type(trends: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Claim count and percentage share per (non-NULL) claim type within the range."""
    rows = claims_in_range(trends, start, end).where(F.col("claim_type").isNotNull())
    per_type = rows.groupBy("claim_type").agg(F.sum("claim_count").cast("bigint").alias("claim_count"))
    total = per_type.agg(F.sum("claim_count").alias("_all"))
    return per_type.crossJoin(total).select(
        "claim_type", "claim_count", (F.col("claim_count").cast("double") / F.col("_all") * 100.0).alias("share")
    )


def claims_stats(trends: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Total claims in the range, the months present, and the mean claims per month present."""
    rows = claims_in_range(trends, start, end)
    return rows.agg(
        F.coalesce(F.sum("claim_count"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.count_distinct("claim_month").alias("months"),
    ).select("*", safe_ratio(F.col("total_claims"), F.col("months")).alias("avg_monthly_claims"))


def segment_column(zero_label: str = SEGMENT_TWO) -> Column:
    n = F.col("total_policies")
    return (
        F.when(n == 1, F.lit(SEGMENT_ONE))
        .when(n == 0, F.lit(zero_label))
        .when(n == 2, F.lit(SEGMENT_TWO))
        .when(n.between(3, 5), F.lit(SEGMENT_FEW))
        .when(n >= 6, F.lit(SEGMENT_MANY))
    )


def customer_segment(summary: DataFrame, zero_label: str = SEGMENT_TWO) -> DataFrame:
    """Label each customer by policy count; customers without policies get ``zero_label``."""
    return summary.select("customer_id", "name", "total_policies", segment_column(zero_label).alias("segment"))


def segment_counts(summary: DataFrame, zero_label: str = SEGMENT_TWO) -> DataFrame:
    """Customers per segment, largest first."""
    return (
        summary.groupBy(segment_column(zero_label).alias("segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


def segment_premium(summary: DataFrame, zero_label: str = SEGMENT_TWO) -> DataFrame:
    """Total premium per segment; a segment without any premium shows 0."""
    return summary.groupBy(segment_column(zero_label).alias("segment")).agg(
        _sum_or_zero("total_premium", _premium_total_type(summary)).alias("total_premium")
    )


def customer_averages(summary: DataFrame) -> DataFrame:
    """Mean premium (customers without premium left out) and mean policy count (all counted)."""
    return summary.agg(mean_of("total_premium").alias("avg_premium"), mean_of("total_policies").alias("avg_policies"))


def claims_premium_ratios(summary: DataFrame, trends: DataFrame, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """Claims in the range per 100,000 of (all-time) premium, and premium per policy."""
    s = summary.agg(
        _sum_or_zero("total_premium", _premium_total_type(summary)).alias("_p"), F.sum("total_policies").alias("_n")
    )
    c = claims_in_range(trends, start, end).agg(F.coalesce(F.sum("claim_count"), F.lit(0)).alias("_c"))
    return s.crossJoin(c).select(
        F.when(F.col("_p") > 0, F.col("_c").cast("double") / F.col("_p").cast("double") * 100000.0)
        .otherwise(F.lit(0.0))
        .alias("claims_per_100k"),
        safe_ratio(F.col("_p"), F.col("_n")).alias("premium_per_policy"),
    )


def premium_per_policy(summary: DataFrame) -> DataFrame:
    return summary.select(safe_ratio(F.col("total_premium"), F.col("total_policies")).alias("ppp"))


def _high_value(summary: DataFrame, cut: Column) -> DataFrame:
    ppp = premium_per_policy(summary)
    return ppp.agg(F.count_if(F.col("ppp") > cut).alias("high_value"), F.count(F.lit(1)).alias("_all")).select(
        "high_value", safe_ratio(F.col("high_value") * 100, F.col("_all")).alias("pct_of_customers")
    )


def high_value_customers(summary: DataFrame) -> DataFrame:
    """Customers whose premium per policy is strictly above the exact median, and their share."""
    m = exact_median_value(premium_per_policy(summary), "ppp")
    return _high_value(summary, F.lit(m).cast("double"))


def high_value_customers_approx(summary: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """As ``high_value_customers``, against an approximate median of bounded rank error."""
    ppp = premium_per_policy(summary)
    cut = ppp.agg(approx_median("ppp", rank_error).alias("m"))
    return ppp.crossJoin(cut).agg(
        F.count_if(F.col("ppp") > F.col("m")).alias("high_value"), F.count(F.lit(1)).alias("_all")
    ).select("high_value", safe_ratio(F.col("high_value") * 100, F.col("_all")).alias("pct_of_customers"))


def portfolio_digest(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Customers, mean premium, total claims and mean claims per month present, with no date filter."""
    s = summary.agg(F.count(F.lit(1)).alias("customers"), mean_of("total_premium").alias("avg_premium"))
    t = trends.agg(
        F.coalesce(F.sum("claim_count"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.sum(F.when(F.col("claim_month").isNotNull(), F.col("claim_count"))).alias("_dated"),
        F.count_distinct("claim_month").alias("_months"),
    )
    return s.crossJoin(t).select(
        "customers", "avg_premium", "total_claims", safe_ratio(F.col("_dated"), F.col("_months")).alias("avg_monthly_claims")
    )
