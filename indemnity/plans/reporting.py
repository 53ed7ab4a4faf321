"""Mart and dashboard jobs over a folder of raw extracts.

Each job conforms the raw tables, builds the mart it needs
(``policy_summary`` or ``claims_trends``) over the typed tables and
computes one report from it. The ``*_SQL`` constants restate the exact
reports in DuckDB SQL over the raw tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators import analytics as A
from indemnity.operators import explore as E
from indemnity.operators import marts as M
from indemnity.plans.typed_sql import with_typed
from indemnity.session import scratch_path
from indemnity.sources.storage import write_table
from indemnity.sources.tables import read_typed


def typed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``policy_summary`` over the typed customers and policies of ``folder``."""
    return M.policy_summary(read_typed(spark, folder, "customers"), read_typed(spark, folder, "policies"))


def typed_trends(spark: SparkSession, folder: str) -> DataFrame:
    """``claims_trends`` over the typed claims of ``folder``."""
    return M.claims_trends(read_typed(spark, folder, "claims"))


# ------------------------------------------------------------------ marts


def publish_mart(spark: SparkSession, mart: DataFrame, name: str, dest: str | None = None) -> DataFrame:
    """Replace the mart ``name`` under ``dest`` (by default a fresh folder) and return it as written."""
    path = f"{(dest or scratch_path(spark, 'marts')).rstrip('/')}/{name}"
    write_table(mart, path)
    return spark.read.parquet(path)


SUMMARY_BODY = """
SELECT c.customer_id, concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS name,
    count(p.policy_id) AS total_policies,
    count(CASE WHEN p.status = 'active' THEN 1 END) AS active_policies,
    CAST(sum(p.premium_amount) AS DECIMAL(20,2)) AS total_premium
FROM typed_customers c LEFT JOIN typed_policies p ON p.customer_id = c.customer_id
GROUP BY 1, 2
"""

TRENDS_BODY = """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, claim_type,
    count(*) AS claim_count, CAST(sum(claim_amount) AS DECIMAL(25,2)) AS total_claim_amount
FROM typed_claims GROUP BY 1, 2
"""


def _on_summary(sql: str) -> str:
    return with_typed(sql, ("summary", SUMMARY_BODY), ("trends", TRENDS_BODY))


def policy_summary_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Per customer: name, number of policies, number active, total premium."""
    return publish_mart(spark, typed_summary(spark, folder), "policy_summary", dest)


POLICY_SUMMARY_SQL = _on_summary("SELECT * FROM summary")


def claims_trends_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Monthly claim counts and amounts per claim type."""
    return publish_mart(spark, typed_trends(spark, folder), "claims_trends", dest)


CLAIMS_TRENDS_SQL = _on_summary("SELECT * FROM trends")


def policy_claim_summary_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Per policy: the customer id found in customers, claimed total and claim count."""
    policies, claims, customers = (read_typed(spark, folder, t) for t in ("policies", "claims", "customers"))
    return publish_mart(spark, M.policy_claim_summary(policies, claims, customers), "policy_claim_summary", dest)


POLICY_CLAIM_SUMMARY_SQL = with_typed(
    """
SELECT p.policy_id, c.customer_id, CAST(coalesce(sum(k.claim_amount), 0) AS DECIMAL(25,2)) AS total_claims,
    count(k.claim_id) AS claim_count
FROM typed_policies p
LEFT JOIN typed_claims k ON k.policy_id = p.policy_id
LEFT JOIN typed_customers c ON c.customer_id = p.customer_id
GROUP BY p.policy_id, c.customer_id
"""
)


# -------------------------------------------------------------- analytics


def executive_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers: customers, policies, active share, premium and claims."""
    return A.executive_kpis(typed_summary(spark, folder), typed_trends(spark, folder))


EXECUTIVE_KPIS_SQL = _on_summary(
    """
SELECT s.n AS total_customers, s.tp AS total_policies, s.ap AS active_policies,
    CASE WHEN s.tp > 0 THEN s.ap * 100.0 / s.tp ELSE 0 END::DOUBLE AS active_pct,
    s.prem AS total_premium, t.claims AS total_claims
FROM (SELECT count(*) AS n, coalesce(sum(total_policies), 0)::BIGINT AS tp,
             coalesce(sum(active_policies), 0)::BIGINT AS ap,
             coalesce(sum(total_premium), 0)::DECIMAL(30,2) AS prem FROM summary) s,
     (SELECT coalesce(sum(claim_count), 0)::BIGINT AS claims FROM trends) t
"""
)


def _histogram_sql(values: str, bins: int) -> str:
    # Brute force: a value's bin is the last bin whose lower edge it reaches.
    return with_typed(
        f"""
SELECT g.bin::INTEGER AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
    (SELECT count(*) FROM placed p WHERE p.bin = g.bin)::BIGINT AS customers
FROM grid g, bounds b
""",
        ("summary", SUMMARY_BODY),
        ("hist_values", values),
        ("bounds", f"SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins}.0 AS w FROM hist_values HAVING count(*) > 0"),
        ("grid", f"SELECT i AS bin FROM range(1, {bins + 1}) t(i)"),
        (
            "placed",
            f"""SELECT CASE WHEN b.w = 0 THEN 1 WHEN v.x >= b.hi THEN {bins}
                    ELSE (SELECT max(g.bin) FROM grid g WHERE b.lo + (g.bin - 1) * b.w <= v.x) END AS bin
                FROM hist_values v, bounds b""",
        ),
    )


def premium_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in each of 30 equal-width bins of total premium."""
    return A.premium_histogram(typed_summary(spark, folder))


PREMIUM_HISTOGRAM_SQL = _histogram_sql(
    "SELECT total_premium::DOUBLE AS x FROM summary WHERE total_premium IS NOT NULL", 30
)


def premium_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and exact median of customers' total premium."""
    return A.premium_stats(typed_summary(spark, folder))


PREMIUM_STATS_SQL = _on_summary(
    """
SELECT count(total_premium) AS customers_with_premium, avg(total_premium::DOUBLE) AS mean_premium,
    median(total_premium::DOUBLE) AS median_premium
FROM summary
"""
)


def premium_stats_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and approximate median of customers' total premium."""
    return A.premium_stats_approx(typed_summary(spark, folder))


def activation_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the percentage of active policies to one decimal."""
    return A.activation_rate(typed_summary(spark, folder))


ACTIVATION_RATE_SQL = _on_summary(
    """
SELECT customer_id, name,
    CASE WHEN total_policies > 0 THEN round_even(active_policies::DOUBLE / total_policies * 100 * 10, 0) / 10 END
        AS activation_rate
FROM summary
"""
)


def activation_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in each of 20 equal-width bins of activation rate."""
    return A.activation_histogram(typed_summary(spark, folder))


ACTIVATION_HISTOGRAM_SQL = _histogram_sql(
    """SELECT round_even(active_policies::DOUBLE / total_policies * 100 * 10, 0) / 10 AS x
       FROM summary WHERE total_policies > 0""",
    20,
)


def average_activation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the rounded per-customer activation rates."""
    return A.average_activation(typed_summary(spark, folder))


AVERAGE_ACTIVATION_SQL = _on_summary(
    """
SELECT avg(CASE WHEN total_policies > 0
                THEN round_even(active_policies::DOUBLE / total_policies * 100 * 10, 0) / 10 END) AS average_activation
FROM summary
"""
)


def top_by_premium_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest total premium."""
    return A.top_by_premium(typed_summary(spark, folder))


TOP_BY_PREMIUM_SQL = _on_summary(
    """
SELECT row_number() OVER (ORDER BY total_premium DESC, customer_id ASC NULLS LAST, name)::INTEGER AS rank,
    customer_id, name, total_premium, active_policies
FROM summary WHERE total_premium IS NOT NULL
ORDER BY total_premium DESC, customer_id ASC NULLS LAST, name LIMIT 10
"""
)


def top_by_policies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most policies."""
    return A.top_by_policies(typed_summary(spark, folder))


TOP_BY_POLICIES_SQL = _on_summary(
    """
SELECT row_number() OVER (ORDER BY total_policies DESC, customer_id ASC NULLS LAST, name)::INTEGER AS rank,
    customer_id, name, total_policies, active_policies
FROM summary
ORDER BY total_policies DESC, customer_id ASC NULLS LAST, name LIMIT 10
"""
)

_RANGE = "claim_month BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"


def claims_in_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly claims by type for months in 2025."""
    return A.claims_in_range(typed_trends(spark, folder))


CLAIMS_IN_RANGE_SQL = _on_summary(f"SELECT * FROM trends WHERE {_RANGE}")


def claims_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Claim count and share per claim type for months in 2025."""
    return A.claims_by_type(typed_trends(spark, folder))


CLAIMS_BY_TYPE_SQL = _on_summary(
    f"""
SELECT claim_type, sum(claim_count)::BIGINT AS claim_count,
    sum(claim_count) * 100.0 / (SELECT sum(claim_count) FROM trends WHERE {_RANGE} AND claim_type IS NOT NULL) AS share
FROM trends WHERE {_RANGE} AND claim_type IS NOT NULL GROUP BY claim_type
"""
)


def claims_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total claims and mean claims per month for months in 2025."""
    return A.claims_stats(typed_trends(spark, folder))


CLAIMS_STATS_SQL = _on_summary(
    f"""
SELECT coalesce(sum(claim_count), 0)::BIGINT AS total_claims, count(DISTINCT claim_month)::BIGINT AS months,
    sum(claim_count)::DOUBLE / nullif(count(DISTINCT claim_month), 0) AS avg_monthly_claims
FROM trends WHERE {_RANGE}
"""
)

_SEGMENT = """CASE WHEN total_policies = 1 THEN '1 Policy' WHEN total_policies <= 2 THEN '2 Policies'
    WHEN total_policies <= 5 THEN '3-5 Policies' ELSE '5+ Policies' END"""


def customer_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer labelled by policy count."""
    return A.customer_segment(typed_summary(spark, folder))


CUSTOMER_SEGMENT_SQL = _on_summary(f"SELECT customer_id, name, total_policies, {_SEGMENT} AS segment FROM summary")


def segment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per policy-count segment, largest first."""
    return A.segment_counts(typed_summary(spark, folder))


SEGMENT_COUNTS_SQL = _on_summary(
    f"SELECT {_SEGMENT} AS segment, count(*) AS customers FROM summary GROUP BY 1 ORDER BY 2 DESC, 1"
)


def segment_premium_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total premium per policy-count segment."""
    return A.segment_premium(typed_summary(spark, folder))


SEGMENT_PREMIUM_SQL = _on_summary(
    f"SELECT {_SEGMENT} AS segment, coalesce(sum(total_premium), 0)::DECIMAL(30,2) AS total_premium FROM summary GROUP BY 1"
)


def customer_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean premium per customer with premium, and mean policy count per customer."""
    return A.customer_averages(typed_summary(spark, folder))


CUSTOMER_AVERAGES_SQL = _on_summary(
    "SELECT avg(total_premium::DOUBLE) AS avg_premium, avg(total_policies::DOUBLE) AS avg_policies FROM summary"
)


def claims_premium_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Claims in 2025 per 100,000 of premium, and premium per policy."""
    return A.claims_premium_ratios(typed_summary(spark, folder), typed_trends(spark, folder))


CLAIMS_PREMIUM_RATIOS_SQL = _on_summary(
    f"""
SELECT CASE WHEN p > 0 THEN c::DOUBLE / p::DOUBLE * 100000 ELSE 0 END::DOUBLE AS claims_per_100k,
    p::DOUBLE / nullif(n, 0) AS premium_per_policy
FROM (SELECT coalesce(sum(total_premium), 0) AS p, sum(total_policies) AS n FROM summary) s,
     (SELECT coalesce(sum(claim_count), 0) AS c FROM trends WHERE {_RANGE}) t
"""
)


def high_value_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose premium per policy is above the median, and their share."""
    return A.high_value_customers(typed_summary(spark, folder))


HIGH_VALUE_CUSTOMERS_SQL = _on_summary(
    """
SELECT count(*) FILTER (WHERE ppp > m)::BIGINT AS high_value,
    count(*) FILTER (WHERE ppp > m) * 100.0 / nullif(count(*), 0) AS pct_of_customers
FROM (SELECT CASE WHEN total_policies <> 0 THEN total_premium::DOUBLE / total_policies END AS ppp FROM summary) x,
     (SELECT median(CASE WHEN total_policies <> 0 THEN total_premium::DOUBLE / total_policies END) AS m FROM summary) y
"""
)


def high_value_customers_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """High-value customers against an approximate median."""
    return A.high_value_customers_approx(typed_summary(spark, folder))


def portfolio_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean premium, total claims and mean monthly claims, all dates."""
    return A.portfolio_digest(typed_summary(spark, folder), typed_trends(spark, folder))


PORTFOLIO_DIGEST_SQL = _on_summary(
    """
SELECT (SELECT count(*) FROM summary) AS customers,
    (SELECT avg(total_premium::DOUBLE) FROM summary) AS avg_premium,
    (SELECT coalesce(sum(claim_count), 0)::BIGINT FROM trends) AS total_claims,
    (SELECT avg(m) FROM (SELECT sum(claim_count)::DOUBLE AS m FROM trends WHERE claim_month IS NOT NULL
                         GROUP BY claim_month)) AS avg_monthly_claims
"""
)


# ---------------------------------------------------------------- explore


def explore_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with any policy and premium, by premium descending."""
    return E.explore_customers(typed_summary(spark, folder))


EXPLORE_CUSTOMERS_SQL = _on_summary(
    "SELECT * FROM summary WHERE total_policies >= 0 AND total_premium >= 0 ORDER BY total_premium DESC, customer_id"
)


def explore_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slider maxima and match counts of the customer explorer at its defaults."""
    return E.explore_bounds(typed_summary(spark, folder))


EXPLORE_BOUNDS_SQL = _on_summary(
    """
SELECT max(total_policies)::BIGINT AS max_policies, trunc(max(total_premium))::BIGINT AS max_premium,
    count(*) FILTER (WHERE total_policies >= 0 AND total_premium >= 0)::BIGINT AS matched, count(*)::BIGINT AS total
FROM summary
"""
)


def explore_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly claims by type, newest month first."""
    return E.explore_claims(typed_trends(spark, folder))


EXPLORE_CLAIMS_SQL = _on_summary("SELECT * FROM trends ORDER BY claim_month DESC NULLS FIRST, claim_type ASC NULLS LAST")


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct claim types of the trends mart, as a filter list."""
    return E.distinct_values(typed_trends(spark, folder), "claim_type")


DISTINCT_VALUES_SQL = _on_summary(
    "SELECT DISTINCT claim_type AS value FROM trends WHERE claim_type IS NOT NULL ORDER BY value"
)


def preview_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 typed claims by claim id, for inspection."""
    return E.preview(read_typed(spark, folder, "claims"), 100, order_by=["claim_id", "claim_date", "created_at"])
