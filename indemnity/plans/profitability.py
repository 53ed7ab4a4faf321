"""How much each kind of policy earns and what its claims cost, year by year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.typed_sql import AS_OF, trim_sql, with_typed
from indemnity.session import stored
from indemnity.sources.tables import read_typed


def newest_policies(policies: DataFrame) -> DataFrame:
    """One row per policy id, the one updated last.

    Ties go to the greatest premium, start, end, type and customer. NULL is the
    lowest value of each. The type is trimmed and in upper case.
    """
    order = ["updated_at", "premium_amount", "start_date", "end_date", "policy_type", "customer_id"]
    last = policies.where("policy_id IS NOT NULL").groupBy("policy_id").agg(F.max(F.struct(*order)).alias("last"))
    return last.select(
        "policy_id", F.upper(trimmed("last.policy_type")).alias("policy_type"),
        "last.premium_amount", "last.start_date", "last.end_date", "last.customer_id",
    )


def latest_policies(policies: DataFrame) -> DataFrame:
    """One row per policy id, the one updated last, if it has a premium and a period.

    Ties go as in ``newest_policies``.
    """
    return newest_policies(policies).where("premium_amount > 0 AND start_date <= end_date")


def earned_premium(policies: DataFrame, as_of: dt.date) -> DataFrame:
    """``policy_type, year, earned``: each policy's premium in equal parts per day, up to the day before ``as_of``."""
    last_day = F.least("end_date", F.date_sub(F.lit(as_of), 1))
    years = policies.where(F.col("start_date") < F.lit(as_of)).select(
        "*", last_day.alias("last_day"), F.explode(F.sequence(F.year("start_date"), F.year(last_day))).alias("year")
    )
    opens = F.greatest("start_date", F.make_date("year", F.lit(1), F.lit(1)))
    closes = F.least("last_day", F.make_date("year", F.lit(12), F.lit(31)))
    share = (F.datediff(closes, opens) + 1) / (F.datediff("end_date", "start_date") + 1)
    return years.select("policy_type", "year", (F.col("premium_amount").cast("double") * share).alias("earned"))


def policy_type_profitability(policies: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Earned premium, claims and loss ratio per policy type and calendar year, over typed tables.

    A claim counts in the year of its date if it has an amount and its policy
    is one of ``latest_policies``; exact repeats count once. Claims are summed
    per policy before they meet the policies, so one with very many claims is
    no burden on the join.
    """
    chosen = stored(latest_policies(policies), "latest-policies")
    real = claims.where((F.col("claim_date") < F.lit(as_of)) & (F.col("claim_amount") > 0) & F.col("policy_id").isNotNull())
    per_policy = real.distinct().groupBy("policy_id", F.year("claim_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("claim_amount").alias("incurred")
    )
    claimed = per_policy.join(chosen.select("policy_id", "policy_type"), "policy_id").select("policy_type", "year", "n", "incurred")
    both = earned_premium(chosen, as_of).unionByName(claimed, allowMissingColumns=True)
    totals = both.groupBy("policy_type", "year").agg(
        F.coalesce(F.sum("earned"), F.lit(0.0)).alias("earned_premium"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("claim_count"),
        F.coalesce(F.sum("incurred"), F.lit(0)).cast("decimal(25,2)").alias("claims_incurred"),
    )
    ratio = F.when(F.col("earned_premium") > 0, F.col("claims_incurred").cast("double") / F.col("earned_premium"))
    return totals.withColumn("loss_ratio", ratio)


def policy_type_profitability_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Earned premium, claims and loss ratio per policy type and calendar year."""
    return policy_type_profitability(read_typed(spark, folder, "policies"), read_typed(spark, folder, "claims"), as_of)


# One row per policy, and of these the ones that count.
NEWEST_SQL = f"""
SELECT policy_id, upper({trim_sql("policy_type")}) AS policy_type, premium_amount, start_date, end_date, customer_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY policy_id
        ORDER BY updated_at DESC NULLS LAST, premium_amount DESC NULLS LAST, start_date DESC NULLS LAST,
            end_date DESC NULLS LAST, policy_type DESC NULLS LAST, customer_id DESC NULLS LAST
    ) AS place
    FROM typed_policies WHERE policy_id IS NOT NULL
)
WHERE place = 1
"""
CHOSEN_SQL = f"SELECT * FROM ({NEWEST_SQL}) WHERE premium_amount > 0 AND start_date <= end_date"

POLICY_TYPE_PROFITABILITY_SQL = with_typed(
    f"""
SELECT policy_type, year, coalesce(sum(earned), 0) AS earned_premium, count(amount) AS claim_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS claims_incurred,
    CASE WHEN sum(earned) > 0 THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / sum(earned) END AS loss_ratio
FROM (
    SELECT policy_type, year(day) AS year, CAST(premium_amount AS DOUBLE) / (end_date - start_date + 1) AS earned,
        NULL AS amount
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM chosen)
    WHERE day < {AS_OF}
    UNION ALL
    SELECT p.policy_type, year(k.claim_date), NULL, k.claim_amount
    FROM (SELECT DISTINCT * FROM typed_claims) k JOIN chosen p USING (policy_id)
    WHERE k.claim_date < {AS_OF} AND k.claim_amount > 0
)
GROUP BY ALL
""",
    ("chosen", CHOSEN_SQL),
)
