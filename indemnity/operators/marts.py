"""Summary marts: per-customer policies, monthly claim trends, per-policy claims.

Each mart is defined as a plain join followed by a group-by: repeated rows
on either side multiply, and NULL keys never match. The plans aggregate
the child table per key first and join one row per key to the parent, so
a customer or policy owning a large share of the rows is collapsed by
map-side partial aggregation before any shuffle, and the join cannot fan
out. The repeat multiplicity of the parent is carried as a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.columns import display_name
from indemnity.operators.quarantine import attach

MART_ACTIVE_STATUS = "active"


def policy_summary(customers: DataFrame, policies: DataFrame, active_status: str = MART_ACTIVE_STATUS) -> DataFrame:
    """Per customer: ``name``, ``total_policies``, ``active_policies``, ``total_premium``.

    ``name`` is first and last name with a single space, a missing part
    counting as empty. A customer without policies gets 0, 0 and a NULL
    premium. The active test is exact (``'Active'`` does not count as
    ``'active'``).
    """
    per_customer = (
        policies.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("policy_id").alias("_n"),
            F.count_if(F.col("status") == active_status).alias("_a"),
            F.sum("premium_amount").alias("_p"),
        )
    )
    premium_type = policies.schema["premium_amount"].dataType
    out_type = T.DecimalType(min(premium_type.precision + 10, 38), premium_type.scale) if isinstance(
        premium_type, T.DecimalType
    ) else T.DoubleType()
    joined = attach(customers.select("customer_id", display_name("first_name", "last_name").alias("name")), per_customer, ["customer_id"])
    return joined.groupBy("customer_id", "name").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("total_policies"),
        F.sum(F.coalesce(F.col("_a"), F.lit(0))).cast("bigint").alias("active_policies"),
        F.sum("_p").cast(out_type).alias("total_premium"),
    )


def claims_trends(claims: DataFrame) -> DataFrame:
    """Per month (first day) and exact claim type: claim count and summed amount.

    NULL months and NULL types form their own groups; months without claims get no row.
    """
    amount_type = claims.schema["claim_amount"].dataType
    out_type = T.DecimalType(min(amount_type.precision + 10, 38), amount_type.scale) if isinstance(
        amount_type, T.DecimalType
    ) else T.DoubleType()
    return claims.groupBy(F.trunc("claim_date", "month").alias("claim_month"), F.col("claim_type")).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("claim_amount").cast(out_type).alias("total_claim_amount")
    )


def policy_claim_summary(
    policies: DataFrame, claims: DataFrame, customers: DataFrame, zero_fill: bool = True
) -> DataFrame:
    """Per policy: the owning customer id as found in customers, total claimed and claim count.

    Defined as ``policies LEFT JOIN claims LEFT JOIN customers`` grouped by
    policy id and the matched customer id (NULL when none matched).
    ``total_claims`` is 0 instead of NULL when ``zero_fill`` and no amount
    exists. Works on typed tables (decimal amounts, text ids) and on raw
    ones (double amounts, integer ids) alike.
    """
    amount_type = claims.schema["claim_amount"].dataType
    if isinstance(amount_type, T.DecimalType):
        out_type: T.DataType = T.DecimalType(min(amount_type.precision + 10, 38), amount_type.scale)
    else:
        out_type = T.DoubleType()
    per_policy = (
        claims.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id")
        .agg(F.sum("claim_amount").alias("_s"), F.count("claim_id").alias("_c"))
    )
    copies = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    joined = attach(attach(policies.select("policy_id", "customer_id"), per_policy, ["policy_id"]), copies, ["customer_id"])
    k = F.coalesce(F.col("_k"), F.lit(1))
    total = F.sum(F.col("_s") * k).cast(out_type)
    if zero_fill:
        total = F.coalesce(total, F.lit(0).cast(out_type))
    return joined.groupBy(
        F.col("policy_id"), F.when(F.col("_k").isNotNull(), F.col("customer_id")).alias("customer_id")
    ).agg(total.alias("total_claims"), F.sum(F.coalesce(F.col("_c"), F.lit(0)) * k).cast("bigint").alias("claim_count"))
