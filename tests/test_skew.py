"""A key owning most rows, or missing in many, is spread over several tasks."""

import re

import pytest
from pyspark.sql import functions as F

from indemnity.operators import heal as H
from indemnity.operators.quarantine import attach, marker
from indemnity.session import stored

# Thresholds low enough for small test tables to count as skewed.
LOW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in LOW}
    for k, v in LOW.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _payments(spark, n=60000):
    # A third of the payments belong to one master policy, and 40% have none.
    return spark.range(0, n, 1, 8).select(
        F.col("id").cast("string").alias("payment_id"),
        F.when(F.col("id") % 10 < 3, F.lit("hot")).when(F.col("id") % 10 > 5, (F.col("id") % 500).cast("string")).alias("policy_id"),
        (F.col("id") % 700).cast("string").alias("claim_id"),
    )


def _final_plan(df) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_and_missing_keys_are_split(spark, low_thresholds):
    policies = spark.range(400).select(F.col("id").cast("string").alias("policy_id"))
    policies = policies.unionByName(spark.createDataFrame([("hot",)], "policy_id string"))
    joined = attach(_payments(spark), stored(marker(policies, "_live"), "live"), ["policy_id"])
    assert "skew=true" in _final_plan(joined)
    assert joined.where(F.col("policy_id") == "hot").where("_live").count() == 18000


def test_invalid_payments_with_a_hot_policy(spark, low_thresholds):
    payments = _payments(spark)
    policies = spark.range(500).select(F.col("id").cast("string").alias("policy_id"), F.lit("Active").alias("status"))
    policies = policies.unionByName(spark.createDataFrame([("hot", "Active")], "policy_id string, status string"))
    claims = spark.range(600).select(F.col("id").cast("string").alias("claim_id"))
    removed = H.invalid_payments(payments, policies, claims).removed.count()
    assert removed == payments.where((F.col("claim_id").cast("int") >= 600) | F.col("policy_id").isNull()).count()


def _shuffled(df) -> list[str]:
    """The columns that each shuffle of the plan sends."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*?)\]", plan)


def test_customers_are_not_shuffled_for_few_shared_emails(spark, low_thresholds):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    n = F.col("id").cast("string")
    # Made-up customers; the last two share the address of the first.
    customers = spark.range(0, 20000, 1, 8).select(
        n.alias("customer_id"),
        F.concat(F.when(F.col("id") >= 19998, "0").otherwise(n), F.lit("@example.com")).alias("email"),
        F.timestamp_seconds("id").alias("created_at"),
        F.sha2(n, 256).alias("note"),
    )
    split = H.dedupe_customers(customers)
    assert sorted(r.customer_id for r in split.removed.collect()) == ["19998", "19999"]
    with_id = split.kept.where(F.col("customer_id").isNotNull())
    assert not any("note" in columns for columns in _shuffled(with_id))


def test_full_payments_are_shuffled_once(spark, low_thresholds):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    payments = _payments(spark).withColumn("note", F.sha2("payment_id", 256))
    policies = spark.range(500).select(F.col("id").cast("string").alias("policy_id"), F.lit("Active").alias("status"))
    claims = spark.range(600).select(F.col("id").cast("string").alias("claim_id"))
    kept = H.invalid_payments(payments, policies, claims).kept
    assert sum("note" in columns for columns in _shuffled(kept)) == 1
