"""The daily basic job: tolerant ingest, age and orphan checks, fixes, and the per-policy claims mart.

It works on the tables with their file types (no typed load): a
lightweight daily refresh next to the full warehouse run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.operators import validate as V
from indemnity.operators.marts import policy_claim_summary
from indemnity.session import scratch_path
from indemnity.sources import storage as S

log = logging.getLogger(__name__)


def basic_run(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Run the daily job from ``source`` into ``dest`` and return the published mart.

    Steps: ingest every Parquet file (failures reported and skipped), report the
    invalid-age and orphan-policy counts, impute ages, delete orphan
    policies with SQL ``NOT IN`` semantics, and rebuild
    ``policy_claim_summary`` (missing totals as 0).
    """
    base = dest.rstrip("/")
    loaded = S.ingest_directory(spark, source, f"{base}/raw", on_error="skip")
    failed = loaded.where(F.col("status") == "failed").collect()
    for row in failed:
        log.warning("skipped %s: %s", row["table_name"], row["error"])
    customers = spark.read.parquet(f"{base}/raw/customers")
    policies = spark.read.parquet(f"{base}/raw/policies")
    claims = spark.read.parquet(f"{base}/raw/claims")

    V.reported(V.invalid_ages(customers), "customers with a missing or under-18 age")
    V.reported(V.orphan_policy_ids(policies, customers), "policies whose customer is not among the customers")

    S.write_table(V.impute_age(customers), f"{base}/clean/customers")
    S.write_table(V.drop_orphan_policies(policies, customers), f"{base}/clean/policies")
    customers = spark.read.parquet(f"{base}/clean/customers")
    policies = spark.read.parquet(f"{base}/clean/policies")

    S.write_table(policy_claim_summary(policies, claims, customers, zero_fill=True), f"{base}/policy_claim_summary")
    return spark.read.parquet(f"{base}/policy_claim_summary")


def basic_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily basic job over the extracts of ``folder`` into a fresh folder."""
    return basic_run(spark, folder, scratch_path(spark, "basic"))


BASIC_RUN_SQL = """
WITH kept AS (
    SELECT * FROM policies WHERE (customer_id NOT IN (SELECT customer_id FROM customers)) IS NOT TRUE
)
SELECT p.policy_id, c.customer_id, coalesce(sum(k.claim_amount), 0)::DOUBLE AS total_claims,
    count(k.claim_id)::BIGINT AS claim_count
FROM kept p
LEFT JOIN claims k ON k.policy_id = p.policy_id
LEFT JOIN customers c ON c.customer_id = p.customer_id
GROUP BY p.policy_id, c.customer_id
"""
