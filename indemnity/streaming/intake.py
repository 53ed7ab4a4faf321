"""Deciding on claims while claims and policies arrive as streams, in any order.

A claim is accepted if a row of its policy covers its date, rejected if the
policy is known but no row covers the date, and waiting otherwise. More
policy rows can only improve a decision. So every batch matches its new claims
with all policies so far and its new policies with all claims so far, and adds
what it finds to the earlier findings. No row is ever dropped for lateness.

Each batch publishes its additions and the current decisions as one release
labelled with the batch's number. A restart repeats at most the last batch. If
that was published already, it is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.operators.conform import CLAIMS, POLICIES
from indemnity.operators.quarantine import attach, row_json
from indemnity.plans.typed_sql import with_typed
from indemnity.session import scratch_path, stored
from indemnity.sources import storage as S
from indemnity.streaming.arrivals import arrivals


def match(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """``claim, covered`` for claims whose policy is known: whether one of its periods holds the claim's date."""
    dates = stored(claims.select("policy_id", "claim_date").where("policy_id is not null").distinct(), "claim-dates")
    inside = F.coalesce(F.col("claim_date").between(F.col("start_date"), F.col("end_date")), F.lit(False))
    found = dates.join(periods.distinct(), "policy_id").groupBy("policy_id", "claim_date").agg(F.max(inside).alias("covered"))
    key = (F.col("of_policy") == F.col("policy_id")) & F.col("of_date").eqNullSafe(F.col("claim_date"))
    return claims.join(stored(found.toDF("of_policy", "of_date", "covered"), "found"), key).select("claim", "covered")


def decide_batch(spark: SparkSession, batch: DataFrame, number: int, root: str) -> None:
    """Publish the decisions after one more batch of ``claim, claim_id, policy_id, claim_date, start_date, end_date``.

    ``claim`` is a digest of the whole claim row, and NULL for a policy row.
    """
    label = f"{number:012d}"
    if label in S.complete_labels(spark, root):
        return
    release, batch = S.Release(spark, root, label), stored(batch, "arrivals")
    new_claims = release.extend("claims", batch.where("claim is not null").select("claim", "claim_id", "policy_id", "claim_date").distinct())
    new_periods = release.extend("periods", batch.where("claim is null and policy_id is not null").select("policy_id", "start_date", "end_date").distinct())
    claims = release.table("claims").distinct()
    release.extend("findings", match(new_claims, release.table("periods")).unionByName(match(claims, new_periods)).distinct())
    best = release.table("findings").groupBy("claim").agg(F.max("covered").alias("covered"))
    decision = F.when(F.col("covered"), "accepted").when(~F.col("covered"), "rejected").otherwise("waiting")
    release.write("decisions", attach(claims, best, ["claim"]).select("claim_id", "policy_id", "claim_date", decision.alias("decision")))
    release.finish()


def claims_intake_stream(spark: SparkSession, claims: str, policies: str, root: str, checkpoint: str, batch_bytes: int = 10 << 30) -> DataFrame:
    """Process the claims and policies files of two folders that are new since the last run; returns the current decisions.

    Every batch reads what is known of all earlier claims and policies, so a
    backlog is best worked off in few, large batches.
    """
    arrived = arrivals(spark, f"{claims.rstrip('/')}/claims*.parquet", CLAIMS, batch_bytes)
    arrived = arrived.select(F.sha2(row_json(arrived.columns), 256).alias("claim"), "claim_id", "policy_id", "claim_date")
    known = arrivals(spark, f"{policies.rstrip('/')}/policies*.parquet", POLICIES, batch_bytes).select("policy_id", "start_date", "end_date")
    both = arrived.unionByName(known, allowMissingColumns=True)
    query = both.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = query.foreachBatch(lambda batch, number: decide_batch(spark, batch, number, root)).start()
    query.awaitTermination()
    return S.latest_snapshot(spark, root).tables["decisions"]


def claims_intake_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the claims and policies of ``folder`` and return the decision on every claim."""
    base = scratch_path(spark, "claims-intake")
    return claims_intake_stream(spark, folder, folder, f"{base}/intake", f"{base}/checkpoint")


CLAIMS_INTAKE_STREAM_SQL = with_typed(
    """
SELECT claim_id, policy_id, claim_date, CASE
    WHEN EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = k.policy_id AND k.claim_date BETWEEN p.start_date AND p.end_date) THEN 'accepted'
    WHEN EXISTS (SELECT 1 FROM typed_policies p WHERE p.policy_id = k.policy_id) THEN 'rejected'
    ELSE 'waiting' END AS decision
FROM (SELECT DISTINCT * FROM typed_claims) k
"""
)
