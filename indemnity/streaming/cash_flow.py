"""Premium received and claims paid per month and currency, kept current while payments arrive as a stream.

Gateways send payments again, sometimes much later, so a payment is
remembered for good: the state holds a 32-byte digest of every successful
payment's columns, and no watermark ever drops one. That state grows with the
payments, so it is kept on disk. The sums are one row per month and currency.

Progress and state are saved in the checkpoint folder. A restart goes on from
there, and a batch that is repeated publishes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.conform import PAYMENTS
from indemnity.operators.quarantine import row_json
from indemnity.plans.typed_sql import trim_sql, with_typed
from indemnity.session import scratch_path
from indemnity.sources import storage as S
from indemnity.streaming.arrivals import arrivals, with_state_on_disk


def cash_flow(payments: DataFrame) -> DataFrame:
    """Monthly totals of successful typed payments, rows equal in all columns counted once; batch or stream."""
    paid = payments.where(F.col("success_flag") == 1)
    once = paid.withColumn("_digest", F.unhex(F.sha2(row_json(payments.columns), 256))).dropDuplicates(["_digest"])
    net = F.coalesce("amount", F.lit(0)) - F.coalesce("refunded_amount", F.lit(0))

    def total(which):
        return F.coalesce(F.sum(F.when(which, net)), F.lit(0)).cast("decimal(25,2)")

    month = F.to_date(F.date_trunc("month", "transaction_date")).alias("payment_month")
    return once.groupBy(month, F.upper(trimmed("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"),
        total(F.col("claim_id").isNull()).alias("premium_received"),
        total(F.col("claim_id").isNotNull()).alias("claims_paid"),
    )


def cash_flow_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str = "payments*.parquet", batch_bytes: int = 1 << 30
) -> DataFrame:
    """Process every payments file of ``source`` that is new since the last run; returns the published table."""
    payments = arrivals(with_state_on_disk(spark), f"{source.rstrip('/')}/{file_glob}", PAYMENTS, batch_bytes)
    writer = cash_flow(payments).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(lambda batch, _: S.write_table(batch, output)).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(output)


def cash_flow_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the payments of ``folder`` into a fresh cash flow table and return it."""
    base = scratch_path(spark, "cash-flow")
    return cash_flow_stream(spark, folder, f"{base}/cash_flow", f"{base}/checkpoint")


CASH_FLOW_STREAM_SQL = with_typed(
    f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS payment_month, upper({trim_sql("currency")}) AS currency, count(*) AS payments,
    CAST(coalesce(sum(coalesce(amount, 0) - coalesce(refunded_amount, 0)) FILTER (claim_id IS NULL), 0) AS DECIMAL(25,2)) AS premium_received,
    CAST(coalesce(sum(coalesce(amount, 0) - coalesce(refunded_amount, 0)) FILTER (claim_id IS NOT NULL), 0) AS DECIMAL(25,2)) AS claims_paid
FROM (SELECT DISTINCT * FROM typed_payments WHERE success_flag = 1)
GROUP BY ALL
"""
)
