"""Monthly claim trends kept current while claims arrive as a stream.

Claims files are read as a Structured Streaming source in file order and
conformed to the typed contract; the running ``claims_trends`` aggregate
is held in the state store. No watermark is set: a late report, even of a
loss years old, still lands in its month. The state is one row per
(month, claim type), so it stays small however long the stream runs.

Each micro-batch writes the complete, updated trends table with
``foreachBatch``; a restart resumes from the checkpoint's committed offsets
and state, and a replayed batch overwrites the same result, so no row is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators.conform import CLAIMS
from indemnity.operators.marts import claims_trends
from indemnity.session import scratch_path
from indemnity.sources import storage as S
from indemnity.streaming.arrivals import arrivals


def start_claims_trends_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str = "claims*.parquet",
    batch_bytes: int = 1 << 30,
    available_now: bool = True,
):
    """Start the stream from the claims files, or folders of part files, of ``source``; returns the ``StreamingQuery``."""
    trends = claims_trends(arrivals(spark, f"{source.rstrip('/')}/{file_glob}", CLAIMS, batch_bytes))

    def publish(batch: DataFrame, batch_id: int) -> None:
        S.write_table(batch, output)

    writer = trends.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def claims_trends_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Process every claims file available now, then return the published trends table."""
    query = start_claims_trends_stream(spark, source, output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"claims trends stream failed: {query.exception()}")
    return spark.read.parquet(output)


def claims_trends_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the claims of ``folder`` into a fresh trends table and return it."""
    base = scratch_path(spark, "trends-stream")
    return claims_trends_stream(spark, folder, f"{base}/claims_trends", f"{base}/checkpoint")
