"""Reading the raw files of a table as a stream, and the session that such a stream runs in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators.conform import Contract, conform

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrivals(spark: SparkSession, path: str, contract: Contract, batch_bytes: int) -> DataFrame:
    """The typed rows of all files that match ``path``, oldest files first, as a stream.

    A batch takes files of ``batch_bytes`` bytes together (at least one file). Every
    batch has a fixed cost, so many small files should not be a batch each.
    """
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    return conform(files.parquet(path), contract)


def with_state_on_disk(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose streams keep their state in RocksDB instead of in memory."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(STATE_STORE, ROCKSDB)
    return session
