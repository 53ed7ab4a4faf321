"""Reading the raw insurance extracts.

Each table is one Parquet file (or folder) named by the table, as the
source systems deliver it. Reads are lazy: Catalyst pushes filters and
column pruning of later steps down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators.conform import CONTRACTS, conform

MAIN_TABLES = ("customers", "policies", "claims", "payments")
LOOKUP_TABLES = ("agents", "branches", "policy_types", "payment_methods", "currency_rates", "coverage_levels")
RAW_TABLES = MAIN_TABLES + LOOKUP_TABLES


def table_path(folder: str, table: str) -> str:
    """Where ``table`` lives in a folder of raw extracts."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet table, file or folder, with the schema stored in it."""
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw extract of ``table`` from a folder of extracts."""
    return read_table(spark, table_path(folder, table))


def read_typed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw extract of ``table`` conformed to its typed contract."""
    return conform(read_raw(spark, folder, table), CONTRACTS[table])


def read_raw_tables(spark: SparkSession, folder: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, folder, t) for t in tables}


def read_typed_tables(spark: SparkSession, folder: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_typed(spark, folder, t) for t in tables}
