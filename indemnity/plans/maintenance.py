"""Operational jobs: ingest, profiling, backups and restores, exports and ad-hoc SQL.

The folders these jobs write to are fresh folders below the session's
shared checkpoint folder; the ``(spark, folder)`` jobs exist to run each
operation end to end over a folder of raw extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators.marts import claims_trends, policy_summary
from indemnity.session import scratch_path
from indemnity.sources import storage as S
from indemnity.sources.tables import RAW_TABLES, read_raw, read_typed


def ingest_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every Parquet file of ``folder`` as a table, stopping at the first error."""
    return S.ingest_directory(spark, folder, scratch_path(spark, "ingest"))


def ingest_tolerant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every Parquet file of ``folder`` as a table, reporting and skipping files that fail."""
    return S.ingest_directory(spark, folder, scratch_path(spark, "ingest"), on_error="skip")


def profile_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and column layouts of the Parquet files of ``folder``."""
    return S.profile_tables(spark, folder)


def snapshot_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the ten raw tables under a new label with a completion marker."""
    tables = {t: read_raw(spark, folder, t) for t in RAW_TABLES}
    return S.snapshot(spark, tables, scratch_path(spark, "backup"), S.new_label())


def restore_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the ten raw tables, then restore the newest complete backup into a working folder."""
    root = scratch_path(spark, "backup")
    S.snapshot(spark, {t: read_raw(spark, folder, t) for t in RAW_TABLES}, root, S.new_label())
    return S.restore(spark, root, scratch_path(spark, "restored"))


def export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``policy_summary`` as CSV and read it back as text."""
    summary = policy_summary(read_typed(spark, folder, "customers"), read_typed(spark, folder, "policies"))
    path = scratch_path(spark, "export")
    S.export_csv(summary, path)
    return S.read_csv_text(spark, path, summary.columns)


# A parameterised question over typed tables and marts: claims and amounts
# per type and month since a start date, with each type's policy count.
CLAIMS_SINCE_SQL = """
SELECT t.claim_type, t.claim_month, t.claim_count, t.total_claim_amount,
       (SELECT count(DISTINCT c.policy_id) FROM claims c WHERE c.claim_type = t.claim_type) AS policies_with_type
FROM claims_trends t
WHERE t.claim_month >= :since
ORDER BY t.claim_month, t.claim_type
"""


def sql_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterised SQL question over the typed tables and marts of ``folder``."""
    typed = {t: read_typed(spark, folder, t) for t in ("customers", "policies", "claims", "payments")}
    tables = dict(typed)
    tables["policy_summary"] = policy_summary(typed["customers"], typed["policies"])
    tables["claims_trends"] = claims_trends(typed["claims"])
    return S.run_sql(spark, tables, CLAIMS_SINCE_SQL, {"since": dt.date(2025, 1, 1)})


_RAW_NAMES = ", ".join(f"'{t}'" for t in RAW_TABLES)

PROFILE_TABLES_SQL = f"""
WITH counts AS ({" UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM {t}" for t in RAW_TABLES)})
SELECT c.table_name, counts.n::BIGINT AS row_count, c.ordinal_position::INTEGER AS position, c.column_name,
    CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
        WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int'
        WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(c.data_type) END AS data_type,
    c.is_nullable = 'YES' AS nullable, NULL::VARCHAR AS error
FROM information_schema.columns c JOIN counts ON counts.t = c.table_name
WHERE c.table_name IN ({_RAW_NAMES})
"""
