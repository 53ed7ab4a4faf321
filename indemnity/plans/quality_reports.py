"""Data-quality report jobs: each heals the typed tables of a folder and reports on the outcome."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators import quality as Q
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.warehouse import heal_typed_folder


def quality_scores_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per healed table: rows kept, rows quarantined and the kept percentage."""
    tables = heal_typed_folder(spark, folder, as_of)
    return Q.quality_scores(tables, tables["quarantine"])


def cleaned_vs_quarantined_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Kept and quarantined counts per healed table in long form."""
    tables = heal_typed_folder(spark, folder, as_of)
    return Q.cleaned_vs_quarantined(Q.quality_scores(tables, tables["quarantine"]))


def top_quarantine_reasons_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """The 20 most frequent (table, reason) pairs in the quarantine."""
    return Q.top_quarantine_reasons(heal_typed_folder(spark, folder, as_of)["quarantine"])


def quarantine_by_table_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Quarantined rows per source table, largest first."""
    return Q.quarantine_by_table(heal_typed_folder(spark, folder, as_of)["quarantine"])


def quarantine_breakdown_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """All quarantine reason counts by table."""
    return Q.quarantine_breakdown(heal_typed_folder(spark, folder, as_of)["quarantine"])


def quarantine_records_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Fifty quarantined rows for inspection."""
    return Q.quarantine_records(heal_typed_folder(spark, folder, as_of)["quarantine"])
