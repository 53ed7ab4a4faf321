"""The warehouse jobs: typed load, heal with quarantine, marts, and the end-to-end run.

What the heal steps find is written below the session's shared checkpoint
folder as small tables, so a lost executor repeats one step, not the cascade. Results are
published under a label whose completion marker is written last: a run
that stops half-way publishes nothing, and rerunning it from the start
gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.operators import heal as H
from indemnity.operators import marts as M
from indemnity.operators import validate as V
from indemnity.operators.conform import CONTRACTS, conform
from indemnity.operators.quality import quality_scores
from indemnity.operators.quarantine import QUARANTINE_SCHEMA
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.session import scratch_path
from indemnity.sources import storage as S
from indemnity.sources.tables import LOOKUP_TABLES, MAIN_TABLES, RAW_TABLES, read_raw, read_typed, read_typed_tables

log = logging.getLogger(__name__)


def _unique_label(spark: SparkSession, root: str) -> str:
    """An unused label that sorts after all complete ones, as readers take the last."""
    label, before = S.new_label(), S.complete_labels(spark, root)
    if before and label <= before[-1]:
        return f"{before[-1]}{uuid.uuid4().hex[:6]}"
    if S.path_exists(spark, f"{root.rstrip('/')}/{label}"):
        label = f"{label}{uuid.uuid4().hex[:6]}"
    return label


def new_release(spark: SparkSession, root: str, label: str | None = None) -> S.Release:
    """A release of the warehouse under ``root``, labelled by the time unless ``label`` is given."""
    return S.Release(spark, root, label or _unique_label(spark, root))


# ------------------------------------------------------------------ load


def conform_all(spark: SparkSession, source: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw extracts of ``source`` conformed to their typed contracts (lazy)."""
    return {t: conform(read_raw(spark, source, t), CONTRACTS[t]) for t in tables}


def warehouse_load(spark: SparkSession, source: str, dest: str, label: str | None = None) -> DataFrame:
    """Conform the ten raw tables and publish them as the typed tables under ``dest``.

    All ten are written under a new label and the completion marker comes
    last, so a value that overflows its type (which fails the load) leaves
    the previous typed tables in force. Returns ``table_name, rows``.
    """
    label = label or _unique_label(spark, dest)
    written = S.snapshot(spark, conform_all(spark, source), dest, label)
    return written.select("table_name", "rows")


def warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed load of the ten raw tables of ``folder`` into a fresh warehouse folder."""
    return warehouse_load(spark, folder, scratch_path(spark, "typed"))


# ------------------------------------------------------------------ heal


@dataclass
class HealRun:
    """A heal: healed tables, the quarantine and per-step touched counts."""

    healed: H.Healed
    tables: dict[str, DataFrame]
    quarantine: DataFrame

    def audit(self) -> DataFrame:
        spark = self.quarantine.sparkSession
        rows = [
            (i, step, table, self.healed.touched(step, table).count())
            for i, (step, table) in enumerate(H.HEAL_STEPS, start=1)
        ]
        return spark.createDataFrame(rows, "ordinal int, step string, table_name string, rows bigint")

    def summary(self) -> DataFrame:
        scores = quality_scores(self.tables, self.quarantine)
        return scores.select("table_name", F.col("cleaned").alias("kept"), "quarantined")


def run_heal(typed: dict[str, DataFrame], as_of: dt.date) -> HealRun:
    """Heal the four typed main tables, each of which is read once."""
    healed = H.heal(typed["customers"], typed["policies"], typed["claims"], typed["payments"], as_of)
    return HealRun(healed, healed.tables, healed.quarantine())


def heal_typed_folder(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> dict[str, DataFrame]:
    """Conform and heal the main tables of a raw folder; returns the published tables with the quarantine."""
    root = scratch_path(spark, "healed")
    heal_all(spark, read_typed_tables(spark, folder, MAIN_TABLES), root, as_of)
    return S.latest_snapshot(spark, root).tables


def publish_healed(release: S.Release, run: HealRun) -> dict[str, DataFrame]:
    """Write the healed tables of a heal and add what it removed to the lasting quarantine; returns both as written."""
    written = {t: release.write(t, df) for t, df in run.tables.items()}
    written["quarantine"] = release.extend("quarantine", run.quarantine)
    return written


def heal_all(spark: SparkSession, typed: dict[str, DataFrame], dest: str, as_of: dt.date, label: str | None = None) -> DataFrame:
    """Heal the typed main tables and publish healed tables and quarantine together under ``dest``.

    The quarantine keeps the rows of all earlier runs. Returns ``table_name,
    kept, quarantined`` of this run. If any step fails nothing is published.
    """
    release = new_release(spark, dest, label)
    written = publish_healed(release, run_heal(typed, as_of))
    release.finish()
    return quality_scores(written, written["quarantine"]).select("table_name", F.col("cleaned").alias("kept"), "quarantined")


def heal_all_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Heal the typed main tables of ``folder``: rows kept and quarantined per table."""
    typed = read_typed_tables(spark, folder, MAIN_TABLES)
    return heal_all(spark, typed, scratch_path(spark, "healed"), as_of)


def heal_audit_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Rows each of the ten heal steps touched, in step order."""
    return run_heal(read_typed_tables(spark, folder, MAIN_TABLES), as_of).audit()


def quarantine_append(spark: SparkSession, quarantine_path: str, removed: DataFrame) -> DataFrame:
    """Append removed rows to the shared quarantine table (partitioned by table) and return it."""
    S.append_table(removed.select(*QUARANTINE_SCHEMA.fieldNames()), quarantine_path, ["table_name"])
    return read_quarantine(spark, quarantine_path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not S.path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())


def quarantine_append_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """The shared quarantine after appending one heal run's removed rows."""
    run = run_heal(read_typed_tables(spark, folder, MAIN_TABLES), as_of)
    return quarantine_append(spark, scratch_path(spark, "quarantine"), run.quarantine)


# ------------------------------------------------------------------ marts


def build_marts(spark: SparkSession, customers: DataFrame, policies: DataFrame, claims: DataFrame, dest: str) -> DataFrame:
    """Rebuild ``policy_summary`` and ``claims_trends`` under ``dest``, replacing the previous ones."""
    rows = [
        ("policy_summary", S.write_and_count(M.policy_summary(customers, policies), f"{dest.rstrip('/')}/policy_summary")),
        ("claims_trends", S.write_and_count(M.claims_trends(claims), f"{dest.rstrip('/')}/claims_trends")),
    ]
    return S.report(spark, rows)


def build_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both marts over the typed tables of ``folder``: rows written per mart."""
    c, p, k = (read_typed(spark, folder, t) for t in ("customers", "policies", "claims"))
    return build_marts(spark, c, p, k, scratch_path(spark, "marts"))


# --------------------------------------------------------------- full run


def publish_marts(release: S.Release, tables: dict[str, DataFrame]) -> None:
    """Rebuild both marts from the written tables of a release."""
    release.write("policy_summary", M.policy_summary(tables["customers"], tables["policies"]))
    release.write("claims_trends", M.claims_trends(tables["claims"]))


def publish_warehouse(
    spark: SparkSession,
    typed: dict[str, DataFrame],
    root: str,
    as_of: dt.date = EXTRACT_DATE,
    gate: bool = False,
    label: str | None = None,
) -> DataFrame:
    """(Optionally validate,) heal the ten typed tables, build the marts and publish everything under one label.

    The label carries the four healed main tables, the six lookups, the
    quarantine and both marts, and its completion marker is written last.
    Returns ``table_name, rows`` as written by this run.
    """
    release = new_release(spark, root, label)
    if gate:
        V.require_valid(V.validation_report(typed, as_of))
    written = publish_healed(release, run_heal(typed, as_of))
    for t in LOOKUP_TABLES:
        release.write(t, typed[t])
    publish_marts(release, written)
    log.info("publishing warehouse label %s", release.label)
    return release.finish().select("table_name", "rows")


def warehouse_run(
    spark: SparkSession,
    source: str,
    root: str,
    as_of: dt.date = EXTRACT_DATE,
    gate: bool = False,
    label: str | None = None,
) -> DataFrame:
    """Load the ten raw tables of ``source`` and publish the warehouse made of them, see ``publish_warehouse``."""
    return publish_warehouse(spark, conform_all(spark, source), root, as_of, gate, label)


def warehouse_run_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """End-to-end warehouse run over ``folder`` into a fresh output root."""
    return warehouse_run(spark, folder, scratch_path(spark, "warehouse"), as_of)


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete warehouse label."""
    return S.latest_snapshot(spark, root).tables
