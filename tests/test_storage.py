import datetime as dt
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from indemnity.operators.conform import CLAIMS, conform
from indemnity.operators.marts import claims_trends
from indemnity.plans.basic import BASIC_RUN_SQL, basic_run
from indemnity.plans.healing import dedupe_customers_job
from indemnity.plans.warehouse import heal_all, published_tables, quarantine_append, warehouse_load, warehouse_run
from indemnity.sources import storage as S
from indemnity.sources.tables import MAIN_TABLES, RAW_TABLES, read_raw, read_typed
from indemnity.streaming.trends import claims_trends_stream
from tests.compare import assert_same, normalize, spark_rows


def _copy_tables(src, dest, tables=RAW_TABLES):
    dest.mkdir(parents=True, exist_ok=True)
    for t in tables:
        shutil.copyfile(f"{src}/{t}.parquet", dest / f"{t}.parquet")
    return str(dest)


def test_ingest_directory_loads_each_file(spark, tiny, tmp_path):
    src = _copy_tables(tiny, tmp_path / "src")
    (tmp_path / "src" / "notes.txt").write_text("not a table")
    (tmp_path / "src" / "nested").mkdir()
    out = str(tmp_path / "dest")
    report = {r.table_name: r.rows for r in S.ingest_directory(spark, src, out).collect()}
    assert sorted(report) == sorted(RAW_TABLES)
    for t in RAW_TABLES:
        assert report[t] == read_raw(spark, tiny, t).count() == spark.read.parquet(f"{out}/{t}").count()


def test_ingest_tolerant_skips_a_broken_file(spark, tiny, tmp_path):
    src = _copy_tables(tiny, tmp_path / "src", ["claims", "policies"])
    # Made-up bytes standing in for a corrupt extract.
    (tmp_path / "src" / "broken.parquet").write_bytes(b"this is not parquet")
    with pytest.raises(Exception):
        S.ingest_directory(spark, src, str(tmp_path / "strict"))
    rows = {r.table_name: r for r in S.ingest_directory(spark, src, str(tmp_path / "dest"), on_error="skip").collect()}
    assert rows["broken"].status == "failed" and rows["broken"].rows is None and rows["broken"].error
    assert rows["claims"].status == "loaded" and rows["claims"].rows == read_raw(spark, tiny, "claims").count()


def test_a_damaged_file_leaves_the_loaded_table(spark, tiny, tmp_path):
    src = _copy_tables(tiny, tmp_path / "src", ["claims"])
    out, file = str(tmp_path / "dest"), tmp_path / "src" / "claims.parquet"
    S.ingest_directory(spark, src, out, on_error="skip")
    before = spark.read.parquet(f"{out}/claims").count()
    # Made-up damage to the data pages; the footer stays readable.
    raw = bytearray(file.read_bytes())
    raw[4 : len(raw) // 2] = b"\xff" * (len(raw) // 2 - 4)
    file.write_bytes(bytes(raw))
    row = S.ingest_directory(spark, src, out, on_error="skip").first()
    assert row.status == "failed" and "calling o" not in row.error
    assert spark.read.parquet(f"{out}/claims").count() == before > 0
    assert [n for n, _ in S.list_entries(spark, out)] == ["claims"]


def test_profile_reports_required_columns(spark, tmp_path):
    schema = pa.schema([pa.field("a", pa.int64(), nullable=False), pa.field("b", pa.int64())])
    pq.write_table(pa.table({"a": [1], "b": [2]}, schema=schema), tmp_path / "t.parquet")
    assert [r.nullable for r in S.profile_tables(spark, str(tmp_path)).orderBy("position").collect()] == [False, True]


def test_trends_stream_reads_a_folder_of_part_files(spark, tiny, tmp_path):
    raw = read_raw(spark, tiny, "claims")
    raw.repartition(3).write.parquet(str(tmp_path / "src" / "claims.parquet"))
    got = claims_trends_stream(spark, str(tmp_path / "src"), str(tmp_path / "trends"), str(tmp_path / "ckpt"))
    want = claims_trends(conform(raw, CLAIMS)).select(*got.columns)
    assert normalize(spark_rows(got)) == normalize(spark_rows(want))


def test_trends_stream_takes_small_files_together(spark, tiny, tmp_path):
    read_raw(spark, tiny, "claims").repartition(3).write.parquet(str(tmp_path / "src" / "claims.parquet"))
    claims_trends_stream(spark, str(tmp_path / "src"), str(tmp_path / "trends"), str(tmp_path / "ckpt"))
    assert [p.name for p in (tmp_path / "ckpt" / "commits").glob("[0-9]*")] == ["0"]


def test_single_steps_write_their_tables(spark, tiny, tmp_path):
    removed = dedupe_customers_job(spark, tiny, str(tmp_path)).count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == removed
    assert spark.read.parquet(str(tmp_path / "customers")).count() + removed == read_raw(spark, tiny, "customers").count()


def test_quarantine_grows_with_every_run(spark, tmp_path):
    rows = spark.createDataFrame([("claims", "{}", "made-up reason")], "table_name string, row_data string, error_message string")
    path = str(tmp_path / "quarantine")
    assert [quarantine_append(spark, path, rows).count() for _ in range(2)] == [1, 2]


def test_profile_reports_layout_and_errors(spark, tiny, tmp_path):
    src = _copy_tables(tiny, tmp_path / "src", ["coverage_levels"])
    (tmp_path / "src" / "broken.parquet").write_bytes(b"made-up corrupt file")
    rows = S.profile_tables(spark, src).collect()
    cov = [r for r in rows if r.table_name == "coverage_levels"]
    assert [(r.position, r.column_name, r.data_type) for r in cov] == [
        (1, "coverage_id", "string"), (2, "level_name", "string"), (3, "min_amount", "bigint"), (4, "max_amount", "bigint")]
    assert cov[0].row_count == read_raw(spark, tiny, "coverage_levels").count()
    broken = [r for r in rows if r.table_name == "broken"]
    assert len(broken) == 1 and broken[0].error and broken[0].column_name is None


def test_restore_ignores_a_stopped_snapshot(spark, tiny, tmp_path):
    root = str(tmp_path / "backups")
    with pytest.raises(FileNotFoundError):
        S.restore(spark, root, str(tmp_path / "work"))
    tables = {t: read_raw(spark, tiny, t) for t in ("claims", "agents")}
    S.snapshot(spark, tables, root, "20260101000000")
    # A later snapshot that stopped before its marker.
    S.write_table(tables["claims"].limit(3), f"{root}/20260102000000/claims")
    report = {r.table_name: (r.label, r.rows) for r in S.restore(spark, root, str(tmp_path / "work")).collect()}
    assert report["claims"] == ("20260101000000", tables["claims"].count())
    back = spark.read.parquet(str(tmp_path / "work" / "claims"))
    assert back.schema == tables["claims"].schema
    assert back.exceptAll(tables["claims"]).count() == 0 and tables["claims"].exceptAll(back).count() == 0
    with pytest.raises(FileNotFoundError):
        S.restore(spark, root, str(tmp_path / "work2"), label="20260102000000")


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up names with the characters CSV has to quote.
    df = spark.createDataFrame(
        [("1", "Ann ", 0, None), ("2", 'Bo "B", Jr', 2, Decimal("1234.50")), ("3", "line\nbreak", 1, Decimal("0.05"))],
        "customer_id string, name string, total_policies bigint, total_premium decimal(20,2)",
    )
    path = str(tmp_path / "out")
    S.export_csv(df, path)
    back = sorted(tuple(r) for r in S.read_csv_text(spark, path, df.columns).collect())
    assert back == [("1", "Ann ", "0", ""), ("2", 'Bo "B", Jr', "2", "1234.50"), ("3", "line\nbreak", "1", "0.05")]


def test_sql_query_with_parameters(spark, tiny):
    tables = {"claims": read_typed(spark, tiny, "claims")}
    out = S.run_sql(spark, tables, "SELECT count(*) AS n FROM claims WHERE claim_date >= :d", {"d": dt.date(2025, 1, 1)})
    want = tables["claims"].where(F.col("claim_date") >= F.lit(dt.date(2025, 1, 1))).count()
    assert out.first().n == want
    with pytest.raises(Exception):
        S.run_sql(spark, tables, "SELECT nope FROM claims").collect()


def test_warehouse_load_fails_without_publishing(spark, tiny, tmp_path):
    dest = str(tmp_path / "typed")
    warehouse_load(spark, tiny, dest, label="20260101000000")
    src = _copy_tables(tiny, tmp_path / "src")
    # A made-up premium far beyond decimal(10,2).
    raw = pq.read_table(f"{src}/policies.parquet").to_pandas()
    raw.loc[0, "premium_amount"] = 1e12
    raw.to_parquet(f"{src}/policies.parquet", index=False)
    with pytest.raises(Exception):
        warehouse_load(spark, src, dest, label="20260102000000")
    assert S.complete_labels(spark, dest) == ["20260101000000"]


def test_warehouse_run_publishes_one_complete_label(spark, tiny, tmp_path):
    root = str(tmp_path / "wh")
    report = {r.table_name: r.rows for r in warehouse_run(spark, tiny, root, dt.date(2026, 1, 1)).collect()}
    assert len(report) == 13
    tables = published_tables(spark, root)
    assert report["quarantine"] == tables["quarantine"].count()
    for t in MAIN_TABLES:
        removed = tables["quarantine"].where(F.col("table_name") == t).count()
        assert report[t] + removed == read_raw(spark, tiny, t).count()
    assert len(S.complete_labels(spark, root)) == 1


def test_heal_all_report(spark, tiny, tmp_path):
    typed = {t: read_typed(spark, tiny, t) for t in MAIN_TABLES}
    rows = {r.table_name: (r.kept, r.quarantined) for r in heal_all(spark, typed, str(tmp_path / "h"), dt.date(2026, 1, 1)).collect()}
    for t in MAIN_TABLES:
        assert sum(rows[t]) == typed[t].count()


def test_basic_run_matches_reference_sql(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    assert_same(basic_run(spark, folder, str(tmp_path / "basic")), folder, BASIC_RUN_SQL)


def test_basic_run_reports_a_damaged_file(spark, tiny, tmp_path, caplog):
    src = _copy_tables(tiny, tmp_path / "src", ["customers", "policies", "claims"])
    (tmp_path / "src" / "extra.parquet").write_bytes(b"made-up corrupt file")
    assert basic_run(spark, src, str(tmp_path / "basic")).count() > 0
    assert any("skipped extra" in m for m in caplog.messages)


def test_trends_stream_restarts_without_double_counting(spark, data_root, tmp_path):
    src = tmp_path / "stream"
    src.mkdir()
    claims = pq.read_table(f"{data_root}/odd/claims.parquet")
    half = claims.num_rows // 2
    pq.write_table(claims.slice(0, half), src / "claims_1.parquet")
    out, ckpt = str(tmp_path / "trends"), str(tmp_path / "ckpt")
    claims_trends_stream(spark, str(src), out, ckpt)
    pq.write_table(claims.slice(half), src / "claims_2.parquet")
    claims_trends_stream(spark, str(src), out, ckpt)
    claims_trends_stream(spark, str(src), out, ckpt)  # nothing new: same result
    got = spark.read.parquet(out)
    want = claims_trends(conform(spark.read.parquet(f"{data_root}/odd/claims.parquet"), CLAIMS))
    assert normalize(spark_rows(got)) == normalize(spark_rows(want.select(*got.columns)))
