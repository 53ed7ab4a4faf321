"""Replacing tables safely, the lasting quarantine, and refresh and retry of a warehouse; rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indemnity.operators.merge import merge_delivery
from indemnity.plans import upkeep
from indemnity.plans.warehouse import heal_all, new_release, published_tables, warehouse_run
from indemnity.sources import storage as S
from indemnity.sources.tables import MAIN_TABLES, read_typed

AS_OF = dt.date(2026, 1, 1)


def ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


@pytest.mark.parametrize("step", [1, 2])
def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch, step):
    path, calls = str(tmp_path / "t"), []
    S.write_table(spark.range(3), path)

    def rename(*args, whole=S._rename):
        calls.append(args)
        if len(calls) == step:
            raise OSError("made-up failure")
        whole(*args)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(S, "_rename", rename)
        S.write_table(spark.range(9), path)
    assert ids(spark, path) == [0, 1, 2]
    assert [name for name, _ in S.list_entries(spark, str(tmp_path))] == ["t"]
    S.write_table(spark.read.parquet(path).where("id > 0"), path)  # a table may be made from itself
    assert ids(spark, path) == [1, 2]


def test_replaced_tables_of_others_are_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)  # not written by the library
    S.write_table(spark.range(5), path)
    S.write_table(spark.range(7), path)
    kept = [name for name, _ in S.list_entries(spark, str(tmp_path)) if name != "t"]
    assert len(kept) == 1 and ids(spark, f"{tmp_path}/{kept[0]}") == [0, 1, 2]
    assert ids(spark, path) == list(range(7))


def test_quarantine_lasts_over_runs(spark, tiny, tmp_path, monkeypatch):
    root, typed = str(tmp_path / "healed"), {t: read_typed(spark, tiny, t) for t in MAIN_TABLES}
    first = heal_all(spark, typed, root, AS_OF, "1")
    removed = sum(r.quarantined for r in first.collect())
    assert published_tables(spark, root)["quarantine"].count() == removed > 0

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(S, "write_marker", stop)
        heal_all(spark, typed, root, AS_OF, "2")
    assert published_tables(spark, root)["quarantine"].count() == removed
    second = heal_all(spark, typed, root, AS_OF, "3")
    assert sorted(second.collect()) == sorted(first.collect())
    assert published_tables(spark, root)["quarantine"].count() == 2 * removed


def test_merge_takes_the_newest_version_of_each_id(spark):
    schema, day = "id string, v string, created_at timestamp_ntz, updated_at timestamp_ntz", lambda n: dt.datetime(2025, 1, n)
    table = spark.createDataFrame([("1", "old", day(1), None), ("1", "old", day(1), None), ("2", "old", day(1), None), (None, "old", None, None)], schema)
    delivery = spark.createDataFrame([
        ("1", "a", day(1), day(3)), ("1", "b", day(4), None), ("1", "b", day(4), None), ("1", "c", day(4), day(2)),
        ("3", "x", None, None), ("3", "y", None, None), (None, "n", None, None), (None, "n", None, None),
    ], schema)
    merged = merge_delivery(table, delivery, "id")
    rows = sorted((r.id or "", r.v) for r in merged.table.collect())
    assert rows == [("", "n"), ("", "n"), ("", "old"), ("1", "b"), ("2", "old"), ("3", "x"), ("3", "y")]
    assert {tuple(r) for r in merged.ids.collect()} == {("1", True), ("3", False)}


def test_refresh_and_retry_of_a_warehouse(spark, tiny, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    warehouse_run(spark, tiny, root, AS_OF, label="1")
    before = published_tables(spark, root)
    rows = {t: df.count() for t, df in before.items()}

    # A customer of quarantined policies arrives late.
    orphans = before["quarantine"].where(F.col("error_message") == "policies with invalid customers")
    missing = orphans.select(F.get_json_object("row_data", "$.customer_id").alias("id")).where("id is not null").first().id
    late = before["customers"].limit(1).withColumn("customer_id", F.lit(missing)).withColumn("email", F.lit("late@example.com"))

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(S, "write_marker", stop)
        upkeep.refresh_warehouse(spark, {"customers": late}, root, AS_OF, "2")
    assert {t: df.count() for t, df in published_tables(spark, root).items()} == rows

    report = {r.table_name: r for r in upkeep.refresh_warehouse(spark, {"customers": late}, root, AS_OF, "3").collect()}
    assert (report["customers"].inserted, report["customers"].replaced, report["policies"].replaced) == (1, 0, 0)
    assert report["customers"].kept == rows["customers"] + 1
    refreshed = published_tables(spark, root)
    assert set(refreshed) == set(before) and refreshed["agents"].count() == rows["agents"]

    everybody = refreshed["customers"]
    retry = {r.table_name: r for r in upkeep.retry_quarantine(spark, everybody, root, "4").collect()}
    assert retry["policies"].restored > 0
    assert retry["policies"].kept == report["policies"].kept + retry["policies"].restored
    again = {r.table_name: r for r in upkeep.retry_quarantine(spark, everybody, root, "5").collect()}
    for t, r in again.items():
        assert (r.retried, r.restored, r.kept) == (retry[t].retried - retry[t].restored, 0, retry[t].kept)
    after = published_tables(spark, root)
    assert after["quarantine"].count() == refreshed["quarantine"].count()
    assert after["policies"].where(F.col("customer_id") == missing).count() > 0
    assert after["policy_summary"].where(F.col("customer_id") == missing).first().total_policies > 0


def test_the_last_release_is_read_even_within_one_second(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "new_label", lambda: "20260101000000")
    for n in range(6):
        release = new_release(spark, str(tmp_path))
        release.write("numbers", spark.range(n, n + 1))
        release.finish()
        assert S.latest_snapshot(spark, str(tmp_path)).tables["numbers"].first()[0] == n
