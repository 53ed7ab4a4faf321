"""Claims reserves and forecasts, and the cash flow stream; the rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from indemnity.plans import outlook as O
from indemnity.sources import storage as S
from indemnity.sources.tables import read_raw, read_typed
from indemnity.streaming import cash_flow as CF
from indemnity.streaming.arrivals import ROCKSDB, STATE_STORE
from tests.compare import normalize, spark_rows, sql_rows


def test_reserve_follows_the_development_of_earlier_years(spark):
    D = Decimal

    def claim(i, kind, loss, reported, amount):
        return str(i), kind, D(amount), dt.date(loss, 6, 1), dt.datetime(reported, 7, 1)

    claims = spark.createDataFrame([
        claim(1, "Auto", 2023, 2023, "100"), claim(2, " auto", 2023, 2024, "50"), claim(3, "auto", 2023, 2025, "30"),
        claim(4, "auto", 2024, 2024, "200"), claim(5, "auto", 2024, 2025, "40"), claim(5, "auto", 2024, 2025, "40"),
        claim(6, "auto", 2025, 2025, "10"), claim(7, "auto", 2025, 2026, "999"), claim(8, "auto", 2025, 2025, "-7"),
        claim(9, None, 2025, 2024, "5"),
    ], "claim_id string, claim_type string, claim_amount decimal(15,2), claim_date date, created_at timestamp_ntz")
    got = {(r.claim_type, r.loss_year): (r.reported, r.ultimate, r.reserve) for r in O.claims_reserve(claims, dt.date(2026, 1, 1)).collect()}
    first, second = 390 / 300, 180 / 150
    assert got == {
        ("auto", 2023): (180, 180.0, 0.0),
        ("auto", 2024): (240, round(240 * second, 2), round(240 * second - 240, 2)),
        ("auto", 2025): (10, round(10 * first * second, 2), round(10 * first * second - 10, 2)),
        (None, 2025): (5, 5.0, 0.0),
    }


@pytest.mark.parametrize("which, most", [("sf0.001", 1.1), ("odd", 0.95), ("sf0.01", 0.95), ("sf0.1", 0.95)])
def test_forecast_beats_repeating_the_year_before(spark, data_root, which, most):
    folder = f"{data_root}/{which}"
    rows = O.claims_forecast_job(spark, folder).collect()
    counts = {(r.claim_type, r.claim_month): r.n for r in O.monthly_counts(read_typed(spark, folder, "claims")).collect()}
    types = {t for t, month in counts if month < dt.date(2025, 1, 1)}
    assert {(r.claim_type, r.claim_month) for r in rows} == {(t, dt.date(2025, m, 1)) for t in types for m in range(1, 13)}
    assert all(r.actual == counts.get((r.claim_type, r.claim_month), 0) and r.forecast >= 0 for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error <= most * sum(abs(counts.get((r.claim_type, r.claim_month.replace(year=2024)), 0) - r.actual) for r in rows)


def test_forecast_learns_from_earlier_claims_only(spark, tiny):
    counts = O.monthly_counts(read_typed(spark, tiny, "claims"))
    known = counts.where("claim_month < '2025-01-01'")
    assert sorted(O.forecast_months(counts, 2025).collect()) == sorted(O.forecast_months(known, 2025).collect())
    assert O.forecast_months(counts.limit(0), 2025).count() == 0


def test_cash_flow_counts_resent_payments_once_across_restarts(spark, data_root, tmp_path):
    folder, source = f"{data_root}/odd", tmp_path / "payments"
    source.mkdir()
    payments = pq.read_table(f"{folder}/payments.parquet")
    half = payments.num_rows // 2
    out, checkpoint = str(tmp_path / "cash_flow"), str(tmp_path / "checkpoint")
    pq.write_table(payments.slice(0, half), source / "payments-1.parquet")
    first = CF.cash_flow_stream(spark, str(source), out, checkpoint).count()
    pq.write_table(payments.slice(0, 500), source / "payments-2.parquet")  # sent again
    pq.write_table(payments.slice(half), source / "payments-3.parquet")
    for _ in range(2):  # the second run finds nothing new
        got = CF.cash_flow_stream(spark, str(source), out, checkpoint)
        assert normalize(spark_rows(got)) == normalize(sql_rows(folder, CF.CASH_FLOW_STREAM_SQL))
    assert 0 < first <= got.count()


def test_cash_flow_goes_on_after_a_failed_publication(spark, tiny, tmp_path, monkeypatch):
    out, checkpoint = str(tmp_path / "cash_flow"), str(tmp_path / "checkpoint")

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken, pytest.raises(Exception):
        broken.setattr(S, "write_table", fail)
        CF.cash_flow_stream(spark, tiny, out, checkpoint)
    got = CF.cash_flow_stream(spark, tiny, out, checkpoint)
    assert normalize(spark_rows(got)) == normalize(sql_rows(tiny, CF.CASH_FLOW_STREAM_SQL))


def test_cash_flow_takes_small_files_together_and_keeps_its_state_on_disk(spark, tiny, tmp_path):
    provider = spark.conf.get(STATE_STORE)
    read_raw(spark, tiny, "payments").repartition(3).write.parquet(str(tmp_path / "src" / "payments.parquet"))
    CF.cash_flow_stream(spark, str(tmp_path / "src"), str(tmp_path / "cash_flow"), str(tmp_path / "checkpoint"))
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]
    assert ROCKSDB in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE) == provider
