import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.coerce import as_date, as_decimal, as_flag, as_id, as_lenient_int, as_timestamp, as_whole_int
from indemnity.operators.conform import CLAIMS, CURRENCY_RATES, CUSTOMERS, AGENTS, conform
from indemnity.plans.typed_sql import TYPED_SQL
from indemnity.sources.tables import RAW_TABLES, read_raw, read_typed
from tests.compare import assert_same


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    src = df.schema.fields[0].dataType
    return [r[0] for r in df.select(expr(F.col(df.columns[0]), src)).collect()]


def test_dates_accept_three_layouts_and_reject_junk(spark):
    values = ["2024-01-05", " 2024-01-05 ", "2024-01-05 00:00:00", "2024/01/05", "01/05/2024",
              "2019-02-30", "0000-00-00", "n/a", "", "TBD", "2024-1-5", "2024-01-05 25:00:00", None]
    got = _one(spark, values, "s string", as_date)
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, None, None]


def test_timestamps_are_zone_free(spark):
    values = ["2024-03-10 02:30:00", "2024-03-10T02:30:00", "2024-01-05T10:00:00.12", "03/10/2024 02:30",
              "1970-01-01 00:00:00", "2024-02-30 10:00:00", "pending", "", None]
    got = _one(spark, values, "s string", as_timestamp)
    assert got[:5] == [
        dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2024, 1, 5, 10, 0, 0, 120000), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(1970, 1, 1),
    ]
    assert got[5:] == [None, None, None, None]


def test_timestamps_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["2024-03-10 02:30:00"], "s string", as_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_ids_become_decimal_text(spark):
    assert _one(spark, [12, None, 9007199254740993], "i bigint", as_id) == ["12", None, "9007199254740993"]
    assert _one(spark, [12.0, None, 12345678.0], "d double", as_id) == ["12", None, "12345678"]


def test_over_long_id_fails(spark):
    with pytest.raises(Exception, match="longer than 50"):
        _one(spark, ["x" * 51], "s string", as_id)


def test_decimals_round_half_up_on_shortest_text(spark):
    got = _one(spark, [123.455, 100000.125, 59759.994999999995, -0.005, float("nan"), None], "d double",
               lambda c, s: as_decimal(c, 15, 2, s))
    assert got == [Decimal("123.46"), Decimal("100000.13"), Decimal("59759.99"), Decimal("-0.01"), None, None]


def test_decimal_overflow_fails(spark):
    with pytest.raises(Exception):
        _one(spark, [1e20], "d double", lambda c, s: as_decimal(c, 10, 2, s))


def test_flags(spark):
    values = ["True", "False", "1", "0", "yes", "no", "NaN", "", None, " TRUE "]
    assert _one(spark, values, "s string", as_flag) == [True, False, True, False, True, False, False, False, False, True]


def test_whole_int_rejects_fractions(spark):
    assert _one(spark, [3.0, None, float("nan")], "d double", as_whole_int) == [3, None, None]
    with pytest.raises(Exception, match="not a whole int"):
        _one(spark, [7.5], "d double", as_whole_int)


def test_lenient_int(spark):
    values = ["42", "42.0", " 7 ", "-5", "150", "999", "n/a", "", "42.5", None]
    assert _one(spark, values, "s string", as_lenient_int) == [42, 42, 7, -5, 150, 999, None, None, None, None]


def test_conform_projects_contract_columns(spark, tiny):
    typed = read_typed(spark, tiny, "customers")
    assert typed.columns == CUSTOMERS.names
    assert "source_system" not in typed.columns
    agents = read_typed(spark, tiny, "agents")
    assert agents.columns == AGENTS.names + ["agent_name", "license_no"]


def test_missing_contract_column_fails(spark, tiny):
    raw = read_raw(spark, tiny, "claims").drop("fraud_flag")
    with pytest.raises(ValueError, match="fraud_flag"):
        conform(raw, CLAIMS)


def test_long_currency_fails(spark):
    # Made-up rate row with an over-long currency code.
    df = spark.createDataFrame(
        [("EURO", 1.1, "2024-01-01", None, None)],
        "currency string, conversion_rate double, date string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    with pytest.raises(Exception, match="longer than 3"):
        conform(df, CURRENCY_RATES).collect()


def test_row_count_kept(spark, tiny):
    for t in RAW_TABLES:
        assert read_typed(spark, tiny, t).count() == read_raw(spark, tiny, t).count()


@pytest.mark.parametrize("table", RAW_TABLES)
def test_typed_tables_match_reference_sql(spark, data_root, table):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        assert_same(read_typed(spark, folder, table), folder, TYPED_SQL[table])


def test_types(spark, tiny):
    claims = read_typed(spark, tiny, "claims")
    assert claims.schema["claim_amount"].dataType == T.DecimalType(15, 2)
    assert claims.schema["fraud_flag"].dataType == T.BooleanType()
    assert claims.schema["delay_days"].dataType == T.IntegerType()
    assert claims.schema["created_at"].dataType == T.TimestampNTZType()


def test_white_space_around_values_is_trimmed_alike(spark):
    text, pad = T.StringType(), ["{}", " {}", "{}\n", "\t{}", "{}\r\n", "\x0b{}\x0c "]
    cases = {
        as_date: ["2024-01-02", "2024/01/02", "01/02/2024", "2024-01-02 10:11:12"],
        as_timestamp: ["2024-01-02 10:11:12", "2024-01-02T10:11:12.5", "01/02/2024 10:11"],
        as_lenient_int: ["42", "42.0"],
        as_flag: ["True", "yes"],
    }
    for convert, values in cases.items():
        for value in values:
            rows = spark.createDataFrame([(p.format(value),) for p in pad], "v string")
            got = {r[0] for r in rows.select(convert(F.col("v"), text)).collect()}
            assert len(got) == 1 and got != {None} and got != {False}, (convert, value)
    inner = spark.createDataFrame([("2024-01-02\n10:11:12",), ("4\n2",)], "v string")
    assert [r[0] for r in inner.select(as_date(F.col("v"), text)).collect()] == [None, None]
