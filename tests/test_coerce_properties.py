"""Property tests: the Spark coercions agree with plain-Python parsers on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.coerce import as_date, as_lenient_int, as_timestamp


def _py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    for pattern, layout in (
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
        (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    ):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, layout).date()
            except ValueError:
                return None
    return None


def _py_timestamp(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?", t)
        if m:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
            frac = m.group(2)
            return base + dt.timedelta(microseconds=int((frac[1:] + "000000")[:6])) if frac else base
        if re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", t):
            return dt.datetime.strptime(t, "%m/%d/%Y %H:%M")
    except ValueError:
        return None
    return None


def _py_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?\d+)(\.0*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


digits = st.integers(0, 9999)
two = st.integers(0, 39)


@st.composite
def date_texts(draw):
    y, m, d = draw(st.integers(0, 9999)), draw(two), draw(two)
    h, mi, s = draw(st.integers(0, 29)), draw(st.integers(0, 69)), draw(st.integers(0, 69))
    layout = draw(st.sampled_from([
        f"{y:04d}-{m:02d}-{d:02d}", f"{y:04d}/{m:02d}/{d:02d}", f"{m:02d}/{d:02d}/{y:04d}",
        f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}", f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}",
        f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}",
        f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{draw(st.integers(0, 999999))}",
        f"{y}-{m}-{d}", "n/a", "", "TBD",
    ]))
    pad = draw(st.sampled_from(["", " ", "  "]))
    return pad + layout + draw(st.sampled_from(["", " "]))


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(date_texts(), min_size=200, max_size=200))
def test_dates_and_timestamps_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    rows = df.select("s", as_date(F.col("s"), T.StringType()).alias("d"), as_timestamp(F.col("s"), T.StringType()).alias("t")).collect()
    for r in rows:
        assert r.d == _py_date(r.s), r.s
        assert r.t == _py_timestamp(r.s), r.s


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.integers(-999, 999).map(lambda v: f"{v}.0"),
    st.integers(-999, 999).map(lambda v: f" {v}.50 "),
    st.sampled_from(["", "n/a", "42.", "1e3", "+7", "--1", " 12 "]),
), min_size=200, max_size=200))
def test_lenient_ints_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", as_lenient_int(F.col("s"), T.StringType()).alias("i")).collect():
        assert r.i == _py_int(r.s), r.s
