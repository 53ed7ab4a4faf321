"""Typed coercions used when raw extracts are conformed to their contracts.

Each function takes the raw column and the type it was read with, and
returns a Spark expression of the target type. They stay inside the JVM
(no Python UDF), so the whole conform step runs in one whole-stage-codegen
projection right after the Parquet scan.

Parsing is strict: a value that does not match one of the accepted
layouts becomes NULL instead of being guessed. Values that cannot be
stored in the declared type (decimal overflow, an over-long id, a
fractional count) fail the load with ``raise_error``, because writing a
silently truncated value would corrupt the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.columns import trimmed

# Accepted date layouts, after trimming: ISO with an optional time of day,
# ISO with slashes, and US month/day/year.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
_ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_SLASH_DATE = r"^(\d{4})/(\d{2})/(\d{2})\z"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"

# Accepted timestamp layouts: ISO with a space, ISO with a 'T' and an
# optional fraction of up to six digits, and US month/day/year hour:minute.
_TS_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_TS_ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_TS_US = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _iso_to_timestamp(text: Column) -> Column:
    # A cast from ISO text to TIMESTAMP_NTZ involves no time zone, so a
    # wall-clock time inside a daylight-saving gap is kept as written.
    # try_cast turns impossible dates or times (30 February, 25:00) into NULL;
    # a year 0000 does not exist in the calendar either.
    ts = text.try_cast(T.TimestampNTZType())
    return F.when(F.year(ts) >= 1, ts)


def as_timestamp(col: Column, source: T.DataType) -> Column:
    """Timestamp without zone from a timestamp or from text.

    Text is trimmed and accepted as ``YYYY-MM-DD HH:MM:SS``,
    ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` or ``MM/DD/YYYY HH:MM``; anything
    else, including impossible dates and times, gives NULL.
    """
    if isinstance(source, T.TimestampNTZType):
        return col
    if isinstance(source, T.TimestampType):
        return col.cast(T.TimestampNTZType())
    if isinstance(source, T.DateType):
        return col.cast(T.TimestampNTZType())
    text = trimmed(col.cast(T.StringType()))
    iso = (
        F.when(text.rlike(_TS_SPACE) | text.rlike(_TS_ISO_T), text)
        .when(text.rlike(_TS_US), F.regexp_replace(text, _TS_US, "$3-$1-$2 $4:$5:00"))
    )
    return _iso_to_timestamp(iso)


def as_date(col: Column, source: T.DataType) -> Column:
    """Calendar date from a date, a timestamp or text.

    Text is trimmed and accepted as ``YYYY-MM-DD`` (optionally followed by
    a space and ``HH:MM:SS``, which is dropped), ``YYYY/MM/DD`` or
    ``MM/DD/YYYY``. Impossible dates such as ``2019-02-30`` or
    ``0000-00-00`` and any other text give NULL.
    """
    if isinstance(source, T.DateType):
        return col
    if isinstance(source, (T.TimestampNTZType, T.TimestampType)):
        return col.cast(T.DateType())
    text = trimmed(col.cast(T.StringType()))
    iso = (
        F.when(text.rlike(_ISO_DATE), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(_ISO_DATE_TIME), text)
        .when(text.rlike(_SLASH_DATE), F.regexp_replace(text, _SLASH_DATE, "$1-$2-$3 00:00:00"))
        .when(text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2 00:00:00"))
    )
    return _iso_to_timestamp(iso).cast(T.DateType())


def as_bounded_text(col: Column, max_length: int, what: str) -> Column:
    """The column as text; a value longer than ``max_length`` fails the load."""
    text = col.cast(T.StringType())
    return F.when(
        F.length(text) > max_length,
        F.raise_error(F.concat(F.lit(f"{what} is longer than {max_length} characters: "), text)),
    ).otherwise(text)


def as_id(col: Column, source: T.DataType, what: str = "id", max_length: int = 50) -> Column:
    """Identifier as decimal text; NULL stays NULL.

    Integers keep their digits; a whole-valued floating id loses its
    ``.0`` (``12.0`` becomes ``'12'``) instead of becoming scientific
    notation. An id longer than ``max_length`` characters fails the load.
    """
    if isinstance(source, _INTEGRAL):
        text = col.cast(T.StringType())
    elif isinstance(source, _FRACTIONAL):
        whole = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        text = F.when(whole == F.floor(whole), F.floor(whole).cast(T.StringType())).otherwise(
            whole.cast(T.StringType())
        )
    elif isinstance(source, T.DecimalType):
        text = F.when(col == F.floor(col), F.floor(col).cast(T.StringType())).otherwise(
            col.cast(T.StringType())
        )
    else:
        text = col.cast(T.StringType())
    return as_bounded_text(text, max_length, what)


def as_decimal(col: Column, precision: int, scale: int, source: T.DataType) -> Column:
    """Decimal rounded half away from zero; overflow fails the load.

    A double is rounded on its shortest decimal text, so ``123.455``
    becomes ``123.46`` although its binary value lies just below the half.
    NaN is treated as missing.
    """
    target = T.DecimalType(precision, scale)
    if isinstance(source, _FRACTIONAL):
        col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
    elif isinstance(source, T.StringType):
        col = trimmed(col).try_cast(T.DoubleType())
    # Under ANSI semantics the cast raises on overflow; the explicit check
    # keeps the failure when ANSI mode is switched off.
    rounded = col.try_cast(target)
    return F.when(
        col.isNotNull() & rounded.isNull(),
        F.raise_error(F.concat(F.lit(f"value overflows decimal({precision},{scale}): "), col.cast("string"))),
    ).otherwise(rounded)


def as_int(col: Column, source: T.DataType, what: str = "value") -> Column:
    """Integer column whose values must fit an int; overflow fails the load."""
    if isinstance(source, T.IntegerType):
        return col
    cast = col.try_cast(T.IntegerType())
    return F.when(
        col.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} does not fit an int: "), col.cast("string"))),
    ).otherwise(cast)


def as_whole_int(col: Column, source: T.DataType, what: str = "value", strict: bool = True) -> Column:
    """A whole-valued number as int; NULL and NaN give NULL.

    With ``strict`` a non-zero fraction fails the load (a day count of
    ``7.5`` is a broken extract, not a value to truncate); otherwise it
    gives NULL.
    """
    if isinstance(source, _INTEGRAL):
        return as_int(col, source, what)
    if isinstance(source, T.StringType):
        col = trimmed(col).try_cast(T.DoubleType())
    value = F.when(F.isnan(col), F.lit(None)).otherwise(col)
    fractional = value != F.floor(value)
    cast = F.floor(value).try_cast(T.IntegerType())
    if strict:
        bad = fractional | (value.isNotNull() & cast.isNull())
        return F.when(
            bad, F.raise_error(F.concat(F.lit(f"{what} is not a whole int: "), value.cast("string")))
        ).otherwise(cast)
    return F.when(fractional, F.lit(None).cast(T.IntegerType())).otherwise(cast)


def as_lenient_int(col: Column, source: T.DataType) -> Column:
    """Integer parsed leniently from text; anything unparseable is NULL.

    Trimmed text of an integer, or of a number whose fraction is zero
    (``42.0``), becomes that int. Blank, junk and fractional text give
    NULL. Out-of-range scores are kept: judging them is a later rule.
    """
    if isinstance(source, _INTEGRAL):
        return col.try_cast(T.IntegerType())
    if isinstance(source, _FRACTIONAL):
        return as_whole_int(col, source, strict=False)
    text = trimmed(col.cast(T.StringType()))
    digits = F.regexp_extract(text, r"^([+-]?\d+)(\.0*)?\z", 1)
    return F.when(text.rlike(r"^[+-]?\d+(\.0*)?\z"), digits.try_cast(T.IntegerType()))


def as_flag(col: Column, source: T.DataType) -> Column:
    """Non-NULL boolean.

    Text is true exactly when, trimmed and lower-cased, it is ``true``,
    ``1`` or ``yes``; numbers are true when non-zero and not NaN; NULL,
    NaN, blank and junk are false.
    """
    if isinstance(source, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(source, _INTEGRAL + (T.DecimalType,)):
        return F.coalesce(col != 0, F.lit(False))
    if isinstance(source, _FRACTIONAL):
        return F.coalesce(~F.isnan(col) & (col != 0), F.lit(False))
    text = F.lower(trimmed(col.cast(T.StringType())))
    return F.coalesce(text.isin("true", "1", "yes"), F.lit(False))
