"""Small column helpers with reporting semantics that Spark does not give by default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\r\x0b\x0c"


def trimmed(text: Column | str) -> Column:
    """``text`` without white space at its ends: spaces, tabs and line breaks (``trim`` takes off spaces only)."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))


def display_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` where a missing part counts as empty text.

    ``concat`` would give NULL for a missing part and ``concat_ws`` would
    drop the separating space; a customer with no last name is ``'Ann '``.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, exact halves to the even digit.

    Spark's ``round`` rounds halves away from zero (6.25 -> 6.3); reports
    round to even (6.25 -> 6.2), so scale, ``rint`` and scale back.
    """
    factor = float(10**places)
    return F.rint(value * factor) / factor
