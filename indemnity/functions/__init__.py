"""Column expressions shared by the operators: typed coercions and helpers."""

from indemnity.functions.coerce import (
    as_bounded_text,
    as_date,
    as_decimal,
    as_flag,
    as_id,
    as_int,
    as_lenient_int,
    as_timestamp,
    as_whole_int,
)
from indemnity.functions.columns import display_name, round_half_even, safe_ratio, trimmed

__all__ = [
    "as_bounded_text",
    "as_date",
    "as_decimal",
    "as_flag",
    "as_id",
    "as_int",
    "as_lenient_int",
    "as_timestamp",
    "as_whole_int",
    "display_name",
    "round_half_even",
    "safe_ratio",
    "trimmed",
]
