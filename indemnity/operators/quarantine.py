"""Splitting a table into kept rows and quarantined rows.

A rule marks offending rows; removal is by key, so every row sharing an
offender's id is removed with it (a second copy of a bad record is as bad
as the first). A row whose key is NULL cannot share anything and is
judged only on its own flag. Each removed row is quarantined exactly
once, so ``input = kept + removed`` always holds.

The quarantine keeps the removed typed row as JSON, with NULL fields
present and timestamps to the microsecond, next to its source table and
the reason it was removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.session import stored

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_data", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

REASON = "_reason"
OFFENDS = "_offends"
_HIT = "_key_hit"


@dataclass
class Split:
    """The outcome of one removal rule.

    ``rows`` holds all rows, with helper columns of the rule and with
    ``_reason``: why a row was removed, else NULL. Passed on to the next rule,
    they keep the reasons they have, so a chain of rules reads its table once.
    """

    rows: DataFrame
    columns: list[str]
    table: str
    reason: str

    @property
    def kept(self) -> DataFrame:
        return self.rows.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def removed(self) -> DataFrame:
        return self.rows.where(F.col(REASON) == self.reason).select(*self.columns)

    def quarantine(self) -> DataFrame:
        """The removed rows in quarantine form."""
        return to_quarantine(self.removed, self.table, self.reason)

    def settled(self) -> Split:
        """The same outcome, stored, for use in several places: the rule's joins run once."""
        return replace(self, rows=stored(self.rows.select(*self.columns, REASON), f"judged-{self.table}"))


def row_json(columns: list[str]) -> Column:
    """The row as a JSON object with every column present."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def to_quarantine(rows: DataFrame, table: str, reason: str | Column, columns: list[str] | None = None) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        row_json(columns or rows.columns).alias("row_data"),
        (F.lit(reason) if isinstance(reason, str) else reason).alias("error_message"),
    )


def from_quarantine(quarantine: DataFrame, table: str, reason: str, schema: T.StructType) -> DataFrame:
    """The typed rows of ``table`` that were removed for ``reason``, each with its ``row_data`` as it lies in quarantine.

    Text that is no such row fails the job, as it would silently lose a record.
    """
    rows = quarantine.where((F.col("table_name") == table) & (F.col("error_message") == reason))
    parsed = F.from_json("row_data", schema, JSON_OPTIONS | {"mode": "FAILFAST"})
    return rows.select(parsed.alias("row"), "row_data").select("row.*", "row_data")


def empty_quarantine(spark) -> DataFrame:
    return spark.createDataFrame([], QUARANTINE_SCHEMA)


def attach(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join ``lookup`` to ``df`` on equal keys, keeping ``df``'s columns first.

    ``lookup`` should hold at most one row per key, so the join never
    multiplies rows of ``df``; NULL keys never match. Where one key may own a
    large share of ``df`` (a group customer, a master policy, missing ids),
    pass a ``stored`` lookup: adaptive execution splits such a key only if
    both sides come from plain scans.
    """
    extra = [c for c in lookup.columns if c not in on]
    return df.join(lookup, on=on, how=how).select(*df.columns, *extra)


def marker(keys: DataFrame, name: str) -> DataFrame:
    """Distinct non-NULL keys with a ``True`` column ``name``, for existence tests by join."""
    cols = keys.columns
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keys.where(cond).distinct().withColumn(name, F.lit(True))


def split_rows(flagged: DataFrame, offends: Column, table: str, reason: str, columns: list[str]) -> Split:
    """Remove the rows that offend, a NULL result counting as not offending.

    Rows that an earlier rule removed stay removed for its reason. ``columns``
    are the table's own columns; ``kept`` and ``removed`` have no others.
    """
    before = F.col(REASON) if REASON in flagged.columns else F.lit(None).cast("string")
    return Split(
        flagged.withColumn(REASON, F.coalesce(before, F.when(offends, F.lit(reason)))),
        [c for c in columns if c != REASON],
        table,
        reason,
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The non-NULL keys that several rows share, stored."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return stored(counts.where(F.col("_n") > 1).select(key), "repeated")


def split_by_key(
    rows: DataFrame, key: str, rule: Callable[[DataFrame], DataFrame], table: str, reason: str, repeated: DataFrame | None = None
) -> Split:
    """Remove every row whose ``key`` equals that of an offending row.

    ``rule`` adds the column ``_offends`` to the rows it gets; a NULL counts
    as not offending. Rows with a NULL key are removed only when they offend.

    Only a key with offending and other rows needs a look at the other rows.
    Such keys are sought among ``repeated``, the table's ``repeated_keys``.
    They are few where ids are meant to be unique, so the full rows needn't
    be shuffled by key.
    """
    offends = F.coalesce(F.col(OFFENDS), F.lit(False))
    if REASON in rows.columns:
        offends = offends & F.col(REASON).isNull()
    sharing = rows.join(repeated or repeated_keys(rows, key), key, "left_semi")
    mixed = rule(sharing).groupBy(key).agg(F.bool_or(offends).alias("_some"), F.bool_and(offends).alias("_all"))
    hits = stored(mixed.where("_some and not _all").select(key, F.lit(True).alias(_HIT)), "offending")
    split = split_rows(attach(rule(rows), hits, [key]), offends | F.col(_HIT), table, reason, rows.columns)
    return replace(split, rows=split.rows.drop(OFFENDS, _HIT))
