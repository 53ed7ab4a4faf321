"""Overlap tests between closed date intervals of the same owner, without pairing the rows of large owners.

For every interval ``a`` we need the greatest weight (a policy id) among
the owner's intervals ``b`` with ``b.start <= a.end`` and
``b.end >= a.start``. A self-join on the owner would emit every pair of
an owner's intervals, which is quadratic in the largest owner: one group
customer can hold a large share of all policies. So only owners with few
distinct intervals are joined to themselves. That needs one shuffle of the
intervals, and no more pairs for each than the method for larger owners
needs rows.

For those, this is a two-sided range query: the point ``(b.start, b.end)`` must lie
in the quadrant ``x <= a.end, y >= a.start``. The ``y`` half-line
``[a.start, inf)`` splits into at most ``levels + 1`` aligned power-of-two
day blocks (the leaf day plus the right siblings of its ancestors), and
within one block the ``x`` condition becomes a running maximum over start
days, read off with a window ordered by day. Everything is first reduced
to distinct day values per owner, so each window partition holds at most
the number of distinct start and end days of one owner: bounded by the
calendar, not by the data volume. The cost is linear in the rows, times
about ``levels``: the days between the earliest and the latest date, as a
power of two (14 for 40 years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indemnity.session import stored

# Up to so many distinct intervals of an owner are compared in pairs.
PAIRED = 32


def _shift(col: str, by: str):
    # Block index of day ``col`` at level ``by`` (both columns).
    return F.expr(f"shiftright({col}, {by})")


def greatest_overlapping(
    intervals: DataFrame, owner: str, start: str, end: str, weight: str, paired: int = PAIRED
) -> DataFrame:
    """Per distinct ``(owner, start, end)``: the greatest ``weight`` of an overlapping interval.

    ``intervals`` holds one row per interval with non-NULL columns.
    Overlap is closed on both ends (``b.start <= a.end`` and
    ``b.end >= a.start``); an interval whose end lies before its start
    overlaps only intervals that contain it, and not itself. Returns
    ``owner, start, end, best`` where ``best`` is NULL when nothing
    overlaps. Owners with up to ``paired`` distinct intervals have these
    compared in pairs.
    """
    pts = (
        intervals.select(
            F.col(owner).alias("o"),
            F.col(start).alias("s"),
            F.col(end).alias("e"),
            F.col(weight).alias("w"),
        )
        .groupBy("o", "s", "e")
        .agg(F.max("w").alias("w"))
    )
    pts = stored(pts, "intervals")
    large = stored(pts.groupBy("o").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > paired).select("o"), "large-owners")
    best = _compare_pairs(pts.join(large, "o", "left_anti"))
    if not large.isEmpty():
        best = best.unionByName(_search_blocks(stored(pts.join(large, "o", "left_semi"), "large-intervals")))
    return best


def _compare_pairs(pts: DataFrame) -> DataFrame:
    others = pts.select(F.col("o").alias("o2"), F.col("s").alias("s2"), F.col("e").alias("e2"), "w")
    overlap = (F.col("o") == F.col("o2")) & (F.col("s2") <= F.col("e")) & (F.col("e2") >= F.col("s"))
    return pts.drop("w").join(others, overlap, "left").groupBy("o", "s", "e").agg(F.max("w").alias("best"))


def _search_blocks(pts: DataFrame) -> DataFrame:
    first, last = pts.agg(
        F.min(F.unix_date(F.least("s", "e"))), F.max(F.unix_date(F.greatest("s", "e")))
    ).first()
    levels = max((last - first).bit_length(), 1)
    pts = pts.withColumn("x", F.unix_date("s") - first).withColumn("y", F.unix_date("e") - first)

    # Every point is filed under its block at every level.
    entries = (
        pts.select("o", "x", "w", "y", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("k"))
        .withColumn("j", _shift("y", "k"))
        .groupBy("o", "k", "j", "x")
        .agg(F.max("w").alias("w"))
    )

    # Each distinct interval a is a query: points need y >= day(a.start)
    # and x <= day(a.end). The y half-line is covered by the leaf block of
    # day(a.start) plus, at every level where that day's ancestor is a left
    # child, the ancestor's right sibling.
    queries = pts.select("o", "s", "e", F.col("x").alias("qy"), F.col("y").alias("X"))
    siblings = (
        queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("k"))
        .where(_shift("qy", "k").bitwiseAND(F.lit(1)) == 0)
        .select("o", "s", "e", "k", (_shift("qy", "k") + 1).alias("j"), "X")
    )
    leaves = queries.select("o", "s", "e", F.lit(0).alias("k"), F.col("qy").alias("j"), "X")
    return _answer(entries, siblings.unionByName(leaves))


def _answer(entries: DataFrame, probes: DataFrame) -> DataFrame:
    distinct_probes = probes.select("o", "k", "j", "X").distinct()
    timeline = entries.select("o", "k", "j", F.col("x").alias("pos"), F.lit(0).alias("kind"), "w").unionByName(
        distinct_probes.select("o", "k", "j", F.col("X").alias("pos"), F.lit(1).alias("kind"), F.lit(None).cast(entries.schema["w"].dataType).alias("w"))
    )
    running = Window.partitionBy("o", "k", "j").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = (
        timeline.withColumn("best", F.max("w").over(running))
        .where(F.col("kind") == 1)
        .select("o", "k", "j", F.col("pos").alias("X"), "best")
    )
    return (
        probes.join(answered, ["o", "k", "j", "X"], "left")
        .groupBy("o", "s", "e")
        .agg(F.max("best").alias("best"))
    )
