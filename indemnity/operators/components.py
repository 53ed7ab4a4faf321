"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from indemnity.session import stored


def _digest() -> list:
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")]


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node of its component.

    Every turn hangs nodes onto the smallest node around them: first the
    larger neighbours of each node, then the smaller ones and the node
    itself. Links turn into stars within a few turns, however long the
    chains are. Neighbourhoods are only reduced to their minimum, never
    collected. The turns end when the links no longer change.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = tuple(edges.agg(*_digest()).first())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "lows")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "lows")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = smaller.unionByName(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        seen = Observation()
        edges = stored(hung.observe(seen, *_digest()), "links")
        after = (seen.get["n"], seen.get["sum"])
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
