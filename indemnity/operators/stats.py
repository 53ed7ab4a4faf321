"""Distribution statistics: equal-width histograms, exact and approximate medians.

An exact median with Spark's ``percentile`` gathers every value of the
group into one aggregation buffer, i.e. one task. Here the exact median is
found in three distributed passes instead: a count, an approximate
bracket from ``percentile_approx`` whose rank error is bounded, and an
exact pick among the distinct values inside the bracket. Only a few
scalars reach the driver, and the bracket holds a bounded number of
distinct values whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indemnity.session import stored


def equal_width_histogram(values: DataFrame, column: str, bins: int, count_name: str = "customers") -> DataFrame:
    """Counts in ``bins`` equal-width bins over ``[min, max]`` of a column, NULLs dropped.

    Bin ``i`` (1-based) holds ``lower <= v < upper`` with
    ``lower = lo + (i - 1) * w`` and ``upper = lo + i * w``; the maximum
    goes to the last bin, and when every value is equal all go to bin 1.
    Empty bins are listed with 0; no values give no rows.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo").isNotNull())
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    n = F.lit(bins)

    def lower(i: Column) -> Column:
        return F.col("lo") + (i - 1) * F.col("w")

    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1
    # Correct the float guess against the bin edges as they are reported.
    fixed = (
        F.when(F.col("v") < lower(guess), guess - 1).when(F.col("v") >= lower(guess + 1), guess + 1).otherwise(guess)
    )
    bin_of = (
        F.when(F.col("w") == 0, F.lit(1))
        .when(F.col("v") >= F.col("hi"), n)
        .otherwise(F.greatest(F.lit(1), F.least(n, fixed)))
    )
    # ``bounds`` is a one-row aggregate: broadcasting it costs nothing.
    counted = v.crossJoin(F.broadcast(bounds)).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    spark = values.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        grid.join(counted, "bin", "left")
        .select(
            "bin",
            lower(F.col("bin")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def _bracket_accuracy(n: int) -> int:
    # Rank error of percentile_approx is n / accuracy; keep the bracket
    # around ~100k values on any data size, within sensible memory.
    return int(min(max(10_000, n // 100_000), 2_000_000))


def exact_median_value(values: DataFrame, column: str) -> float | None:
    """The exact median of a numeric column as a double (NULLs skipped), or None.

    With an even count it is the mean of the two middle values.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    v = stored(v, "median")  # read by every pass
    n = v.count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    picks = exact_ranks(v, "v", n, [lo_rank, hi_rank])
    return (picks[lo_rank] + picks[hi_rank]) / 2.0


def exact_ranks(v: DataFrame, column: str, n: int, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ascending ``ranks`` of a non-NULL double column with ``n`` values."""
    accuracy = _bracket_accuracy(n)
    slack = 2.0 * math.ceil(n / accuracy) + 2
    lo_p = max(0.0, (min(ranks) - slack) / n)
    hi_p = min(1.0, (max(ranks) + slack + 1) / n)
    lo_v, hi_v = v.agg(F.percentile_approx(column, [lo_p, hi_p], accuracy).alias("q")).first()["q"]
    col = F.col(column)
    while True:
        below, inside = v.agg(
            F.count_if(col < lo_v).alias("b"), F.count_if((col >= lo_v) & (col <= hi_v)).alias("i")
        ).first()
        if below <= min(ranks) and below + inside > max(ranks):
            break
        # The approximation missed (it should not): widen to the full range.
        lo_v, hi_v = v.agg(F.min(col), F.max(col)).first()
    # Distinct values in the bracket with their multiplicity and running
    # count; ties collapse, so the window holds a bounded number of rows.
    w = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        v.where((col >= lo_v) & (col <= hi_v))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("upto", F.sum("c").over(w) + F.lit(below))
    )
    row = cum.agg(*[F.min(F.when(F.col("upto") > r, F.col(column))).alias(f"r{i}") for i, r in enumerate(ranks)]).first()
    return {r: float(row[i]) for i, r in enumerate(ranks)}


def approx_median(column: str, rank_error: float) -> Column:
    """An approximate median whose rank is within ``rank_error * n`` of the middle."""
    return F.percentile_approx(F.col(column), 0.5, int(math.ceil(1.0 / rank_error)))


def mean_of(column: str) -> Column:
    """Exact mean as a double: the sum is exact in its own type before one division."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))
