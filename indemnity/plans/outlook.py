"""What is still to come from claims: reserves for late reports, and next year's number of claims."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.typed_sql import AS_OF, trim_sql, with_typed
from indemnity.session import stored
from indemnity.sources.tables import read_typed

log = logging.getLogger(__name__)


def development_triangle(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """``claim_type, loss_year, lag, amount``: claims reported up to ``lag`` years after the year of the loss.

    There is a row for every lag that ``as_of``, a 1 January, has reached.
    """
    day = F.lit(as_of)
    counted = claims.where((F.col("claim_amount") > 0) & (F.col("claim_date") < day) & (F.col("created_at") < day.cast("timestamp_ntz")))
    loss_year = F.year("claim_date")
    yearly = counted.distinct().groupBy(
        F.lower(trimmed("claim_type")).alias("claim_type"),
        loss_year.alias("loss_year"),
        F.greatest(F.year("created_at") - loss_year, F.lit(0)).alias("reported_after"),
    ).agg(F.sum("claim_amount").alias("part"))
    reached = F.explode(F.sequence(F.col("reported_after"), F.lit(as_of.year - 1) - F.col("loss_year")))
    return yearly.select("claim_type", "loss_year", reached.alias("lag"), "part").groupBy("claim_type", "loss_year", "lag").agg(
        F.sum("part").cast("decimal(25,2)").alias("amount")
    )


def claims_reserve(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Per claim type and loss year: claims reported so far, what they will grow to, and the difference.

    Growth follows the chain-ladder method. Its factor from one lag to the
    next is taken from all years of the type that have seen both. A year is
    multiplied by the factors of the lags ahead of it.
    """
    triangle = stored(development_triangle(claims, as_of), "triangle")
    last = F.lit(as_of.year - 1)
    later = triangle.select("claim_type", "loss_year", (F.col("lag") - 1).alias("lag"), F.col("amount").alias("next"))
    # A year without claims up to this lag may have some at the next.
    steps = triangle.unionByName(later, allowMissingColumns=True).where((F.col("lag") >= 0) & (F.col("loss_year") < last - F.col("lag")))
    sums = steps.groupBy("claim_type", "lag").agg(F.sum("amount").cast("double").alias("now"), F.sum("next").cast("double").alias("next"))
    factors = sums.select("claim_type", "lag", F.when(F.col("now") > 0, F.col("next") / F.col("now")).otherwise(1.0).alias("factor"))
    # A list has one factor for each year of history.
    factors = factors.groupBy(F.col("claim_type").alias("of_type")).agg(F.sort_array(F.collect_list(F.struct("lag", "factor"))).alias("factors"))
    reported = triangle.where(F.col("lag") == last - F.col("loss_year"))
    joined = reported.join(factors, F.col("claim_type").eqNullSafe(F.col("of_type")), "left")
    ahead = F.filter(F.coalesce("factors", F.array()), lambda f: f["lag"] >= F.col("lag"))
    growth = F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"])
    ultimate = F.col("amount").cast("double") * growth
    return joined.select(
        "claim_type", "loss_year", F.col("amount").alias("reported"), F.round(ultimate, 2).alias("ultimate"),
        F.round(ultimate - F.col("amount").cast("double"), 2).alias("reserve"),
    )


def claims_reserve_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Money to set aside for losses that are not reported yet."""
    return claims_reserve(read_typed(spark, folder, "claims"), as_of)


CLAIMS_RESERVE_SQL = with_typed(
    f"""
SELECT claim_type, loss_year, reported, round(reported::DOUBLE * growth, 2) AS ultimate,
    round(reported::DOUBLE * growth - reported::DOUBLE, 2) AS reserve
FROM (
    SELECT g.claim_type, g.loss_year, CAST(g.c AS DECIMAL(25,2)) AS reported, coalesce((
        SELECT product(f) FROM factors WHERE factors.claim_type IS NOT DISTINCT FROM g.claim_type AND factors.d >= year({AS_OF}) - 1 - g.loss_year
    ), 1) AS growth
    FROM grown g WHERE g.d = year({AS_OF}) - 1 - g.loss_year
)
""",
    (
        "counted",
        f"""
SELECT lower({trim_sql("claim_type")}) AS claim_type, year(claim_date) AS loss_year,
    greatest(year(created_at) - year(claim_date), 0) AS lag, claim_amount
FROM (SELECT DISTINCT * FROM typed_claims WHERE claim_amount > 0 AND claim_date < {AS_OF} AND created_at < {AS_OF})
""",
    ),
    (
        "grown",
        f"""
SELECT y.claim_type, y.loss_year, r.d, coalesce(sum(k.claim_amount), 0) AS c
FROM (SELECT DISTINCT claim_type, loss_year FROM counted) y
JOIN (SELECT unnest(range(0, 100)) AS d) r ON r.d <= year({AS_OF}) - 1 - y.loss_year
LEFT JOIN counted k ON k.claim_type IS NOT DISTINCT FROM y.claim_type AND k.loss_year = y.loss_year AND k.lag <= r.d
GROUP BY ALL
""",
    ),
    (
        "factors",
        f"""
SELECT a.claim_type, a.d, CASE WHEN sum(a.c) > 0 THEN sum(b.c)::DOUBLE / sum(a.c)::DOUBLE ELSE 1 END AS f
FROM grown a JOIN grown b ON a.claim_type IS NOT DISTINCT FROM b.claim_type AND a.loss_year = b.loss_year AND b.d = a.d + 1
WHERE a.loss_year < year({AS_OF}) - 1 - a.d
GROUP BY ALL
""",
    ),
)


# --------------------------------------------------------------- forecast

SEASON_YEARS = 3
GROWTH_LIMITS = (0.5, 2.0)  # how much the number of claims may change in a year


def monthly_counts(claims: DataFrame) -> DataFrame:
    """``claim_type, claim_month, n`` with exact repeats counted once."""
    known = claims.where(F.col("claim_date").isNotNull() & F.col("claim_type").isNotNull()).distinct()
    month = F.trunc("claim_date", "month").alias("claim_month")
    return known.groupBy(F.lower(trimmed("claim_type")).alias("claim_type"), month).agg(F.count(F.lit(1)).alias("n"))


def forecast_months(history: DataFrame, year: int) -> DataFrame:
    """``claim_type, claim_month, forecast`` for the months of ``year``, from monthly counts before it.

    A type's claims of the last year are spread over the months like all
    types' claims of the last years, and grow as all types together grew
    last. Season and growth are shared, as the counts of a single type and month
    are mostly chance.
    """
    past = history.where(F.col("claim_month") < F.lit(dt.date(year, 1, 1)))
    of = F.year("claim_month")

    def claims_in(back: int):
        return F.coalesce(F.sum(F.when(of == year - back, F.col("n"))), F.lit(0)).cast("double")

    totals = past.agg(claims_in(1).alias("last"), claims_in(2).alias("before"))
    growth = F.when((F.col("last") > 0) & (F.col("before") > 0), F.col("last") / F.col("before")).otherwise(1.0)
    totals = totals.select(F.least(F.greatest(growth, F.lit(GROWTH_LIMITS[0])), F.lit(GROWTH_LIMITS[1])).alias("growth"))
    recent = past.where(of >= year - SEASON_YEARS)
    by_month = recent.groupBy(F.month("claim_month").alias("month")).agg(F.sum("n").alias("of_month"))
    months = history.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month")).join(by_month, "month", "left")
    # One claim more for each month keeps a month without claims from being ruled out.
    season = months.crossJoin(recent.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("of_all")))
    season = season.select("month", ((F.coalesce("of_month", F.lit(0)) + 1) / (F.col("of_all") + 12)).alias("share"))
    levels = past.groupBy("claim_type").agg(claims_in(1).alias("level"))
    return levels.crossJoin(F.broadcast(season)).crossJoin(F.broadcast(totals)).select(  # twelve rows and one
        "claim_type", F.make_date(F.lit(year), "month", F.lit(1)).alias("claim_month"),
        (F.col("level") * F.col("growth") * F.col("share")).alias("forecast"),
    )


def claims_forecast(claims: DataFrame, year: int) -> DataFrame:
    """Forecast and actual number of claims per type and month of ``year``.

    The sum of absolute errors and that of repeating the year before are logged.
    """
    counts = stored(monthly_counts(claims), "monthly-claims")
    actual = counts.withColumnRenamed("n", "actual")
    repeated = counts.select("claim_type", F.add_months("claim_month", 12).alias("claim_month"), F.col("n").alias("repeated"))
    key = ["claim_type", "claim_month"]
    both = stored(forecast_months(counts, year).join(actual, key, "left").join(repeated, key, "left").na.fill(0, ["actual", "repeated"]), "forecast")
    error, naive = both.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("repeated") - F.col("actual")))).first()
    log.warning("claims of %d: sum of errors %s, when repeating the year before %s", year, error, naive)
    return both.select("claim_type", "claim_month", "forecast", "actual")


def claims_forecast_job(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Monthly claims of ``year`` per type, forecast from the claims before it, next to those that came."""
    return claims_forecast(read_typed(spark, folder, "claims"), year)
