"""Where claims are unusually frequent, and which customers behave alike."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.quarantine import attach
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.profitability import CHOSEN_SQL, NEWEST_SQL, latest_policies, newest_policies
from indemnity.plans.typed_sql import AS_OF, trim_sql, with_typed
from indemnity.session import stored
from indemnity.sources.tables import read_typed


def place_name(column: str) -> Column:
    """In upper case without white space at the ends; NULL if nothing is left."""
    return F.nullif(F.upper(trimmed(column)), F.lit(""))


def claims_geography(customers: DataFrame, policies: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Claims per ``state, city`` next to the number expected from the policies held there.

    A policy is exposed on every day that it was insured before ``as_of``. Each
    policy type's claims per insured day, over all areas, give the expected
    number. A customer lives where the row updated last says.
    """
    where = F.max(F.struct("updated_at", place_name("state").alias("state"), place_name("city").alias("city")))
    areas = customers.where("customer_id is not null").groupBy("customer_id").agg(where.alias("at"))
    areas = areas.select("customer_id", "at.state", "at.city", F.lit(True).alias("known"))
    held = attach(latest_policies(policies), stored(areas, "areas"), ["customer_id"]).where("known")
    real = claims.where((F.col("claim_date") < F.lit(as_of)) & (F.col("claim_amount") > 0) & F.col("policy_id").isNotNull())
    per_policy = real.distinct().groupBy("policy_id").agg(F.count(F.lit(1)).alias("claims"))
    days = F.greatest(F.datediff(F.least("end_date", F.date_sub(F.lit(as_of), 1)), "start_date") + 1, F.lit(0))
    exposed = attach(held, per_policy, ["policy_id"]).groupBy("state", "city", "policy_type").agg(
        F.sum(days.cast("long")).alias("days"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims")
    )
    exposed = stored(exposed, "exposure")
    rates = exposed.groupBy(F.col("policy_type").alias("of_type")).agg(
        F.when(F.sum("days") > 0, F.sum("claims") / F.sum("days")).otherwise(0.0).alias("rate")
    )
    expected = exposed.join(rates, F.col("policy_type").eqNullSafe(F.col("of_type"))).groupBy("state", "city").agg(
        F.sum("days").alias("insured_days"), F.sum("claims").alias("claims"), F.sum(F.col("days") * F.col("rate")).alias("expected_claims")
    )
    ratio = F.when(F.col("expected_claims") > 0, F.col("claims") / F.col("expected_claims"))
    return expected.where("insured_days > 0 or claims > 0").withColumn("ratio", ratio)


def claims_geography_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Claims and expected claims of every area."""
    return claims_geography(*[read_typed(spark, folder, t) for t in ("customers", "policies", "claims")], as_of)


CLAIMS_GEOGRAPHY_SQL = with_typed(
    """
SELECT state, city, sum(days)::BIGINT AS insured_days, sum(n)::BIGINT AS claims, sum(days * rate) AS expected_claims,
    CASE WHEN sum(days * rate) > 0 THEN sum(n) / sum(days * rate) END AS ratio
FROM exposed JOIN (SELECT policy_type AS t, coalesce(sum(n) / nullif(sum(days), 0), 0) AS rate FROM exposed GROUP BY 1)
    ON policy_type IS NOT DISTINCT FROM t
GROUP BY ALL HAVING sum(days) > 0 OR sum(n) > 0
""",
    ("chosen", CHOSEN_SQL),
    (
        "areas",
        f"""
SELECT DISTINCT ON (customer_id) customer_id, nullif(upper({trim_sql("state")}), '') AS state, nullif(upper({trim_sql("city")}), '') AS city
FROM typed_customers WHERE customer_id IS NOT NULL
ORDER BY customer_id, updated_at DESC NULLS LAST, nullif(upper({trim_sql("state")}), '') DESC NULLS LAST, nullif(upper({trim_sql("city")}), '') DESC NULLS LAST
""",
    ),
    (
        "exposed",
        f"""
SELECT a.state, a.city, c.policy_type, greatest(least(c.end_date, {AS_OF} - 1) - c.start_date + 1, 0) AS days, (
    SELECT count(*) FROM (SELECT DISTINCT * FROM typed_claims) k
    WHERE k.policy_id = c.policy_id AND k.claim_date < {AS_OF} AND k.claim_amount > 0
) AS n
FROM chosen c JOIN areas a USING (customer_id)
""",
    ),
)


# --------------------------------------------------------------- clusters

FIGURES = ["policies", "premium", "claims", "claimed"]
CLUSTERS = 5
STARTS = 4  # k-means is tried from so many starting points, and the best result stays


def customer_figures(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """``customer_id`` and the number and amounts of its policies and claims; missing and negative amounts are 0."""

    def amount(column):
        return F.greatest(F.coalesce(column, F.lit(0)), F.lit(0))

    of_policy = claims.where("policy_id is not null").distinct().groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(amount("claim_amount")).alias("claimed")
    )
    held = attach(newest_policies(policies), of_policy, ["policy_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policies"), F.sum(amount("premium_amount")).alias("premium"), F.sum("claims").alias("claims"), F.sum("claimed").alias("claimed")
    )
    ids = customers.select("customer_id").where("customer_id is not null").distinct()
    types = dict(zip(FIGURES, ("bigint", "decimal(25,2)", "bigint", "decimal(25,2)"), strict=True))
    return attach(ids, held, ["customer_id"]).select("customer_id", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])


def customer_clusters(customers: DataFrame, policies: DataFrame, claims: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """The figures of every customer and its ``cluster``, from 1 for those with the least business.

    k-means runs on the logarithms of the figures, each brought to mean 0 and
    deviation 1, until the centres stand still.
    """
    figures = stored(customer_figures(customers, policies, claims), "figures")
    logs = {c: F.log1p(F.col(c).cast("double")) for c in FIGURES}
    facts = figures.agg(*[f(v).alias(f"{k}{n}") for k, v in logs.items() for n, f in enumerate((F.avg, F.stddev_pop))]).first()
    scaled = {c: (v - F.lit(facts[f"{c}0"])) / facts[f"{c}1"] if facts[f"{c}1"] else F.lit(0.0) for c, v in logs.items()}
    points = stored(figures.select(*[v.alias(c) for c, v in scaled.items()]), "points")
    different = points.distinct().limit(clusters).count()
    if different < 2:
        return figures.withColumn("cluster", F.lit(1))
    vectors = VectorAssembler(inputCols=FIGURES, outputCol="features").transform(points)
    # More steps than centres make sure that a start finds all of them, even among few different points.
    learner = KMeans(k=different, initSteps=2 * clusters, maxIter=300, tol=0.0)
    fits = [learner.copy().setSeed(seed).fit(vectors) for seed in range(1, STARTS + 1)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    centres = sorted((list(map(float, c)) for c in best.clusterCenters()), key=sum)
    distances = [sum(((scaled[f] - x) ** 2 for f, x in zip(FIGURES, c, strict=True)), F.lit(0.0)) for c in centres]
    nearest = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(distances, start=1)]))
    return figures.withColumn("cluster", nearest["i"])


def customer_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five groups of customers who behave alike."""
    return customer_clusters(*[read_typed(spark, folder, t) for t in ("customers", "policies", "claims")])


CUSTOMER_FIGURES_SQL = with_typed(
    """
SELECT c.customer_id, count(p.policy_id) AS policies, CAST(coalesce(sum(greatest(coalesce(premium_amount, 0), 0)), 0) AS DECIMAL(25,2)) AS premium,
    CAST(coalesce(sum(k.n), 0) AS BIGINT) AS claims, CAST(coalesce(sum(k.amount), 0) AS DECIMAL(25,2)) AS claimed
FROM (SELECT DISTINCT customer_id FROM typed_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN newest p USING (customer_id)
LEFT JOIN (
    SELECT policy_id, count(*) AS n, sum(greatest(coalesce(claim_amount, 0), 0)) AS amount FROM (SELECT DISTINCT * FROM typed_claims) GROUP BY 1
) k ON k.policy_id = p.policy_id
GROUP BY 1
""",
    ("newest", NEWEST_SQL),
)
