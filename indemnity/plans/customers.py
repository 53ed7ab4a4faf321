"""Jobs about customers: who is recorded twice, what each has brought in, and who is about to leave."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.identity import merge_customers
from indemnity.operators.quarantine import attach
from indemnity.plans.typed_sql import trim_sql, with_typed
from indemnity.session import scratch_path, stored
from indemnity.sources import storage as S
from indemnity.sources.tables import read_typed

log = logging.getLogger(__name__)


def merge_customers_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Write merged customers and their policies under ``dest`` (a fresh folder by default); return who was merged with whom."""
    merged = merge_customers(stored(read_typed(spark, folder, "customers"), "customers"), read_typed(spark, folder, "policies"))
    base = (dest or scratch_path(spark, "merged-customers")).rstrip("/")
    S.write_table(merged.customers, f"{base}/customers")
    S.write_table(merged.policies, f"{base}/policies")
    return merged.members


# ---------------------------------------------------------- lifetime value


def rates_by_day(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``currency, day, rate`` for the ``currency, day`` pairs of ``days``: the newest positive rate dated on or before the day.

    Pairs and rates are put on one time line per currency and the last rate
    is carried forward, so no pair meets more than one rate. A time line has
    at most one entry for each calendar day. Of several rates of one date the
    highest counts.
    """
    quoted = rates.where(F.col("date").isNotNull() & (F.col("conversion_rate") > 0))
    quoted = quoted.groupBy(F.upper(trimmed("currency")).alias("currency"), F.col("date").alias("day")).agg(F.max("conversion_rate").alias("rate"))
    line = days.select("currency", "day").distinct().withColumn("asked", F.lit(True)).unionByName(quoted, allowMissingColumns=True)
    line = line.groupBy("currency", "day").agg(F.max("rate").alias("rate"), F.max("asked").alias("asked"))
    upto = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("rate", F.last("rate", ignorenulls=True).over(upto)).where("asked").select("currency", "day", "rate")


def customer_lifetime_value(customers: DataFrame, policies: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Premium received, claims paid and their difference in US dollars, per distinct customer id, over typed tables.

    Successful payments of a positive amount count, less refunds, exact
    repeats once. Sums are exact and rounded at the end. Payments whose
    currency, date or rate is missing are only counted, in ``unconverted``.
    Payments are summed per policy before they meet the customers, so a
    policy with a large share of all payments is no burden on the joins.
    """
    counted = payments.where((F.col("success_flag") == 1) & (F.col("amount") > 0)).distinct().select(
        "policy_id", "claim_id",
        (F.col("amount") - F.coalesce("refunded_amount", F.lit(0))).alias("net"),
        F.upper(trimmed("currency")).alias("currency"),
        F.to_date("transaction_date").alias("day"),
    )
    counted = stored(counted, "counted-payments")
    foreign = counted.where((F.col("currency") != "USD") & F.col("day").isNotNull())
    priced = attach(counted, stored(rates_by_day(foreign, rates), "rates"), ["currency", "day"])
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(10,6)")).otherwise(F.col("rate"))
    priced = priced.select("policy_id", "claim_id", (F.col("net") * rate).cast("decimal(38,8)").alias("usd"))
    sums = {
        "premium": F.sum(F.when(F.col("claim_id").isNull(), F.col("usd"))),
        "claims": F.sum(F.when(F.col("claim_id").isNotNull(), F.col("usd"))),
        "unconverted": F.count_if(F.col("usd").isNull()),
    }
    per_policy = priced.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(*[v.alias(k) for k, v in sums.items()])
    owners = policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(F.min("customer_id").alias("customer_id"))
    per_customer = per_policy.join(owners, "policy_id").groupBy("customer_id").agg(*[F.sum(k).alias(k) for k in sums])
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    premium, claims = (F.round(F.coalesce(k, F.lit(0)), 2).cast("decimal(25,2)") for k in ("premium", "claims"))
    return attach(ids, per_customer, ["customer_id"]).select(
        "customer_id",
        premium.alias("premium_received"),
        claims.alias("claims_paid"),
        (premium - claims).cast("decimal(25,2)").alias("lifetime_value"),
        F.coalesce("unconverted", F.lit(0)).alias("unconverted"),
    )


def customer_lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer has brought in so far, in US dollars."""
    return customer_lifetime_value(*[read_typed(spark, folder, t) for t in ("customers", "policies", "payments", "currency_rates")])


CUSTOMER_LIFETIME_VALUE_SQL = with_typed(
    """
SELECT c.customer_id, premium AS premium_received, claims AS claims_paid, premium - claims AS lifetime_value, unconverted
FROM (SELECT DISTINCT customer_id FROM typed_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN LATERAL (
    SELECT CAST(round(coalesce(sum(usd) FILTER (claim_id IS NULL), 0), 2) AS DECIMAL(25,2)) AS premium,
        CAST(round(coalesce(sum(usd) FILTER (claim_id IS NOT NULL), 0), 2) AS DECIMAL(25,2)) AS claims,
        count(*) FILTER (usd IS NULL AND policy_id IS NOT NULL) AS unconverted
    FROM priced WHERE priced.customer_id = c.customer_id
) ON true
""",
    (
        "paid",
        f"""
SELECT y.policy_id, y.claim_id, o.customer_id, y.amount - coalesce(y.refunded_amount, 0) AS net,
    upper({trim_sql("y.currency")}) AS currency, CAST(y.transaction_date AS DATE) AS day
FROM (SELECT DISTINCT * FROM typed_payments WHERE success_flag = 1 AND amount > 0) y
JOIN (SELECT policy_id, min(customer_id) AS customer_id FROM typed_policies GROUP BY policy_id) o USING (policy_id)
""",
    ),
    (
        "quoted",
        f"""
SELECT upper({trim_sql("currency")}) AS currency, date AS day, max(conversion_rate) AS rate
FROM typed_currency_rates WHERE conversion_rate > 0 AND date IS NOT NULL GROUP BY ALL
""",
    ),
    (
        "priced",
        """
SELECT p.*, CAST(p.net AS DECIMAL(28,2)) * CASE WHEN p.currency = 'USD' THEN CAST(1 AS DECIMAL(10,6)) ELSE q.rate END AS usd
FROM paid p ASOF LEFT JOIN quoted q ON p.currency = q.currency AND p.day >= q.day
""",
    ),
)


# ------------------------------------------------------------------ churn

CHURN_INPUTS = ["covered_ahead", "years_ahead", "policies", "live_policies", "recent_policies", "years_since_start"]


def _insured(policies: DataFrame, day: dt.date) -> DataFrame:
    covers = (F.col("start_date") <= F.lit(day)) & (F.col("end_date") >= F.lit(day))
    return policies.where(covers).select("customer_id").distinct()


def churn_examples(policies: DataFrame, day: dt.date) -> DataFrame:
    """What is known on ``day`` about the customers insured then, and whether they are ``churned`` a year later.

    The inputs come from policies that had started by ``day``; when these end is
    known. Later policies only decide ``churned``. Repeated rows change nothing.
    """
    later = _plus_years(day, 1)
    known = policies.where((F.col("start_date") <= F.lit(day)) & F.col("end_date").isNotNull() & F.col("customer_id").isNotNull())
    known = known.select("customer_id", "policy_id", "start_date", "end_date").distinct()
    live, last_end = F.col("end_date") >= F.lit(day), F.max("end_date")
    facts = known.groupBy("customer_id").agg(
        (last_end >= F.lit(later)).cast("double").alias("covered_ahead"),
        F.least(F.datediff(last_end, F.lit(day)) / 365.25, F.lit(3.0)).alias("years_ahead"),
        F.log1p(F.count(F.lit(1))).alias("policies"),
        F.log1p(F.count_if(live)).alias("live_policies"),
        F.log1p(F.count_if(F.col("start_date") > F.lit(_plus_years(day, -1)))).alias("recent_policies"),
        F.least(F.datediff(F.lit(day), F.max("start_date")) / 365.25, F.lit(5.0)).alias("years_since_start"),
        F.bool_or(live).alias("insured"),
    )
    still = _insured(policies, later).withColumn("still", F.lit(True))
    return attach(facts.where("insured"), still, ["customer_id"]).select(
        "customer_id", *CHURN_INPUTS, F.col("still").isNull().alias("churned")
    )


def _plus_years(day: dt.date, years: int) -> dt.date:
    return (day if (day.month, day.day) != (2, 29) else day.replace(day=28)).replace(year=day.year + years)


def squared_error(predicted: Column, happened: Column) -> Column:
    return F.avg((predicted - happened.cast("double")) ** 2)


def churn_prediction(customers: DataFrame, policies: DataFrame, day: dt.date) -> DataFrame:
    """Probability that a customer insured on ``day`` has no cover a year later, next to what happened.

    A logistic regression learns from the customers insured a year before
    ``day`` and whether they still were on ``day``. Its mean squared error and
    that of giving everybody the past share are logged.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    past, now = (
        stored(churn_examples(policies, d).join(ids, "customer_id", "left_semi"), "churn") for d in (_plus_years(day, -1), day)
    )
    n, churned = past.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    share = churned / n if n else 0.5
    if 0 < churned < n:
        vectors = VectorAssembler(inputCols=CHURN_INPUTS, outputCol="inputs")
        learner = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.001)
        model = learner.fit(vectors.transform(past.withColumn("label", F.col("churned").cast("double"))))
        signal = sum((F.col(c) * float(w) for c, w in zip(CHURN_INPUTS, model.coefficients, strict=True)), F.lit(model.intercept))
        scored = now.withColumn("churn_probability", 1 / (1 + F.exp(-signal)))
    else:
        scored = now.withColumn("churn_probability", F.lit(float(share)))
    result = stored(scored.select("customer_id", "churned", "churn_probability"), "churn-scores")
    error, constant = result.agg(
        squared_error(F.col("churn_probability"), F.col("churned")), squared_error(F.lit(share), F.col("churned"))
    ).first()
    log.warning("churn: mean squared error %s, with the past share for everybody %s", error, constant)
    return result


def churn_prediction_job(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Churn within a year of ``day``, predicted from what was known then."""
    return churn_prediction(read_typed(spark, folder, "customers"), read_typed(spark, folder, "policies"), day)
