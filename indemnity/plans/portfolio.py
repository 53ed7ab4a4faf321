"""How the insured portfolio changes: versions of policies, and policies in force month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indemnity.plans.profitability import CHOSEN_SQL, latest_policies
from indemnity.plans.typed_sql import with_typed
from indemnity.session import scratch_path, stored
from indemnity.sources import storage as S
from indemnity.sources.tables import read_typed

AUDIT_COLUMNS = ["created_at", "updated_at", "created_by", "updated_by"]
SEEN, HISTORY = "policy_observations", "policy_history"


def observations(policies: DataFrame) -> DataFrame:
    """What was known of each policy at each time: one row per ``policy_id, seen_at`` with the policy's columns.

    ``seen_at`` is the time of the last update, else of creation. Of several
    rows of one time the greatest in content counts, column by column with
    NULL lowest. Observations of observations and new rows together are the same
    as those of all rows.
    """
    columns = [c for c in policies.columns if c not in ("policy_id", "seen_at")]
    content = [c for c in columns if c not in AUDIT_COLUMNS]
    seen = policies.where("policy_id is not null").groupBy("policy_id", F.coalesce("updated_at", "created_at").alias("seen_at"))
    return seen.agg(F.max(F.struct(*content, *AUDIT_COLUMNS)).alias("row")).select("policy_id", "seen_at", *[f"row.{c}" for c in columns])


def versions(seen: DataFrame) -> DataFrame:
    """One row per version of a policy: ``version`` (from 1), ``valid_from``, ``valid_to`` and the policy's columns.

    A version starts where the content differs from the observation before;
    the last one is still valid. An observation without time comes first.
    """
    in_time = Window.partitionBy("policy_id").orderBy(F.asc_nulls_first("seen_at"))
    content = F.struct(*[c for c in seen.columns if c not in ("policy_id", "seen_at", *AUDIT_COLUMNS)])
    marked = seen.withColumn("same", content.eqNullSafe(F.lag(content).over(in_time)))
    return marked.where(~F.col("same")).select(
        "policy_id",
        F.row_number().over(in_time).alias("version"),
        F.col("seen_at").alias("valid_from"),
        F.lead("seen_at").over(in_time).alias("valid_to"),
        *[c for c in seen.columns if c not in ("policy_id", "seen_at")],
    )


def extend_history(spark: SparkSession, delivery: DataFrame, root: str, label: str) -> DataFrame:
    """Add typed policies to the history under ``root`` (started if there is none) and return the history.

    Observations are kept next to the versions. So a row that arrives late
    finds its place, and the result is the same as from all rows at once.
    """
    release = S.Release(spark, root, label)
    if SEEN in release.before:
        before = S.latest_snapshot(spark, root).tables[SEEN].drop("seen_at")
        delivery = before.unionByName(delivery)
    seen = release.write(SEEN, observations(delivery))
    history = release.write(HISTORY, versions(seen))
    release.finish()
    return history


def policy_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each policy looked like at any time."""
    history = extend_history(spark, read_typed(spark, folder, "policies"), scratch_path(spark, "policy-history"), S.new_label())
    return history.select("policy_id", "version", "valid_from", "valid_to", "status", "premium_amount")


_CONTENT = "customer_id, policy_type, coverage_amount, premium_amount, start_date, end_date, status, branch_code, assigned_agent_id, payment_frequency, renewal_date, beneficiary_count, currency, premium_due_date"

POLICY_HISTORY_SQL = with_typed(
    """
SELECT policy_id, CAST(row_number() OVER w AS INTEGER) AS version, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to, status, premium_amount
FROM changes WHERE before IS NULL OR content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY policy_id ORDER BY seen_at NULLS FIRST)
""",
    (
        "changes",
        f"""
SELECT *, row({_CONTENT}) AS content, lag(row({_CONTENT})) OVER (PARTITION BY policy_id ORDER BY seen_at NULLS FIRST) AS before
FROM (
    SELECT *, coalesce(updated_at, created_at) AS seen_at, row_number() OVER (
        PARTITION BY policy_id, coalesce(updated_at, created_at)
        ORDER BY {", ".join(f"{c.strip()} DESC NULLS LAST" for c in _CONTENT.split(","))}
    ) AS place
    FROM typed_policies WHERE policy_id IS NOT NULL
) WHERE place = 1
""",
    ),
)


# --------------------------------------------------------------- movement


def portfolio_movement(policies: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Policies at the start, started, ended, renewed and at the end of each month from ``first`` to ``last``, by type.

    Starts and ends are counted per month and summed up over time, so no
    policy is repeated for the months it lasts. A policy ends the day after
    its end date. It is renewed if its customer has a policy of the same type
    in force on that day; these are found by summing up each customer's starts
    and ends by day.
    """
    counted = stored(latest_policies(policies), "latest-policies")
    group = ["policy_type", "customer_id"]
    starts = counted.select(*group, F.col("start_date").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended"), F.col("premium_amount").alias("premium"))
    ends = counted.select(*group, F.date_add("end_date", 1).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended"), (-F.col("premium_amount")).alias("premium"))
    days = starts.unionByName(ends).groupBy(*group, "day").agg(*[F.sum(c).alias(c) for c in ("started", "ended", "premium")])
    upto = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    in_force = F.sum(F.col("started") - F.col("ended")).over(upto)
    days = days.where("customer_id is not null").withColumn("in_force", in_force).unionByName(
        days.where("customer_id is null").withColumn("in_force", F.lit(0).cast("long"))
    )
    renewed = F.when(F.col("in_force") > 0, F.col("ended")).otherwise(0)

    before = F.lit(first) - F.expr("INTERVAL 1 DAY")  # all that happened earlier is put on this day
    month = F.trunc(F.greatest("day", before.cast("date")), "month")
    events = days.where(F.col("day") <= F.last_day(F.lit(last))).groupBy("policy_type", month.alias("month")).agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum(renewed).alias("renewed"), F.sum("premium").alias("premium")
    )
    months = F.explode(F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH")))
    line = counted.select("policy_type").distinct().select("policy_type", months.alias("month")).unionByName(events, allowMissingColumns=True)
    line = line.groupBy("policy_type", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("started", "ended", "renewed", "premium")])
    running = Window.partitionBy("policy_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("started") - F.col("ended")).over(running)
    summed = line.select("*", closing.alias("closing"), F.sum("premium").over(running).cast("decimal(25,2)").alias("closing_premium"))
    return summed.where(F.col("month") >= F.trunc(F.lit(first), "month")).select(
        "policy_type", "month", (F.col("closing") - F.col("started") + F.col("ended")).alias("opening"),
        "started", "ended", "renewed", "closing", "closing_premium",
    )


def portfolio_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio's movement from 2018 to 2025."""
    return portfolio_movement(read_typed(spark, folder, "policies"), dt.date(2018, 1, 1), dt.date(2025, 12, 1))


PORTFOLIO_MOVEMENT_SQL = with_typed(
    """
SELECT t.policy_type, m.month,
    count(p.policy_id) FILTER (start_date < month AND ends >= month) AS opening,
    count(p.policy_id) FILTER (date_trunc('month', start_date) = month) AS started,
    count(p.policy_id) FILTER (date_trunc('month', ends) = month) AS ended,
    count(p.policy_id) FILTER (date_trunc('month', ends) = month AND renewed) AS renewed,
    count(p.policy_id) FILTER (start_date <= last_day(month) AND end_date >= last_day(month)) AS closing,
    CAST(coalesce(sum(premium_amount) FILTER (start_date <= last_day(month) AND end_date >= last_day(month)), 0) AS DECIMAL(25,2)) AS closing_premium
FROM (SELECT DISTINCT policy_type FROM counted) t
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
LEFT JOIN counted p ON p.policy_type IS NOT DISTINCT FROM t.policy_type
GROUP BY ALL
""",
    ("chosen", CHOSEN_SQL),
    (
        "counted",
        """
SELECT *, end_date + 1 AS ends, EXISTS (
    SELECT 1 FROM chosen o WHERE o.customer_id = c.customer_id AND o.policy_type IS NOT DISTINCT FROM c.policy_type
        AND c.end_date + 1 BETWEEN o.start_date AND o.end_date
) AS renewed FROM chosen c
""",
    ),
)
