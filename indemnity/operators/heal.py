"""Repairing typed tables and moving bad rows to quarantine.

Repairs rewrite values in place and keep every row; removals return a
``Split``. Every repair reads the old row for all of its rules at once
(one ``select``), so a claim of -900 on a coverage of 500 becomes 900 in
one pass, and only a second pass caps it.

Joins to parent tables always go to a reduced parent: one row per key
(smallest coverage, latest resolution date, or a bare existence marker).
That keeps the join from multiplying rows when a parent id repeats, and
keeps the build side as small as the distinct keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.operators.overlap import greatest_overlapping
from indemnity.operators.quarantine import OFFENDS, REASON, Split, attach, marker, repeated_keys, split_by_key, split_rows, to_quarantine
from indemnity.session import stored

# Quarantine reasons, one per removal rule.
REASONS = {
    "dedupe_customers": "duplicate customers by email",
    "overlapping_policies": "overlapping active policies",
    "orphan_policies": "policies with invalid customers",
    "orphan_claims": "claims with invalid policies",
    "claims_outside_period": "claims outside policy date range",
    "invalid_payments": "payments for cancelled policies and invalid claims",
}

# Literal business values the rules test against.
PLACEHOLDER_EMAIL = "invalid@%"
DEFAULT_PHONE = "000-000-0000"
ACTIVE_STATUS = "Active"
CANCELLED_STATUS = "Cancelled"
FRAUD_DELAY_DAYS = 30
RISK_RANGE = (0, 100)


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def _joining(table: DataFrame, fact: str, lookup: Callable[[], DataFrame], on: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Joins ``lookup``, stored, to rows of ``table``; or nothing where an earlier step has joined its column ``fact``."""
    if fact in table.columns:
        return lambda rows: rows
    known = stored(lookup(), fact.strip("_"))
    return lambda rows: attach(rows, known, on)


def _plus_year(day: Column) -> Column:
    # One calendar year later; 29 February maps to 28 February.
    return F.add_months(day, 12)


# ---------------------------------------------------------------- customers


def customer_faults(customers: DataFrame) -> DataFrame:
    """Customers with the fault sets they fall in: ``_in_e``, ``_in_r``, ``_in_l``.

    A fault found on one row applies to every row with the same non-NULL
    id; a NULL-id row is judged on its own values.
    """
    lo, hi = RISK_RANGE
    own = customers.select(
        "*",
        F.coalesce(F.col("email").like(PLACEHOLDER_EMAIL), F.lit(False)).alias("_e"),
        F.coalesce((F.col("risk_score") < lo) | (F.col("risk_score") > hi), F.lit(False)).alias("_r"),
        F.coalesce(F.col("last_login") < F.col("created_at"), F.lit(False)).alias("_l"),
    )
    by_id = (
        own.where(F.col("customer_id").isNotNull() & (F.col("_e") | F.col("_r") | F.col("_l")))
        .groupBy("customer_id")
        .agg(F.bool_or("_e").alias("_id_e"), F.bool_or("_r").alias("_id_r"), F.bool_or("_l").alias("_id_l"))
    )
    joined = attach(own, stored(by_id, "faults"), ["customer_id"])
    null_id = F.col("customer_id").isNull()
    return joined.select(
        *customers.columns,
        F.when(null_id, F.col("_e")).otherwise(F.coalesce(F.col("_id_e"), F.lit(False))).alias("_in_e"),
        F.when(null_id, F.col("_r")).otherwise(F.coalesce(F.col("_id_r"), F.lit(False))).alias("_in_r"),
        F.when(null_id, F.col("_l")).otherwise(F.coalesce(F.col("_id_l"), F.lit(False))).alias("_in_l"),
    )


def repair_customers_flagged(customers: DataFrame) -> DataFrame:
    """Repaired customers plus ``_repaired``: whether the row was selected for repair."""
    f = customer_faults(customers)
    sel = F.col("_in_e") | F.col("_in_r") | F.col("_in_l")
    fixes = {
        "email": F.when(sel, F.when(F.col("_in_e"), F.lit(None).cast("string")).otherwise(F.lower("email"))).otherwise(
            F.col("email")
        ),
        "risk_score": F.when(F.col("_in_r"), F.lit(None).cast("int")).otherwise(F.col("risk_score")),
        "last_login": F.when(F.col("_in_l"), F.col("created_at")).otherwise(F.col("last_login")),
        "phone": F.when(sel & (F.col("phone").isNull() | (F.col("phone") == "")), F.lit(DEFAULT_PHONE)).otherwise(
            F.col("phone")
        ),
    }
    cols = [fixes[c].alias(c) if c in fixes else F.col(c) for c in customers.columns]
    return f.select(*cols, sel.alias("_repaired"))


def repair_customers(customers: DataFrame) -> DataFrame:
    """Clear placeholder emails and out-of-range risk scores, and fix logins before creation.

    Only customers with one of those faults are touched; they also get a
    lower-cased email and a default phone when theirs is missing. A healthy
    ``Bob@X.com`` keeps its capitals.
    """
    return repair_customers_flagged(customers).drop("_repaired")


def dedupe_customers(customers: DataFrame, whole_row: list[Column] | None = None) -> Split:
    """Keep the oldest customer per exact email; quarantine the others by id.

    Rows with the same non-NULL email are ranked by ``created_at``
    (missing last), then ``customer_id`` (binary order, missing last);
    every row after the first offends. The ranking is computed per shared
    email, which are few where emails are meant to be unique, so full rows
    needn't be shuffled by email. It is a minimum over distinct
    ``(created_at, customer_id)`` ranks, so a heavily shared email is
    reduced by partial aggregation instead of being sorted in one task.
    ``whole_row``, by default all columns, tells apart rows without id that
    tie for the first rank.
    """
    rank = F.struct(
        F.col("created_at").isNull().alias("a"),
        F.col("created_at").alias("b"),
        F.col("customer_id").isNull().alias("c"),
        F.col("customer_id").alias("d"),
    )
    sharing = customers.join(repeated_keys(customers, "email"), "email", "left_semi")
    per_rank = sharing.withColumn("_rank", rank).groupBy("email", "_rank").agg(F.count(F.lit(1)).alias("_n"))
    first = per_rank.groupBy("email").agg(
        F.min("_rank").alias("_first"), F.min_by("_n", "_rank").alias("_first_n")
    )
    first = stored(first, "first_by_email")
    whole_row = whole_row or [F.col(c) for c in customers.columns]

    def later_than_first(rows: DataFrame) -> DataFrame:
        joined = attach(rows.withColumn("_rank", rank), first, ["email"])
        at_first = F.col("_rank") == F.col("_first")
        # Ties at the first rank share the id; with a NULL id one of them is
        # kept, chosen by a hash of the whole row so reruns pick the same one.
        null_id, tie = F.col("customer_id").isNull(), F.coalesce(at_first & (F.col("_first_n") > 1), F.lit(False))
        later = ~at_first | (F.col("_first_n") > 1)
        order = [F.xxhash64(*whole_row), F.to_json(F.struct(*whole_row))]
        tied = joined.where(null_id).where(tie).withColumn(OFFENDS, F.row_number().over(Window.partitionBy("email").orderBy(*order)) > 1)
        return joined.where(~(null_id & tie)).withColumn(OFFENDS, later).unionByName(tied).select(*rows.columns, OFFENDS)

    return split_by_key(customers, "customer_id", later_than_first, "customers", REASONS["dedupe_customers"])


# ----------------------------------------------------------------- policies


def repair_policies_flagged(policies: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    day = _as_of(as_of)
    fixes = {
        "premium_amount": F.abs("premium_amount"),
        "end_date": F.when(F.col("end_date") < F.col("start_date"), _plus_year(F.col("start_date"))).otherwise(
            F.col("end_date")
        ),
        "renewal_date": F.when(F.col("renewal_date") < day, _plus_year(day)).otherwise(F.col("renewal_date")),
    }
    selected = (
        (F.col("premium_amount") <= 0) | (F.col("end_date") < F.col("start_date")) | (F.col("renewal_date") < day)
    )
    cols = [fixes[c].alias(c) if c in fixes else F.col(c) for c in policies.columns]
    return policies.select(*cols, F.coalesce(selected, F.lit(False)).alias("_repaired"))


def repair_policies(policies: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Positive premiums, end dates not before start dates, renewals not in the past.

    ``as_of`` is the run date (default today): a renewal before it moves
    to one year after it.
    """
    return repair_policies_flagged(policies, as_of).drop("_repaired")


def overlapping_policy_ids(
    policies: DataFrame, active_status: str = ACTIVE_STATUS
) -> DataFrame:
    """Policy ids removed by the pair-ranking overlap rule, one row per (customer, id).

    Candidates are rows with the exact status and all of customer, id,
    start and end present. A pair (a, b) of one customer's candidate rows
    qualifies when ``a.policy_id < b.policy_id`` and their closed periods
    overlap. Per customer the pairs are ordered by ``a.start_date``,
    ``a.policy_id``, ``b.policy_id``, and the a-side of every pair but the
    first offends: so every id with a qualifying pair offends, except the
    first pair's a-side when that pair is its only one.

    No pair is ever materialised: "has a partner" comes from
    ``greatest_overlapping`` (a partner exists when the greatest
    overlapping id is above the row's own), and only the single first id
    per customer needs its pairs counted, against that customer's later
    rows. The partner flags are stored, as three branches of the plan read
    them.
    """
    cand = policies.where(
        (F.col("status") == active_status)
        & F.col("customer_id").isNotNull()
        & F.col("policy_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
    ).select(
        F.col("customer_id").alias("o"), F.col("policy_id").alias("p"), F.col("start_date").alias("s"), F.col("end_date").alias("e")
    )
    best = greatest_overlapping(cand, "o", "s", "e", "p")
    flagged = stored(
        attach(cand, stored(best, "overlap_best"), ["o", "s", "e"]).select("o", "p", "s", "e", F.coalesce(F.col("best") > F.col("p"), F.lit(False)).alias("has")),
        "overlap_partners",
    )
    partnered = flagged.where(F.col("has"))

    # The first pair's a-side per customer: earliest start, then smallest id.
    first = partnered.groupBy("o").agg(F.min(F.struct("s", "p")).alias("_f")).select("o", F.col("_f.p").alias("fp"))

    # Count the pairs whose a-side carries the first id (only 1 versus more
    # matters): the first id's periods against the customer's later rows.
    near = attach(flagged, stored(first, "overlap_first"), ["o"], how="inner").where(F.col("p") >= F.col("fp"))
    first_rows = (
        near.where(F.col("p") == F.col("fp"))
        .groupBy("o", F.col("s").alias("rs"), F.col("e").alias("re"))
        .agg(F.count(F.lit(1)).alias("m"))
    )
    later = near.where(F.col("p") > F.col("fp")).select("o", "s", "e")
    pairs = (
        attach(later, stored(first_rows, "overlap_periods"), ["o"], how="inner")
        .where((F.col("rs") <= F.col("e")) & (F.col("re") >= F.col("s")))
        .groupBy("o")
        .agg(F.sum("m").alias("pairs"))
    )
    spared = first.join(pairs, "o").where(F.col("pairs") == 1).select("o", F.col("fp").alias("p"), F.lit(True).alias("_spared"))
    offending = partnered.select("o", "p").distinct()
    return attach(offending, spared, ["o", "p"]).where(F.col("_spared").isNull()).select(
        F.col("o").alias("customer_id"), F.col("p").alias("policy_id")
    )


def overlapping_policies(policies: DataFrame, active_status: str = ACTIVE_STATUS) -> Split:
    """Quarantine overlapping active policies by the pair-ranking rule, removing by policy id."""
    bad = marker(overlapping_policy_ids(policies, active_status).select("policy_id"), "_off")
    flagged = attach(policies, stored(bad, "overlapping"), ["policy_id"])
    return split_rows(flagged, F.col("_off"), "policies", REASONS["overlapping_policies"], policies.columns)


def orphan_policies(policies: DataFrame, customers: DataFrame) -> Split:
    """Quarantine policies whose customer id matches no customer (a NULL id never matches)."""
    known = stored(marker(customers.select("customer_id"), "_known"), "customers")

    def orphaned(rows: DataFrame) -> DataFrame:
        return attach(rows, known, ["customer_id"]).withColumn(OFFENDS, F.col("_known").isNull())

    return split_by_key(policies, "policy_id", orphaned, "policies", REASONS["orphan_policies"])


# ------------------------------------------------------------------- claims


def _cover() -> list[Column]:
    return [F.min("coverage_amount").alias("_cov"), F.lit(True).alias("_has_policy")]


def _periods() -> list[Column]:
    period = F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(), F.struct("start_date", "end_date"))
    return [F.min(period).alias("_first"), F.max(period).alias("_last")]


def _per_policy(policies: DataFrame, facts: list[Column]) -> DataFrame:
    return policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(*facts)


def claim_cover(policies: DataFrame) -> DataFrame:
    """One row per policy id with its smallest coverage: the cap for its claims."""
    return _per_policy(policies, _cover())


def policy_periods(policies: DataFrame) -> DataFrame:
    """Per policy id the smallest and the greatest of its complete periods, which are mostly the same one."""
    return _per_policy(policies, _periods())


def repair_claims_with_cover(claims: DataFrame, cover: DataFrame) -> DataFrame:
    """One repair pass against ``claim_cover``; adds ``_repaired`` and ``_changed``."""
    return _repaired_claims(attach(claims, cover, ["policy_id"]), claims.columns)


def _repaired_claims(j: DataFrame, columns: list[str]) -> DataFrame:
    has = F.coalesce(F.col("_has_policy"), F.lit(False))
    amt, cov = F.col("claim_amount"), F.col("_cov")
    new_amount = (
        F.when(has & (amt <= 0), F.abs(amt)).when(has & (amt > cov), cov).otherwise(amt)
    ).cast(j.schema["claim_amount"].dataType)
    weak = F.col("fraud_flag") & ((F.col("delay_days") <= FRAUD_DELAY_DAYS) | (F.col("adjusted_amount") <= amt))
    new_flag = F.when(has & weak, F.lit(False)).otherwise(F.col("fraud_flag"))
    selected = has & ((amt <= 0) | (amt > cov) | weak)
    changed = ~new_amount.eqNullSafe(amt) | ~new_flag.eqNullSafe(F.col("fraud_flag"))
    fixes = {"claim_amount": new_amount, "fraud_flag": new_flag}
    cols = [fixes[c].alias(c) if c in fixes else F.col(c) for c in columns]
    return j.select(
        *cols, F.coalesce(selected, F.lit(False)).alias("_repaired"), F.coalesce(changed, F.lit(False)).alias("_changed")
    )


def repair_claims_flagged(claims: DataFrame, policies: DataFrame) -> DataFrame:
    with_cover = _joining(claims, "_cov", lambda: claim_cover(policies), ["policy_id"])
    return _repaired_claims(with_cover(claims), claims.columns).drop("_changed")


def repair_claims_until_stable(claims: DataFrame, policies: DataFrame, max_rounds: int = 10) -> tuple[DataFrame, int]:
    """Repeat the claim repair on its own output until a pass changes no row.

    Returns the final claims and the number of passes that changed at
    least one row. Each pass is checkpointed (to the session's checkpoint
    folder), so the plan does not grow with the passes. Amounts settle
    within three passes and fraud flags only ever clear, so the loop ends;
    ``max_rounds`` only guards against a broken rule.
    """
    cover = stored(claim_cover(policies), "cover")
    current = claims
    rounds = 0
    for _ in range(max_rounds):
        flagged = repair_claims_with_cover(current, cover).checkpoint()
        changed = flagged.where(F.col("_changed")).count()
        if changed == 0:
            break
        rounds += 1
        current = flagged.drop("_repaired", "_changed")
    else:
        raise RuntimeError(f"claim repair still changes rows after {max_rounds} passes")
    return current, rounds


def repair_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Fix non-positive and over-coverage amounts and clear weak fraud flags.

    Only claims whose policy exists are touched. Policies are reduced to
    one row per id with the smallest coverage. Every rule reads the old
    row: a negative amount becomes its absolute value, and the coverage
    cap applies only on the next pass.
    """
    return repair_claims_flagged(claims, policies).drop("_repaired")


def orphan_claims(claims: DataFrame, policies: DataFrame, repeated: DataFrame | None = None) -> Split:
    """Quarantine claims whose policy id matches no policy.

    ``repeated`` are the claims' ``repeated_keys``, where known.
    """
    with_policy = _joining(claims, "_has_policy", lambda: marker(policies.select("policy_id"), "_has_policy"), ["policy_id"])

    def orphaned(rows: DataFrame) -> DataFrame:
        return with_policy(rows).withColumn(OFFENDS, F.col("_has_policy").isNull())

    return split_by_key(claims, "claim_id", orphaned, "claims", REASONS["orphan_claims"], repeated)


def claims_outside_period(
    claims: DataFrame, policies: DataFrame, repeated: DataFrame | None = None, known: DataFrame | None = None
) -> Split:
    """Quarantine claims not dated inside any period of their policy.

    Claims are tested against the first and the last period of their policy.
    For policies with further periods, the range test runs on distinct
    ``(policy_id, claim_date)`` pairs, and the answer comes back to the
    claims as an existence marker, so repeated claims or policy versions
    never multiply rows. ``repeated`` are the claims' ``repeated_keys`` and
    ``known`` the ``policy_periods``, where an earlier step has them.
    """
    known = known or stored(policy_periods(policies), "first")
    changed = known.where(F.col("_first") != F.col("_last")).select("policy_id")
    periods = stored(
        policies.join(stored(changed, "changed-policies"), "policy_id", "left_semi")
        .select("policy_id", "start_date", "end_date")
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .distinct(),
        "periods",
    )
    inside = (
        claims.join(periods, "policy_id", "left_semi")
        .select("policy_id", "claim_date")
        .distinct()
        .join(periods, "policy_id")
        .where(F.col("claim_date").between(F.col("start_date"), F.col("end_date")))
        .select("policy_id", "claim_date")
        .distinct()
        .withColumn("_inside", F.lit(True))
    )
    inside = stored(inside, "inside")
    covered = F.col("_inside")
    for period in ("_first", "_last"):
        covered = covered | F.col("claim_date").between(F.col(f"{period}.start_date"), F.col(f"{period}.end_date"))

    def uncovered(rows: DataFrame) -> DataFrame:
        dated = rows if "_first" in claims.columns else attach(rows, known, ["policy_id"])
        return attach(dated, inside, ["policy_id", "claim_date"]).withColumn(OFFENDS, ~F.coalesce(covered, F.lit(False)))

    return split_by_key(claims, "claim_id", uncovered, "claims", REASONS["claims_outside_period"], repeated)


# ----------------------------------------------------------------- payments


def claim_resolutions(claims: DataFrame) -> DataFrame:
    """One row per claim id with its latest resolution date."""
    return (
        claims.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.max("resolved_date").alias("_res"))
        .withColumn("_has_claim", F.lit(True))
    )


def valid_links(payments: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """The ``(policy_id, claim_id)`` pairs of payments with a non-cancelled policy and a claim among ``claims``.

    ``claims`` has one row per id, whose further columns are added.
    """
    live = marker(policies.where(F.col("status") != CANCELLED_STATUS).select("policy_id"), "_live")
    pairs = payments.select("policy_id", "claim_id").where(F.col("policy_id").isNotNull() & F.col("claim_id").isNotNull())
    valid = attach(pairs, stored(live, "live_policies"), ["policy_id"], how="inner").select("policy_id", "claim_id")
    facts = [c for c in claims.columns if c != "claim_id"]
    return (
        attach(valid, stored(claims, "claims"), ["claim_id"], how="inner")
        .groupBy("claim_id", "policy_id")
        .agg(*[F.max(c).alias(c) for c in facts])
    )


def invalid_payments(payments: DataFrame, policies: DataFrame, claims: DataFrame) -> Split:
    """Quarantine payments without a non-cancelled policy or without an existing claim.

    The status test is exact: ``cancelled`` passes and a NULL status fails.
    Both tests run on the pairs of ids that payments have, so each full
    payment is joined once. With ``claim_resolutions`` as ``claims``, the
    payment repair can follow without another join.
    """
    known = claims if "_has_claim" in claims.columns else marker(claims.select("claim_id"), "_has_claim")
    links = stored(valid_links(payments, policies, known), "valid-links")

    def unlinked(rows: DataFrame) -> DataFrame:
        return attach(rows, links, ["claim_id", "policy_id"]).withColumn(OFFENDS, F.col("_has_claim").isNull())

    return split_by_key(payments, "payment_id", unlinked, "payments", REASONS["invalid_payments"])


def repair_payments_flagged(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Repaired payments plus ``_repaired``; rows that an earlier rule removed stay as they are."""
    j = _joining(payments, "_has_claim", lambda: claim_resolutions(claims), ["claim_id"])(payments)
    midnight = F.col("_res").cast(T.TimestampNTZType())
    has = F.coalesce(F.col("_has_claim"), F.lit(False))
    if REASON in payments.columns:
        has = has & F.col(REASON).isNull()
    early = F.col("transaction_date") < midnight
    fixes = {
        "transaction_date": F.when(has & early, midnight).otherwise(F.col("transaction_date")),
        "success_flag": F.when(has & F.col("success_flag").isNull(), F.lit(0)).otherwise(F.col("success_flag")),
    }
    selected = has & (early | F.col("success_flag").isNull())
    cols = [fixes[c].alias(c) if c in fixes else F.col(c) for c in payments.columns]
    return j.select(*cols, F.coalesce(selected, F.lit(False)).alias("_repaired"))


def repair_payments(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Move payments dated before their claim's resolution to that day's midnight; default a missing success flag to 0.

    Claims are reduced to one row per id with the latest resolution date;
    payments without a matching claim are unchanged.
    """
    return repair_payments_flagged(payments, claims).drop("_repaired")


# --------------------------------------------------------------- the cascade

HEAL_STEPS = (
    ("repair_customers", "customers"),
    ("dedupe_customers", "customers"),
    ("repair_policies", "policies"),
    ("overlapping_policies", "policies"),
    ("orphan_policies", "policies"),
    ("repair_claims", "claims"),
    ("orphan_claims", "claims"),
    ("claims_outside_period", "claims"),
    ("invalid_payments", "payments"),
    ("repair_payments", "payments"),
)


# What the rules read of a table and, of that, what repairs that look at other rows may change.
RULE_COLUMNS = {
    "policies": ["policy_id", "customer_id", "status", "start_date", "end_date"],
    "claims": ["claim_id", "policy_id", "claim_date", "claim_amount", "adjusted_amount", "fraud_flag", "delay_days"],
    "payments": ["payment_id", "policy_id", "claim_id", "transaction_date", "success_flag"],
}
REPAIRED_COLUMNS = {
    "policies": [],
    "claims": ["claim_amount", "fraud_flag"],
    "payments": ["transaction_date", "success_flag"],
}
ROW = "_row"


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, stored, with a number for each row in ``_row``."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), purpose)


def with_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """The ``numbered`` rows that ``findings`` has, with its values where both have a column."""
    new = [c for c in findings.columns if c != ROW]
    columns = [c for c in rows.columns if c != ROW]
    return rows.drop(*new).join(findings, ROW).select(*columns, *[c for c in new if c not in columns])


@dataclass
class Healed:
    """Every typed row, repaired, with ``_repaired`` (a repair selected it) and ``_reason`` (why it was removed, else NULL)."""

    judged: dict[str, DataFrame] = field(default_factory=dict)

    def _columns(self, table: str) -> list[str]:
        return [c for c in self.judged[table].columns if c not in ("_repaired", "_reason")]

    def kept(self, table: str) -> DataFrame:
        return self.judged[table].where(F.col("_reason").isNull()).select(*self._columns(table))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The healed tables."""
        return {t: self.kept(t) for t in self.judged}

    def touched(self, step: str, table: str) -> DataFrame:
        """The rows that a step removed or selected for repair."""
        return self.judged[table].where(F.col("_reason") == REASONS[step] if step in REASONS else F.col("_repaired"))

    def quarantine(self) -> DataFrame:
        out = None
        for table, rows in self.judged.items():
            removed = to_quarantine(rows.where(F.col("_reason").isNotNull()), table, F.col("_reason"), self._columns(table))
            out = removed if out is None else out.unionByName(removed)
        return out


def heal(
    customers: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    as_of: dt.date | str | None = None,
) -> Healed:
    """Run the ten heal steps in order, each on the result of the one before.

    Removals cascade: policies are checked against the surviving
    customers, claims against the surviving policies, payments against
    the surviving policies and claims. A removed row stays in its table with
    the reason until all rules have run, and what they need from other tables
    is joined once. So however large the parent tables are, full claims and
    payments are shuffled about once, and full customers only where very many
    share an email. Tables are read several times, by a few columns
    mostly: pass stored ones if they take long to compute.
    """
    healed = Healed()

    def judge(table: str, rows: DataFrame, columns: list[str]) -> None:
        healed.judged[table] = stored(rows.select(*columns, "_repaired", REASON), f"judged-{table}")

    c = repair_customers_flagged(stored(customers, "customers"))
    judge("customers", dedupe_customers(c, [F.col(x) for x in customers.columns]).rows, customers.columns)

    overlapping = overlapping_policies(repair_policies_flagged(policies, as_of))
    orphans = orphan_policies(overlapping.rows, healed.kept("customers"))
    judge("policies", orphans.rows, policies.columns)

    p, repeated = healed.kept("policies"), repeated_keys(claims, "claim_id")
    facts = stored(_per_policy(p, _cover() + _periods()), "claimed-policies")
    k = repair_claims_flagged(attach(claims, facts, ["policy_id"]), p)
    orphans = orphan_claims(k, p, repeated)
    judge("claims", claims_outside_period(orphans.rows, p, repeated, facts).rows, claims.columns)

    k = claim_resolutions(healed.kept("claims"))
    judge("payments", repair_payments_flagged(invalid_payments(payments, p, k).rows, k), payments.columns)
    return healed
