"""Finding customers that were recorded more than once and merging them into one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indemnity.functions.columns import trimmed
from indemnity.operators.components import components
from indemnity.operators.quarantine import attach
from indemnity.operators.validate import EMAIL_PATTERN
from indemnity.session import stored


@dataclass
class MergedCustomers:
    """``members``: customer_id, master_id, group_size, policies; the merged ``customers``; the re-assigned ``policies``."""

    members: DataFrame
    customers: DataFrame
    policies: DataFrame


def usable_email(email: Column | str) -> Column:
    """The address in lower case without white space around it; NULL if it is malformed or a placeholder."""
    address = F.lower(trimmed(email))
    return F.when(address.rlike(EMAIL_PATTERN) & ~address.startswith("invalid@"), address)


def same_person(customers: DataFrame) -> DataFrame:
    """``customer_id, person``: customers linked by shared emails, directly or through others, have the same person.

    Every customer is linked to the smallest id that has the same email, so
    an email shared by very many customers gives one link each, not all pairs.
    """
    emails = customers.where(F.col("customer_id").isNotNull()).select("customer_id", usable_email("email").alias("email"))
    emails = emails.where(F.col("email").isNotNull()).distinct()
    first = stored(emails.groupBy("email").agg(F.min("customer_id").alias("first_id")), "first-by-email")
    found = components(attach(emails, first, ["email"]).select(F.col("customer_id").alias("a"), F.col("first_id").alias("b")))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    joined = attach(ids, found.select(F.col("node").alias("customer_id"), "root"), ["customer_id"])
    return joined.select("customer_id", F.coalesce("root", "customer_id").alias("person"))


def _golden_records(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One record per ``master_id``: each value from the master's newest row that has one, else from the newest row of another member."""
    age = -F.coalesce(F.unix_micros(F.coalesce("updated_at", "created_at").cast("timestamp")), F.lit(-(1 << 62)))
    ranked = rows.withColumn("_rank", F.struct((F.col("customer_id") != F.col("master_id")).alias("other"), age.alias("age"), F.col("customer_id").alias("id")))
    best = [
        F.min(F.when(F.col(c).isNotNull(), F.struct("_rank", F.col(c).alias("value"))))["value"].alias(c)
        for c in columns if c != "customer_id"
    ]
    merged = ranked.groupBy("master_id").agg(*best)
    return merged.withColumnRenamed("master_id", "customer_id").select(*columns)


def merge_customers(customers: DataFrame, policies: DataFrame) -> MergedCustomers:
    """Merge typed customers who share an email, and give their policies to the merged record.

    The master of a group is the id with the earliest ``created_at`` on any of
    its rows (missing last, ties to the smallest id). Its merged record keeps
    the master's values and fills its gaps from the other members. Customers
    without id are left out; policies of unknown customers stay unchanged.
    """
    people = stored(same_person(customers), "people")
    known = attach(customers.where(F.col("customer_id").isNotNull()), people, ["customer_id"])
    order = F.struct(F.col("created_at").isNull().alias("a"), F.col("created_at").alias("b"), F.col("customer_id").alias("id"))
    masters = known.groupBy("person").agg(F.min(order)["id"].alias("master_id"), F.count_distinct("customer_id").alias("group_size"))
    members = stored(attach(people, stored(masters, "masters"), ["person"]), "members")

    held = policies.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = attach(members, held, ["customer_id"]).groupBy("person").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("policies"))
    listed = attach(members, stored(totals, "policies-of-groups"), ["person"])

    of = members.select("customer_id", "master_id")
    moved = attach(policies, of, ["customer_id"])
    owner = F.coalesce("master_id", "customer_id").alias("customer_id")
    return MergedCustomers(
        listed.select("customer_id", "master_id", "group_size", "policies"),
        _golden_records(attach(known, of, ["customer_id"]), customers.columns),
        moved.select(*[owner if c == "customer_id" else F.col(c) for c in policies.columns]),
    )
