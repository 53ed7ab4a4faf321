"""Business-rule validation of typed tables, and the checks of the daily basic job.

A rule is a boolean ``Column``; a row is an issue when the rule is TRUE,
so a NULL test (unknown age, missing email) is not an issue. Each table's
count is one aggregate pass (``count_if``), computed together with the
others in a single ten-row report.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indemnity.operators.quarantine import attach, marker
from indemnity.session import stored

log = logging.getLogger(__name__)

# Address pattern for customer emails; the end anchor admits no trailing newline.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
ADULT_AGE = 18

VALIDATION_ORDER = (
    "customers",
    "policies",
    "claims",
    "payments",
    "agents",
    "branches",
    "policy_types",
    "payment_methods",
    "currency_rates",
    "coverage_levels",
)


class ValidationError(RuntimeError):
    """Raised by the validation gate; names the first table with issues."""


def _blank(column: str) -> Column:
    return F.trim(F.col(column)) == ""


def rules(as_of: dt.date) -> dict[str, Column]:
    """The issue predicate of each table at run date ``as_of``."""
    day = F.lit(as_of)
    return {
        "customers": (F.col("age") <= ADULT_AGE)
        | F.col("customer_id").isNull()
        | (F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN)),
        "policies": F.col("policy_id").isNull() | (F.col("start_date") > day),
        "claims": (F.col("claim_amount") <= 0) | F.col("claim_id").isNull(),
        "payments": F.col("payment_id").isNull() | (F.col("amount") <= 0),
        "agents": F.col("agent_id").isNull() | (F.col("hire_date") > day),
        "branches": F.col("branch_id").isNull() | _blank("city"),
        "policy_types": F.col("type_id").isNull() | _blank("description"),
        "payment_methods": F.col("method_id").isNull() | _blank("method_name"),
        "currency_rates": F.col("currency").isNull() | (F.col("conversion_rate") <= 0),
        "coverage_levels": F.col("coverage_id").isNull() | (F.col("min_amount") > F.col("max_amount")),
    }


def count_violations(df: DataFrame, table: str, rule: Column) -> DataFrame:
    """One row: ``table_name`` and the number of rows for which ``rule`` is TRUE."""
    return df.agg(F.count_if(rule).alias("issues")).select(F.lit(table).alias("table_name"), "issues")


def validate_table(df: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    return count_violations(df, table, rules(as_of)[table])


def validation_report(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Issue counts of all ten tables with their ordinal, in the fixed table order."""
    out = None
    for i, name in enumerate(VALIDATION_ORDER, start=1):
        one = validate_table(tables[name], name, as_of).select(F.lit(i).alias("ordinal"), "table_name", "issues")
        out = one if out is None else out.unionByName(one)
    return out


def require_valid(report: DataFrame) -> DataFrame:
    """Stop the run at the first table (by ordinal) with issues; otherwise return the report."""
    rows = report.orderBy("ordinal").collect()
    for row in rows:
        if row["issues"] > 0:
            raise ValidationError(f"validation failed for table {row['table_name']}: {row['issues']} issues")
    return report


def reported(listed: DataFrame, what: str) -> DataFrame:
    """``listed``, stored, with the number of its rows logged as a warning."""
    listed = stored(listed, "listed")
    log.warning("%s: %d", what, listed.count())
    return listed


def invalid_ages(customers: DataFrame) -> DataFrame:
    """Customers whose age is missing or under 18 (age 18 passes)."""
    return customers.where(F.col("age").isNull() | (F.col("age") < ADULT_AGE)).select("customer_id", "age")


def with_not_in(children: DataFrame, key: str, parents: DataFrame, parent_key: str, name: str = "_not_in") -> DataFrame:
    """``children`` plus a boolean column ``name`` holding SQL ``key NOT IN (parents.parent_key)``.

    Spark plans a NOT IN subquery as a broadcast null-aware anti join,
    which needs the whole parent key set on every executor. Here the
    parent keys are joined as a distinct marker (a shuffle join of any
    size) and the NULL rules come from a one-row aggregate of the parent.
    """
    facts = parents.agg(
        F.count(F.lit(1)).alias("_parents"), F.count_if(F.col(parent_key).isNull()).alias("_null_parents")
    )
    known = marker(parents.select(F.col(parent_key).alias(key)), "_known")
    joined = attach(children, stored(known, "known"), [key]).crossJoin(F.broadcast(facts))
    flag = (
        F.when(F.col("_parents") == 0, F.lit(True))
        .when(F.col("_null_parents") > 0, F.lit(False))
        .when(F.col(key).isNull(), F.lit(False))
        .otherwise(F.col("_known").isNull())
    )
    return joined.select(*children.columns, flag.alias(name))


def orphan_policy_ids(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Policy ids whose customer id is NOT IN the customers' ids (SQL null-aware semantics)."""
    flagged = with_not_in(policies, "customer_id", customers, "customer_id")
    return flagged.where(F.col("_not_in")).select("policy_id")


def drop_orphan_policies(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Policies without the rows ``orphan_policy_ids`` lists; nothing is quarantined."""
    flagged = with_not_in(policies, "customer_id", customers, "customer_id")
    return flagged.where(~F.col("_not_in")).drop("_not_in")


def impute_age(customers: DataFrame) -> DataFrame:
    """Replace missing or under-18 ages with the rounded mean of all present ages.

    The mean counts every non-NULL age, under-18s and repeated rows
    included, and is rounded half away from zero to the column's integer
    type. With no age at all, ages are left as they are.
    """
    age_type = customers.schema["age"].dataType
    mean = customers.agg(F.round(F.avg("age"), 0).cast(age_type).alias("_mean"))
    joined = customers.crossJoin(F.broadcast(mean))
    fixed = F.when(
        F.col("_mean").isNotNull() & (F.col("age").isNull() | (F.col("age") < ADULT_AGE)), F.col("_mean")
    ).otherwise(F.col("age"))
    return joined.select(*[fixed.alias(c) if c == "age" else F.col(c) for c in customers.columns])
