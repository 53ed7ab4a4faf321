"""Validation jobs over a folder of raw extracts, and the checks of the daily basic job.

The ten table checks run on the typed tables; the basic-job checks run
on the raw tables with their file types, as that job does no typing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators import validate as V
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.typed_sql import AS_OF, with_typed
from indemnity.session import scratch_path
from indemnity.sources.storage import write_table
from indemnity.sources.tables import RAW_TABLES, read_raw, read_typed


def _check(spark: SparkSession, folder: str, table: str, as_of: dt.date) -> DataFrame:
    return V.validate_table(read_typed(spark, folder, table), table, as_of)


def validate_customers_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Customers that are 18 or younger, lack an id, or have a malformed email."""
    return _check(spark, folder, "customers", as_of)


def validate_policies_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Policies without an id or starting after the run date."""
    return _check(spark, folder, "policies", as_of)


def validate_claims_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Claims with a non-positive amount or no id."""
    return _check(spark, folder, "claims", as_of)


def validate_payments_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Payments with no id or a non-positive amount."""
    return _check(spark, folder, "payments", as_of)


def validate_agents_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Agents with no id or hired after the run date."""
    return _check(spark, folder, "agents", as_of)


def validate_branches_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Branches with no id or a blank city."""
    return _check(spark, folder, "branches", as_of)


def validate_policy_types_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Policy types with no id or a blank description."""
    return _check(spark, folder, "policy_types", as_of)


def validate_payment_methods_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Payment methods with no id or a blank name."""
    return _check(spark, folder, "payment_methods", as_of)


def validate_currency_rates_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Currency rates with no currency or a non-positive rate."""
    return _check(spark, folder, "currency_rates", as_of)


def validate_coverage_levels_job(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Coverage levels with no id or a minimum above the maximum."""
    return _check(spark, folder, "coverage_levels", as_of)


def validation_report_job(
    spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE, gate: bool = False
) -> DataFrame:
    """All ten issue counts; with ``gate`` the run stops at the first table with issues."""
    tables = {t: read_typed(spark, folder, t) for t in RAW_TABLES}
    report = V.validation_report(tables, as_of)
    return V.require_valid(report) if gate else report


_EMAIL_SQL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_RULES_SQL = {
    "customers": f"age <= 18 OR customer_id IS NULL OR (email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL_SQL}'))",
    "policies": f"policy_id IS NULL OR start_date > {AS_OF}",
    "claims": "claim_amount <= 0 OR claim_id IS NULL",
    "payments": "payment_id IS NULL OR amount <= 0",
    "agents": f"agent_id IS NULL OR hire_date > {AS_OF}",
    "branches": "branch_id IS NULL OR trim(city) = ''",
    "policy_types": "type_id IS NULL OR trim(description) = ''",
    "payment_methods": "method_id IS NULL OR trim(method_name) = ''",
    "currency_rates": "currency IS NULL OR conversion_rate <= 0",
    "coverage_levels": "coverage_id IS NULL OR min_amount > max_amount",
}


def _issues_sql(table: str) -> str:
    return f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {_RULES_SQL[table]})::BIGINT AS issues FROM typed_{table}"


VALIDATE_CUSTOMERS_SQL = with_typed(_issues_sql("customers"))
VALIDATE_POLICIES_SQL = with_typed(_issues_sql("policies"))
VALIDATE_CLAIMS_SQL = with_typed(_issues_sql("claims"))
VALIDATE_PAYMENTS_SQL = with_typed(_issues_sql("payments"))
VALIDATE_AGENTS_SQL = with_typed(_issues_sql("agents"))
VALIDATE_BRANCHES_SQL = with_typed(_issues_sql("branches"))
VALIDATE_POLICY_TYPES_SQL = with_typed(_issues_sql("policy_types"))
VALIDATE_PAYMENT_METHODS_SQL = with_typed(_issues_sql("payment_methods"))
VALIDATE_CURRENCY_RATES_SQL = with_typed(_issues_sql("currency_rates"))
VALIDATE_COVERAGE_LEVELS_SQL = with_typed(_issues_sql("coverage_levels"))

VALIDATION_REPORT_SQL = with_typed(
    "\nUNION ALL\n".join(
        f"SELECT {i}::INTEGER AS ordinal, * FROM ({_issues_sql(t)})" for i, t in enumerate(V.VALIDATION_ORDER, start=1)
    )
)


# --------------------------------------------------------- basic daily job


def invalid_ages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers whose age is missing or under 18; their number is logged."""
    return V.reported(V.invalid_ages(read_raw(spark, folder, "customers")), "customers with a missing or under-18 age")


INVALID_AGES_SQL = "SELECT customer_id, age FROM customers WHERE age IS NULL OR age < 18"


def orphan_policy_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policies whose customer id is NOT IN the customers' ids; their number is logged."""
    orphans = V.orphan_policy_ids(read_raw(spark, folder, "policies"), read_raw(spark, folder, "customers"))
    return V.reported(orphans, "policies whose customer is not among the customers")


ORPHAN_POLICY_IDS_SQL = "SELECT policy_id FROM policies WHERE customer_id NOT IN (SELECT customer_id FROM customers)"


def _rewritten(spark: SparkSession, table: DataFrame, name: str, dest: str | None) -> DataFrame:
    path = f"{(dest or scratch_path(spark, 'basic')).rstrip('/')}/{name}"
    write_table(table, path)
    return spark.read.parquet(path)


def impute_age_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Rewrite the raw customers under ``dest``, missing or under-18 ages replaced by the rounded mean age."""
    fixed = V.impute_age(read_raw(spark, folder, "customers"))
    return _rewritten(spark, fixed, "customers", dest).select("customer_id", "age")


IMPUTE_AGE_SQL = """
SELECT customer_id, CASE WHEN (age IS NULL OR age < 18) AND m IS NOT NULL THEN m ELSE age END AS age
FROM customers, (SELECT CAST(round(avg(age)) AS INTEGER) AS m FROM customers)
"""


def drop_orphan_policies_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Rewrite the raw policies under ``dest`` without those whose customer is NOT IN the customers' ids."""
    kept = V.drop_orphan_policies(read_raw(spark, folder, "policies"), read_raw(spark, folder, "customers"))
    return _rewritten(spark, kept, "policies", dest).select("policy_id", "customer_id")


DROP_ORPHAN_POLICIES_SQL = """
SELECT policy_id, customer_id FROM policies
WHERE (customer_id NOT IN (SELECT customer_id FROM customers)) IS NOT TRUE
"""
