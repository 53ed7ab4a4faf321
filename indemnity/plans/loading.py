"""Typed-load jobs: one raw extract conformed to its contract.

The ``LOAD_*_SQL`` constants restate each contract in DuckDB SQL over the
raw tables (see ``typed_sql``) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.plans.typed_sql import TYPED_SQL
from indemnity.sources.tables import read_typed


def load_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers conformed to the typed 22-column contract."""
    return read_typed(spark, folder, "customers")


LOAD_CUSTOMERS_SQL = TYPED_SQL["customers"]


def load_policies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policies conformed to the typed 19-column contract."""
    return read_typed(spark, folder, "policies")


LOAD_POLICIES_SQL = TYPED_SQL["policies"]


def load_claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claims conformed to the typed 17-column contract."""
    return read_typed(spark, folder, "claims")


LOAD_CLAIMS_SQL = TYPED_SQL["claims"]


def load_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payments conformed to the typed 15-column contract."""
    return read_typed(spark, folder, "payments")


LOAD_PAYMENTS_SQL = TYPED_SQL["payments"]


def load_agents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw agents with string ids, a parsed hire date and audit timestamps; other columns pass through."""
    return read_typed(spark, folder, "agents")


LOAD_AGENTS_SQL = TYPED_SQL["agents"]


def load_branches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw branches with string ids and audit timestamps; other columns pass through."""
    return read_typed(spark, folder, "branches")


LOAD_BRANCHES_SQL = TYPED_SQL["branches"]


def load_policy_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy types with a string id and the maximum coverage as decimal(15,2)."""
    return read_typed(spark, folder, "policy_types")


LOAD_POLICY_TYPES_SQL = TYPED_SQL["policy_types"]


def load_payment_methods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment methods with a string id and audit timestamps; other columns pass through."""
    return read_typed(spark, folder, "payment_methods")


LOAD_PAYMENT_METHODS_SQL = TYPED_SQL["payment_methods"]


def load_currency_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw currency rates with a 3-character code, the rate as decimal(10,6) and a parsed date."""
    return read_typed(spark, folder, "currency_rates")


LOAD_CURRENCY_RATES_SQL = TYPED_SQL["currency_rates"]


def load_coverage_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw coverage levels with integer bounds."""
    return read_typed(spark, folder, "coverage_levels")


LOAD_COVERAGE_LEVELS_SQL = TYPED_SQL["coverage_levels"]
