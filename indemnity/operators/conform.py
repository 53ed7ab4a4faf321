"""Typed contracts of the ten insurance tables and the conform step.

A contract is data: an ordered list of declared columns, each with a
coercion, and whether undeclared columns are dropped (the four main
tables) or passed through after the declared ones (the six lookups).
``conform`` turns a raw DataFrame into the typed one with a single
``select``, so Catalyst fuses it with the Parquet scan and prunes any
column a later step does not use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.functions.coerce import (
    as_bounded_text,
    as_date,
    as_decimal,
    as_flag,
    as_id,
    as_int,
    as_lenient_int,
    as_timestamp,
    as_whole_int,
)


@dataclass(frozen=True)
class Column_:
    """One declared column: its name and how to coerce it.

    ``kind`` is one of ``id``, ``text``, ``keep``, ``date``, ``timestamp``,
    ``decimal``, ``int``, ``whole_int``, ``lenient_int`` and ``flag``.
    """

    name: str
    kind: str
    precision: int = 0
    scale: int = 0
    max_length: int | None = None
    strict: bool = True


@dataclass(frozen=True)
class Contract:
    """The typed shape of one table."""

    table: str
    columns: tuple[Column_, ...]
    pass_through: bool = False
    notes: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name: str, kind: str = "keep", **kw) -> Column_:
    return Column_(name, kind, **kw)


def _audit() -> tuple[Column_, ...]:
    return (_c("created_at", "timestamp"), _c("updated_at", "timestamp"))


CUSTOMERS = Contract(
    "customers",
    (
        _c("customer_id", "id"),
        _c("first_name", "text"),
        _c("last_name", "text"),
        _c("gender", "text"),
        _c("dob", "date"),
        _c("age", "int"),
        _c("email", "text"),
        _c("phone", "text"),
        _c("address", "text"),
        _c("city", "text"),
        _c("state", "text"),
        _c("zip", "text"),
        _c("created_at", "timestamp"),
        _c("last_login", "timestamp"),
        _c("risk_score", "lenient_int"),
        _c("customer_status", "text"),
        _c("segment", "text"),
        _c("referral_source", "text"),
        _c("preferred_contact", "text"),
        _c("updated_at", "timestamp"),
        _c("created_by", "text"),
        _c("updated_by", "text"),
    ),
)

POLICIES = Contract(
    "policies",
    (
        _c("policy_id", "id"),
        _c("customer_id", "id"),
        _c("policy_type", "text"),
        _c("coverage_amount", "decimal", precision=15, scale=2),
        _c("premium_amount", "decimal", precision=10, scale=2),
        _c("start_date", "date"),
        _c("end_date", "date"),
        _c("status", "text"),
        _c("branch_code", "text"),
        _c("assigned_agent_id", "keep"),
        _c("payment_frequency", "text"),
        _c("renewal_date", "date"),
        _c("beneficiary_count", "keep"),
        _c("currency", "text"),
        _c("premium_due_date", "date"),
        _c("created_at", "timestamp"),
        _c("updated_at", "timestamp"),
        _c("created_by", "text"),
        _c("updated_by", "text"),
    ),
)

CLAIMS = Contract(
    "claims",
    (
        _c("claim_id", "id"),
        _c("policy_id", "id"),
        _c("claim_date", "date"),
        _c("claim_type", "text"),
        _c("claim_amount", "decimal", precision=15, scale=2),
        _c("adjusted_amount", "decimal", precision=15, scale=2),
        _c("status", "text"),
        _c("resolved_date", "date"),
        _c("fraud_flag", "flag"),
        _c("delay_days", "whole_int", strict=True),
        _c("approved_by", "text"),
        _c("notes", "text"),
        _c("region", "text"),
        _c("created_at", "timestamp"),
        _c("updated_at", "timestamp"),
        _c("created_by", "text"),
        _c("updated_by", "text"),
    ),
)

PAYMENTS = Contract(
    "payments",
    (
        _c("payment_id", "id"),
        _c("policy_id", "id"),
        _c("claim_id", "id"),
        _c("transaction_date", "timestamp"),
        _c("amount", "decimal", precision=10, scale=2),
        _c("method", "text"),
        _c("success_flag", "whole_int", strict=False),
        _c("refunded_amount", "decimal", precision=10, scale=2),
        _c("currency", "text"),
        _c("payment_gateway", "text"),
        _c("transaction_id", "text"),
        _c("created_at", "timestamp"),
        _c("updated_at", "timestamp"),
        _c("created_by", "text"),
        _c("updated_by", "text"),
    ),
)

AGENTS = Contract(
    "agents",
    (_c("agent_id", "id"), _c("branch_id", "text"), _c("hire_date", "date")) + _audit(),
    pass_through=True,
)

BRANCHES = Contract(
    "branches",
    (_c("branch_id", "text"), _c("manager_id", "id"), _c("city", "text")) + _audit(),
    pass_through=True,
)

POLICY_TYPES = Contract(
    "policy_types",
    (
        _c("type_id", "text"),
        _c("description", "text"),
        _c("max_coverage", "decimal", precision=15, scale=2),
    )
    + _audit(),
    pass_through=True,
)

PAYMENT_METHODS = Contract(
    "payment_methods",
    (_c("method_id", "text"), _c("method_name", "text")) + _audit(),
    pass_through=True,
)

CURRENCY_RATES = Contract(
    "currency_rates",
    (
        _c("currency", "text", max_length=3),
        _c("conversion_rate", "decimal", precision=10, scale=6),
        _c("date", "date"),
    )
    + _audit(),
    pass_through=True,
)

COVERAGE_LEVELS = Contract(
    "coverage_levels",
    (
        _c("coverage_id", "text"),
        _c("level_name", "text"),
        _c("min_amount", "int"),
        _c("max_amount", "int"),
    ),
    pass_through=True,
)

MAIN_CONTRACTS = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS)
LOOKUP_CONTRACTS = (AGENTS, BRANCHES, POLICY_TYPES, PAYMENT_METHODS, CURRENCY_RATES, COVERAGE_LEVELS)
CONTRACTS: dict[str, Contract] = {c.table: c for c in MAIN_CONTRACTS + LOOKUP_CONTRACTS}


def _coerce(spec: Column_, source: T.DataType, table: str) -> Column:
    col = F.col(spec.name)
    what = f"{table}.{spec.name}"
    kind = spec.kind
    if kind == "id":
        return as_id(col, source, what)
    if kind == "text":
        if spec.max_length is not None:
            return as_bounded_text(col, spec.max_length, what)
        return col if isinstance(source, T.StringType) else col.cast(T.StringType())
    if kind == "keep":
        return col
    if kind == "date":
        return as_date(col, source)
    if kind == "timestamp":
        return as_timestamp(col, source)
    if kind == "decimal":
        return as_decimal(col, spec.precision, spec.scale, source)
    if kind == "int":
        return as_int(col, source, what)
    if kind == "whole_int":
        return as_whole_int(col, source, what, strict=spec.strict)
    if kind == "lenient_int":
        return as_lenient_int(col, source)
    if kind == "flag":
        return as_flag(col, source)
    raise ValueError(f"unknown column kind {kind!r} for {what}")


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Project and coerce a raw table to its contract.

    Declared columns come first, in contract order; a missing one raises
    an ``AnalysisException``. Undeclared columns are dropped, or kept in
    file order after the declared ones when the contract passes them
    through. Every input row gives one output row, repeats included.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in contract.names if n not in types]
    if missing:
        raise ValueError(f"{contract.table}: missing contract columns {missing}")
    cols = [_coerce(spec, types[spec.name], contract.table).alias(spec.name) for spec in contract.columns]
    if contract.pass_through:
        declared = set(contract.names)
        cols += [F.col(f.name) for f in df.schema.fields if f.name not in declared]
    return df.select(*cols)


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """``conform`` with the contract registered for ``table``."""
    return conform(df, CONTRACTS[table])
