"""Reference SQL (DuckDB dialect) for the typed tables.

These statements restate the typed contracts in plain SQL over the raw
tables, registered as views under their table names. Query checks build
on them: ``with_typed(sql)`` prefixes a statement with the common table
expressions ``typed_customers`` ... ``typed_coverage_levels``. They are a
second, independent formulation used by the tests, not an execution path.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"


def trim_sql(text: str) -> str:
    """``text`` without spaces, tabs and line breaks at its ends."""
    return f"trim({text}, ' \t\n\r\x0b\x0c')"


def _date(col: str) -> str:
    return _real_year(_date_raw(col))


def _date_raw(col: str) -> str:
    t = trim_sql(col)
    return f"""(CASE
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({t}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN try_strptime({t}, '%Y/%m/%d')
        WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')
    END)::DATE"""


def _real_year(expr: str) -> str:
    # No calendar has a year 0000.
    return f"(CASE WHEN year({expr}) >= 1 THEN {expr} END)"


def _timestamp(col: str) -> str:
    return _real_year(_timestamp_raw(col))


def _timestamp_raw(col: str) -> str:
    t = trim_sql(col)
    return f"""(CASE
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN TRY_CAST({t} AS TIMESTAMP)
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
            THEN TRY_CAST({t} AS TIMESTAMP)
        WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%m/%d/%Y %H:%M')
    END)"""


def _dec(col: str, p: int, s: int) -> str:
    # Through text, so the double is rounded on its shortest decimal form.
    return f"CAST(CAST(CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS VARCHAR) AS DECIMAL({p},{s}))"


def _whole(col: str) -> str:
    return f"CAST(CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS INTEGER)"


TYPED_CUSTOMERS_SQL = f"""
SELECT CAST(customer_id AS VARCHAR) AS customer_id, first_name, last_name, gender,
    {_date('dob')} AS dob, age, email, phone, address, city, state, zip, created_at, last_login,
    CASE WHEN regexp_full_match({trim_sql('risk_score')}, '[+-]?\\d+(\\.0*)?')
         THEN TRY_CAST(regexp_extract({trim_sql('risk_score')}, '^([+-]?\\d+)', 1) AS INTEGER) END AS risk_score,
    customer_status, segment, referral_source, preferred_contact, updated_at, created_by, updated_by
FROM customers
"""

TYPED_POLICIES_SQL = f"""
SELECT CAST(policy_id AS VARCHAR) AS policy_id, CAST(customer_id AS VARCHAR) AS customer_id, policy_type,
    {_dec('coverage_amount', 15, 2)} AS coverage_amount, {_dec('premium_amount', 10, 2)} AS premium_amount,
    {_date('start_date')} AS start_date, {_date('end_date')} AS end_date, status, branch_code,
    assigned_agent_id, payment_frequency, renewal_date, beneficiary_count, currency, premium_due_date,
    created_at, updated_at, created_by, updated_by
FROM policies
"""

TYPED_CLAIMS_SQL = f"""
SELECT CAST(claim_id AS VARCHAR) AS claim_id, CAST(policy_id AS VARCHAR) AS policy_id, claim_date, claim_type,
    {_dec('claim_amount', 15, 2)} AS claim_amount, {_dec('adjusted_amount', 15, 2)} AS adjusted_amount,
    status, resolved_date,
    coalesce(lower({trim_sql('fraud_flag')}) IN ('true', '1', 'yes'), false) AS fraud_flag,
    {_whole('delay_days')} AS delay_days, approved_by, notes, region, created_at, updated_at, created_by, updated_by
FROM claims
"""

TYPED_PAYMENTS_SQL = f"""
SELECT CAST(payment_id AS VARCHAR) AS payment_id, CAST(policy_id AS VARCHAR) AS policy_id,
    CAST(claim_id AS VARCHAR) AS claim_id, {_timestamp('transaction_date')} AS transaction_date,
    {_dec('amount', 10, 2)} AS amount, method, {_whole('success_flag')} AS success_flag,
    {_dec('refunded_amount', 10, 2)} AS refunded_amount, currency, payment_gateway, transaction_id,
    created_at, updated_at, created_by, updated_by
FROM payments
"""

TYPED_AGENTS_SQL = f"""
SELECT CAST(agent_id AS VARCHAR) AS agent_id, branch_id, {_date('hire_date')} AS hire_date,
    created_at, updated_at, agent_name, license_no
FROM agents
"""

TYPED_BRANCHES_SQL = """
SELECT branch_id, CAST(manager_id AS VARCHAR) AS manager_id, city, created_at, updated_at, state, opened_on
FROM branches
"""

TYPED_POLICY_TYPES_SQL = f"""
SELECT type_id, description, {_dec('max_coverage', 15, 2)} AS max_coverage, created_at, updated_at
FROM policy_types
"""

TYPED_PAYMENT_METHODS_SQL = """
SELECT method_id, method_name, created_at, updated_at, is_online FROM payment_methods
"""

TYPED_CURRENCY_RATES_SQL = f"""
SELECT currency, {_dec('conversion_rate', 10, 6)} AS conversion_rate, {_date('date')} AS date, created_at, updated_at
FROM currency_rates
"""

TYPED_COVERAGE_LEVELS_SQL = """
SELECT coverage_id, level_name, CAST(min_amount AS INTEGER) AS min_amount, CAST(max_amount AS INTEGER) AS max_amount
FROM coverage_levels
"""

TYPED_SQL = {
    "customers": TYPED_CUSTOMERS_SQL,
    "policies": TYPED_POLICIES_SQL,
    "claims": TYPED_CLAIMS_SQL,
    "payments": TYPED_PAYMENTS_SQL,
    "agents": TYPED_AGENTS_SQL,
    "branches": TYPED_BRANCHES_SQL,
    "policy_types": TYPED_POLICY_TYPES_SQL,
    "payment_methods": TYPED_PAYMENT_METHODS_SQL,
    "currency_rates": TYPED_CURRENCY_RATES_SQL,
    "coverage_levels": TYPED_COVERAGE_LEVELS_SQL,
}


def with_typed(sql: str, *ctes: tuple[str, str]) -> str:
    """Prefix ``sql`` with the typed tables and any extra ``(name, sql)`` expressions."""
    parts = [f"typed_{name} AS ({body})" for name, body in TYPED_SQL.items()]
    parts += [f"{name} AS ({body})" for name, body in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + sql
