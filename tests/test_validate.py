import datetime as dt

import pytest

from indemnity.operators import validate as V


def test_customer_rule_is_three_valued(spark):
    df = spark.createDataFrame(
        [("1", 18, "a@b.co"), ("2", None, None), ("3", 40, "a@b.co\n"), ("4", 40, "a@b.co "), ("5", 30, "x@y.org"),
         (None, 30, "x@y.org"), ("7", 12, "bad")],
        "customer_id string, age int, email string",
    )
    assert V.validate_table(df, "customers", dt.date(2026, 1, 1)).first().issues == 5


def test_blank_and_dates(spark):
    branches = spark.createDataFrame([("b1", ""), ("b2", "  "), ("b3", None), (None, "x"), ("b5", "Oslo")],
                                     "branch_id string, city string")
    assert V.validate_table(branches, "branches", dt.date(2026, 1, 1)).first().issues == 3
    agents = spark.createDataFrame([("a", dt.date(2026, 1, 2)), ("b", dt.date(2026, 1, 1)), ("c", None)],
                                   "agent_id string, hire_date date")
    assert V.validate_table(agents, "agents", dt.date(2026, 1, 1)).first().issues == 1


def test_gate_names_first_table(spark):
    report = spark.createDataFrame([(1, "customers", 0), (2, "policies", 3), (3, "claims", 1)],
                                   "ordinal int, table_name string, issues bigint")
    with pytest.raises(V.ValidationError, match="policies"):
        V.require_valid(report)


def test_invalid_ages(spark):
    df = spark.createDataFrame([(1, 17), (2, 18), (None, None), (1, 17)], "customer_id bigint, age int")
    assert sorted((r.customer_id or 0, r.age or 0) for r in V.invalid_ages(df).collect()) == [(0, 0), (1, 17), (1, 17)]


def _not_in(spark, customer_ids):
    customers = spark.createDataFrame([(c,) for c in customer_ids], "customer_id bigint")
    policies = spark.createDataFrame([(10, 1), (20, 2), (30, None)], "policy_id bigint, customer_id bigint")
    listed = sorted(r.policy_id for r in V.orphan_policy_ids(policies, customers).collect())
    kept = sorted(r.policy_id for r in V.drop_orphan_policies(policies, customers).collect())
    return listed, kept


def test_not_in_semantics(spark):
    assert _not_in(spark, [1]) == ([20], [10, 30])
    assert _not_in(spark, [1, None]) == ([], [10, 20, 30])
    assert _not_in(spark, []) == ([10, 20, 30], [])


def test_impute_age(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (3, 40), (4, None)], "customer_id bigint, age int")
    assert [r.age for r in V.impute_age(df).orderBy("customer_id").collect()] == [27, 30, 40, 27]
    none = spark.createDataFrame([(1, None)], "customer_id bigint, age int")
    assert V.impute_age(none).first().age is None
