"""Merging customers, their lifetime value and churn, on records made up for the tests and on the given tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from indemnity.operators.components import components
from indemnity.operators.identity import merge_customers
from indemnity.plans import customers as C
from indemnity.sources.tables import read_typed

CUSTOMERS = "customer_id string, email string, phone string, created_at timestamp_ntz, updated_at timestamp_ntz"
POLICIES = "policy_id string, customer_id string"


def day(n):
    return dt.datetime(2024, 1, n)


def test_merge_carries_over_and_keeps_all_policies(spark):
    customers = spark.createDataFrame([
        ("10", "Ann@x.com", None, day(5), day(6)),
        ("10", "a2@x.com ", "555", day(7), day(8)),  # a later version with another address
        ("2", "\tann@X.com\n", "111", day(3), None),
        ("3", "A2@x.com", "222", None, None),
        ("4", "invalid@x.com", None, day(1), None),  # placeholders and broken addresses match nobody
        ("5", "INVALID@x.com", None, day(1), None),
        ("6", "no address", None, day(1), None),
        ("7", "no address", None, day(1), None),
        ("8", "b@x.com", None, day(2), None),
        ("70", "b@x.com", "9", day(2), None),
        (None, "ann@x.com", None, day(1), None),
    ], CUSTOMERS)
    policies = spark.createDataFrame([("p1", "10"), ("p1", "10"), ("p2", "3"), ("p3", "8"), ("p4", "unknown"), ("p5", None)], POLICIES)
    merged = merge_customers(customers, policies)
    got = {r.customer_id: tuple(r)[1:] for r in merged.members.collect()}
    alone = {i: (i, 1, 0) for i in "4567"}
    assert got == {"10": ("2", 3, 3), "2": ("2", 3, 3), "3": ("2", 3, 3), "8": ("70", 2, 1), "70": ("70", 2, 1)} | alone
    records = {r.customer_id: r for r in merged.customers.collect()}
    assert set(records) == {"2", "70", "4", "5", "6", "7"}
    assert (records["2"].phone, records["2"].updated_at) == ("111", day(8))  # the master's value, and a gap filled
    owners = sorted((r.policy_id, r.customer_id or "") for r in merged.policies.collect())
    assert owners == [("p1", "2"), ("p1", "2"), ("p2", "2"), ("p3", "70"), ("p4", "unknown"), ("p5", "")]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(300, 360)] + [(7, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: find(n) for a, b in links if a != b for n in (a, b)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_merged_groups_of_the_tables(spark, data_root, which, tmp_path):
    folder = f"{data_root}/{which}"
    rows = {r.customer_id: r for r in C.merge_customers_job(spark, folder, str(tmp_path)).collect()}
    customers = read_typed(spark, folder, "customers").where("customer_id is not null").select("customer_id", "email", "created_at").collect()
    pattern = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
    import re

    root, by_email = {r.customer_id: r.customer_id for r in customers}, defaultdict(list)

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for r in customers:
        email = (r.email or "").strip(" \t\n\r\x0b\x0c").lower()
        if re.fullmatch(pattern, email) and not email.startswith("invalid@"):
            by_email[email].append(r.customer_id)
    for ids in by_email.values():
        for i in ids:
            root[find(i)] = find(ids[0])
    groups = defaultdict(list)
    for r in customers:
        groups[find(r.customer_id)].append(r)
    policies = defaultdict(int)
    for r in read_typed(spark, folder, "policies").collect():
        policies[r.customer_id] += 1
    want = {}
    for members in groups.values():
        ids = {r.customer_id for r in members}
        master = min(members, key=lambda r: (r.created_at is None, r.created_at or day(1), r.customer_id)).customer_id
        want |= {i: (i, master, len(ids), sum(policies[j] for j in ids)) for i in ids}
    assert {i: tuple(r) for i, r in rows.items()} == want
    assert spark.read.parquet(f"{tmp_path}/customers").count() == len(groups)
    assert spark.read.parquet(f"{tmp_path}/policies").count() == sum(policies.values())


def test_lifetime_value_takes_the_rate_of_the_day(spark):
    customers = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "customer_id string")
    policies = spark.createDataFrame([("p", "2"), ("p", "1"), ("q", "2")], POLICIES)
    D, T = Decimal, dt.datetime
    payment = "payment_id string, policy_id string, claim_id string, transaction_date timestamp_ntz, amount decimal(10,2), success_flag int, refunded_amount decimal(10,2), currency string"
    payments = spark.createDataFrame([
        ("1", "p", None, T(2024, 1, 9, 23), D("10.00"), 1, None, " eur"),
        ("1", "p", None, T(2024, 1, 9, 23), D("10.00"), 1, None, " eur"),  # sent twice
        ("2", "p", "k", T(2024, 1, 10), D("3.01"), 1, D("1.00"), "EUR"),
        ("3", "p", None, T(2023, 1, 1), D("5.00"), 1, None, "EUR"),  # before the first rate
        ("4", "p", None, None, D("5.00"), 1, None, "usd"),
        ("5", "p", None, T(2024, 2, 1), D("5.00"), 1, None, None),
        ("6", "p", None, T(2024, 2, 1), D("5.00"), 0, None, "USD"),
        ("7", "p", None, T(2024, 2, 1), D("-5.00"), 1, None, "USD"),
        ("8", "nobody", None, T(2024, 2, 1), D("5.00"), 1, None, "USD"),
    ], payment)
    rates = spark.createDataFrame([
        ("EUR", D("1.100000"), dt.date(2024, 1, 3)), ("eur", D("1.200000"), dt.date(2024, 1, 3)), ("EUR", D("0.000000"), dt.date(2024, 1, 8)),
        ("EUR", D("1.500000"), dt.date(2024, 1, 10)), ("EUR", D("9.000000"), None),
    ], "currency string, conversion_rate decimal(10,6), date date")
    got = {tuple(r) for r in C.customer_lifetime_value(customers, policies, payments, rates).collect()}
    assert got == {("1", D("17.00"), D("3.02"), D("13.98"), 2), ("2", D("0.00"), D("0.00"), D("0.00"), 0)}


@pytest.mark.parametrize("which, most", [("odd", 0.9), ("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_churn_prediction_beats_the_constant_share(spark, data_root, which, most):
    folder, cut = f"{data_root}/{which}", dt.date(2025, 1, 1)
    rows = C.churn_prediction_job(spark, folder).collect()
    policies, ids = defaultdict(list), {r.customer_id for r in read_typed(spark, folder, "customers").select("customer_id").collect()}
    for r in read_typed(spark, folder, "policies").where("start_date <= end_date").collect():
        policies[r.customer_id].append((r.start_date, r.end_date))

    def insured(on):
        return {c for c, held in policies.items() if c is not None and c in ids and any(s <= on <= e for s, e in held)}

    before, now, later = (insured(dt.date(y, 1, 1)) for y in (2024, 2025, 2026))
    assert {(r.customer_id, r.churned) for r in rows} == {(c, c not in later) for c in now} and len(rows) == len(now)
    share = len(before - insured(cut)) / len(before)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows)
    assert error <= most * sum((share - r.churned) ** 2 for r in rows)


def test_churn_inputs_ignore_later_policies_and_repeats(spark):
    D = dt.date
    rows = [("p", "1", D(2023, 1, 1), D(2025, 6, 1)), ("q", "1", D(2025, 2, 1), D(2027, 1, 1)), ("r", "2", D(2024, 5, 1), D(2025, 1, 1))]
    schema = "policy_id string, customer_id string, start_date date, end_date date"
    policies = spark.createDataFrame(rows, schema)
    inputs = ["customer_id", *C.CHURN_INPUTS]
    got = C.churn_examples(policies, D(2025, 1, 1))
    assert {r.customer_id: r.churned for r in got.collect()} == {"1": False, "2": True}
    without = C.churn_examples(policies.where("policy_id != 'q'").union(policies.limit(1)), D(2025, 1, 1))
    assert sorted(got.select(*inputs).collect()) == sorted(without.select(*inputs).collect())
    assert C.churn_prediction(policies.limit(0), policies.limit(0), D(2025, 1, 1)).count() == 0
    assert got.where(F.col("covered_ahead") == 1).count() == 0
