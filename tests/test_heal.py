import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from indemnity.operators import heal as H
from indemnity.operators.overlap import greatest_overlapping
from indemnity.operators.quarantine import JSON_OPTIONS
from indemnity.sources.tables import read_typed

D = dt.date
TS = dt.datetime

CUSTOMER_DDL = (
    "customer_id string, email string, risk_score int, last_login timestamp_ntz, created_at timestamp_ntz, phone string"
)
POLICY_DDL = (
    "policy_id string, customer_id string, status string, start_date date, end_date date, "
    "premium_amount decimal(10,2), coverage_amount decimal(15,2), renewal_date date"
)


def _policies(spark, rows):
    return spark.createDataFrame(rows, POLICY_DDL)


def _pol(pid, cust, start, end, status="Active"):
    return (pid, cust, status, start, end, Decimal("1.00"), Decimal("100.00"), D(2030, 1, 1))


# ------------------------------------------------------------ customers


def test_repair_is_gated_on_faults(spark):
    t0, t1 = TS(2024, 1, 2), TS(2024, 1, 1)
    rows = [
        ("1", "Bob@X.com", 50, t0, t1, ""),  # healthy: untouched
        ("2", "Bob@X.com", 101, t0, t1, ""),  # risk fault: lower-cased, default phone
        ("3", "INVALID@x.com", 0, t0, t1, None),  # not a placeholder (case-sensitive), in range
        ("4", "invalid@x.com", 100, t1, t0, None),  # placeholder and login before creation
        ("4", "ok@x.com", 10, t0, t1, "555"),  # same id: shares the repair
        (None, "invalid@y.com", 5, t0, t1, None),  # NULL id: own faults only
    ]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    got = {(r.customer_id, r.phone): r for r in H.repair_customers(df).collect()}
    assert got[("1", "")].email == "Bob@X.com"
    r2 = got[("2", "000-000-0000")]
    assert (r2.email, r2.risk_score) == ("bob@x.com", None)
    assert got[("3", None)].email == "INVALID@x.com"
    r4 = [r for r in got.values() if r.customer_id == "4"]
    assert sorted(r.email is None for r in r4) == [True, True]
    assert all(r.last_login == r.created_at for r in r4)
    assert got[(None, "000-000-0000")].email is None


def test_dedupe_keeps_oldest_and_removes_by_id(spark):
    rows = [
        ("1", "a@x.com", None, None, None, None),
        ("2", "a@x.com", None, None, TS(2020, 1, 1), None),
        ("3", "a@x.com", None, None, TS(2021, 1, 1), None),
        ("5", "b@x.com", None, None, TS(2020, 1, 1), None),
        ("5", "b@x.com", None, None, TS(2020, 1, 1), None),
        ("6", None, None, None, None, None),
        ("7", None, None, None, None, None),
        ("3", "c@x.com", None, None, TS(2019, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    split = H.dedupe_customers(df)
    kept = sorted((r.customer_id, r.email) for r in split.kept.collect())
    removed = sorted((r.customer_id, r.email) for r in split.removed.collect())
    # 2 is the oldest of a@x.com; 1 (no date) and 3 offend, and 3's other row goes too.
    # Identical rows 5 are both removed; NULL emails are never duplicates.
    assert kept == [("2", "a@x.com"), ("6", None), ("7", None)]
    assert removed == [("1", "a@x.com"), ("3", "a@x.com"), ("3", "c@x.com"), ("5", "b@x.com"), ("5", "b@x.com")]
    assert split.kept.count() + split.removed.count() == df.count()


# ------------------------------------------------------------- policies


def test_repair_policies(spark):
    df = spark.createDataFrame(
        [("1", "c", "Active", D(2024, 2, 29), D(2024, 1, 1), Decimal("-10.00"), None, D(2025, 5, 31)),
         ("2", "c", "Active", D(2024, 1, 1), D(2024, 6, 1), Decimal("0.00"), None, D(2025, 6, 1)),
         ("3", "c", "Active", None, D(2024, 6, 1), None, None, None)],
        POLICY_DDL,
    )
    got = {r.policy_id: r for r in H.repair_policies(df, D(2025, 6, 1)).collect()}
    assert got["1"].premium_amount == Decimal("10.00")
    assert got["1"].end_date == D(2025, 2, 28)
    assert got["1"].renewal_date == D(2026, 6, 1)
    assert got["2"].renewal_date == D(2025, 6, 1)
    assert got["2"].premium_amount == Decimal("0.00")
    assert got["3"].end_date == D(2024, 6, 1) and got["3"].premium_amount is None


def _removed_ids(spark, rows):
    return sorted(r.policy_id for r in H.overlapping_policies(_policies(spark, rows)).removed.collect())


def test_one_overlapping_pair_loses_nothing(spark):
    assert _removed_ids(spark, [_pol("a", "c", D(2024, 1, 1), D(2024, 6, 1)), _pol("b", "c", D(2024, 3, 1), D(2024, 9, 1))]) == []


def test_three_overlapping_when_b_starts_first(spark):
    rows = [_pol("a", "c", D(2024, 2, 1), D(2024, 12, 1)), _pol("b", "c", D(2024, 1, 1), D(2024, 12, 1)),
            _pol("c", "c", D(2024, 3, 1), D(2024, 12, 1))]
    assert _removed_ids(spark, rows) == ["a"]


def test_three_overlapping_when_a_starts_first(spark):
    rows = [_pol("a", "c", D(2024, 1, 1), D(2024, 12, 1)), _pol("b", "c", D(2024, 2, 1), D(2024, 12, 1)),
            _pol("c", "c", D(2024, 3, 1), D(2024, 12, 1))]
    assert _removed_ids(spark, rows) == ["a", "b"]


def test_chain_of_touching_periods(spark):
    rows = [_pol("a", "c", D(2024, 1, 1), D(2024, 3, 1)), _pol("b", "c", D(2024, 3, 1), D(2024, 6, 1)),
            _pol("c", "c", D(2024, 6, 1), D(2024, 9, 1))]
    assert _removed_ids(spark, rows) == ["b"]


def test_only_exact_active_status_counts(spark):
    rows = [_pol("a", "c", D(2024, 1, 1), D(2024, 12, 1)), _pol("b", "c", D(2024, 2, 1), D(2024, 12, 1), "active"),
            _pol("c", "c", D(2024, 3, 1), D(2024, 12, 1), " Active")]
    assert _removed_ids(spark, rows) == []


def _brute_force_offenders(rows):
    # The pair-ranking rule, straight from its definition.
    cand = [r for r in rows if r[2] == "Active" and all(v is not None for v in (r[0], r[1], r[3], r[4]))]
    bad = set()
    for cust in {r[1] for r in cand}:
        mine = [r for r in cand if r[1] == cust]
        pairs = sorted(
            (a[3], a[0], b[0])
            for a in mine
            for b in mine
            if a[0] < b[0] and a[3] <= b[4] and a[4] >= b[3]
        )
        bad |= {p[1] for p in pairs[1:]}
    return sorted(r[0] for r in rows if r[0] in bad)


@pytest.mark.parametrize("seed", range(6))
def test_overlap_rule_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(120):
        start = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))
        end = start + dt.timedelta(days=rnd.randint(-60, 400))  # some end before they start
        pid = str(rnd.randint(1, 90))  # repeated ids and exact repeats
        cust = rnd.choice(["c1", "c2", "c3", None])
        status = rnd.choice(["Active", "Active", "Active", "active", "Cancelled", None])
        rows.append(_pol(pid, cust, start if rnd.random() > 0.03 else None, end, status))
    rows += rows[:10]
    assert _removed_ids(spark, rows) == _brute_force_offenders(rows)


@pytest.mark.parametrize("seed", range(4))
def test_greatest_overlapping_matches_brute_force(spark, seed):
    rnd = random.Random(100 + seed)
    rows = []
    for _ in range(150):
        s = D(1990, 1, 1) + dt.timedelta(days=rnd.randint(0, 20000))
        e = s + dt.timedelta(days=rnd.randint(-3000, 3000))
        rows.append((rnd.choice("xyz"), s, e, str(rnd.randint(0, 999))))
    df = spark.createDataFrame(rows, "o string, s date, e date, w string")
    got = {(r.o, r.s, r.e): r.best for r in greatest_overlapping(df, "o", "s", "e", "w").collect()}
    for o, s, e, _ in rows:
        ws = [w for (o2, s2, e2, w) in rows if o2 == o and s2 <= e and e2 >= s]
        assert got[(o, s, e)] == (max(ws) if ws else None)


def test_orphans_and_removal_by_key(spark):
    customers = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    policies = _policies(spark, [
        _pol("p1", "1", D(2024, 1, 1), D(2024, 2, 1)),
        _pol("p2", "9", D(2024, 1, 1), D(2024, 2, 1)),
        _pol("p2", "1", D(2024, 1, 1), D(2024, 2, 1)),  # same id as an orphan: removed too
        _pol(None, None, D(2024, 1, 1), D(2024, 2, 1)),
        _pol(None, "2", D(2024, 1, 1), D(2024, 2, 1)),
    ])
    split = H.orphan_policies(policies, customers)
    assert sorted((r.policy_id or "-", r.customer_id or "-") for r in split.removed.collect()) == [
        ("-", "-"), ("p2", "1"), ("p2", "9")]
    assert split.kept.count() == 2


# --------------------------------------------------------------- claims

CLAIM_DDL = (
    "claim_id string, policy_id string, claim_date date, claim_amount decimal(15,2), "
    "adjusted_amount decimal(15,2), fraud_flag boolean, delay_days int, resolved_date date"
)


def test_repair_claims_reads_old_values(spark):
    policies = spark.createDataFrame([("p", Decimal("500.00")), ("p", Decimal("900.00"))], "policy_id string, coverage_amount decimal(15,2)")
    claims = spark.createDataFrame([
        ("1", "p", None, Decimal("-900.00"), None, False, 0, None),
        ("2", "p", None, Decimal("0.00"), None, False, 0, None),
        ("3", "p", None, Decimal("900.00"), Decimal("700.00"), True, 31, None),
        ("4", "p", None, None, None, False, 0, None),
        ("5", "p", None, Decimal("-900.00"), Decimal("700.00"), True, 31, None),
        ("6", "q", None, Decimal("-1.00"), None, True, 1, None),
    ], CLAIM_DDL)
    got = {r.claim_id: (r.claim_amount, r.fraud_flag) for r in H.repair_claims(claims, policies).collect()}
    assert got == {
        "1": (Decimal("900.00"), False), "2": (Decimal("0.00"), False), "3": (Decimal("500.00"), False),
        "4": (None, False), "5": (Decimal("900.00"), True), "6": (Decimal("-1.00"), True),
    }
    fixed, rounds = H.repair_claims_until_stable(claims, policies)
    final = {r.claim_id: r.claim_amount for r in fixed.collect()}
    assert final["1"] == Decimal("500.00") and rounds == 2


def test_claims_outside_period(spark):
    policies = spark.createDataFrame([("p", D(2024, 1, 1), D(2024, 3, 1))], "policy_id string, start_date date, end_date date")
    claims = spark.createDataFrame([
        ("1", "p", D(2024, 1, 1), None, None, False, 0, None),
        ("2", "p", D(2024, 3, 1), None, None, False, 0, None),
        ("3", "p", D(2024, 3, 2), None, None, False, 0, None),
        ("4", "p", None, None, None, False, 0, None),
    ], CLAIM_DDL)
    removed = sorted(r.claim_id for r in H.claims_outside_period(claims, policies).removed.collect())
    assert removed == ["3", "4"]


def test_claims_in_any_of_several_periods(spark):
    policies = _policies(spark, [_pol("1", "c", D(y, 1, 1), D(y, 3, 1)) for y in (2020, 2021, 2022, 2023)])
    days = [D(y, m, 1) for y in (2020, 2021, 2022, 2023) for m in (2, 6)]
    claims = spark.createDataFrame([(str(i), "1", d) for i, d in enumerate(days)], "claim_id string, policy_id string, claim_date date")
    removed = H.claims_outside_period(claims, policies).removed.collect()
    assert sorted(r.claim_date for r in removed) == [d for d in days if d.month == 6]


def test_only_large_owners_need_the_block_search(spark, monkeypatch):
    rows = [(o, D(2024, 1, 1 + 2 * i), D(2024, 1, 3 + 2 * i), f"{o}{i}") for o, n in (("a", 3), ("b", 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "o string, s date, e date, w string")
    want = sorted(greatest_overlapping(df, "o", "s", "e", "w", paired=0).collect())
    assert sorted(greatest_overlapping(df, "o", "s", "e", "w", paired=5).collect()) == want
    monkeypatch.setattr("indemnity.operators.overlap._search_blocks", None)
    assert sorted(greatest_overlapping(df, "o", "s", "e", "w").collect()) == want


def test_invalid_payments(spark):
    policies = spark.createDataFrame([("p1", "Active"), ("p2", None), ("p3", "cancelled"), ("p4", "Cancelled")],
                                     "policy_id string, status string")
    claims = spark.createDataFrame([("k",)], "claim_id string")
    payments = spark.createDataFrame([("1", "p1", None), ("2", "p2", "k"), ("3", "p3", "k"), ("4", "p4", "k")],
                                     "payment_id string, policy_id string, claim_id string")
    removed = sorted(r.payment_id for r in H.invalid_payments(payments, policies, claims).removed.collect())
    assert removed == ["1", "2", "4"]


def test_repair_payments(spark):
    claims = spark.createDataFrame([("k", D(2024, 1, 5)), ("k", D(2024, 1, 3))], "claim_id string, resolved_date date")
    payments = spark.createDataFrame([("1", "k", TS(2024, 1, 1, 10), None), ("2", "k", TS(2024, 1, 6), 1),
                                      ("3", "z", TS(2024, 1, 1), None)],
                                     "payment_id string, claim_id string, transaction_date timestamp_ntz, success_flag int")
    got = {r.payment_id: (r.transaction_date, r.success_flag) for r in H.repair_payments(payments, claims).collect()}
    assert got == {"1": (TS(2024, 1, 5), 0), "2": (TS(2024, 1, 6), 1), "3": (TS(2024, 1, 1), None)}


# --------------------------------------------------------------- cascade


def test_heal_cascade_invariants(spark, data_root):
    folder = f"{data_root}/odd"
    typed = {t: read_typed(spark, folder, t) for t in ("customers", "policies", "claims", "payments")}
    healed = H.heal(typed["customers"], typed["policies"], typed["claims"], typed["payments"], D(2026, 1, 1))
    quarantine = healed.quarantine().cache()
    per_table = {r.table_name: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    for t, df in typed.items():
        assert healed.tables[t].count() + per_table.get(t, 0) == df.count(), t
    # No orphan survives.
    kept = healed.tables
    assert kept["policies"].join(kept["customers"], "customer_id", "left_anti").count() == 0
    assert kept["claims"].join(kept["policies"], "policy_id", "left_anti").count() == 0
    # The quarantined JSON gives the removed row back.
    schema = typed["claims"].schema
    back = quarantine.where(F.col("table_name") == "claims").select(F.from_json("row_data", schema, JSON_OPTIONS).alias("r"))
    parsed = back.select("r.*")
    assert parsed.columns == typed["claims"].columns
    assert parsed.count() == per_table["claims"]
    # Claims are removed after the claim repair, so amount and fraud flag may differ.
    untouched = [c for c in parsed.columns if c not in ("claim_amount", "fraud_flag")]
    assert parsed.select(untouched).exceptAll(typed["claims"].select(untouched)).count() == 0


def test_overlap_rule_on_one_heavy_customer(spark):
    # One customer owning most policies, many of them identical periods: the
    # shape of a group scheme. The rule must not pair them all up.
    rnd = random.Random(42)
    rows = []
    for i in range(400):
        if i % 3 == 0:
            start, end = D(2024, 1, 1), D(2024, 12, 31)
        else:
            start = D(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 2500))
            end = start + dt.timedelta(days=rnd.randint(0, 700))
        rows.append(_pol(f"{rnd.randint(1, 10**6):07d}", "group", start, end))
    rows += [_pol(str(i), f"small{i % 7}", D(2020, 1, 1) + dt.timedelta(days=i * 40), D(2021, 1, 1)) for i in range(30)]
    assert _removed_ids(spark, rows) == _brute_force_offenders(rows)
