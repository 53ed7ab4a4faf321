import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from indemnity.operators import analytics as A
from indemnity.operators import explore as E
from indemnity.operators import marts as M
from indemnity.operators import quality as Q
from indemnity.operators.stats import equal_width_histogram, exact_median_value

SUMMARY_DDL = "customer_id string, name string, total_policies bigint, active_policies bigint, total_premium decimal(20,2)"


def _summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_DDL)


def test_policy_summary_names_counts_and_multiplicity(spark):
    customers = spark.createDataFrame(
        [("1", "Ann", None), ("2", "Bo", "Li"), ("2", "Bo", "Li"), (None, "X", "Y")],
        "customer_id string, first_name string, last_name string",
    )
    policies = spark.createDataFrame(
        [("p1", "2", "Active", Decimal("10.00")), ("p2", "2", "active", Decimal("5.00")), ("p3", "9", "active", None)],
        "policy_id string, customer_id string, status string, premium_amount decimal(10,2)",
    )
    got = {(r.customer_id, r.name): r for r in M.policy_summary(customers, policies).collect()}
    assert (got[("1", "Ann ")].total_policies, got[("1", "Ann ")].active_policies) == (0, 0)
    assert got[("1", "Ann ")].total_premium is None
    bo = got[("2", "Bo Li")]  # two copies of the customer double the totals
    assert (bo.total_policies, bo.active_policies, bo.total_premium) == (4, 2, Decimal("30.00"))
    assert got[(None, "X Y")].total_policies == 0


def test_claims_trends_groups_nulls(spark):
    claims = spark.createDataFrame(
        [(dt.date(2025, 1, 15), "Auto", Decimal("1.00")), (dt.date(2025, 1, 2), "Auto", None),
         (None, "Auto", Decimal("2.00")), (dt.date(2025, 2, 1), None, None)],
        "claim_date date, claim_type string, claim_amount decimal(15,2)",
    )
    got = {(r.claim_month, r.claim_type): (r.claim_count, r.total_claim_amount) for r in M.claims_trends(claims).collect()}
    assert got == {
        (dt.date(2025, 1, 1), "Auto"): (2, Decimal("1.00")),
        (None, "Auto"): (1, Decimal("2.00")),
        (dt.date(2025, 2, 1), None): (1, None),
    }


def test_policy_claim_summary_zero_fill(spark):
    policies = spark.createDataFrame([("p1", "c1"), ("p2", "c9")], "policy_id string, customer_id string")
    claims = spark.createDataFrame([("k1", "p1", Decimal("3.00")), ("k2", "p1", None)],
                                   "claim_id string, policy_id string, claim_amount decimal(15,2)")
    customers = spark.createDataFrame([("c1",), ("c1",)], "customer_id string")
    got = {r.policy_id: r for r in M.policy_claim_summary(policies, claims, customers).collect()}
    assert (got["p1"].customer_id, got["p1"].total_claims, got["p1"].claim_count) == ("c1", Decimal("6.00"), 4)
    assert (got["p2"].customer_id, got["p2"].total_claims, got["p2"].claim_count) == (None, Decimal("0.00"), 0)
    nofill = {r.policy_id: r.total_claims for r in M.policy_claim_summary(policies, claims, customers, False).collect()}
    assert nofill["p2"] is None


def test_activation_rate_rounds_half_to_even(spark):
    s = _summary(spark, [("1", "a", 16, 1, None), ("2", "b", 0, 0, None), ("3", "c", 8, 1, None)])
    got = {r.customer_id: r.activation_rate for r in A.activation_rate(s).collect()}
    assert got == {"1": 6.2, "2": None, "3": 12.5}
    assert A.average_activation(s).first()[0] == pytest.approx((6.2 + 12.5) / 2)


def test_segments(spark):
    s = _summary(spark, [(str(i), "n", n, 0, None) for i, n in enumerate([0, 1, 2, 5, 6])])
    got = [r.segment for r in A.customer_segment(s).orderBy("customer_id").collect()]
    assert got == ["2 Policies", "1 Policy", "2 Policies", "3-5 Policies", "5+ Policies"]
    zero = [r.segment for r in A.customer_segment(s, zero_label="No Policies").orderBy("customer_id").collect()]
    assert zero[0] == "No Policies"
    counts = [(r.segment, r.customers) for r in A.segment_counts(s).collect()]
    assert counts[0] == ("2 Policies", 2)


def test_high_value_customers(spark):
    s = _summary(spark, [("1", "a", 1, 0, Decimal("10")), ("2", "b", 1, 0, Decimal("20")),
                         ("3", "c", 1, 0, Decimal("30")), ("4", "d", 0, 0, None)])
    row = A.high_value_customers(s).first()
    assert (row.high_value, row.pct_of_customers) == (1, 25.0)


def test_empty_inputs_give_zeros(spark):
    s = _summary(spark, [])
    t = spark.createDataFrame([], "claim_month date, claim_type string, claim_count bigint, total_claim_amount decimal(25,2)")
    k = A.executive_kpis(s, t).first()
    assert (k.total_customers, k.total_policies, k.active_pct, k.total_premium, k.total_claims) == (0, 0, 0.0, 0, 0)
    assert A.premium_histogram(s).count() == 0
    st = A.premium_stats(s).first()
    assert (st.customers_with_premium, st.mean_premium, st.median_premium) == (0, None, None)
    hv = A.high_value_customers(s).first()
    assert (hv.high_value, hv.pct_of_customers) == (0, None)
    assert A.claims_by_type(t).count() == 0
    cs = A.claims_stats(t).first()
    assert (cs.total_claims, cs.months, cs.avg_monthly_claims) == (0, 0, None)


def test_claims_in_range_drops_a_mid_month_start(spark):
    t = spark.createDataFrame(
        [(dt.date(2025, m, 1), "Auto", 1, None) for m in (1, 2, 3)],
        "claim_month date, claim_type string, claim_count bigint, total_claim_amount decimal(25,2)",
    )
    got = sorted(r.claim_month.month for r in A.claims_in_range(t, "2025-01-15", "2025-03-01").collect())
    assert got == [2, 3]


def test_top_by_premium_ties_and_nulls(spark):
    s = _summary(spark, [("b", "x", 1, 1, Decimal("5")), ("a", "x", 1, 0, Decimal("5")), (None, "x", 1, 0, Decimal("5")),
                         ("c", "x", 0, 0, None)])
    got = [(r.rank, r.customer_id) for r in A.top_by_premium(s, 10).collect()]
    assert got == [(1, "a"), (2, "b"), (3, None)]


@pytest.mark.parametrize("seed", range(3))
def test_histogram_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [round(rnd.uniform(-50, 950), 2) for _ in range(300)] + [None, 0.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.bin: r.customers for r in equal_width_histogram(df, "v", 30).collect()}
    xs = [v for v in values if v is not None]
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 30
    want = {i: 0 for i in range(1, 31)}
    for v in xs:
        i = 30 if v >= hi else max(i for i in range(1, 31) if lo + (i - 1) * w <= v)
        want[i] += 1
    assert got == want


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = [(r.bin, r.customers) for r in equal_width_histogram(df, "v", 4).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0), (4, 0)]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median_matches_statistics(spark, n):
    rnd = random.Random(n)
    values = [float(rnd.randint(0, 50)) for _ in range(n)]  # many ties
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    assert exact_median_value(df, "v") == statistics.median(values)


def test_approx_median_rank_bound(spark):
    rnd = random.Random(7)
    values = [rnd.random() for _ in range(5000)]
    s = _summary(spark, [(str(i), "n", 1, 0, Decimal(str(round(v * 1000, 2)))) for i, v in enumerate(values)])
    row = A.premium_stats_approx(s, 0.01).first()
    xs = sorted(float(Decimal(str(round(v * 1000, 2)))) for v in values)
    below = sum(1 for x in xs if x < row.approx_median)
    at_most = sum(1 for x in xs if x <= row.approx_median)
    assert below <= (0.5 + 0.01) * len(xs) and at_most >= (0.5 - 0.01) * len(xs)
    assert row.customers_with_premium == 5000


def test_explore_filters(spark):
    s = _summary(spark, [("1", "a", 0, 0, None), ("2", "b", 2, 1, Decimal("7.5")), ("3", "c", 1, 1, Decimal("9"))])
    assert [r.customer_id for r in E.explore_customers(s).collect()] == ["3", "2"]
    b = E.explore_bounds(s, 2, 0).first()
    assert (b.max_policies, b.max_premium, b.matched, b.total) == (2, 9, 1, 3)
    with pytest.raises(ValueError):
        E.preview(s, 5)


def test_quality_reports(spark):
    quarantine = spark.createDataFrame(
        [("claims", "{}", "r1"), ("claims", "{}", "r1"), ("claims", "{}", "r2"), ("policies", "{}", "r3")],
        "table_name string, row_data string, error_message string",
    )
    healed = {t: spark.range(n) for t, n in (("customers", 0), ("policies", 3), ("claims", 1), ("payments", 2))}
    scores = {r.table_name: (r.cleaned, r.quarantined, r.quality_score) for r in Q.quality_scores(healed, quarantine).collect()}
    assert scores == {"customers": (0, 0, 0.0), "policies": (3, 1, 75.0), "claims": (1, 3, 25.0), "payments": (2, 0, 100.0)}
    long = Q.cleaned_vs_quarantined(Q.quality_scores(healed, quarantine))
    assert long.count() == 8
    top = [(r.rank, r.error_message, r.records) for r in Q.top_quarantine_reasons(quarantine).collect()]
    assert top == [(1, "r1", 2), (2, "r2", 1), (3, "r3", 1)]
    assert [r.table_name for r in Q.quarantine_by_table(quarantine).collect()] == ["claims", "policies"]
    assert Q.quarantine_breakdown(quarantine, "policies").count() == 1
    assert Q.quarantine_records(quarantine, "claims", 10).count() == 3
