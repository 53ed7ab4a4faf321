"""Policy history, customer clusters, star schema, shareable copies and claims intake, beyond what the reference SQL compares."""

import datetime as dt
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from indemnity.plans import portfolio as P
from indemnity.plans import segments, sharing, star
from indemnity.sources import storage as S
from indemnity.sources.tables import MAIN_TABLES, read_raw, read_typed
from indemnity.streaming import intake
from tests.compare import normalize, spark_rows, sql_rows


def test_history_by_hand(spark):
    def at(n):
        return dt.datetime(2024, 1, n)

    schema = "policy_id string, status string, created_at timestamp_ntz, updated_at timestamp_ntz, created_by string, updated_by string"
    rows = [  # made up: a late repeat, a return to an earlier status, two rows of one time, one without any
        ("1", "A", at(1), None, None, None), ("1", "A", at(1), at(2), None, "x"), ("1", "B", at(1), at(3), None, None),
        ("1", None, at(1), at(3), None, None), ("1", "A", at(1), at(5), None, None), ("1", "Z", None, None, None, None),
        ("2", "A", at(4), None, None, None), (None, "A", at(4), None, None, None),
    ]
    history = P.versions(P.observations(spark.createDataFrame(rows, schema)))
    got = sorted((r.policy_id, r.version, r.valid_from, r.valid_to, r.status) for r in history.collect())
    assert got == [
        ("1", 1, None, at(1), "Z"), ("1", 2, at(1), at(3), "A"), ("1", 3, at(3), at(5), "B"), ("1", 4, at(5), None, "A"), ("2", 1, at(4), None, "A"),
    ]


def test_extended_history_equals_a_new_one(spark, data_root, tmp_path):
    policies = read_typed(spark, f"{data_root}/odd", "policies").where("policy_id < '2' or cast(policy_id as long) % 3 = 0")
    part = F.pmod(F.xxhash64("updated_at", "status"), F.lit(3))
    for label, i in enumerate((2, 0, 1)):  # not in order of time
        history = P.extend_history(spark, policies.where(F.coalesce(part == i, F.lit(False))), str(tmp_path / "h"), str(label))
    whole = P.versions(P.observations(policies))
    assert normalize(spark_rows(history)) == normalize(spark_rows(whole))


@pytest.mark.parametrize("which, most", [("sf0.001", 0.2), ("sf0.01", 0.15), ("odd", 0.15)])
def test_clusters_are_tight_and_everybody_is_in_the_nearest(spark, data_root, which, most):
    rows = segments.customer_clusters_job(spark, f"{data_root}/{which}").collect()
    logs = [[math.log1p(float(r[f])) for f in segments.FIGURES] for r in rows]
    means = [sum(c) / len(rows) for c in zip(*logs, strict=True)]
    spreads = [math.sqrt(sum((x - m) ** 2 for x in c) / len(rows)) for c, m in zip(zip(*logs, strict=True), means, strict=True)]
    points = [[(x - m) / s if s else 0.0 for x, m, s in zip(p, means, spreads, strict=True)] for p in logs]
    members = {k: [p for p, r in zip(points, rows, strict=True) if r.cluster == k] for k in range(1, 6)}
    assert all(members.values()) and sum(map(len, members.values())) == len(rows)
    centres = {k: [sum(c) / len(held) for c in zip(*held, strict=True)] for k, held in members.items()}
    assert sum(math.dist(p, centres[r.cluster]) ** 2 for p, r in zip(points, rows, strict=True)) <= most * sum(math.hypot(*p) ** 2 for p in points)
    for p, r in zip(points, rows, strict=True):
        assert math.dist(p, centres[r.cluster]) <= 1.01 * min(math.dist(p, c) for c in centres.values()) + 1e-9


def test_clusters_of_few_or_no_customers(spark):
    customers = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    policies = spark.createDataFrame([], "policy_id string, customer_id string, policy_type string, premium_amount decimal(10,2), start_date date, end_date date, updated_at timestamp_ntz")
    claims = spark.createDataFrame([], "policy_id string, claim_amount decimal(15,2)")
    assert len({r.cluster for r in segments.customer_clusters(customers, policies, claims).collect()}) == 1
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    one = spark.createDataFrame([("p", "1", "AUTO", Decimal(5), start, end, None)], policies.schema)
    assert {tuple(r)[0::5] for r in segments.customer_clusters(customers, one, claims).collect()} == {("2", 1), ("1", 2)}
    assert segments.customer_clusters(customers.limit(0), policies, claims).count() == 0


def test_every_link_of_the_star_schema_resolves(spark, data_root, tmp_path):
    names = ["policies", "claims", "payments", *[table for table, _ in star.DIMENSIONS.values()]]
    typed = {t: read_typed(spark, f"{data_root}/odd", t) for t in names}
    star.star_schema(spark, typed, str(tmp_path), "1")
    tables = S.latest_snapshot(spark, str(tmp_path)).tables
    assert len(tables) == 8
    for name in star.DIMENSIONS:
        keys = tables[f"dim_{name}"].select(f"{name}_key")
        assert keys.count() == keys.distinct().count() and keys.where(F.col(f"{name}_key") == star.UNKNOWN).count() == 1
        for fact in ("policies", "claims", "payments"):
            if f"{name}_key" in tables[f"fact_{fact}"].columns:
                assert tables[f"fact_{fact}"].join(keys, f"{name}_key", "left_anti").count() == 0
    assert tables["fact_payments"].count() == typed["payments"].distinct().count()


def test_shared_tables_join_as_before_and_hide_people(spark, data_root, tmp_path):
    typed = {t: read_typed(spark, f"{data_root}/sf0.01", t) for t in MAIN_TABLES}
    levels = sharing.shareable_copy(spark, typed, str(tmp_path), "1")
    copy = S.latest_snapshot(spark, str(tmp_path)).tables
    alike = copy["customers"].groupBy("born", "gender", "state").count()
    assert copy["customers"].count() == levels.count() and alike.where(F.col("count") < sharing.LEAST_ALIKE).count() == 0
    mine = typed["policies"].join(levels, "customer_id", "left_semi")
    for left, right, key in (("policies", "customers", "customer_id"), ("claims", "policies", "policy_id"), ("payments", "policies", "policy_id")):
        originals = {"customers": levels, "policies": mine}
        want = (mine if left == "policies" else typed[left]).join(originals[right], key).count()
        assert copy[left].join(copy[right], key).count() == want > 0
    private = {"first_name", "last_name", "email", "phone", "address", "city", "zip", "dob", "age", "notes", "approved_by", "region", "branch_code", "transaction_id"}
    assert not private & {c for df in copy.values() for c in df.columns}
    assert copy["customers"].join(levels, "customer_id").count() == 0


def test_intake_in_any_order_and_across_restarts(spark, data_root, tmp_path, monkeypatch):
    folder, source = f"{data_root}/odd", tmp_path / "in"
    source.mkdir()
    claims, policies = (pq.read_table(f"{folder}/{t}.parquet") for t in ("claims", "policies"))
    root, checkpoint = str(tmp_path / "intake"), str(tmp_path / "checkpoint")

    def run():
        return intake.claims_intake_stream(spark, str(source), str(source), root, checkpoint)

    pq.write_table(claims.slice(0, 3000), source / "claims-1.parquet")
    pq.write_table(policies.slice(2000), source / "policies-1.parquet")
    early = {r.decision for r in run().collect()}
    assert early == {"accepted", "rejected", "waiting"}
    pq.write_table(policies.slice(0, 2000), source / "policies-2.parquet")
    pq.write_table(claims.slice(2500), source / "claims-2.parquet")

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken, pytest.raises(Exception):
        broken.setattr(S, "write_marker", stop)
        run()
    for _ in range(2):
        assert normalize(spark_rows(run())) == normalize(sql_rows(folder, intake.CLAIMS_INTAKE_STREAM_SQL))


def test_intake_takes_small_files_together(spark, tiny, tmp_path):
    for table in ("claims", "policies"):
        read_raw(spark, tiny, table).repartition(3).write.parquet(str(tmp_path / "src" / f"{table}.parquet"))
    source, root = str(tmp_path / "src"), str(tmp_path / "intake")
    intake.claims_intake_stream(spark, source, source, root, str(tmp_path / "checkpoint"))
    assert len(S.complete_labels(spark, root)) == 1
