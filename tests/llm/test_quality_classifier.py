"""The quality classifier, on texts made up for the test and on held-out labels."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from indemnity.llm import quality_classifier as qc


def test_shapes():
    texts = pa.array(["Well, no!!", "", None, "ÄB c3  7", "aa", "AA a"])
    assert qc.shapes(texts).to_pylist() == ["Aa, a!", "", "", "aA a0 0", "a", "A a"]


def test_features_tell_which_n_grams_a_text_has():
    texts = pa.array(["one Two three", "", None, "three Two one", "one Two three", "two two two two", "two  Two\nTWO two"])
    rows = [set(r) for r in qc.text_features(texts).to_pylist()]
    assert rows[1] == rows[2] == set() and rows[0] == rows[4]
    assert len(rows[0] & rows[3]) >= 5 and rows[5] != rows[6]
    assert all(0 <= f < qc.BUCKETS for r in rows for f in r)
    assert qc.text_features(pa.array([], pa.string())).to_pylist() == []
    alone = [set(qc.text_features(pa.array([t])).to_pylist()[0]) for t in texts.to_pylist()]
    assert alone == rows


def test_descent_reaches_the_least_hinge_loss(monkeypatch):
    monkeypatch.setattr(qc, "PASSES", 500)
    rng = np.random.default_rng(3)
    features = [np.sort(rng.choice(12, rng.integers(1, 6), replace=False)) for _ in range(60)]
    labels, ratios = np.array([(f.sum() + rng.integers(0, 9)) % 31 > 14 for f in features]), rng.standard_normal(qc.BUCKETS)
    weights, bias = qc.fit_shard(features, labels, ratios)
    inputs = np.zeros((60, 13))
    for i, f in enumerate(features):
        inputs[i, f] = ratios[f] / np.linalg.norm(ratios[f])
    inputs[:, 12], sides = 1, np.where(labels, 1, -1)

    def loss(w):
        return w @ w / 2 + qc.PENALTY * np.maximum(0, 1 - sides * (inputs @ w)).sum()

    found = np.append(weights[:12], bias)
    others = [found + rng.standard_normal(13) * size for size in (0.3, 0.1, 0.03) for _ in range(200)]
    assert loss(found) <= min(map(loss, others)) + 1e-3


def auc(rows):
    good, bad = ([s for s, label in rows if label == value] for value in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(qc, "SHARD_TEXTS", 90)  # several shards
    rng = random.Random(7)

    def text(good):
        words = ["".join(rng.choice("aeiourstnl") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(5, 80))]
        return " ".join(words if good else [w.upper() + "!!" if rng.random() < 0.6 else w for w in words])

    rows = [(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(500)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "x"), (3, "again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, bool(q)) for i, _, q in rows if i < 300] + [(7777, True), (4, None)], "doc_id long, label boolean")
    scored = qc.score_texts(docs.repartition(4), labels).collect()
    assert len(scored) == 504 and all(0 <= r.score <= 1 for r in scored)
    by_id = {r.doc_id: r.score for r in scored}
    held_out = [(by_id[i], q) for i, _, q in rows if i >= 300]
    assert auc(held_out) > 0.98
    assert sum((s >= 0.5) == q for s, q in held_out) >= 190


def test_without_two_classes_the_share_decides(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, True), (3, True)], "doc_id long, label boolean")
    assert [round(r.score, 6) for r in qc.score_texts(docs, labels).collect()] == [0.75] * 3
    assert [r.score for r in qc.score_texts(docs, labels.limit(0)).collect()] == [0.5] * 3
    assert qc.score_texts(docs.limit(0), labels).count() == 0


def test_job_on_tables(spark, sf):
    df = qc.text_quality_job(spark, sf)
    assert df.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = df.join(labels, "doc_id", "left").select("doc_id", "held_out", "score", "predicted", "quality", F.crc32(F.col("doc_id").cast("string")).alias("crc")).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (r.crc % 4 == 2) and r.predicted == (r.score >= 0.7)
    held_out = [r for r in rows if r.held_out and r.quality is not None]
    assert auc([(r.score, r.quality) for r in held_out]) > 0.97
    assert sum(r.predicted == r.quality for r in held_out) >= 0.93 * len(held_out)
