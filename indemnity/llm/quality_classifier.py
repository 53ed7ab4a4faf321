"""A quality classifier: naive Bayes weights as the inputs of a linear support vector machine.

A text is described by which n-grams it has: its words, and the shapes of one
and two words in a row (capitals, small letters, digits and signs, and whether a word
repeats the one before). Shapes also count as frequent when they make up a good part
of the text, so a stray sign differs from a page of them. The n-grams are hashed
to a fixed number of features.

Every feature is scaled by how much more often good texts have it than bad
ones (the logarithm of the ratio), counted over all labelled texts. A linear
model with hinge loss is then fitted by dual coordinate descent. The labelled texts
are dealt to shards, each shard fits a model in a task of its own, and
the models are averaged. So all labels are used, and no task or driver holds
more than a shard of texts or one weight per feature. Labelled texts that were kept
apart turn the model's margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm.common import fresh, read_table, staged
from indemnity.llm.text_arrays import hashed_words, portions, scramble, texts_bytes

BUCKETS = 1 << 16
FREQUENT = (0.02, 0.1, 0.3)  # shares of a text's words
SHARD_TEXTS = 5000
PASSES = 20
PENALTY = 1.0  # of a text on the wrong side; also the most that one text can count for
KEPT_APART = 5  # one labelled text in so many sets the probabilities
MIN_SCORE = 0.7

# The shape of each byte: capital, small letter (also all bytes of other scripts), digit, or itself.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_SHAPES[128:] = ord("a")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def shapes(texts: pa.Array) -> pa.Array:
    """Texts with every byte replaced by its shape and runs of one shape written once: ``Aa, a!`` for ``Well, no!!``."""
    raw, borders = texts_bytes(texts)
    kinds = _SHAPES[raw]
    kept = np.ones(len(kinds), dtype=bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[borders[:-1][np.diff(borders) > 0]] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[borders].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(kinds[kept])])


def text_features(texts: pa.Array) -> pa.Array:
    """The sorted distinct features of each text; none for an empty or NULL text."""
    words, shape = hashed_words(texts, lower=True), hashed_words(shapes(texts)).hashes
    owner, lengths = words.owner(), words.counts
    repeats = np.zeros(len(shape), dtype=bool)
    follows = owner[1:] == owner[:-1]
    repeats[1:] = follows & (words.hashes[1:] == words.hashes[:-1])
    shape = scramble(shape + repeats.astype(np.uint64))
    pairs = scramble(shape[:-1] * np.uint64(3) + shape[1:])[follows]
    grams, of = np.concatenate([shape, pairs]), np.concatenate([owner, owner[:-1][follows]])

    def places(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return owners * BUCKETS + (scramble(hashes) % np.uint64(BUCKETS)).astype(np.int64)

    found, times = np.unique(places(of, grams), return_counts=True)
    share = times / lengths[found // BUCKETS]
    frequent = [
        places(found[share >= least] // BUCKETS, (found[share >= least] % BUCKETS + level * BUCKETS).astype(np.uint64))
        for level, least in enumerate(FREQUENT, start=1)
    ]
    features = np.unique(np.concatenate([found, places(owner, words.hashes), *frequent]))
    borders = np.searchsorted(features, np.arange(len(texts) + 1) * BUCKETS)
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(features % BUCKETS, pa.int32()))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), text_features(part.column("text"))], names=["doc_id", "features"])


@dataclass
class QualityModel:
    weights: np.ndarray  # one per feature: its ratio times its weight
    squares: np.ndarray  # of the ratios; a text is scaled to length 1
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: pa.ListArray) -> np.ndarray:
        """How far each text lies on the good (above 0) or bad side."""
        at = features.flatten().to_numpy()
        owner = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
        total, length = (np.bincount(owner, values[at], minlength=len(features)) for values in (self.weights, self.squares))
        return total / np.sqrt(np.maximum(length, 1e-12)) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Per feature: the logarithm of its share among good texts' features over that among bad ones', each count plus one."""
    good = F.col("label").cast("long")
    counts = examples.select(F.explode("features").alias("feature"), good.alias("good"))
    counted = counts.groupBy("feature").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    both = np.ones((2, BUCKETS))
    for feature, with_good, with_bad in counted.collect():  # BUCKETS rows at most
        both[:, feature] += with_good, with_bad
    shares = both / both.sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1])


def fit_shard(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, by dual coordinate descent.

    Every text has a dual variable between 0 and PENALTY. Setting one of them to its
    best value while the others rest moves the weights along that text only.
    """
    inputs = [ratios[f] / max(np.linalg.norm(ratios[f]), 1e-6) for f in features]
    sides, duals = np.where(labels, 1.0, -1.0), np.zeros(len(labels))
    lengths = np.array([x @ x + 1 for x in inputs])  # the bias is an input of 1
    weights, bias, order = np.zeros(BUCKETS), 0.0, np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(inputs)):
            slack = sides[i] * (weights[features[i]] @ inputs[i] + bias) - 1
            new = min(max(duals[i] - slack / lengths[i], 0.0), PENALTY)
            if new != duals[i]:
                move, duals[i] = (new - duals[i]) * sides[i], new
                weights[features[i]] += move * inputs[i]
                bias += move
    return weights, bias


def _fit_shards(ratios):
    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
        features = [np.array(f, dtype=np.int64) for f in shard.column("features").to_pylist()]
        weights, bias = fit_shard(features, shard.column("label").to_numpy(), ratios.value)
        used = np.flatnonzero(weights)
        return pa.table({"feature": np.append(used, BUCKETS).astype(np.int32), "weight": np.append(weights[used], bias)})

    return fit


def _probability_curve(margins: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good texts.

    Two made-up texts at the margins that the model aims for keep the curve
    rising and finite, even if no text was kept apart.
    """
    x = np.concatenate([margins, [1.0, -1.0]])
    y, n = np.concatenate([labels, [1.0, 0.0]]), np.concatenate([counts, [1.0, 1.0]])
    good, bad = (n * y).sum(), (n * (1 - y)).sum()
    y = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs, curve = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        slope = inputs @ (n * (p - y)) + 1e-3 * curve
        step = np.linalg.solve((inputs * (n * p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2), slope)
        curve -= step / max(1.0, np.abs(step).max())
    return float(max(curve[0], 0.0)), float(curve[1])


def _margins_of(model):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.value.margins(batch.column("features"))
            columns = [batch.column("doc_id"), pa.array(margins), pa.array(model.value.probability(margins))]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[2:]], names=["doc_id", "margin", "score", *batch.schema.names[2:]])

    return measure


def train(examples: DataFrame) -> QualityModel:
    """Fit a model to rows of ``doc_id, features, label`` (boolean, true for good texts).

    Repeated rows count as often as they occur. Without rows, or with one
    class only, every text gets that class's smoothed share.
    """
    context = examples.sparkSession.sparkContext
    total, good = examples.agg(F.count("label"), F.coalesce(F.sum(F.col("label").cast("long")), F.lit(0))).first()
    if good in (0, total):
        return QualityModel(np.zeros(BUCKETS), np.ones(BUCKETS), 0.0, 0.0, float(np.log((good + 1) / (total - good + 1))))
    apart = F.pmod(F.xxhash64(F.lit("apart"), "doc_id"), F.lit(KEPT_APART)) == 0
    fitted = examples.where(~apart)
    ratios = log_count_ratios(fitted)
    shards = fitted.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "doc_id"), F.lit(total // SHARD_TEXTS + 1)))
    parts = shards.groupBy("shard").applyInArrow(_fit_shards(context.broadcast(ratios)), "feature int, weight double")
    parts = staged(parts, "shard-weights")
    n = parts.where(F.col("feature") == BUCKETS).count()  # every shard has a bias
    weights = np.zeros(BUCKETS + 1)
    for feature, weight in parts.groupBy("feature").agg(F.sum("weight")).collect():  # BUCKETS + 1 rows at most
        weights[feature] = weight / max(n, 1)
    model = QualityModel(ratios * weights[:-1], ratios**2, weights[-1])
    measured = examples.where(apart).select("doc_id", "features", F.col("label").cast("double").alias("label"))
    measured = measured.mapInArrow(_margins_of(context.broadcast(model)), "doc_id long, margin double, score double, label double")
    binned = measured.groupBy(F.round(F.greatest(F.least("margin", F.lit(20.0)), F.lit(-20.0)), 2), "label").count().collect()
    model.slope, model.shift = _probability_curve(*np.array([tuple(r) for r in binned], dtype=float).reshape(-1, 3).T)
    return model


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, margin, score`` of every row of ``doc_id, text``, learned from ``doc_id, label``.

    The score is the probability that a text is good. Labels that are NULL
    or belong to no document are left out. Only texts are looked at. Every
    row of ``docs`` gives one row, also NULL and empty texts and repeated or NULL ids.
    """
    featured = staged(docs.select("doc_id", "text").mapInArrow(_features_of, "doc_id long, features array<int>"), "features")
    (known,) = fresh(labels, "labelled_id")
    chosen = labels.where("label is not null").select(F.col("doc_id").alias(known), F.col("label").cast("boolean").alias("label"))
    # Labels grow with the documents, so they are never sent to every task.
    labelled = featured.join(chosen.hint("merge"), F.col("doc_id") == F.col(known))
    examples = staged(labelled.select("doc_id", "features", "label"), "labelled")
    model = docs.sparkSession.sparkContext.broadcast(train(examples))
    return featured.mapInArrow(_margins_of(model), "doc_id long, margin double, score double")


def text_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest is held out."""

    def held_out(key):
        return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(4)) == 2

    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("label"))
    scored = score_texts(read_table(spark, folder, "documents"), labels.where(~held_out(F.col("doc_id"))))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )
