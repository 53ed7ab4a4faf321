"""Log-likelihood of whole documents under a recurrent class-based language model.

A token's probability is that of its class given everything before it in
the document, times that of the word among the words of its class, given the
same. Classes come from the words' endings, so words never seen before have
one too. A small recurrent network reads the words and predicts both (see
``gru``). It knows the most frequent words of the training documents; all
others of a class share one entry, and are told apart within it by their
counts.

Training runs in two turns that together see every training document once.
In each turn every task starts from the same parameters and learns from its
own documents, and the results are averaged by the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm import blocks as B
from indemnity.llm import gru
from indemnity.llm.common import read_table, staged
from indemnity.llm.text_arrays import portions, split_words, texts_bytes, word_hashes

CLASSES = 64  # class 0 is the end of a document
VOCABULARY = 8192  # words with an entry of their own; with the classes' entries fewer than 2^16
GATHER = 4_000_000  # tokens that run side by side
END_HASH = np.uint64(0x8000000000000001)  # stands for the end token among the words' hashes
COUNTS, TOTALS, FREQUENT = 0, 1, 2
_ASKED = np.dtype([("count", "<u4"), ("class", "u1")])
_FREQUENT = np.dtype([("key", "<u8"), ("count", "<i8"), ("class", "u1")])


@dataclass
class Vocabulary:
    """The network's entries, class by class: first one for all words without their own, then the frequent words."""

    keys: np.ndarray  # the frequent words' hashes, ascending
    places: np.ndarray  # the entry of each
    borders: np.ndarray  # where each class's entries start
    log_sizes: np.ndarray  # log10 of each entry's smoothed count

    def entries(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        rest = self.borders[classes].astype(np.uint16)
        if not len(self.keys):
            return rest
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.places[at], rest)


def _vocabulary(frequent: np.ndarray, tokens: np.ndarray, distinct: np.ndarray) -> Vocabulary:
    """Entries for the most frequent words, given each class's tokens and distinct words."""
    words = frequent[np.lexsort((frequent["key"], frequent["class"]))]
    own, of_class = words["count"] + 0.5, words["class"].astype(np.int64)
    borders = np.append(0, np.cumsum(np.bincount(of_class, minlength=CLASSES) + 1))
    places = np.arange(len(words)) + of_class + 1
    sizes = np.empty(borders[-1])
    sizes[places] = own
    sizes[borders[:-1]] = tokens + 0.5 * (distinct + 1) - np.bincount(of_class, weights=own, minlength=CLASSES)
    order = np.argsort(words["key"])
    return Vocabulary(words["key"][order], places[order].astype(np.uint16), borders, np.log10(sizes))


def _words(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word, and where each text's words start."""
    raw, starts, ends, first = split_words(texts, lower=True)
    last = raw[ends - 1].astype(np.uint32)
    before = np.where(ends - starts > 1, raw[np.maximum(ends - 2, 0)], 0).astype(np.uint32)
    mixed = ((last * np.uint32(257) + before) * np.uint32(2654435761)) >> np.uint32(16)
    return word_hashes(raw, starts, ends), (mixed % np.uint32(CLASSES - 1) + 1).astype(np.uint8), first


def _with_ends(values: np.ndarray, first: np.ndarray, end) -> tuple[np.ndarray, np.ndarray]:
    """The same stretches with ``end`` after each."""
    return np.insert(values, first[1:], end), first + np.arange(len(first))


def _tokens(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    block = B.in_order(block)
    hashes, classes, first = _words(block.column("text"))
    hashes, borders = _with_ends(hashes, first, END_HASH)
    return block, hashes, borders, _with_ends(classes, first, 0)[0]


def _ask(buckets: int):
    def ask(block: pa.Table) -> pa.Table:
        block, hashes, borders, classes = _tokens(block)
        learned = np.repeat(~block.column("held_out").to_numpy(), np.diff(borders))
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        extra = np.zeros(len(keys), dtype=_ASKED)
        extra["count"], extra["class"] = np.bincount(place, weights=learned, minlength=len(keys)), classes[first]
        return B.questions(block.column("block")[0].as_py() if len(block) else 0, keys, extra, buckets, short=False)

    return ask


def _count(bucket: pa.Table, buckets: int) -> pa.Table:
    """Each word's count in the training documents.

    One more row has tokens and distinct words per class, and one the most
    frequent words. Hashes spread those evenly over the buckets, so a few
    times a bucket's share has all that can enter the vocabulary.
    """
    keys, extra = B.joined(bucket.column("keys"), np.uint64), B.joined(bucket.column("extra"), _ASKED)
    distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.bincount(place, weights=extra["count"], minlength=len(distinct))
    of_class = extra["class"][first]
    totals = [np.bincount(of_class, weights=x, minlength=CLASSES).astype(np.int64) for x in (counts, counts > 0)]
    words = np.flatnonzero((counts > 0) & (of_class > 0))
    words = words[np.argsort(-counts[words], kind="stable")][: 4 * VOCABULARY // buckets + 64]
    frequent = np.zeros(len(words), dtype=_FREQUENT)
    frequent["key"], frequent["count"], frequent["class"] = distinct[words], counts[words], of_class[words]
    summary = pa.table(
        {
            "block": pa.array([-1, -1], pa.int64()), "level": pa.array([TOTALS, FREQUENT], pa.int32()),
            "bucket": pa.array([bucket.column("bucket")[0].as_py()] * 2, pa.int64()),
            "found": pa.array([np.concatenate(totals).tobytes(), frequent.tobytes()], pa.binary()),
        }
    )
    return pa.concat_tables([B.answers(bucket, COUNTS, counts.astype("<u8")[place], 8), summary])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = B.joined(batch.column("frequent"), _FREQUENT)
        kinds = {"key": np.int64, "count": np.int64, "class": np.int32}
        yield pa.RecordBatch.from_arrays([pa.array(words[c].astype(kind)) for c, kind in kinds.items()], list(kinds))


def _packed(words: pa.Table) -> np.ndarray:
    out = np.empty(len(words), dtype=_FREQUENT)
    out["key"] = words.column("key").to_numpy().view(np.uint64)
    out["count"], out["class"] = words.column("count").to_numpy(), words.column("class").to_numpy()
    return out


KNOWN = "row_key long, n_tokens long, n_known long, log_counts double, class_totals array<long>, frequent binary"


def _look_up(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Per document the number of known tokens and the sum of log10(count + 0.5); totals and frequent words pass through."""
    if not len(block):
        found = list(zip(replies.column("level").to_pylist(), replies.column("found").to_pylist(), strict=True))
        none = [None] * len(found)
        totals = [np.frombuffer(x, dtype=np.int64).tolist() if level == TOTALS else None for level, x in found]
        columns = [none, none, none, none, totals, [x if level == FREQUENT else None for level, x in found]]
    else:
        block, hashes, borders, _ = _tokens(block)
        counts = B.answer_of(replies, COUNTS, "<u8")[np.unique(hashes, return_inverse=True)[1]]
        n = len(block)
        sums = [np.add.reduceat(x, borders[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(counts + 0.5))]
        columns = [block.column("row_key"), np.diff(borders), *sums, [None] * n, [None] * n]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.binary()]
    names = ["row_key", "n_tokens", "n_known", "log_counts", "class_totals", "frequent"]
    arrays = [c if isinstance(c, pa.ChunkedArray) else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.table(arrays, names=names)


ENTRIES = "row_key long, held_out boolean, entries binary"


def _encode(vocabulary: Vocabulary):
    """Each document as the 16-bit entries of its words and the end token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in portions(batch)):
            hashes, classes, first = _words(part.column("text"))
            entries, borders = _with_ends(vocabulary.entries(hashes, classes), first, 0)
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(2 * borders.astype(np.int64)), pa.py_buffer(entries.astype("<u2"))]
            )
            yield pa.RecordBatch.from_arrays([part.column("row_key"), part.column("held_out"), column.cast(pa.binary())], ["row_key", "held_out", "entries"])

    return encode


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, entries and borders of many documents at a time."""
    keys, entries, sizes, n = [], [], [], 0
    for part in (part for batch in batches for part in portions(batch, "entries")):
        raw, borders = texts_bytes(part.column("entries"))
        keys += part.column("row_key").to_pylist()
        entries.append(raw.view("<u2"))
        sizes.append(np.diff(borders) // 2)
        n += len(entries[-1])
        if n >= GATHER:
            yield keys, np.concatenate(entries), np.append(0, np.cumsum(np.concatenate(sizes)))
            keys, entries, sizes, n = [], [], [], 0
    if keys:
        yield keys, np.concatenate(entries), np.append(0, np.cumsum(np.concatenate(sizes)))


def _learn(flat: np.ndarray, vocabulary: Vocabulary):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = gru.unpack_parameters(flat, CLASSES, words=len(vocabulary.log_sizes))
        trainer, tokens = gru.Trainer(start, borders=vocabulary.borders), 0
        for _, entries, borders in _gathered(batches):
            trainer.learn(gru.in_lanes(entries, gru.in_parts(borders)))
            tokens += len(entries)
        if tokens:
            learned = gru.pack_parameters(trainer.p).astype("<f4").tobytes()
            columns = [pa.array([TaskContext.get().partitionId() % 64], pa.int32()), pa.array([tokens], pa.int64()), pa.array([learned], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["team", "tokens", "learned"])

    return learn


LEARNED = "team int, tokens long, learned binary"


def _average(team: pa.Table) -> pa.Table:
    total, tokens = 0, np.array(team.column("tokens").to_pylist(), dtype=np.int64)
    for n, learned in zip(tokens, team.column("learned"), strict=True):
        total = total + np.frombuffer(learned.as_py(), dtype="<f4").astype(np.float64) * (n / tokens.sum())
    mean = pa.array([np.asarray(total, dtype="<f4").tobytes()], pa.binary())
    return pa.table([team.column("team")[:1].combine_chunks(), pa.array([int(tokens.sum())]), mean], names=team.column_names)


def train(documents: DataFrame, class_tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The network's parameters after one pass over ``row_key, entries``; at most 8 sets of them reach the driver.

    The network starts from the frequencies of classes and words.
    """
    start = gru.new_parameters(CLASSES, words=len(vocabulary.log_sizes))
    start["bias"] = np.log((class_tokens + 0.5) / (class_tokens + 0.5).sum()).astype(np.float32)
    start["word_bias"] = (vocabulary.log_sizes * np.log(10)).astype(np.float32)
    flat = gru.pack_parameters(start)
    early = F.pmod("row_key", F.lit(4)) == 0
    for some in (documents.where(early), documents.where(~early)):
        learned = staged(some.mapInArrow(_learn(flat, vocabulary), LEARNED), "learned")
        teams = learned.groupBy("team").applyInArrow(_average, LEARNED).withColumn("team", F.col("team") % 8)
        teams = teams.groupBy("team").applyInArrow(_average, LEARNED).toArrow()
        if len(teams):
            flat = np.frombuffer(_average(teams).column("learned")[0].as_py(), dtype="<f4")
    return flat


def _score(flat: np.ndarray, vocabulary: Vocabulary):
    """log10-probability of each document, but for its words' own counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = gru.unpack_parameters(flat, CLASSES, words=len(vocabulary.log_sizes))
        for keys, entries, borders in _gathered(batches):
            found = gru.score(parameters, gru.in_lanes(entries, borders), vocabulary.borders) / np.log(10)
            found -= np.add.reduceat(vocabulary.log_sizes[entries], borders[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found)], ["row_key", "log_entries"])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``doc_id, text, held_out``.

    Documents with ``held_out`` false are learned from. Words are compared
    with A-Z in lower case, and each text is followed by one end token; a
    NULL text has only that. ``base_score`` is the log10-probability under
    smoothed word frequencies alone, ``score`` that under the whole model.
    """
    n = B.count_blocks(docs)
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select("doc_id", key.alias("row_key"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    texts = keyed.select(F.pmod("row_key", F.lit(n)).alias("block"), "row_key", "text", "held_out").groupBy("block")
    replies = texts.applyInArrow(_ask(n), B.QUESTION).groupBy("bucket").applyInArrow(lambda bucket: _count(bucket, n), B.ANSWER)
    known = staged(texts.cogroup(replies.groupBy("block")).applyInArrow(_look_up, KNOWN), "known")

    sums = known.where("class_totals is not null").select(F.posexplode("class_totals").alias("at", "n")).groupBy("at").sum("n")
    totals = np.zeros(2 * CLASSES, dtype=np.int64)
    for at, count in sums.collect():  # two numbers per class
        totals[at] = count
    tokens, distinct = totals[:CLASSES], totals[CLASSES:]
    frequent = known.where("frequent is not null").select("frequent").mapInArrow(_unpacked, "key long, count long, class int")
    frequent = frequent.orderBy(F.desc("count"), "key").limit(VOCABULARY).toArrow()
    vocabulary = _vocabulary(_packed(frequent), tokens, distinct)
    base = float(np.log10(tokens.sum() + 0.5 * (distinct.sum() + 1)))

    encoded = staged(keyed.select("row_key", "held_out", "text").mapInArrow(_encode(vocabulary), ENTRIES), "entries")
    parameters = train(encoded.where(~F.col("held_out")).select("row_key", "entries"), tokens, vocabulary)
    scores = encoded.select("row_key", "entries").mapInArrow(_score(parameters, vocabulary), "row_key long, log_entries double")
    per_text = known.where("row_key is not null").dropDuplicates(["row_key"])
    return (
        keyed.select("doc_id", "held_out", "row_key").join(per_text, "row_key")
        .join(scores.dropDuplicates(["row_key"]), "row_key")
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens.sum())).alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * base).alias("base_score"),
            (F.col("log_counts") + F.col("log_entries")).alias("score"),
        )
    )


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; every fifth, by a checksum of its id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
