"""Removing passages that stand in an earlier document too, by doubling window lengths.

Short windows of words are looked up in the whole corpus first. Only where
windows are repeated are they extended to twice the length and looked up
again, until the wanted length is reached or nothing is left. A window of
length n can be repeated only if its first and its last half are, so nothing
is lost, and each level has fewer candidates than the one before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm import blocks as B
from indemnity.llm.common import read_table
from indemnity.llm.text_arrays import Words, hashed_words

WINDOW = 50
SHORTEST = 20
LAST = np.iinfo(np.int64).max  # stands for a NULL id
RESULT = "doc_id long, n_words long, n_removed long, kept string"


def level_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Two or more window lengths from short to ``window``, each at most twice the one before."""
    out = [window]
    while len(out) < 2 or out[0] // 2 >= shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _survivors(words: Words, lengths: list[int], replies: pa.Table | None, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``lengths[level]`` whose shorter parts are all repeated."""
    starts, hashes = words.windows(lengths[0])
    for below in range(level):
        repeated = np.zeros(len(words.hashes) + 1, dtype=bool)
        repeated[starts] = B.answer_of(replies, below)[B.counted(hashes)[1]] > 0
        starts, hashes = words.windows(lengths[below + 1])
        keep = repeated[starts] & repeated[starts + lengths[below + 1] - lengths[below]]
        starts, hashes = starts[keep], hashes[keep]
    return starts, hashes


def _doc_numbers(block: pa.Table, words: Words, starts: np.ndarray) -> np.ndarray:
    ids = block.column("doc_id").fill_null(LAST).to_numpy()
    return ids[words.owner()[starts]]


def _ask_repeated(buckets: int, lengths: list[int], level: int):
    def ask(block: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        words = hashed_words(B.in_order(block).column("text"))
        keys, _, counts = B.counted(_survivors(words, lengths, replies, level)[1])
        return B.questions(block.column("block")[0].as_py() if len(block) else 0, keys, counts, buckets, short=True)

    return ask


def _ask_first(buckets: int, lengths: list[int]):
    def ask(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = B.in_order(block)
        words = hashed_words(block.column("text"))
        starts, hashes = _survivors(words, lengths, replies, len(lengths) - 1)
        keys, first = _smallest(hashes, _doc_numbers(block, words, starts))
        return B.questions(block.column("block")[0].as_py() if len(block) else 0, keys, first, buckets, short=False)

    return ask


def _smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the smallest document of each."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], docs[new]


def _earlier_elsewhere(level: int):
    def answer(bucket: pa.Table) -> pa.Table:
        keys, docs = B.joined(bucket.column("keys"), np.uint64), B.joined(bucket.column("extra"), np.int64)
        distinct, smallest = _smallest(keys, docs)
        return B.answers(bucket, level, smallest[np.searchsorted(distinct, keys)] < docs, 8)

    return answer


def _cut(lengths: list[int]):
    top = len(lengths) - 1

    def cut(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = B.in_order(block)
        words = hashed_words(block.column("text"))
        starts, hashes = _survivors(words, lengths, replies, top)
        docs = _doc_numbers(block, words, starts)
        keys, first = _smallest(hashes, docs)
        place = np.searchsorted(keys, hashes)
        known = (B.answer_of(replies, top)[place] > 0) | (first[place] < docs) if len(keys) else np.zeros(0, dtype=bool)
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        np.add.at(edges, starts[known], 1)
        np.add.at(edges, starts[known] + lengths[-1], -1)
        keep = np.cumsum(edges)[:-1] == 0
        kept, removed = [], []
        for i, text in enumerate(block.column("text").cast(pa.large_binary()).to_pylist()):
            mask = keep[words.first[i] : words.first[i + 1]]
            own = (text or b"").split()
            removed.append(len(own) - int(mask.sum()))
            kept.append(b" ".join([w for w, k in zip(own, mask.tolist(), strict=True) if k] if removed[-1] else own))
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "n_words": pa.array(words.counts.astype(np.int64)),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    return cut


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``doc_id, text``.

    A word is removed if a window of ``window`` words around it also starts
    in a document with a smaller id; repeats within one document, or between
    rows with the same id, stay. Windows are judged on the input. ``kept``
    has the remaining words, joined by single spaces. NULL texts have no
    words, and NULL ids count as larger than all others.
    """
    lengths, n = level_lengths(window), B.count_blocks(docs)
    texts = B.in_blocks(docs, n).groupBy("block")
    replies = B.how_frequent(texts.applyInArrow(_asked_alone(n, lengths), B.QUESTION), 0)
    for level in range(1, len(lengths) - 1):
        asked = texts.cogroup(replies.groupBy("block")).applyInArrow(_ask_repeated(n, lengths, level), B.QUESTION)
        replies = replies.unionByName(B.how_frequent(asked, level))
    asked = texts.cogroup(replies.groupBy("block")).applyInArrow(_ask_first(n, lengths), B.QUESTION)
    firsts = asked.groupBy("bucket").applyInArrow(_earlier_elsewhere(len(lengths) - 1), B.ANSWER)
    return texts.cogroup(replies.unionByName(firsts).groupBy("block")).applyInArrow(_cut(lengths), RESULT)


def _asked_alone(buckets: int, lengths: list[int]):
    ask = _ask_repeated(buckets, lengths, 0)
    return lambda block: ask(block)


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its passages of 50 words that an earlier document has."""
    done = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
