"""Asking how often hashes occur in the whole corpus, block by block.

Words, shingles and windows are too many to be rows of their own. So
documents are dealt to blocks of some megabytes. Each block asks about its
distinct hashes in packed arrays, one per bucket of the hash range; a bucket
sees every block's question, counts, and answers in the order of the
question. A hash that occurs in a third of all documents is asked once per
block, so no bucket is overrun by it.

There are as many buckets as blocks, and every block asks every bucket. So
that the arrays don't shrink to a few hashes each as the corpus grows, blocks
grow with the square root of its size; the number of arrays then grows like
the corpus itself.

The blocks are read again for every question. Spark shuffles the texts once
per query and reuses that exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BYTES, MOST_BYTES = 4 << 20, 128 << 20  # of a block's texts; a task takes some 15 times that
ARRAY_BYTES = 6 << 10  # of text for each array that a block sends: about a thousand words
QUESTION = "bucket long, block long, keys binary, extra binary"
ANSWER = "block long, level int, bucket long, found binary"


def blocks_for(size: int) -> int:
    """How many blocks ``size`` bytes of text make."""
    return size // min(max(math.isqrt(size * ARRAY_BYTES), LEAST_BYTES), MOST_BYTES) + 1


def count_blocks(docs: DataFrame) -> int:
    return blocks_for(int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0))


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``block, row_key, doc_id, text``; ``row_key`` is a hash of id and text."""
    key = F.xxhash64("doc_id", "text")
    return docs.select(F.pmod(key, F.lit(blocks)).alias("block"), key.alias("row_key"), "doc_id", "text")


def in_order(block: pa.Table) -> pa.Table:
    """The block's rows in the same order whenever it is read."""
    return block.take(np.argsort(block.column("row_key").to_numpy(), kind="stable"))


def questions(block: int, keys: np.ndarray, extra: np.ndarray, buckets: int, short: bool) -> pa.Table:
    """Split ascending ``keys`` by hash range; ``short`` sends only their lower half.

    The range already fixes the upper bits, so short keys still tell apart
    2^32 hashes per bucket. That suits filters, where a rare mix-up costs
    some work but no result.
    """
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket)) + 1 if len(keys) else np.zeros(0, dtype=np.int64)
    starts = np.concatenate([[0], cuts]) if len(keys) else cuts
    ends = np.append(cuts, len(keys)) if len(keys) else cuts
    sent = keys.astype(np.uint32) if short else keys
    return pa.table(
        {
            "bucket": pa.array(bucket[starts].astype(np.int64)),
            "block": pa.array(np.full(len(starts), block, dtype=np.int64)),
            "keys": pa.array([sent[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            "extra": pa.array([extra[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        }
    )


def joined(column, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def answers(bucket: pa.Table, level: int, found: np.ndarray, key_bytes: int) -> pa.Table:
    """``found`` (one item per key, in the order of the bucket's rows) as one answer per block."""
    sizes = np.array([len(k) for k in bucket.column("keys").to_pylist()], dtype=np.int64) // key_bytes * found.itemsize
    ends = np.cumsum(sizes)
    raw = found.tobytes()
    return pa.table(
        {
            "block": bucket.column("block"),
            "level": pa.array(np.full(len(sizes), level, dtype=np.int32)),
            "bucket": bucket.column("bucket"),
            "found": pa.array([raw[e - n : e] for e, n in zip(ends, sizes, strict=True)], pa.binary()),
        }
    )


def answer_of(replies: pa.Table, level: int, dtype=np.uint8) -> np.ndarray:
    """A level's answers for one block, in the order of its keys."""
    mine = replies.filter(pc.equal(replies.column("level"), level)).sort_by("bucket")
    return joined(mine.column("found"), dtype)


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for a count of one, else growing with the logarithm of the count."""
    return np.minimum(np.ceil(4 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)


def how_frequent(asked: DataFrame, level: int) -> DataFrame:
    """Answer questions with short keys and 16-bit counts by the class of each key's total count."""

    def count(bucket: pa.Table) -> pa.Table:
        keys, counts = joined(bucket.column("keys"), np.uint32), joined(bucket.column("extra"), np.uint16)
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, weights=counts, minlength=len(distinct))
        return answers(bucket, level, frequency_class(totals)[place], 4)

    return asked.groupBy("bucket").applyInArrow(count, ANSWER)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the place of each value among them, and 16-bit counts."""
    distinct, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return distinct, place, np.minimum(counts, 65535).astype(np.uint16)
