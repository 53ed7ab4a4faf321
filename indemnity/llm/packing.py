"""Packing tokenized documents into training sequences of fixed length.

Each task tokenizes its documents and keeps a fixed number of windows open.
A document's ids go to the open window they fill best. If they fit nowhere,
the fullest window is topped up with their beginning and emitted, and the
rest is placed in turn, so emitted windows carry no padding. What is still
open at the end of a task is merged with the leftovers of other tasks in the
same way; only the last window of each merge is padded.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indemnity.llm.common import read_table, staged
from indemnity.llm.text_arrays import portions

LENGTH = 2048
OPEN_WINDOWS = 32
END_ID = 1
MERGE_TOKENS = 4_000_000  # of leftovers that one merge takes
BATCH_BYTES = 1 << 20  # of text turned into Python strings at a time
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


# How a byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class DocumentTokenizer:
    """Ids of whole texts by the byte-level vocabulary in ``path``, a JSON file, each followed by the end id.

    If the same vocabulary lies beside it as ranks (``.tiktoken``), these are
    used, as that takes a quarter of the time for the same ids. Only texts with very
    long runs of white space, which that way can't split, go the slow one.
    Special tokens of the vocabulary keep their own ids where a text spells
    them out.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps all cores busy already
        self.tokenizer = Tokenizer.from_file(path)
        self.fast, ranks_path = None, os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks_path):
            with open(ranks_path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
            self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all") if self.fast else None
        except ValueError:
            ids = None
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(ids, dtype="<u4"), np.array([END_ID], dtype="<u4"))


class Packer:
    """Best-fit packing into at most ``windows`` open sequences of ``length`` ids."""

    def __init__(self, first_sequence: int, length: int = LENGTH, windows: int = OPEN_WINDOWS):
        self.next, self.length, self.windows = first_sequence, length, windows
        self.open: list[tuple[int, list[tuple]]] = []  # (ids so far, pieces)

    def add(self, doc, start: int, ids: np.ndarray, doc_tokens: int) -> Iterator[tuple]:
        """Place a piece; yield the pieces of each window that got full."""
        while len(ids):
            room = [self.length - used for used, _ in self.open]
            fits = [r for r in room if r >= len(ids)]
            if fits:
                at, take = room.index(min(fits)), len(ids)
            elif len(self.open) < self.windows:
                self.open.append((0, []))
                at, take = len(self.open) - 1, min(len(ids), self.length)
            else:
                at = room.index(min(room))
                take = room[at]
            used, pieces = self.open[at]
            pieces.append((doc, start, ids[:take], doc_tokens, used))
            self.open[at] = (used + take, pieces)
            start, ids = start + take, ids[take:]
            if used + take == self.length:
                yield from self._emit(self.open.pop(at)[1])

    def _emit(self, pieces: list[tuple], with_ids: bool = False) -> Iterator[tuple]:
        number, self.next = self.next, self.next + 1
        for doc, start, ids, doc_tokens, offset in pieces:
            raw = ids.tobytes()
            yield doc, start, len(ids), zlib.crc32(raw), doc_tokens, number, offset, raw if with_ids else None

    def close(self, with_ids: bool) -> Iterator[tuple]:
        for _, pieces in self.open:
            yield from self._emit(pieces, with_ids)
        self.open = []


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds, out = [pa.int64()] * 7 + [pa.binary()], []
    for row in rows:
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out, kinds)
            out = []
    if out:
        yield _batch(out, kinds)


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=_FIELDS)


def _pack_texts(tokenizer_path: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = DocumentTokenizer(tokenizer_path), Packer(TaskContext.get().partitionId() << 36)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in portions(batch, most=BATCH_BYTES):
                    for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                        ids = tokenizer.encode(text or "")
                        yield from packer.add(doc, 0, ids, len(ids))
            yield from packer.close(with_ids=True)

        yield from _batches(rows())

    return pack


def _merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the leftover pieces of a group; a single window stays open, so at most one is padded."""

    def rows() -> Iterator[tuple]:
        group, packer = None, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("merge", "doc_id", "start", "ids", "doc_tokens")]
            for number, doc, start, ids, doc_tokens in zip(*columns, strict=True):
                if number != group:
                    if packer:
                        yield from packer.close(with_ids=False)
                    group, packer = number, Packer(-1 - ((number + 1) << 36), windows=1)
                yield from packer.add(doc, start, np.frombuffer(ids, dtype="<u4"), doc_tokens)
        if packer:
            yield from packer.close(with_ids=False)

    yield from _batches(rows())


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of ``doc_id, text``: which ids of the document lie where in which sequence.

    Every id of every row is in exactly one piece, a NULL or empty text has
    only the end id. ``start`` and ``doc_tokens`` are in ids of the document,
    ``offset`` is the place in the sequence. Rows with equal or NULL ids are
    packed like any others.
    """
    packed = staged(docs.select("doc_id", "text").mapInArrow(_pack_texts(tokenizer_path), PIECES), "packed")
    left = packed.where("ids is not null")
    merges = (left.agg(F.sum("length")).first()[0] or 0) // MERGE_TOKENS + 1
    groups = left.withColumn("merge", F.pmod(F.xxhash64("sequence_id"), F.lit(merges)))
    groups = groups.repartition("merge").sortWithinPartitions("merge", "sequence_id", "offset")
    merged = groups.select("merge", "doc_id", "start", "ids", "doc_tokens").mapInArrow(_merge_leftovers, PIECES)
    return packed.where("ids is null").unionByName(merged).drop("ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack(read_table(spark, folder, "documents"), default_tokenizer())
