"""Fill-in-the-middle training examples, cut at token borders.

A document is cut into prefix, middle and suffix, which are put in another
order behind marks, so that a model learns to write what lies between two
given ends. Cuts fall on token borders. A token is a word with the white space
in front of it; white space that no word follows is a token too.

To count tokens and find cuts, a rolling hash splits each text into chunks at
places that depend on nearby bytes only. Passages that texts share so give
the same chunks. A chunk is summed up by its number of words, its length and
what it begins and ends with. Summaries are remembered under the chunk's
whole content, so a shared chunk is analysed once and two different chunks
are never taken for each other. The running totals of the summaries lead to
the chunk that holds a cut, and only that chunk is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indemnity.llm.common import fresh, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
INFILL_PERCENT = 50  # of documents that are cut; the others stay plain
SUFFIX_FIRST_PERCENT = 80  # of the documents that are cut

WINDOW = 16  # bytes that decide whether a chunk ends behind them
LEAST_CHUNK, MOST_CHUNK = 256, 16_384
_ENDS_CHUNK = np.uint32((1 << 32) // 1024)  # hashes below end a chunk, one in 1024
_STEP = 1 << 20  # bytes hashed at a time
_MULTIPLIER = 0x9E3779B1
CACHE_BYTES = 32 << 20  # of chunks remembered by a task

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_INNER_BYTES = bytes(range(0x80, 0xC0))  # of UTF-8 characters with more than one byte


def _chunk_ends(raw: bytes) -> Iterator[int]:
    """Where the chunks of ``raw`` end; the last end is its length."""
    data, start = np.frombuffer(raw, dtype=np.uint8), 0
    for low in range(0, len(raw), _STEP):
        first = max(low - WINDOW + 1, 0)
        rolling, reach = data[first : low + _STEP].astype(np.uint32) + np.uint32(1), 1
        while reach < WINDOW:  # a window's hash is made of the hashes of its halves
            rolling[reach:] += rolling[:-reach] * np.uint32(pow(_MULTIPLIER, reach, 1 << 32))
            reach *= 2
        places = np.flatnonzero(rolling < _ENDS_CHUNK) + first + 1
        places = places[places > low]
        while True:
            at = int(np.searchsorted(places, start + LEAST_CHUNK))
            end = min(int(places[at]) if at < len(places) else low + _STEP + MOST_CHUNK, start + MOST_CHUNK)
            if end > min(low + _STEP, len(raw)):
                break
            yield end
            start = end
    if start < len(raw) or not raw:
        yield len(raw)


class Summary(NamedTuple):
    words: int
    chars: int
    starts_in_word: bool
    ends_in_word: bool


def _summary(chunk: bytes) -> Summary:
    chars = len(chunk.translate(None, _INNER_BYTES))
    return Summary(len(chunk.split()), chars, chunk[:1] not in _SPACES, bool(chunk) and chunk[-1] not in _SPACES)


class TokenCutter:
    """Counts the tokens of texts and finds where the n-th one ends."""

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self.known: dict[bytes, Summary] = {}
        self.room = self.cache_bytes = cache_bytes

    def _summed_up(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if len(chunk) > self.room:
                self.known, self.room = {}, self.cache_bytes
            found = self.known[chunk] = _summary(chunk)
            self.room -= len(chunk)
        return found

    def cut(self, text: bytes, first: int, second: int) -> tuple[int, int, int]:
        """The number n of tokens, and the characters before and between two cuts.

        The cuts lie behind ``first % (n + 1)`` and ``second % (n + 1)`` tokens,
        the smaller one first.
        """
        ends = list(_chunk_ends(text))
        starts = [0, *ends[:-1]]
        chunks = [self._summed_up(text[a:b]) for a, b in zip(starts, ends, strict=True)]
        # A word is counted in the chunk that holds the space behind it.
        open_before = [False, *(c.ends_in_word for c in chunks[:-1])]
        closes_first = [was_open and not c.starts_in_word for was_open, c in zip(open_before, chunks, strict=True)]
        closed = list(accumulate(c.words - c.ends_in_word + first for c, first in zip(chunks, closes_first, strict=True)))
        chars = [0, *accumulate(c.chars for c in chunks)]
        n = closed[-1] + bool(text)  # the last word, or the space behind it

        def place(tokens: int) -> int:
            if tokens == 0:
                return 0
            if tokens > closed[-1]:
                return chars[-1]
            at = bisect_left(closed, tokens)
            inside = tokens - (closed[at - 1] if at else 0) - closes_first[at]
            if inside == 0:
                return chars[at]
            chunk = text[starts[at] : ends[at]]
            end = next(islice(_WORD.finditer(chunk), inside - 1, None)).end()
            return chars[at] + len(chunk[:end].translate(None, _INNER_BYTES))

        low, high = sorted((first % (n + 1), second % (n + 1)))
        before = place(low)
        return n, before, place(high) - before


_CUT = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")])


@F.arrow_udf(_CUT)
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    cutter = TokenCutter()
    for texts, first, second in batches:
        rows = zip(texts.cast(pa.large_binary()), first.to_pylist(), second.to_pylist(), strict=True)
        found = [cutter.cut(text.as_py() or b"", a, b) for text, a, b in rows]
        columns = zip(*found, strict=True) if found else [[]] * 3
        yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _CUT.names)


def infill(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = SEED) -> tuple[DataFrame, str]:
    """Add a struct column with each document's training example; return the frame and that column's name.

    The struct holds ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text itself, without
    cuts. Form and cuts depend on ``seed`` and the row's key only, a NULL key
    counting as empty, so reruns agree and rows with equal keys are treated
    alike. A NULL text is an empty one. Empty texts and texts that contain a
    mark stay plain, so every output can be turned back into its text.
    """
    name, drawn, cut = fresh(docs, "infilled", "drawn", "cut")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    numbers = F.transform(F.array(*[F.lit(8 * i + 1) for i in range(4)]), lambda at: F.conv(F.substr(digest, at, F.lit(8)), 16, 10).cast("long"))
    full = F.coalesce(F.col(text), F.lit(""))
    prepared = docs.withColumn(drawn, numbers)
    prepared = prepared.withColumn(cut, _cuts(F.col(text), F.col(drawn)[0], F.col(drawn)[1]))

    marked = F.contains(full, F.lit(PREFIX)) | F.contains(full, F.lit(SUFFIX)) | F.contains(full, F.lit(MIDDLE))
    plain = (full == "") | marked | (F.col(drawn)[2] % 100 >= INFILL_PERCENT)
    form = F.when(plain, "plain").when(F.col(drawn)[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    before, between = F.col(cut)["prefix_chars"].cast("int"), F.col(cut)["middle_chars"].cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr(full, F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substr(full, before + 1, between))
    suffix = F.concat(F.lit(SUFFIX), F.substr(full, before + between + 1))
    output = F.when(form == "plain", full).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    example = F.struct(
        F.col(cut)["n"].alias("n"),
        form.alias("form"),
        F.when(form != "plain", F.col(cut)["prefix_chars"]).alias("prefix_chars"),
        F.when(form != "plain", F.col(cut)["middle_chars"]).alias("middle_chars"),
        output.alias("output"),
    )
    return prepared.select(*docs.columns, example.alias(name)), name


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing lies before the first mark
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def infilled_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    examples, name = infill(read_table(spark, folder, "documents").select("doc_id", "text"))
    return examples.select(
        "doc_id",
        *[f"{name}.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2(F.col(name)["output"], 256).alias("output_sha256"),
        F.sha2(restored(F.col(name)["output"], F.col(name)["form"]), 256).alias("restored_sha256"),
    )
