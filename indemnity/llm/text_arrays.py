"""Words of many texts as numpy arrays of 64-bit hashes.

A text column's UTF-8 bytes lie end to end in one Arrow buffer. White space
is ASCII, so word borders can be found in the bytes, and words are hashed
eight bytes at a time. The hash of a window of consecutive words comes from
those of two windows of half its length. All parts are mixed before they are
put together: plain sums of powers would give some long words, and some long
windows, the same hash for certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # hashed at a time, as that takes many times the memory of the text


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def followed(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of what ``before`` and then ``after`` stand for."""
    return scramble(before * np.uint64(0x9E3779B97F4A7C15) + after)


@dataclass
class Words:
    hashes: np.ndarray  # one per word, all texts end to end
    first: np.ndarray  # where each text's words start, and the end of the last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a window of ``size`` words of one text starts, and the windows' hashes."""
        n = len(self.hashes)
        room = np.repeat(self.first[1:], self.counts) - np.arange(n) >= size
        starts, hashes, length = np.flatnonzero(room), self.hashes, 1
        while length < size:
            step = min(length, size - length)
            hashes, length = followed(hashes[:-step], hashes[step:]), length + step
        return starts, hashes[starts]

    def whole(self, texts: np.ndarray) -> np.ndarray:
        """Hashes of all words of each of the numbered ``texts``, for texts of few words."""
        counts = self.counts[texts]
        out = counts.astype(np.uint64)
        for n in range(counts.max(initial=0)):
            longer = counts > n
            out[longer] = followed(out[longer], self.hashes[self.first[texts[longer]] + n])
        return out


def texts_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts (or byte strings) end to end and their ``len(texts) + 1`` borders; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[borders[0] : borders[-1]], borders - borders[0]


def portions(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has at most ``most`` bytes of text, or a single row."""
    borders, start = texts_bytes(batch.column(column))[1], 0
    while start < len(batch):
        end = max(int(np.searchsorted(borders, borders[start] + most, side="right")) - 1, start + 1)
        yield batch.slice(start, end - start)
        start = end


def word_borders(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word reaches over a text's border."""
    n = len(raw)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    before, after = np.empty(n, dtype=bool), np.empty(n, dtype=bool)
    before[0], before[1:] = True, ~inside[:-1]
    after[-1], after[:-1] = True, ~inside[1:]
    cuts = borders[:-1][np.diff(borders) > 0]
    before[cuts] = True
    after[cuts[cuts > 0] - 1] = True
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def _hashed_bytes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``raw[start:end]`` for each pair of ``starts`` and ``ends``, none of them empty."""
    padded = np.append(raw, np.zeros(8, dtype=np.uint8))
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded, strides=(1,))  # from every byte on
    groups = (ends - starts + 7) // 8
    first = np.cumsum(groups) - groups
    nth = np.arange(groups.sum()) - np.repeat(first, groups)
    begins = np.repeat(starts, groups) + 8 * nth
    unused = 8 - np.minimum(np.repeat(ends, groups) - begins, 8)
    own = eights[begins] & (np.uint64(2**64 - 1) >> (8 * unused).astype(np.uint64))
    mixed = scramble(own + scramble(nth.astype(np.uint64) + np.uint64(1)))
    return scramble(np.add.reduceat(mixed, first) + (ends - starts).astype(np.uint64))


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + PIECE_BYTES, side="right")), at + 1)
        out[at:to] = _hashed_bytes(raw[low : ends[to - 1]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def split_words(texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, start and end byte of every word, and where each text's words start."""
    raw, borders = texts_bytes(texts)
    starts, ends = word_borders(raw, borders)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    return raw, starts, ends, np.searchsorted(starts, borders)


def hashed_words(texts, lower: bool = False) -> Words:
    """Hashes of the words of an Arrow string array, with A-Z lower-cased on request."""
    raw, starts, ends, first = split_words(texts, lower)
    return Words(word_hashes(raw, starts, ends), first)
