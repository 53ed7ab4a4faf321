"""Hashes of words and windows, and the number of arrays that blocks of a corpus send to each other."""

import random

import pyarrow as pa
import pytest

from indemnity.llm.blocks import blocks_for
from indemnity.llm.text_arrays import hashed_words


def thue_morse(n: int, letters: str) -> str:
    """Made up to collide: hashes that add up powers modulo 2^64 can't tell it from the same with letters exchanged."""
    return "".join(letters[i.bit_count() % 2] for i in range(n))


def test_words_made_to_collide_are_told_apart():
    words = hashed_words(pa.array([thue_morse(1024, "ab"), thue_morse(1024, "ba")])).hashes
    assert words[0] != words[1]
    texts = hashed_words(pa.array([" ".join(thue_morse(1024, "ab")), " ".join(thue_morse(1024, "ba"))]))
    first, second = texts.windows(1024)[1]
    assert first != second


@pytest.mark.parametrize("size", [1, 2, 5, 7, 50])
def test_equal_windows_have_equal_hashes_and_others_do_not(size):
    rng = random.Random(size)
    some = ["a", "b", "é", "a" * 8, "a" * 9, "a" * 16, "b" * 17, "aaaaaaaab", " "]
    texts = [" ".join(rng.choices(some[: rng.choice([1, 2, 9])], k=rng.randrange(120))) for _ in range(60)] + [None, "", " \n"]
    starts, hashes = hashed_words(pa.array(texts)).windows(size)
    split = [[w for w in (t or "").replace("\n", " ").split(" ") if w] for t in texts]
    windows = [tuple(words[i : i + size]) for words in split for i in range(len(words) - size + 1)]
    assert len(starts) == len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes.tolist())) == len(set(zip(windows, hashes.tolist(), strict=True)))


def test_short_texts_as_a_whole():
    words = hashed_words(pa.array(["a", "a b", "b a", "a b", "a a", "a b c d", "", "a b c"]))
    found = words.whole(words.counts.nonzero()[0]).tolist()
    assert found[1] == found[3] and len(set(found)) == 6


def test_arrays_between_blocks_grow_like_the_corpus():
    sizes = [10**9 * 4**i for i in range(2, 6)]  # 16 GB to 1 TB
    arrays = [blocks_for(size) ** 2 for size in sizes]
    assert all(3.9 < b / a < 4.1 for a, b in zip(arrays, arrays[1:], strict=False))
    assert blocks_for(0) == 1
