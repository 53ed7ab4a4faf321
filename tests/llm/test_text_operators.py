"""Corpus operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from indemnity.llm import exact_dedup, host_quality, line_dedup, ngram_join, substring_dedup, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


# made up: copies, near copies, shared passages, odd characters, empty and missing values
TEXTS = [
    (1, sentence(0, 80)),
    (2, sentence(0, 80)),
    (3, sentence(0, 79) + " changed"),
    (4, sentence(500, 30) + "\n" + sentence(10, 60) + "\n" + sentence(900, 20)),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "Three Little words"),
    (9, "three little WORDS"),
    (10, "été | été\n\n#tag & more here\n" * 12),
    (11, "été | été\n\n#tag & more here\n" * 12),
    (12, sentence(2000, 60) + "\r\n" + sentence(2000, 60)),
    (13, sentence(3000, 4000)),
    (None, sentence(0, 80)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if (i or 0) % 3 else None, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality string").repartition(3)


def test_exact_copies_match_grouping(docs):
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[t or ""].append(i)
    want = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, keep, len(ids), i == keep, sha) for i in ids}
    assert {tuple(r) for r in exact_dedup.find_copies(docs).collect()} == want


def test_exact_copies_survive_a_full_trie(spark):
    rows = [(i, f"{'ab'[i % 2]}{i % 40:03d}" + "x" * 200) for i in range(200)]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string"), trie_bytes=500).collect()
    assert len(found) == 200
    assert all(r.group_size == 5 and r.keep_id == 160 + r.doc_id % 40 for r in found)


def test_trie_keeps_prefixes_apart():
    trie = exact_dedup.PatriciaTrie()
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b", "é".encode(), b"abcdef"]
    for i, key in enumerate(keys):
        trie.place(key).value = i
    assert dict(trie.items()) == {k: i for i, k in enumerate(keys)}
    shed = dict(trie.shed())
    assert shed == {k: i for i, k in enumerate(keys) if k.startswith(b"a")}
    assert trie.place(b"abx") is None and trie.place(b"a") is None and trie.place(b"b").value == 5


def passages(texts, window):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in texts}
    order = sorted(words, key=lambda i: (i is None, i))
    for i in order:
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] != i:
                keep[k : k + window] = [False] * window
        out[i] = (len(w), keep.count(False), " ".join(x for x, y in zip(w, keep, strict=True) if y))
    return out


@pytest.mark.parametrize("window", [50, 7, 90])
def test_repeated_passages_match_brute_force(docs, window):
    found = substring_dedup.without_repeated_passages(docs, window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == passages(TEXTS, window)


def test_window_lengths_at_most_double():
    for window in (1, 20, 50, 100, 333):
        lengths = substring_dedup.level_lengths(window)
        assert lengths[-1] == window and all(b <= 2 * a for a, b in zip(lengths, lengths[1:], strict=False))


def shingles(text):
    w = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def near_groups(texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
                if linked and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    texts = [(i, t) for i, t in TEXTS if i is not None]
    texts += [(100 + i, sentence(5000 + 2 * i, 60)) for i in range(12)]  # a chain: only neighbours are alike
    texts += [(200 + i, sentence(7000, 50 + i) + f" own{i} end") for i in range(10)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = ngram_join.near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(texts)
    kept = {r.doc_id for r in ngram_join.keep_one_of_each(df).collect()}
    assert kept == {i for i, (n, root) in near_groups(texts).items() if n == 0 or root == i}


def test_one_row_stays_where_ids_are_missing_or_repeat(spark):
    copies, others, third = sentence(0, 60), sentence(500, 60), sentence(900, 60)
    rows = [(None, copies, "b"), (None, copies, "a"), (None, copies + " end", "c")]
    rows += [(7, others, "b"), (7, others, "a"), (7, others + " end", "a"), (None, others, "a"), (7, third, "a")]
    rows += [(9, "", "a"), (9, "", "a"), (None, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = [tuple(r) for r in ngram_join.keep_one_of_each(df).collect()]
    assert sorted(t.split()[0] for _, t, _ in kept if t) == ["w0", "w500", "w900"]
    assert {i for i, t, _ in kept if t and t.startswith("w500")} == {7}
    assert all(source != "b" for _, t, source in kept if t)
    assert sum(not t for _, t, _ in kept) == 3


def lines_left(texts, min_words):
    places, seen, drop = [], {}, defaultdict(set)
    for i, text in sorted(((i, t) for i, t in texts if t is not None), key=lambda x: (x[0] is None, x[0])):
        lines = [(k, x) for k, x in enumerate(text.split("\n")) if WORD.search(x)]
        for a in range(len(lines)):
            total = 0
            for b in range(a, len(lines)):
                total += len(WORD.findall(lines[b][1]))
                if total >= min_words:
                    places.append((i, lines[a][0], lines[b][0], tuple(x for _, x in lines[a : b + 1])))
    for i, start, end, run in places:
        if run in seen:
            drop[i] |= set(range(start, end + 1))
        seen.setdefault(run, i)
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in drop[i]) for i, t in texts}


@pytest.mark.parametrize("min_words", [50, 5])
def test_repeated_lines_match_brute_force(docs, min_words):
    found = line_dedup.without_repeats(docs, min_words)
    assert found.columns[:-1] == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == lines_left(TEXTS, min_words)


def test_repeated_lines_go_up_to_the_end_of_the_run(spark):
    passage = sentence(0, 60) + "\n" + sentence(100, 40)
    texts = [(1, passage), (2, passage), (3, "before\n" + passage + "\nafter")]
    rng = random.Random(4)
    pool = [sentence(1000 * k, rng.choice([1, 4, 20, 45, 70])) for k in range(8)]
    for i in range(10, 60):
        at = rng.randrange(6)
        own = [sentence(10_000 * i, 3)] * rng.randrange(2)
        texts.append((i, "\n".join(pool[at : at + rng.randrange(1, 6)] + own + rng.choices(pool, k=rng.randrange(4)))))
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in line_dedup.without_repeats(df).collect()}
    assert (left[2], left[3]) == ("", "before\nafter")
    assert left == lines_left(texts, 50)


def test_quality_signals_match_brute_force(docs):
    judged, name = host_quality.judge(docs)
    assert "quality" in judged.columns and name != "quality"
    for r in judged.collect():
        text, q = r.text or "", r[name]
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(q)[:6] == want
        assert not (q.kept and failed)


def test_host_of_failures_is_rejected_and_small_hosts_are_shrunk(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("tiny", True)] * 1
    rows += [(f"good{h}", k == 0) for h in range(20) for k in range(50)]
    verdicts = {r.host: r for r in host_quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert verdicts["bad"].host_failed
    assert not any(v.host_failed for h, v in verdicts.items() if h.startswith("good"))
    assert verdicts["tiny"].host_rate < 1


# made up: equal payloads, missing values, line breaks in a URL, one host's pages around block borders
PAGES = [
    (3, "http://www.example.com/a?x=1", "<p>one</p>"),
    (1, "http://www.example.com/b", "<p>one</p>"),
    (2, None, None),
    (4, "https://example.org", ""),
    (5, "odd\r\nurl\t", "crlf\r\n\r\ninside é"),
    (6, "http://www.example.com/b", "second capture"),
    (7, "http://EXAMPLE.com/long", "long text " * 40_000),
] + [(100 + i, f"http://many.example.net/{i % 7}", f"page {i}") for i in range(40)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archives, index = str(tmp_path / "archives"), str(tmp_path / "index")
    warc.write_archives(pages, archives)
    warc.build_index(spark, archives, index, lines_per_block=4)
    records = warc.read_captures(archives, warc.find_captures(index, pages.select("url"))).collect()
    assert len(records) == len(PAGES)
    groups = defaultdict(list)
    for i, _, html in PAGES:
        groups[html or ""].append(i)
    for r in records:
        html = next(h or "" for i, _, h in PAGES if i == r.page_id)
        first = min(groups[html])
        assert (r.payload_bytes, r.refers_to) == (len(html.encode()), None if r.page_id == first else first)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload is None or bytes(r.payload) == html.encode()
    some = spark.createDataFrame([("http://www.example.com/b",), ("http://nowhere.test/",)], "url string")
    assert {r.page_id for r in warc.read_captures(archives, warc.find_captures(index, some)).collect()} == {1, 6}


def test_captures_are_read_from_archives_of_any_size(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    archives, index = str(tmp_path / "archives"), str(tmp_path / "index")
    warc.write_archives(pages, archives)
    warc.build_index(spark, archives, index)
    for file in (tmp_path / "archives").glob("part-*"):
        os.truncate(file, 3 << 30)  # a hole that takes no room on disk
    some = spark.createDataFrame([("http://www.example.com/b",)], "url string")
    assert {r.page_id for r in warc.read_captures(archives, warc.find_captures(index, some)).collect()} == {1, 6}


def test_large_members_end_with_the_separator():
    data = b"x" * ((1 << 24) + 5)
    stored = warc._member(data) + b"\0" + warc._member(b"next") + b"\0"
    assert [content for _, _, content in warc._open_records(stored)] == [data, b"next"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert exact_dedup.find_copies(empty).count() == 0
    assert substring_dedup.without_repeated_passages(empty).count() == 0
    assert ngram_join.near_duplicates(empty).count() == 0
    assert line_dedup.without_repeats(empty).count() == 0
    assert host_quality.keep_good(empty).count() == 0


def test_repeated_rows_share_one_fate(spark):
    rows = [(1, sentence(0, 60))] * 3 + [(2, sentence(0, 60))] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.doc_id for r in ngram_join.keep_one_of_each(df).collect()) == {1: 1}
    done = line_dedup.without_repeats(df).groupBy("doc_id").agg(F.max(F.length("text")).alias("n"), F.count("*").alias("c"))
    assert {tuple(r) for r in done.collect()} == {(1, len(sentence(0, 60)), 3), (2, 0, 2)}
    assert math.isclose(sum(r.n_removed for r in substring_dedup.without_repeated_passages(df).collect()), 120)


def test_repeating_rows_does_not_change_which_lines_go(spark):
    line, run = sentence(0, 25), "\n".join(sentence(100 * i, 25) for i in range(1, 4))
    texts = {1: line, 2: line, 3: f"own\n{run}", 4: f"{run}\nends"}

    def left(times):
        df = spark.createDataFrame(list(texts.items()) * times, "doc_id long, text string").repartition(3)
        rows = line_dedup.without_repeats(df).collect()
        assert len(rows) == times * len(texts)
        return {r.doc_id: r.text for r in rows}

    assert left(1) == left(2) == left(3) == texts | {4: "ends"}


def test_hosts_are_judged_beside_columns_of_the_same_names(spark):
    rows = [(i, sentence(i, 30), "a", 0.5, True) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, host_rate double, host_failed boolean")
    assert sorted(host_quality.keep_good(df).collect()) == sorted(df.collect())
