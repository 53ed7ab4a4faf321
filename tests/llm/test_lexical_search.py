"""Search against scores computed one by one, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from indemnity.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, top=10):
    counts = [(i, Counter(split(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(split(text)) if c[t]}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TILE", 7)
    monkeypatch.setattr(lexical_search, "TERM_TILE", 16)
    monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", 11)
    rng = random.Random(9)
    words = [a + b for a in ("ka", "É", "Ż", "x1", "q") for b in ("", "LO", "mi", "字")] + ["rare"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(200 + i, texts[0]) for i in range(30)]
    docs += [(300, None), (301, ""), (302, "?!"), (None, texts[1]), (None, texts[1]), (7, texts[3]), (303, "ka " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(20)]
    items += [(3, "rare"), (50, None), (51, "nowhere"), (None, "Ka lo"), (52, texts[0])]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(lexical_search.search(df, asked)) == ranking(docs, items)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)  # several blocks of queries
    assert rows_of(lexical_search.search(df, asked, top=3)) == ranking(docs, items, top=3)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_job_on_tables(spark, tiny):
    df = lexical_search.benchmark_search_job(spark, tiny)
    assert df.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tiny}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows_of(df) == ranking(docs, items)
