"""Fill-in-the-middle examples against a direct reading of the rules, on texts made up for the test."""

import hashlib
import random
import re

from indemnity.llm import infilling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def example(key, text):
    """n, form, prefix and middle length, and output of a text, from all its tokens."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(4)
    shared = "".join(rng.choice(["wörd", " ", "\n", "字", "a", " ", "\x1f", "e  "]) for _ in range(20_000))
    odd = ["", None, " ", "one", "one ", " one", "\t\n", "a <P> mark", "<M>", "<s> no mark", "x" * 50_000, " " * 40_000, "ab " * 30_000]
    return odd + [shared[rng.randrange(9_000) : rng.randrange(9_000, 20_000)] for _ in range(150)]


def test_examples_follow_the_rules_and_can_be_undone(spark):
    rows = [(i if i != 20 else None, t, "kept") for i, t in enumerate(texts() * 2)] + [(3, "one", "again")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, cut string").repartition(3)
    examples, name = infilling.infill(df)
    assert examples.columns == ["doc_id", "text", "cut", name]
    got = examples.withColumn("back", infilling.restored(examples[name]["output"], examples[name]["form"])).collect()
    assert len(got) == len(rows) and {r[name].form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r[name]) == example(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_long_texts_are_cut_like_short_ones():
    text = ("wörd  字\n" * 300_000 + " ").encode()
    assert len(text) > infilling._STEP * 3
    units = [m.end() for m in UNITS.finditer(text.decode())]
    for first, second in ((5, 599_999), (123_456, 600_001), (0, 600_000)):
        n, before, between = infilling.TokenCutter(cache_bytes=50_000).cut(text, first, second)
        low, high = sorted((first % (n + 1), second % (n + 1)))
        assert n == len(units)
        assert before == (units[low - 1] if low else 0) and before + between == (units[high - 1] if high else 0)


def test_chunks_of_a_shared_passage_are_shared():
    rng = random.Random(8)
    passage = rng.randbytes(60_000)

    def chunks(raw):
        ends = list(infilling._chunk_ends(raw))
        return {raw[a:b] for a, b in zip([0, *ends], ends, strict=False)}

    one, other = chunks(b"begins " + passage), chunks(rng.randbytes(5000) + passage + b" ends")
    assert sum(map(len, one & other)) > 50_000


def test_job_on_tables(spark, tiny):
    df = infilling.infilled_documents_job(spark, tiny)
    assert df.dtypes == [
        ("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
        ("output_sha256", "string"), ("restored_sha256", "string"),
    ]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = df.collect()
    assert len(rows) == len(docs)
    for r in rows:
        *start, output = example(r.doc_id, docs[r.doc_id])
        assert list(r[1:5]) == start
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()


def test_no_documents(spark):
    examples, _ = infilling.infill(spark.createDataFrame([], "doc_id long, text string"))
    assert examples.count() == 0
