"""Source mixing, packing, the URL classifier and the language model, on small rows made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from indemnity.llm import gru, language_model, mixing, packing, url_filter


def fill(caps, weights, total):
    """Targets by handing out what is left over again and again."""
    target, free = [0.0] * len(caps), set(range(len(caps)))
    while free:
        rest = total - sum(target[i] for i in range(len(caps)) if i not in free)
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > caps[i]}
        for i in over or free:
            target[i] = caps[i] if over else share[i]
        free = free - over if over else set()
    return target


def test_targets_reshare_what_full_sources_leave(spark):
    sizes, weights = [1000, 10, 0, 300, 5, 700], [1.0, 2.0, 3.0, 1.0, 2.0, 3.0]
    rows = [(i, f"s{i}", n, w) for i, (n, w) in enumerate(zip(sizes, weights, strict=True))]
    df = spark.createDataFrame(rows, "source_no int, source string, source_size long, weight double")
    got = [r.target for r in mixing.with_targets(df).orderBy("source_no").collect()]
    assert got == pytest.approx(fill([3 * n for n in sizes], weights, sum(sizes)))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 3, 40, 900])) for i in range(600)]
    sizes = spark.createDataFrame(rows, "key long, source string, size long")
    first, again = (mixing.mix(sizes.repartition(n), mixing.rotating_weights) for n in (2, 5))
    taken = {r.key: r.taken for r in first.taken.collect()}
    assert taken == {r.key: r.taken for r in again.taken.collect()}
    by_source = defaultdict(int)
    for key, source, size in rows:
        assert taken.get(key, 0) <= 3 * size
        by_source[source] += taken.get(key, 0)
    for r in first.sources.collect():
        assert by_source[r.source] == pytest.approx(r.target, rel=0.02)


def test_the_mix_of_a_table_does_not_depend_on_its_files(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), rng.choice("aab")) for i in range(400)] + [(7, "w w w", "b")] * 3 + [(8, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = []
    for n in (1, 3, 8):
        df.repartition(n, "text").sortWithinPartitions(F.desc("doc_id")).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        mixed = mixing.source_mix_job(spark, f"{tmp_path}/{n}")
        assert dict(mixed.dtypes) | {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"} == dict(mixed.dtypes)
        mixes.append(sorted(mixed.collect(), key=repr))
        assert len(mixes[-1]) == len(rows)
    assert mixes[0] == mixes[1] == mixes[2]


def test_small_sources_beside_a_large_one_meet_their_targets(spark):
    rows = [(i, "large", 8192) for i in range(8191)]  # makes slots of 2048 words
    rows += [(10_000 + i, "some", 500) for i in range(5)] + [(20_000, "few", 600), (30_000, "fewer", 300), (40_000, "one", 1)]
    mixed = mixing.mix(spark.createDataFrame(rows, "key long, source string, size long"), mixing.smoothed_weights)
    taken, by_source = {r.key: r for r in mixed.taken.collect()}, defaultdict(int)
    for key, source, _ in rows:
        by_source[source] += taken[key].taken if key in taken else 0
    for r in mixed.sources.collect():
        assert by_source[r.source] == pytest.approx(r.target, rel=0.01)
    assert all(taken[key].copies == 3 for key, source, _ in rows if source != "large")


@pytest.mark.parametrize("turns", [(102, 307, 615), (1, 40, 900)])
def test_schedule_is_even_everywhere(spark, turns):
    total = sum(turns)
    df = spark.createDataFrame(list(enumerate(turns)) + [(3, 0)], "source_no int, turns long")
    slots = [(r.slot, r.source_no, r.turn) for r in mixing.schedule(df, total).orderBy("slot").collect()]
    assert len({s for s, _, _ in slots}) == len(slots) == total
    for source, n in enumerate(turns):
        assert [t for _, s, t in slots if s == source] == list(range(n))
        for start in range(0, 1024, 128):
            assert sum(s == source for slot, s, _ in slots if start <= slot < start + 128) == pytest.approx(n / 8, abs=3)


def test_mix_of_nothing(spark):
    sizes = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "key long, source string, size long")
    assert mixing.mix(sizes, mixing.rotating_weights).taken.count() == 0
    assert mixing.mix(sizes.limit(0), mixing.rotating_weights).taken.count() == 0


# made up: white space of all kinds, the end mark's own string, other scripts
ODD_TEXTS = ["", None, "a", "two  spaces   three", " lead", "trail ", "line\n next \n\n", "tab\t x  y", "<|endoftext|> it's 12 34",
             "漢字 かな   wide", "x" * 5000, "word " * 3000]


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["alpha", "beta", "gamma.", "d"]) for _ in range(rng.randrange(700))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(df, packing.default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    lengths = []
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert max(lengths) <= packing.LENGTH and sum(n < packing.LENGTH for n in lengths) <= 1


def test_url_parts_and_rules(spark):
    cases = {
        "http://WWW.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://other.com/": ("other.com", "/", "com/", "allow"),
        "http://other.com?q=/": ("other.com", "", None, None),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://anet/es/x": ("anet", "/es/x", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")
    assert got[len(cases) - 1].verdict == "allow"


def test_url_classifier_on_held_out_urls(spark):
    rng = random.Random(5)

    def url(bad: bool) -> str:
        name = "".join(rng.choice("aeioustrn") for _ in range(6))
        return f"http://{'casino' if bad else 'news'}-{name}.test/{name}/{rng.randrange(1000)}"

    rows = [(url(i % 4 == 0), i % 4 == 0) for i in range(400)]
    schema = "url string, blocked boolean"
    model = url_filter.train(spark.createDataFrame(rows[:300], schema))
    held_out = spark.createDataFrame(rows[300:], schema)
    said = model.blocked(url_filter.features(*url_filter.host_and_path(F.col("url")))) > 0.5
    assert held_out.where(said == F.col("blocked")).count() >= 97
    assert url_filter.train(spark.createDataFrame([], schema)).bias < 0


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([5, 1, 9, 3])
    borders = np.append(0, np.cumsum(sizes))
    classes = rng.integers(1, 6, borders[-1])
    classes[borders[1:] - 1] = 0
    lanes = gru.in_lanes(classes, borders, lanes=2)
    p = {k: v.astype(np.float64) for k, v in gru.new_parameters(6).items()}
    trainer, grads = gru.Trainer(p), {}
    trainer._step = grads.update
    trainer.learn(lanes)
    for k in p:
        for at in [tuple(rng.integers(0, n) for n in p[k].shape) for _ in range(5)]:
            change = {s: {**p, k: p[k].copy()} for s in (1, -1)}
            for s, q in change.items():
                q[k][at] += s * 1e-3
            slope = -(gru.score(change[1], lanes).sum() - gru.score(change[-1], lanes).sum()) / 2e-3 / len(classes)
            assert grads[k][at] == pytest.approx(slope, abs=2e-4)


def test_gradient_of_words_within_classes_matches_differences():
    rng = np.random.default_rng(1)
    borders, class_borders = np.array([0, 7, 8, 20]), np.array([0, 1, 5, 6, 9])
    words = rng.integers(1, 9, borders[-1])
    words[borders[1:] - 1] = 0
    lanes = gru.in_lanes(words, borders, lanes=2)
    p = {k: v + rng.standard_normal(v.shape) * 0.3 for k, v in gru.new_parameters(4, words=9).items()}
    trainer, grads = gru.Trainer(p, borders=class_borders), {}
    trainer._step = grads.update
    trainer.learn(lanes)
    for k in p:
        for at in [tuple(rng.integers(0, n) for n in p[k].shape) for _ in range(8)]:
            change = {s: {**p, k: p[k].copy()} for s in (1, -1)}
            for s, q in change.items():
                q[k][at] += s * 1e-3
            up, down = (gru.score(change[s], lanes, class_borders).sum() for s in (1, -1))
            assert grads[k][at] == pytest.approx(-(up - down) / 2e-3 / len(words), abs=2e-4)


def test_long_documents_are_learned_in_parts():
    borders = gru.in_parts(np.array([0, 1, 5, 15, 18]), longest=4)
    assert borders.tolist() == [0, 1, 5, 9, 13, 15, 18]


def test_log_probabilities_of_large_parameters_stay_finite():
    rng = np.random.default_rng(2)
    words, borders, class_borders = rng.integers(0, 9, 300), np.array([0, 300]), np.array([0, 1, 5, 9])
    words[-1] = 0
    p = gru.new_parameters(3, words=9)
    p["word_say"] += rng.standard_normal(p["word_say"].shape).astype(np.float32) * 40
    p["word_bias"][3] = -500
    exact = {k: v.astype(np.float64) for k, v in p.items()}
    few, many = (gru.score(q, gru.in_lanes(words, borders), class_borders) for q in (p, exact))
    assert np.isfinite(few).all() and np.allclose(few, many, rtol=1e-3)


def test_language_model_learns_which_word_follows_which(spark):
    circle = ["ban", "dan", "gan", "kan", "lan", "man"]  # all of one class
    rng = random.Random(6)

    def text(step: int) -> str:
        at = rng.randrange(6)
        return " ".join(circle[(at + step * k) % 6] for k in range(120))

    rows = [(i, text(1), False) for i in range(600)] + [(1000 + i, text(1 if i % 2 else 5), True) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score / r.n_tokens for r in language_model.score_documents(df).where("held_out").collect()}
    forwards, backwards = ([s for i, s in scores.items() if i % 2 == odd] for odd in (1, 0))
    assert min(forwards) > max(backwards) + 0.3


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(2)
    tongues = [[a + b for a in "bdgklm" for b in ends] for ends in (("an", "on", "in"), ("ez", "uz", "oz"))]
    texts = [" ".join(rng.choice(tongues[i % 2]) for _ in range(rng.randrange(20, 200))) for i in range(600)] + [None, "", "Ban BAN unheard"]
    df = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    rows = language_model.score_documents(df).collect()
    assert len(rows) == len(texts)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.15 * sum(r.n_tokens for r in held_out)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[600].n_tokens, by_id[602].n_tokens) == (1, 4)
    assert language_model.score_documents(df.limit(0)).count() == 0
