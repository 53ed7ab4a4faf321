"""The registered corpus jobs and the pipeline on the smallest tables: columns, types, row counts and digests."""

import hashlib
import re

import pytest

import corpus_pipeline
from indemnity.llm import exact_dedup, host_quality, mixing, ngram_join, packing, substring_dedup, url_filter, warc

COLUMNS = {
    mixing.source_mix_job: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    warc.page_archives_job: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    substring_dedup.substring_dedup_job: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    ngram_join.near_duplicates_job: "doc_id bigint, n_shingles bigint, component_id bigint",
    url_filter.url_filter_job: "page_id bigint, host string, path string, rule string, verdict string",
    host_quality.document_quality_job: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    packing.pack_documents_job: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    exact_dedup.exact_copies_job: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(spark, tiny, job):
    df = job(spark, tiny)
    types = dict(df.dtypes)
    want = dict(c.split(" ") for c in COLUMNS[job].split(", "))
    assert {c: types.get(c) for c in want} == want
    key = next(iter(want))
    ids = [r[0] for r in df.select(key).collect()]
    table = spark.read.parquet(f"{tiny}/{'pages' if key == 'page_id' else 'documents'}.parquet")
    assert set(ids) == {r[0] for r in table.select(key).collect()}
    assert job is packing.pack_documents_job or len(ids) == table.count()


def test_digests_of_kept_words(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    for r in substring_dedup.substring_dedup_job(spark, tiny).where("n_removed = 0").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        assert r.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()


def test_pipeline(spark, tiny):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "repeated lines", "near duplicates", "source mix", "packing"]
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tiny)
    assert "sequence_id" in pieces.columns
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert docs.count() / 2 < len(kept) < docs.count()
