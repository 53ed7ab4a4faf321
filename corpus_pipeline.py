"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``: documents that break the quality
rules go, lines that repeat earlier passages are cut out, one document of
each group of near duplicates stays, sources are mixed by smoothed weights,
and the mix is packed into sequences of token ids. Each stage is a function
of ``(spark, docs, folder)``. All but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indemnity.llm import host_quality, line_dedup, mixing, ngram_join, packing
from indemnity.llm.common import read_table, staged


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return host_quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; every stage's result is written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
