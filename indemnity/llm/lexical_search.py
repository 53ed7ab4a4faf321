"""Ranked lexical search with dense matrix products.

Queries and documents meet as matrices: term weights of a tile of queries times
term impacts of a tile of documents. All weights and impacts are whole
numbers. A tile has so few terms that every partial sum stays below 2^53, so
the products in 64-bit floats are exact and equal scores are really equal.
Tiles add up as 64-bit integers.

The texts are read once for each block of queries. A term scores higher the fewer
documents hold it, and the more often it occurs in a document, with less and
less gain for each further time and in long documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indemnity.llm.common import read_table, staged
from indemnity.llm.text_arrays import portions

TOP = 10
BLOCK_BYTES = 2 << 20  # of query texts that share a pass over the documents, on average
QUERY_TILE = 256
DOCUMENT_TILE = 512
# Impacts are below 10^6 and weights below 5 * 10^4, so 4096 products stay below 2^53.
TERM_TILE = 4096

_UPPER, _LOWER = range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)
_IN_TERMS = {*range(ord("0"), ord("9") + 1), *_UPPER, *_LOWER, *range(128, 256)}
_TO_TERMS = bytes(b + 32 if b in _UPPER else b if b in _IN_TERMS else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any other non-ASCII characters, with A-Z in lower case; none for NULL."""
    return (text or "").encode().translate(_TO_TERMS).split()


@dataclass
class QueryTile:
    """Weights of some queries' terms; ``terms`` are their sorted numbers, split among matrices."""

    first: int
    size: int
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # term numbers, and (query, column) of each weight


class Queries:
    """A block of queries: ids, the vocabulary of all, and which query holds which term."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.vocabulary: dict[bytes, int] = {}
        self.tiles: list[QueryTile] = []
        numbers = [np.array([self.vocabulary.setdefault(t, len(self.vocabulary)) for t in sorted(set(terms(x)))], dtype=np.int64) for x in texts]
        for first in range(0, len(ids), QUERY_TILE):
            held = numbers[first : first + QUERY_TILE]
            query = np.repeat(np.arange(len(held)), [len(h) for h in held])
            all_terms = np.concatenate(held)
            distinct, column = np.unique(all_terms, return_inverse=True)
            parts = []
            for low in range(0, len(distinct), TERM_TILE):
                inside = (column >= low) & (column < low + TERM_TILE)
                parts.append((distinct[low : low + TERM_TILE], query[inside], column[inside] - low))
            self.tiles.append(QueryTile(first, len(held), parts))


@dataclass
class Corpus:
    """What a document's score takes from all documents."""

    documents: int
    terms: int
    weights: np.ndarray  # one per term of the queries' vocabulary

    def damping(self, lengths: list[int]) -> np.ndarray:
        """How much texts of these lengths hold back their terms, 100 for one of average length."""
        return np.array([10 + 90 * n * self.documents // self.terms for n in lengths], dtype=np.int64)


def _term_counts(vocabulary):
    """Length of every text and how often it holds which terms of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in portions(batch):
                lengths, numbers, counts = [], [], []
                for text in part.column("text").to_pylist():
                    found = terms(text)
                    hits = [(known[t], n) for t, n in Counter(found).items() if t in known]
                    lengths.append(len(found))
                    numbers.append([t for t, _ in hits])
                    counts.append([n for _, n in hits])
                columns = [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "counts"])

    return count


class Best:
    """The best documents so far of each query, equal scores by document id with NULL last."""

    def __init__(self, top: int, queries: int):
        self.top = top
        self.rows = np.zeros((4, 0), dtype=np.int64)  # query, -score, id is NULL, id
        self.least = np.ones(queries, dtype=np.int64)  # scores below can't get in

    def add(self, first: int, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (document, query) of a tile whose queries start at ``first``."""
        least = self.least[first : first + scores.shape[1]]
        doc, query = np.nonzero(scores >= least)  # equal ones may have a smaller id
        if not len(doc):
            return
        new = np.stack([query + first, -scores[doc, query], missing[doc], ids[doc]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        self.rows = rows[:, place < self.top]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = -last[1]


def _scores(queries: Queries, tile: QueryTile, weights: np.ndarray, column: np.ndarray, entries: tuple, documents: int) -> np.ndarray:
    """Scores (document, query) of a tile of documents, given as ``entries``: document, term, impact."""
    doc, term, impact = entries
    total = np.zeros((documents, tile.size), dtype=np.int64)
    for numbers, query, at in tile.parts:
        column[numbers] = np.arange(len(numbers))
        place = column[term]
        column[numbers] = -1
        held = place >= 0
        left, right = np.zeros((documents, len(numbers))), np.zeros((len(numbers), tile.size))
        left[doc[held], place[held]] = impact[held]
        right[at, query] = weights[numbers[at]]
        total += (left @ right).astype(np.int64)
    return total


def _best_documents(shared, top: int):
    """The best documents of a task for every query of the block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best, column = Best(top, len(queries.ids)), np.full(len(queries.vocabulary), -1)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENT_TILE):
                part = batch.slice(start, DOCUMENT_TILE)
                sizes = part.column("terms").value_lengths().to_numpy()
                doc = np.repeat(np.arange(len(part)), sizes)
                term, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                damping = np.repeat(corpus.damping(part.column("length").to_pylist()), sizes)
                impact = 1_000_000_000 * counts // (1000 * counts + 8 * damping)
                missing = part.column("doc_id").is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                ids = part.column("doc_id").fill_null(0).to_numpy()
                for tile in queries.tiles:
                    best.add(tile.first, _scores(queries, tile, corpus.weights, column, (doc, term, impact), len(part)), missing, ids)
        query, score, missing, ids = best.rows
        columns = [pa.array(query), pa.array(ids, mask=missing.astype(bool)), pa.array(-score)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    context = spark.sparkContext
    counting = _term_counts(context.broadcast(queries.vocabulary))
    counted = staged(docs.select("doc_id", "text").mapInArrow(counting, "doc_id long, length long, terms array<int>, counts array<int>"), "term-counts")
    documents, length = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms only
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    shared = context.broadcast((queries, Corpus(documents, length, weights)))
    found = counted.where(F.size("terms") > 0).mapInArrow(_best_documents(shared, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ids = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best rows of ``doc_id, text`` for every row of ``item_id, text``: ``item_id, rank, doc_id, score``.

    Only documents that share a term with the query appear, equal scores by
    ascending ``doc_id`` (NULL last). Every row counts by itself, also rows
    with equal or NULL ids. Queries are read in blocks of limited size, so
    any number of them can be asked; each block is one pass over the documents.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    blocks = (queries.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES + 1
    numbered = queries.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = None
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).orderBy("item_id", "text").collect()
        if rows:
            one = _search_block(docs, Queries([r.item_id for r in rows], [r.text for r in rows]), top)
            found = one if found is None else found.unionByName(one)
    return found if found is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
