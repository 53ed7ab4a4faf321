"""Removing runs of lines that repeat earlier ones, found by winnowing.

A run is a stretch of consecutive lines with at least ``min_words`` words.
For every line, the shortest run that starts there and the shortest one that
ends there are windows; the line with the smallest hash in a window is its
fingerprint. Equal runs have equal windows and so equal fingerprints, which
makes it enough to compare places whose fingerprints occur more than once.
From such a line the match is extended both ways, to each window around it,
and compared by the hash of the window's lines. A window that already stood
at an earlier place (in a document with a smaller id, or further up in the
same one) is deleted. Together the windows within a repeated run cover it
from its first line to its last, so nothing of it stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indemnity.llm.common import SPACES, fresh, read_table, staged

MIN_WORDS = 50


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs from and up to each line: place, last line, fingerprint (hash, place) and content hash."""
    n_words = F.regexp_count(F.col("line"), F.lit("[^\\x20\\x09-\\x0D]+"))
    lines = (
        docs.select("doc_id", _identity().alias("key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.length(F.translate("line", SPACES, "")) > 0)
        .select("doc_id", "key", "at", F.xxhash64("line").alias("h"), n_words.cast("long").alias("n"))
    )
    in_order = Window.partitionBy("doc_id", "key").orderBy("at")
    # Rows that agree in id and text bring each line several times.
    lines = lines.withColumn("again", F.lag("at").over(in_order) == F.col("at")).where("again is null or not again").drop("again")
    upto = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("start", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    placed = placed.withColumn("end", F.col("start") + F.col("n"))
    document = Window.partitionBy("doc_id", "key")
    ahead = document.orderBy("start").rangeBetween(0, min_words - 1)
    back = document.orderBy("end").rangeBetween(1 - min_words, 0)

    def run(frame, n_words: Column) -> Column:
        return F.struct(
            F.min("at").over(frame).alias("at"),
            F.max("at").over(frame).alias("last"),
            n_words.alias("run_words"),
            F.min(F.struct("h", "at")).over(frame).alias("mark"),
            F.xxhash64(F.collect_list("h").over(frame)).alias("content"),
        )

    # a run up to a line that is too short without it is also the shortest from its first line on
    runs = F.array(run(ahead, F.sum("n").over(ahead)), run(back, F.sum("n").over(back) - F.col("n")))
    found = placed.select("doc_id", "key", runs.alias("runs")).select("doc_id", "key", F.inline("runs"))
    return found.where(F.col("run_words") >= min_words)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, key, dropped``: the line numbers to delete from each document that has any.

    A document is a pair of id and text (``key`` is their hash); rows that
    agree in both are one document. A NULL id comes after all others.
    """
    windows = staged(_windows(docs, min_words), "windows")
    marks = windows.select("doc_id", "key", "mark").distinct()
    shared = staged(marks.groupBy("mark.h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h"), "marks")
    near = windows.join(shared, windows["mark.h"] == shared["h"], "left_semi")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "at")
    near = staged(near.select("doc_id", "key", "at", "last", "content", place.alias("place")), "matches")
    first = near.groupBy("content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = near.join(staged(first, "firsts"), "content").where(F.col("place") > F.col("first"))
    return later.groupBy("doc_id", "key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "last")))).alias("dropped")
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs cut out of ``text``, plus a column of counts whose name is the last one.

    The counts are ``n_lines`` and ``n_removed``. Other columns and rows
    stay; NULL texts stay NULL.
    """
    counts, key, ids, dropped = fresh(docs, "line_counts", "line_key", "line_doc", "line_dropped")
    found = repeated_lines(docs.select("doc_id", "text"), min_words).toDF(ids, key, dropped)
    joined = docs.join(found, (_identity() == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(ids)), "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    kept = F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))[0]
    summary = F.struct(
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(dropped), F.lit(0)).alias("n_removed")
    )
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], summary.alias(counts))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated runs; documents that consist of nothing else go."""
    done = without_repeats(docs)
    counts = done.columns[-1]
    emptied = (F.col(f"{counts}.n_removed") > 0) & (F.length(F.translate("text", SPACES, "")) == 0)
    length = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return done.where(~F.coalesce(emptied, F.lit(False))).select(*length)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stood earlier."""
    done = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "text", f"{done.columns[-1]}.*")
