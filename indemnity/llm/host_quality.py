"""Quality rules judged per document and per host.

A document fails by itself when it is very short or repeats itself. Hosts
(here: the ``source`` column) are judged by how many of their documents
fail: the observed rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts' rates, so a host with three documents is not
condemned by two bad ones. Every document of a host whose shrunk rate is too
high is rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm.common import SPACES, bound, fresh, read_table, staged, words

WINDOW = 5  # words in a repeated passage
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_RATE = 0.5
SYMBOLS = "#*$%&|<>"


def _repeated_words(w: Column) -> Column:
    """Words covered by a window of WINDOW words that the text holds at least twice."""

    def covered(positions: Column) -> Column:
        reach = F.transform(
            positions, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, k + 1), p + WINDOW) - p)
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def positions(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda s, k: s["h"].eqNullSafe(F.get(ordered, k - 1)["h"]) | s["h"].eqNullSafe(F.get(ordered, k + 1)["h"]),
        )
        return F.sort_array(F.transform(again, lambda s: s["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeats = bound(F.sort_array(pairs), lambda o: bound(positions(o), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(w) <= WINDOW, 0).otherwise(bound(windows, count))


def signals(text: Column) -> Column:
    """One struct with the counts the rules use and ``base_failed``; zeros for a NULL or empty text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated"))

    def result(c: Column) -> Column:
        failed = (c["n"] < MIN_WORDS) | (100 * c["repeated"] > MAX_REPEAT_PERCENT * c["n"])
        return F.struct(
            c["n"].alias("n_words"),
            F.length(F.translate(full, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(full) - F.length(F.translate(full, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            c["repeated"].alias("n_repeat_words"),
            failed.alias("base_failed"),
        )

    return bound(bound(words(text), counts), result)


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host, host_rate, host_failed`` from rows of ``host, failed``; NULL is a host of its own.

    The prior's mean is the mean rate of the hosts. Its strength follows
    from how much the rates differ beyond what chance explains; hosts that
    differ by chance alone are all given the common rate.
    """
    hosts = failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("f")
    )
    rate = F.col("f") / F.col("n")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("inverse_n")
    )
    even = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - even * F.col("inverse_n"), F.lit(1e-9))
    strength = F.greatest(even / between - 1, F.lit(1.0))
    shrunk = (F.col("f") + strength * F.col("mean")) / (F.col("n") + strength)
    return (
        hosts.crossJoin(F.broadcast(prior))  # one row
        .select("host", shrunk.alias("host_rate"))
        .withColumn("host_failed", F.col("host_rate") > max_rate)
    )


def judge(
    docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True, max_rate: float = MAX_HOST_RATE
) -> tuple[DataFrame, str]:
    """Add a struct column with the signals, the host's rate and ``kept``; return the frame and that column's name.

    All rows and columns stay (``keep_text=False`` drops the text). The
    judged rows are written once, so texts are analysed once although the
    hosts' verdicts need all of them.
    """
    name, key, rate, failed = fresh(docs, "quality", "quality_host", "quality_rate", "quality_failed")
    marked = docs.withColumn(name, signals(F.col(text)))
    marked = staged(marked if keep_text else marked.drop(text), "quality")
    verdicts = staged(
        host_verdicts(marked.select(F.col(host).alias("host"), F.col(f"{name}.base_failed").alias("failed")), max_rate),
        "hosts",
    ).toDF(key, rate, failed)
    joined = marked.join(verdicts, F.col(host).eqNullSafe(F.col(key)), "left")
    kept = ~F.col(f"{name}.base_failed") & ~F.col(failed)
    verdict = F.col(name).withField("host_rate", F.col(rate)).withField("kept", kept)
    return joined.select(*[c for c in marked.columns if c != name], verdict.alias(name)), name


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    judged, name = judge(docs)
    return judged.where(F.col(f"{name}.kept")).select(*docs.columns)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signals and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    judged, name = judge(docs, keep_text=False)
    return judged.select("doc_id", f"{name}.*")
