"""Allowing or blocking URLs by host rules and a learned classifier.

URLs that a rule covers follow the longest such rule. The others are judged
by a logistic regression on hashed character n-grams of host and path, which
is trained on a small table of labelled URLs. Training runs as aggregations
over that table: each step sums the gradient per hashed n-gram, and only
these sums (one per bucket) reach the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm.common import bound, read_table, staged

BUCKETS = 4096
GRAMS = (3, 4)
MAX_LABELLED = 5000
STEPS = 25
RATE = 0.5
FIRST_SQUARE = 1e-4  # holds back n-grams that only a few URLs have
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of ``url``; both empty for NULL or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits the host or a parent domain and the path's start."""
    found = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + rest))
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def features(host: Column, path: Column) -> Column:
    """The distinct buckets of the n-grams of host and path, each marked with the part it comes from."""

    def grams(text: Column, part: str, n: int) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(at, lambda i: F.pmod(F.xxhash64(F.lit(part), F.substring(text, i, n)), F.lit(BUCKETS)).cast("int"))

    def all_grams(text: Column, part: str) -> Column:
        return bound(text, lambda t: F.concat(*[grams(t, part, n) for n in GRAMS]))

    return F.array_distinct(F.concat(all_grams(F.concat(F.lit("."), host, F.lit("/")), "host"), all_grams(path, "path")))


@dataclass
class UrlModel:
    weights: list[float]
    bias: float

    def blocked(self, grams: Column) -> Column:
        """Probability that a URL with these feature buckets is to be blocked."""
        table = F.split(F.lit(",".join(f"{w:.6g}" for w in self.weights)), ",").cast("array<double>")
        score = F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(table, g))
        return 1 / (1 + F.exp(-(score / F.sqrt(F.size(grams)) + self.bias)))


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED, steps: int = STEPS) -> UrlModel:
    """Fit the classifier to rows of ``url, blocked``.

    At most ``max_rows`` distinct rows are used, chosen by a hash of the URL.
    Without rows everything is allowed; with one class only, that class is
    predicted. Both classes count for half of the loss, however many rows
    they have.
    """
    some = labelled.where("blocked is not null").distinct().orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows)
    data = staged(some.select(features(*host_and_path(F.col("url"))).alias("g"), F.col("blocked").cast("double").alias("y")), "urls")
    n, positive = data.agg(F.count("y"), F.sum("y")).first()
    if not n:
        return UrlModel([0.0] * BUCKETS, -5.0)
    if positive in (0, n):
        return UrlModel([0.0] * BUCKETS, 5.0 if positive else -5.0)
    model, squares = UrlModel([0.0] * BUCKETS, 0.0), [FIRST_SQUARE] * BUCKETS
    for _ in range(steps):  # each step moves every weight by its own rate, smaller the more it has moved
        share = F.when(F.col("y") == 1, 0.5 / positive).otherwise(0.5 / (n - positive))
        error = share * (model.blocked(F.col("g")) - F.col("y")) / F.sqrt(F.size("g"))
        errors = data.select("g", error.alias("e"))
        for g, e in errors.select(F.explode("g").alias("g"), "e").groupBy("g").agg(F.sum("e")).collect():
            squares[g] += e**2
            model.weights[g] -= RATE * e / math.sqrt(squares[g])
    return model


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Add ``host, path, rule, verdict, blocked_probability`` to ``page_id, url``.

    ``labelled`` (url, blocked) trains the classifier; by default the URLs
    that a rule decides are its labels, so it carries the rules' intent over
    to hosts they do not name. A URL without a host is allowed, as nothing
    speaks against it.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = ruled.where("found is not null").select("url", (F.col("found.verdict") == "block").alias("blocked"))
    model = train(labelled)
    scored = ruled.withColumn("blocked_probability", model.blocked(features(F.col("host"), F.col("path"))))
    learned = F.when((F.col("blocked_probability") > 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", learned)
    return scored.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "blocked_probability")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
