"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Every source's target is worth a number of
slots, and these lie end to end on a line. Slot ``i`` is mapped to the van der
Corput point of ``i`` (its bits reversed, as a place on the line), and the
source whose stretch holds that point fills the slot. The points are an even
grid, so every source gets all its slots, and any stretch of the mix is close
to the targets too.

Each source's documents are laid end to end in a shuffled but repeatable
order and cut into blocks of equal size. The source's n-th slot takes its
n-th block, and starts over when the blocks are used up. Blocks have the same
size in all sources but those that would fill few of them: these would miss
their targets by much of a block, so theirs are smaller and they get more
slots. Running sums are taken in two steps, within chunks and over chunk
totals, so a source that holds a third of all documents is not handled by a
single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indemnity.llm.common import fresh, read_table, staged, words

MAX_REPEATS = 3
SLOT_WORDS = 2048  # at most, in large corpora
LEAST_SLOTS = 1 << 15
FEW_BLOCKS = 1024  # sources with fewer get finer slots
CHUNK_ROWS = 2000


@dataclass
class Mix:
    """``sources``: source_no, source, source_size, weight, target; ``taken``: key columns of the sizes, taken, copies."""

    sources: DataFrame
    taken: DataFrame


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the total size shared by ``weight``, no source above ``max_repeats`` times its size.

    What a full source can't take is shared among the others by weight. So
    every target is min(cap, level * weight) for one common level, found by
    going through the sources in the order in which they fill up.
    """
    cap = F.col("source_size") * max_repeats
    fills = Window.orderBy("fills_at", "source_no")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    whole = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sources.withColumn("fills_at", cap / F.col("weight")).select(
        "*",
        F.coalesce(F.sum(cap).over(before), F.lit(0)).alias("full"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("open_weight"),
        F.sum("source_size").over(whole).alias("total"),
    )
    level = (F.col("total") - F.col("full")) / F.col("open_weight")
    ranked = ranked.withColumn("level", F.when(level <= F.col("fills_at"), level))
    reached = F.max("level").over(whole)  # later sources only give lower values
    target = F.least(cap.cast("double"), F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
    return ranked.withColumn("target", target).select(*sources.columns, "target")


def _running(df: DataFrame, group: str, chunk: str, order: list[str], value) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the group, by chunk and then ``order``."""
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(group, chunk).agg(F.sum(value).alias("chunk_sum"))
    over = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(group, chunk, F.coalesce(F.sum("chunk_sum").over(over), F.lit(0)).alias("offset"))
    local = df.withColumn("local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return local.join(offsets, [group, chunk]).withColumn("before", F.col("offset") + F.col("local")).drop("offset", "local")


def schedule(sources: DataFrame, total: int) -> DataFrame:
    """``slot, source_no, turn``: which source fills each slot, for the how-manieth time (from 0).

    ``sources`` says in ``turns`` how many slots each source gets, ``total`` in
    all. The line of the sources' cumulative turns is filled up to a power of two.
    Slot numbers whose point lies beyond the last source are left out.
    """
    bits = max((total - 1).bit_length(), 1)
    line = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    stretch = sources.where("turns > 0").select("source_no", "turns", F.sum("turns").over(line).alias("high"))
    stretch = stretch.withColumn("low", F.col("high") - F.col("turns"))
    part = max((1 << bits) // 1024, 1)  # slots meet only the sources of their part of the line
    places = stretch.withColumn("part", F.explode(F.sequence(F.floor(F.col("low") / part), F.floor((F.col("high") - 1) / part))))
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << bits).select(F.col("id").alias("slot"), point.alias("point"))
    filled = points.where(F.col("point") < total).withColumn("part", F.floor(F.col("point") / part)).join(places, "part")
    filled = filled.where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    filled = filled.select("slot", "source_no", F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"))
    return _running(filled, "source_no", "chunk", ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("before").alias("turn")
    )


def mix(sizes: DataFrame, weights, max_repeats: int = MAX_REPEATS) -> Mix:
    """Draw a mix as large as the input from ``sizes`` (key, source, size).

    ``weights`` turns the table of sources (source_no, source, source_size)
    into one with a ``weight`` above 0. ``key`` tells rows apart. ``taken`` is
    the number of words the mix takes from a row, repeats counted, at most
    ``max_repeats`` times its size; ``copies`` is how often the mix comes to
    the row's middle word, for users who want whole documents. Rows without
    words get 0. A NULL source is a source of its own.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("source_no", F.row_number().over(by_code_point))
    sources = staged(with_targets(weights(numbered), max_repeats), "sources")
    total, rows = sources.agg(F.sum("source_size")).first()[0] or 0, sizes.count()
    wanted = max(math.ceil(total / SLOT_WORDS), min(LEAST_SLOTS, total), 1)
    k = (wanted - 1).bit_length()
    slot_words = max(total, 1) / (1 << k)

    small = F.col("source_size") < FEW_BLOCKS * slot_words
    own = F.when(small, F.ceil(F.col("source_size") / FEW_BLOCKS).cast("double")).otherwise(F.lit(slot_words))
    cut = sources.withColumn("slot_words", own)
    blocks = cut.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / F.col("slot_words")))
    turns = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    blocks = blocks.select("source_no", "blocks", turns.alias("turns"))
    filled = schedule(blocks, blocks.agg(F.sum("turns")).first()[0] or 0).join(blocks, "source_no")
    used = filled.groupBy("source_no", F.pmod("turn", "blocks").alias("block")).agg(F.count(F.lit(1)).alias("times"))

    place = F.xxhash64(F.lit("mix"), "key")
    chunks = max(1, math.ceil(rows / CHUNK_ROWS))
    laid = (
        sizes.join(cut.select("source", "source_no", "slot_words"), sizes["source"].eqNullSafe(cut["source"]))
        .where("size > 0")
        .select("key", "size", "source_no", "slot_words", place.alias("place"))
        .withColumn("chunk", F.pmod(F.shiftright("place", 20), F.lit(chunks)))
    )
    laid = _running(laid, "source_no", "chunk", ["place", "key"], F.col("size"))

    def edge(block):
        return F.floor(block * F.col("slot_words"))

    def block_of(word):
        return F.floor((word + 1) / F.col("slot_words"))

    end = F.col("before") + F.col("size")
    middle = F.col("before") + F.floor(F.col("size") / 2)
    pieces = laid.withColumn("block", F.explode(F.sequence(F.greatest(block_of(F.col("before")) - 1, F.lit(0)), block_of(end))))
    low, high = F.greatest(F.col("before"), edge(F.col("block"))), F.least(end, edge(F.col("block") + 1))
    pieces = pieces.select(
        "key", "source_no", "block", F.greatest(high - low, F.lit(0)).alias("part"),
        ((middle >= low) & (middle < high)).cast("long").alias("is_middle"),
    ).where("part > 0")
    taken = pieces.join(used, ["source_no", "block"]).groupBy("key").agg(
        F.sum(F.col("part") * F.col("times")).alias("taken"), F.sum(F.col("is_middle") * F.col("times")).alias("copies")
    )
    return Mix(sources, taken)


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources' names."""
    return sources.withColumn("weight", (F.pmod(F.col("source_no") - 1, F.lit(3)) + 1).cast("double"))


def smoothed_weights(sources: DataFrame) -> DataFrame:
    """Weights that grow with the square root of a source's size, so small sources are heard more often."""
    return sources.withColumn("weight", F.greatest(F.sqrt("source_size"), F.lit(1.0)))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as a mix by smoothed weights: every document as often as the mix comes to its middle word."""
    key, copies = fresh(docs, "mix_key", "mix_copies")
    identity = F.xxhash64("doc_id", "text")
    sizes = docs.select(identity.alias("key"), "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    taken = mix(staged(sizes.dropDuplicates(["key"]), "sizes"), smoothed_weights).taken
    chosen = taken.where("copies > 0").select(F.col("key").alias(key), F.col("copies").alias(copies))
    joined = docs.withColumn(key, identity).join(chosen, key)
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def row_sizes(docs: DataFrame) -> DataFrame:
    """``key, doc_id, source, size`` of every row; the key depends on what the row holds, not on where it is stored.

    Rows equal in id, source and text are numbered, so each has a key of its own.
    """
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    content = docs.select("doc_id", "source", F.xxhash64("text").alias("text"), size)
    times = content.groupBy("doc_id", "source", "text", "size").agg(F.count(F.lit(1)).alias("n"))
    rows = times.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return rows.select(F.xxhash64("doc_id", "source", "text", "copy").alias("key"), "doc_id", "source", "size")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with rotating weights takes from every document."""
    sizes = staged(row_sizes(read_table(spark, folder, "documents")), "sizes")
    mixed = mix(sizes, rotating_weights)
    sources = mixed.sources.select(F.col("source").alias("name"), "source_size", "target")
    return (
        sizes.join(mixed.taken, "key", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )
