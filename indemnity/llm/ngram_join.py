"""Near duplicates: documents whose sets of word n-grams are alike, by vertical partitioning.

Documents with the same set count as one. All n-grams are put in a global
order, rare ones first, and the order of their hashes cuts every set into
the same fragments. How much two sets overlap is counted in each fragment on
its own and summed per pair, so a long document or a popular partner is the
work of many tasks.

Which pairs are worth counting follows from the frequencies. Two sets that
are alike enough share an n-gram among the rarest of each, and a set with too
many n-grams of its own has no partner at all. Within the group of sets that
share a rare n-gram, all are first compared with one leader, the set with the
fewest n-grams of its own. Sets found in one component need no further
comparison, and only pairs across components are then counted one by one. A
pair is left out early if its sets' profiles (how many shared n-grams fall in
each of 64 buckets) allow too small an overlap. This finds the same
components as all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm import blocks as B
from indemnity.llm.common import fresh, read_table, staged
from indemnity.llm.text_arrays import hashed_words, portions, scramble
from indemnity.operators.components import components

SHINGLE = 5
PERCENT = 75
FRAGMENTS = 8
LEADER_TURNS = 2
PROFILE = 64
NAMES = -1


def _shingles(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order; short texts are one shingle."""
    words = hashed_words(texts, lower=True)
    starts, hashes = words.windows(size)
    owner = words.owner()[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, words.whole(short)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _sets(size: int):
    """Size and identity (a hash of the set) of each row's shingles."""

    def describe(batches):
        for batch in (part for whole in batches for part in portions(whole)):
            owner, hashes = _shingles(batch.column("text"), size)
            n = np.bincount(owner, minlength=len(batch))
            sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
            np.cumsum(scramble(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
            ends = np.cumsum(n)
            identity = scramble(sums[ends] - sums[ends - n] + n.astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(n.astype(np.int64)), pa.array(identity)],
                ["doc_id", "row_key", "n_shingles", "set_id"],
            )

    return describe


def _chosen(block: pa.Table, replies: pa.Table) -> pa.Table:
    """The block's rows that stand for their set, one row each; replies of level NAMES hold their keys as buckets."""
    keys = replies.filter(pc.equal(replies.column("level"), NAMES)).column("bucket").to_numpy()
    block = B.in_order(block)
    mine = block.column("row_key").to_numpy()
    first = np.ones(len(mine), dtype=bool)
    first[1:] = mine[1:] != mine[:-1]
    return block.take(np.flatnonzero(first & np.isin(mine, keys)))


def _ask(buckets: int, size: int):
    def ask(block: pa.Table, replies: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py() if len(block) else 0
        keys, _, counts = B.counted(_shingles(_chosen(block, replies).column("text"), size)[1])
        return B.questions(number, keys, counts, buckets, short=True)

    return ask


SEGMENT = "row_key long, n long, fragment int, grams array<long>, rare array<long>, profile array<int>"


def _segments(size: int, percent: int, fragments: int):
    """Cut the sets that can have a partner into fragments; ``rare`` are the n-grams a partner must share one of.

    Rows with rare n-grams carry the set's profile.
    """

    def cut(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = _chosen(block, replies)
        owner, hashes = _shingles(block.column("text"), size)
        frequency = B.answer_of(replies, 0)[B.counted(hashes)[1]] if len(hashes) else np.zeros(0, np.uint8)
        n = np.bincount(owner, minlength=len(block))
        shared = frequency > 0
        owner, hashes, frequency = owner[shared], hashes[shared], frequency[shared]
        common = np.bincount(owner, minlength=len(block))
        buckets = (hashes & np.uint64(PROFILE - 1)).astype(np.int64)
        profiles = np.bincount(owner * PROFILE + buckets, minlength=len(block) * PROFILE).reshape(-1, PROFILE)
        needed = -(-percent * n // 100)  # of its n-grams a set must share with a partner at least
        prefix = common - needed + 1  # of the shared ones, as all others are rarer
        order = np.lexsort((hashes, frequency, owner))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(common) - common, common)
        rare = np.zeros(len(order), dtype=bool)
        rare[order] = rank < prefix[owner[order]]
        good = prefix[owner] > 0
        owner, hashes, rare = owner[good], hashes[good], rare[good]
        part = ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)  # ascending within a set
        place = owner * fragments + part.astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1)) if len(place) else np.zeros(0, dtype=np.int64)
        borders = np.append(new, len(place)).astype(np.int32)
        rare_borders = np.append(0, np.cumsum(rare))[borders].astype(np.int32)
        with_rare = np.diff(rare_borders) > 0
        profile_borders = np.append(0, np.cumsum(with_rare * PROFILE)).astype(np.int32)
        signed = hashes.view(np.int64)
        keys = block.column("row_key").to_numpy()
        return pa.table(
            {
                "row_key": pa.array(keys[owner[new]], pa.int64()),
                "n": pa.array(n[owner[new]], pa.int64()),
                "fragment": pa.array(part[new].astype(np.int32)),
                "grams": pa.ListArray.from_arrays(borders, signed),
                "rare": pa.ListArray.from_arrays(rare_borders, signed[rare]),
                "profile": pa.ListArray.from_arrays(profile_borders, profiles[owner[new][with_rare]].astype(np.int32).ravel()),
            }
        )

    return cut


def _alike(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` (with sizes ``n_a, n_b``) that overlap enough, counted per fragment."""
    left = segments.select(F.col("row_key").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = segments.select(F.col("row_key").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = F.size(F.array_intersect("grams_a", "grams_b"))
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", partial.alias("part"))
    overlap = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both"))
    return overlap.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _could_match(percent: int):
    """Whether two sets' sizes and profiles leave room for enough overlap."""
    most = F.aggregate(F.zip_with("profile_a", "profile_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, x: total + x)
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))


def linked_sets(segments: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node, root`` for every set with a partner."""
    shared = F.aggregate("profile", F.lit(0), lambda total, x: total + x)
    postings = segments.where(F.size("rare") > 0).select(
        F.explode("rare").alias("gram"), F.col("row_key").alias("node"), "n", "profile",
        (1 - shared / F.col("n")).alias("own"), F.col("row_key").alias("root"),
    )
    postings, links, roots = staged(postings, "postings"), None, None
    for turn in range(LEADER_TURNS + 1):
        last = turn == LEADER_TURNS
        order = [F.xxhash64("node", F.lit(turn)).alias("h")]
        order = [F.col("own"), *order] if last or turn == 0 else order
        groups = postings.groupBy("gram").agg(
            F.min(F.struct(*order, "node", "n", "root", "profile")).alias("leader"),
            F.min("root").alias("low"), F.max("root").alias("high"),
        )
        groups = staged(groups.where("low != high").select("gram", "leader.node", "leader.n", "leader.root", "leader.profile"), "leaders")
        one = groups.toDF("gram", "a", "n_a", "root_a", "profile_a")
        two = postings.select("gram", "node", "n", "root", "profile").toDF("gram", "b", "n_b", "root_b", "profile_b")
        if last:  # whoever isn't in the leader's component meets the whole group
            leaders = groups.select("gram", F.col("root").alias("main"))
            two = two.join(leaders, "gram").where("root_b != main")
            one = postings.select("gram", "node", "n", "root", "profile").toDF(*one.columns)
        pairs = one.join(two, "gram").where(F.col("root_a") != F.col("root_b"))
        pairs = pairs.where("root_a = main or a < b") if last else pairs
        pairs = staged(pairs.where(_could_match(percent)).select("a", "b", "n_a", "n_b").distinct(), "pairs")
        found = staged(_alike(pairs, segments, percent), "alike")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
        if not last:
            named = roots.withColumnRenamed("root", "new_root")
            moved = postings.join(named, "node", "left").withColumn("root", F.coalesce("new_root", "node"))
            postings = staged(moved.select(*postings.columns), "postings")
    return roots


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, row_key, n_shingles, component_id, component`` for every row of ``doc_id, text``.

    Two texts link when the shared part of their sets of ``size``-word
    shingles is at least ``percent`` of the union. ``component_id`` is the
    smallest id that links lead to. Texts without words link with nothing; of
    fewer than ``size`` words, all make up one shingle. NULL ids are passed
    over when the smallest is looked for; ``component`` tells components apart
    even if ids are missing or repeat, and is NULL for texts without words.
    """
    n = B.count_blocks(docs)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sets = staged(keyed.mapInArrow(_sets(size), "doc_id long, row_key long, n_shingles long, set_id long"), "sets")
    firsts = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("row_key").alias("node"), F.min("doc_id").alias("low_id"))
    firsts = staged(firsts, "set_firsts")
    block = F.pmod("node", F.lit(n))
    names = firsts.select(
        block.alias("block"), F.lit(NAMES).alias("level"), F.col("node").alias("bucket"),
        F.lit(None).cast("binary").alias("found"),
    )
    texts = B.in_blocks(docs, n).groupBy("block")
    asked = texts.cogroup(names.groupBy("block")).applyInArrow(_ask(n, size), B.QUESTION)
    replies = B.how_frequent(asked, 0).unionByName(names)
    segments = staged(texts.cogroup(replies.groupBy("block")).applyInArrow(_segments(size, percent, FRAGMENTS), SEGMENT), "segments")
    roots = linked_sets(segments, percent)
    grouped = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("low_id").alias("component_id"))
    labelled = staged(grouped.join(staged(lowest, "components"), "root").select("set_id", "component_id", F.col("root").alias("component")), "labels")
    alone = F.col("n_shingles") == 0
    joined = sets.join(labelled, "set_id", "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "row_key", "n_shingles", component.alias("component_id"), "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id. Texts without words stay.

    A NULL id comes after all others. Of texts that share the smallest id one
    is chosen by hash, and of rows that agree in id and text the one with the
    smallest other columns.
    """
    key, rows = fresh(docs, "near_key", "near_rows")
    found = near_duplicates(docs.select("doc_id", "text"))
    texts = found.where("n_shingles > 0").groupBy("component", "row_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "n")
    firsts = texts.groupBy("component").agg(F.min(order).alias("first")).select("first.row_key", "first.n")
    wordless = found.where("n_shingles = 0").select("row_key", F.lit(1).cast("long").alias("n")).distinct()
    kept = staged(firsts.unionByName(wordless).toDF(key, rows), "kept")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    single = keyed.join(kept.where(F.col(rows) == 1), key).select(*docs.columns)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    repeated = keyed.join(kept.where(F.col(rows) > 1), key).groupBy(key).agg(F.min(F.struct(*others, "doc_id", "text")).alias(rows))
    return single.unionByName(repeated.select(f"{rows}.*").select(*docs.columns))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
