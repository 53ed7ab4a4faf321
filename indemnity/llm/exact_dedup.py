"""Exact duplicates found with compressed radix tries over whole texts.

Every Arrow batch first merges its own copies in a trie, so a text that
makes up a third of the corpus is sent on once per batch and not once per
row. The distinct texts are then dealt to tasks by a hash of length and
content, and each bucket inserts its byte strings into one trie whose
terminal nodes hold the smallest owner in the order asked for, the number of
copies and the batches' groups. Texts are compared byte by byte; hashes only
deal out the work.

A trie that outgrows its memory sheds its largest subtree: all texts under
that prefix, earlier and later ones, go to the next round, where another hash
spreads them over more buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm.common import read_table, staged

BUCKET_BYTES = 8 << 20  # of distinct text dealt to one trie, on average
TRIE_BYTES = 128 << 20  # of text one trie may hold


class _Node:
    __slots__ = ("label", "children", "value", "shed")

    def __init__(self, label: bytes):
        self.label, self.children, self.value, self.shed = label, None, None, False


def _shared(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of ``a`` and ``b[start:]``, by halving."""
    low, high = 0, min(len(a), len(b) - start)
    if a[:high] == b[start : start + high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """A compressed radix trie from byte strings to values; ``shed`` gives up its largest subtree."""

    def __init__(self):
        self.root, self.bytes = _Node(b""), 0

    def place(self, key: bytes) -> _Node | None:
        """The terminal node of ``key``, made if missing; None if its subtree was shed."""
        node, at = self.root, 0
        while at < len(key):
            if node.shed:
                return None
            children = node.children = node.children if node.children is not None else {}
            child = children.get(key[at])
            if child is None:
                child = children[key[at]] = _Node(key[at:])
                self.bytes += len(child.label)
                return child
            n = _shared(child.label, key, at)
            if n < len(child.label):  # split the edge
                fork = _Node(child.label[:n])
                fork.shed = child.shed  # a shed subtree stays shed from its edge on
                child.label = child.label[n:]
                fork.children = {child.label[0]: child}
                children[fork.label[0]] = child = fork
            node, at = child, at + n
        return None if node.shed else node

    def items(self, top: _Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, object]]:
        stack = [(top or self.root, prefix)]
        while stack:
            node, before = stack.pop()
            key = before + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((child, key) for child in (node.children or {}).values())

    def shed(self) -> Iterator[tuple[bytes, object]]:
        """Give up the largest subtree below the root: yield what it holds and refuse its prefix from now on."""
        sizes = {b: sum(len(k) for k, _ in self.items(c)) for b, c in self.root.children.items() if not c.shed}
        top = self.root.children[max(sizes, key=sizes.get)]
        yield from list(self.items(top))
        top.label, top.children, top.value, top.shed = top.label[:1], None, None, True
        self.bytes = sum(v for b, v in sizes.items() if self.root.children[b] is not top)


def _better(a, b):
    """The larger id; None only if both are."""
    return b if a is None else a if b is None else max(a, b)


MEMBERS = "doc_id long, text_sha256 string, member long, text binary, keep long, copies long"


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row its batch's group; the group's first row carries text, largest id and number of copies."""
    task, groups = TaskContext.get().partitionId() << 33, 0
    for batch in batches:
        trie, member, firsts = PatriciaTrie(), [], []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for i, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts, strict=True)):
            node = trie.place(text)
            if node.value is None:
                node.value = [task + groups, doc, 0, i]
                groups += 1
                firsts.append(node.value)
            node.value[1] = _better(node.value[1], doc)
            node.value[2] += 1
            member.append(node.value[0])
        keep, copies, text = [None] * len(member), [None] * len(member), [None] * len(member)
        for _, best, n, i in firsts:
            keep[i], copies[i], text[i] = best, n, texts[i]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_sha256"), pa.array(member, pa.int64()),
                pa.array(text, pa.binary()), pa.array(keep, pa.int64()), pa.array(copies, pa.int64()),
            ],
            names=["doc_id", "text_sha256", "member", "text", "keep", "copies"],
        )


OWNERS = "members array<long>, keep_id long, group_size long, text binary"


def _own_texts(trie_bytes: int):
    """Merge the groups of each bucket; rows with a text are those shed for the next round."""

    def rows(bucket_rows) -> Iterator[tuple]:
        bucket, trie = None, PatriciaTrie()
        for number, text, keep, copies, members in bucket_rows:
            if number != bucket:
                yield from ((v[2], v[0], v[1], None) for _, v in trie.items())
                bucket, trie = number, PatriciaTrie()
            node = trie.place(text)
            if node is None:
                yield members, keep, copies, text
                continue
            if node.value is None:
                node.value = [None, 0, []]
            node.value[0], node.value[1] = _better(node.value[0], keep), node.value[1] + copies
            node.value[2].extend(members)
            if trie.bytes > trie_bytes and len(trie.root.children) > 0:
                yield from ((v[2], v[0], v[1], key) for key, v in trie.shed())
        yield from ((v[2], v[0], v[1], None) for _, v in trie.items())

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "text", "keep", "copies", "members"]
        flat = (row for b in batches for row in zip(*[b.column(n).to_pylist() for n in names], strict=True))
        out, size = [], 0
        for row in rows(flat):
            out.append(row)
            size += len(row[3] or b"") + 8 * len(row[0])
            if len(out) >= 10_000 or size > 16 << 20:
                yield _owner_batch(out)
                out, size = [], 0
        yield _owner_batch(out)

    return own


def _owner_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["members", "keep_id", "group_size", "text"]
    )


def find_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``doc_id, text``.

    Of rows with the same text the one with the largest ``doc_id`` is kept; a
    NULL text counts as empty, and a NULL id is kept only if all ids of the
    group are NULL. Rows that share the largest id are all marked as kept.
    """
    full = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", full.alias("text"), F.sha2(full, 256).alias("text_sha256"))
    members = staged(rows.mapInArrow(_merge_batches, MEMBERS), "copies")
    open_rows = members.where("text is not null").select("text", "keep", "copies", F.array("member").alias("members"))
    owners, turn = None, 0
    while True:
        text_bytes = open_rows.agg(F.sum(F.length("text"))).first()[0] or 0
        buckets = text_bytes // BUCKET_BYTES + 1
        bucket = F.pmod(F.xxhash64(F.lit(turn), F.length("text"), "text"), F.lit(buckets))
        dealt = open_rows.select(bucket.alias("bucket"), "text", "keep", "copies", "members")
        dealt = dealt.repartition("bucket").sortWithinPartitions("bucket")
        settled = staged(dealt.mapInArrow(_own_texts(trie_bytes), OWNERS), "owners")
        done = settled.where("text is null").select(F.explode("members").alias("member"), "keep_id", "group_size")
        owners = done if owners is None else owners.unionByName(done)
        left = settled.where("text is not null")
        if left.isEmpty():
            break
        open_rows = left.select("text", F.col("keep_id").alias("keep"), F.col("group_size").alias("copies"), "members")
        turn, trie_bytes = turn + 1, trie_bytes * 2
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        members.select("doc_id", "text_sha256", "member").join(owners, "member")
        .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
    )


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the number of copies."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
