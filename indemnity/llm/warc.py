"""Web archives with a two-level capture index.

``write_archives`` stores pages as WARC records, each a gzip member of its
own, in files below one folder. A page whose payload was stored before gets a
revisit record that names the page with the payload.

``build_index`` scans the archives once. It sorts the captures by reversed
host and path, and packs their lines into compressed blocks. A sparse
directory holds the first key of each part of the index and of each block in
it. A lookup finds part, block and line by binary search, and then reads only
the records' byte ranges from the archives.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indemnity.llm.common import read_table, staged
from indemnity.session import scratch_path

BLOCK_LINES = 3000
MIN_REVISIT_BYTES = 0
CAPTURED = "2000-01-01T00:00:00Z"  # the pages carry no time of their own
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 15  # bytes given to the decompressor at a time
WINDOW = 4 << 20  # bytes read from an archive at a time when all of it is scanned
STRETCH = 64 << 20  # bytes of an archive whose captures are read by one task
REPLY_BYTES = 8 << 20
EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()


def sort_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``; empty for NULL."""
    if url is None:
        return ""
    host, rest = re.fullmatch(r"(?:.*?://)?([^/?#]*)(.*)", _header(url)).groups()
    return (",".join(reversed(host.lower().split("."))) + ")" + rest).replace("\t", "%09")


def _member(data: bytes) -> bytes:
    """A gzip member without its last byte, which is 0 and serves as the files' record separator.

    That byte is the top of the data's length. From 16 MB on it isn't 0, so
    an empty member follows.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = packer.compress(data) + packer.flush()
    return (out if out[-1] == 0 else out + EMPTY_MEMBER)[:-1]


def _header(value: str) -> str:
    """``value`` on one line; a URL with line breaks keeps them in escaped form."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def _record(page_id, url, payload: bytes, sha1: str, first_id) -> bytes:
    revisit = first_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    lines += [f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload", "sha1", "first_id"]
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = zip(*[batch.slice(at, 200).column(n).to_pylist() for n in names], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([_member(_record(*r)) for r in rows], pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``page_id, url, html`` below the new folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` the row with the
    smallest id is stored in full, and the others refer to it. A NULL html is
    an empty payload. Rows without an id, and rows that share the smallest
    one, are stored in full.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    long = rows.where(F.length("payload") >= min_revisit_bytes)
    groups = long.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = rows.join(staged(groups.select("sha1", "first_id"), "payloads"), "sha1", "left")
    first = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    records = marked.select("page_id", "url", "payload", "sha1", first.alias("first_id")).mapInArrow(_records, "member binary")
    records.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


class _Archive:
    """A stored file that gives out slices and holds one window of it in memory."""

    def __init__(self, path: str):
        if path.startswith("file:"):
            system, place = fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
        else:
            system, place = fs.FileSystem.from_uri(quote(path, safe=":/@"))
        self.file = system.open_input_file(place)
        self.size, self.start, self.window = self.file.size(), 0, b""

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, part: slice) -> bytes:
        start, end = part.start, min(part.stop, self.size)
        if start < self.start or end > self.start + len(self.window):
            self.start, self.window = start, self.file.read_at(min(max(WINDOW, end - start), self.size - start), start)
        return self.window[start - self.start : end - self.start]


def _open_records(data: bytes | _Archive) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each record in an archive."""
    at = 0
    while at < len(data):
        start, content = at, b""
        while at < len(data) and (at == start or data[at : at + len(EMPTY_MEMBER)] == EMPTY_MEMBER):
            reader = zlib.decompressobj(31)
            while not reader.eof:
                chunk = data[at : at + CHUNK]
                if not chunk:
                    raise ValueError("the archive ends within a record")
                content += reader.decompress(chunk)
                at += len(chunk)
            at -= len(reader.unused_data)
        yield start, at - start, content


def parse_record(record: bytes) -> dict:
    """The fields of one record written by ``write_archives``."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str):
        number = fields.get(name, "<urn:page:None>")[len("<urn:page:") : -1]
        return None if number == "None" else int(number)

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


CAPTURE = "key string, file string, offset long, length long"
RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)
_RECORD = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    """The full paths of the archives; their content is not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "file", "offset", "length"]
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        file, found = path.rsplit("/", 1)[1], []
        for at, n, record in _open_records(_Archive(path)):
            found.append((sort_key(parse_record(record)["url"]), file, at, n))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)


def _pack_blocks(lines_per_block: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, lines = TaskContext.get().partitionId(), []

        def block() -> pa.RecordBatch:
            packed = zlib.compress("\n".join("\t".join(map(str, x)) for x in lines).encode())
            values = [[part], [lines[0][0]], [lines[-1][0]], [packed]]
            kinds = [pa.int32(), pa.string(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["part", "first_key", "last_key", "lines"])

        for batch in batches:
            for line in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                lines.append(line)
                if len(lines) == lines_per_block:
                    yield block()
                    lines.clear()
        if lines:
            yield block()

    return pack


def build_index(spark: SparkSession, archives: str, index: str, lines_per_block: int = BLOCK_LINES) -> None:
    """Index the captures of the folder ``archives`` in the new folder ``index``."""
    captures = _archives(spark, archives).mapInArrow(_scan, CAPTURE)
    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    ordered.mapInArrow(_pack_blocks(lines_per_block), "part int, first_key string, last_key string, lines binary").write.parquet(index)


def _search(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
    """The captures of the wanted keys in one part of the index, opening only blocks that can hold them."""
    blocks = blocks.sort_by([("first_key", "ascending"), ("last_key", "ascending")])
    firsts, lasts = blocks.column("first_key").to_pylist(), blocks.column("last_key").to_pylist()
    opened, found = {}, []
    for key in sorted(set(wanted.column("key").to_pylist())):
        for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
            if i not in opened:
                opened = {k: v for k, v in opened.items() if lasts[k] >= key}
                text = zlib.decompress(blocks.column("lines")[i].as_py()).decode()
                opened[i] = [line.split("\t") for line in text.split("\n")]
            lines = opened[i]
            at = bisect_left(lines, key, key=lambda x: x[0])
            while at < len(lines) and lines[at][0] == key:
                found.append((key, lines[at][1], int(lines[at][2]), int(lines[at][3])))
                at += 1
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = list(zip(*found, strict=True)) if found else [[]] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["key", "file", "offset", "length"])


def find_captures(index: str, urls: DataFrame) -> DataFrame:
    """``key, file, offset, length`` of every capture of the URLs in the column ``url`` of ``urls``.

    NULL finds the captures without a URL. Only the first and last key of
    each part of the index come to the Spark driver.
    """
    blocks = urls.sparkSession.read.parquet(index)
    edges = blocks.groupBy("part").agg(F.min("first_key"), F.max("last_key")).orderBy("part").collect()
    parts, firsts, lasts = ([e[i] for e in edges] for i in range(3))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {sort_key(u) for u in batch.column("url").to_pylist()}
            at = [(k, parts[i]) for k in keys for i in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            keys, places = zip(*at, strict=True) if at else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(places, pa.int32())], ["key", "part"])

    wanted = urls.select("url").distinct().mapInArrow(route, "key string, part int")
    return wanted.groupBy("part").cogroup(blocks.groupBy("part")).applyInArrow(_search, CAPTURE)


def _read_ranges(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive, out, size = None, None, [], 0
        for batch in batches:
            for file, at, n in zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")], strict=True):
                if file != name:
                    name, archive = file, _Archive(f"{folder}/{file}").file
                record = next(_open_records(archive.read_at(n, at)))[2]
                out.append(parse_record(record))
                size += len(record)
                if size >= REPLY_BYTES:
                    yield from pa.Table.from_pylist(out, schema=_RECORD).to_batches()
                    out, size = [], 0
        yield from pa.Table.from_pylist(out, schema=_RECORD).to_batches()

    return read


def read_captures(archives: str, captures: DataFrame) -> DataFrame:
    """The records at the given places: ids, URL, digest, length, and the payload unless it is a revisit."""
    one = _archives(captures.sparkSession, archives).first()
    folder = one.path.rsplit("/", 1)[0] if one else archives
    places = captures.repartition("file", F.floor(F.col("offset") / STRETCH)).sortWithinPartitions("file", "offset")
    return places.mapInArrow(_read_ranges(folder), RECORD)


def page_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page up again."""
    pages = read_table(spark, folder, "pages")
    archives, index = scratch_path(spark, "archives"), scratch_path(spark, "captures")
    write_archives(pages, archives)
    build_index(spark, archives, index)
    records = read_captures(archives, find_captures(index, pages.select("url")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
