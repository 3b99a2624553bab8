"""Web pages as WARC archives with a two-level capture index.

Each page is one compressed record. Pages with the same content are stored once: the one
with the smallest id as ``response``, the others as ``revisit`` records that name it.

The index lists all captures by a key that starts with the reversed host name, so that the
pages of a site lie together. Its sorted lines lie in compressed blocks; a sparse directory
holds the first key of each block. A look-up searches the directory by bisection, reads only
the blocks that can hold the key, and then only the records' own bytes from the archives.

Archives and blocks are written and read through the file systems of pyarrow (local, S3,
GCS, Azure, HDFS). A task writes files with new names, and only the files of finished tasks
are listed, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import materialize, sized_lookup

# An archive file is closed beyond this size.
FILE_BYTES = 1 << 30
# Lines of an index block, or more where the directory would have over MOST_BLOCKS rows.
BLOCK_LINES = 3000
MOST_BLOCKS = 200_000
# The directory holds so much of each key: with MOST_BLOCKS, this bounds its size.
KEY_BYTES = 200
# Records that lie close together are read at once, up to READ_BYTES.
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20

CAPTURES = "key binary, file string, offset long, length long"
RECORDS = (
    "id string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
)
_PRINTABLE = "".join(map(chr, range(33, 127)))
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> bytes:
    """Reversed host, path and query: ``com,example,www)/path?query``. The scheme, the
    fragment and the case of the host don't matter; a null URL has the key ``)/``."""
    rest = re.sub(r"^[A-Za-z][\w+.-]*://", "", url or "").partition("#")[0]
    host = re.match(r"[^/?]*", rest).group()
    path = rest[len(host) :]
    name, colon, port = host.rpartition("@")[2].lower().partition(":")
    site = ",".join(reversed(name.split("."))) + colon + port
    return quote(f"{site})" + (path if path.startswith("/") else "/" + path), safe=_PRINTABLE).encode()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _page_id(name: str) -> str | None:
    return unquote(name.removeprefix("<urn:page:").removesuffix(">")) or None


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A compressed record: a response with the payload, or a revisit of ``refers_to``."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Target-URI": _name(page_id)[1:-1] if url is None else quote(url, safe=_PRINTABLE),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _REVISIT_PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(fields, http + (payload if refers_to is None else b""))


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``; the payload of a response must have the digest it states."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    url = fields["WARC-Target-URI"]
    return (
        _page_id(fields["WARC-Record-ID"]),
        None if f"<{url}>" == fields["WARC-Record-ID"] else url,
        fields["WARC-Type"],
        digest,
        int(_fields(http)["Content-Length"]),
        _page_id(fields["WARC-Refers-To"]) if revisit else None,
        None if revisit else payload,
    )


class _Files:
    """Appends pieces to new files of a folder, each up to about FILE_BYTES."""

    def __init__(self, folder: str, ending: str, first: bytes = b"") -> None:
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._ending, self._first, self._out = ending, first, None

    def append(self, piece: bytes) -> tuple[str, int, int]:
        """File name, offset and length of the piece."""
        if self._out is None or self._out.tell() > FILE_BYTES:
            self.close()
            self._name = f"{uuid.uuid4().hex}{self._ending}"
            self._out = self._system.open_output_stream(f"{self._folder}/{self._name}", compression=None)
            self._out.write(self._first)
        offset = self._out.tell()
        self._out.write(piece)
        return self._name, offset, len(piece)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


def _write_records(batches, folder: str, date: str):
    info = _record(
        {"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:page:>", "WARC-Date": date, "Content-Type": "application/warc-fields"},
        b"format: WARC File Format 1.1\r\n",
    )
    files = _Files(folder, ".warc.gz", info)
    for batch in batches:
        rows = []
        for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows.append((url_key(url), *files.append(page_record(page_id, url, payload, refers_to, date))))
        yield _batch(rows, ["key", "file", "offset", "length"], [pa.binary(), pa.string(), pa.int64(), pa.int64()])
    files.close()


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _write_blocks(batches, folder: str, lines_per_block: int):
    """Write sorted captures as compressed blocks of lines; yields a directory row for each."""
    files = _Files(folder, ".idx")
    lines, first = [], b""

    def block():
        place = files.append(zlib.compress(b"\n".join(lines)))
        return _batch([(first[:KEY_BYTES], *place)], ["key", "file", "offset", "length"], [pa.binary(), pa.string(), pa.int64(), pa.int64()])

    for batch in batches:
        for key, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            first = first if lines else key
            lines.append(key + b" " + json.dumps(place).encode())
            if len(lines) == lines_per_block:
                yield block()
                lines.clear()
    if lines:
        yield block()
    files.close()


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_revisit_bytes: int = 0
) -> None:
    """Write all pages to archives under the new folder ``path`` and index them.

    A null html is an empty payload, a null URL is looked up as null. Of pages with equal
    payloads of at least ``least_revisit_bytes``, those with the smallest id are responses
    (all of them, where rows are repeated) and the others refer to it; pages with a null id
    refer to others but nothing refers to them. An empty table gives an empty archive.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    copies = (
        payloads.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 AND first IS NOT NULL")
        .select("digest", "first")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    to_write = payloads.join(sized_lookup(copies), "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", refers_to.alias("refers_to")
    )
    system, folder = fs.FileSystem.from_uri(path)
    for part in ("archives", "blocks"):
        system.create_dir(f"{folder}/{part}", recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = materialize(to_write.mapInArrow(lambda batches: _write_records(batches, f"{path}/archives", date), CAPTURES))
    lines = max(BLOCK_LINES, -(-captures.count() // MOST_BLOCKS))
    (
        captures.repartitionByRange("key", "file", "offset")
        .sortWithinPartitions("key", "file", "offset")
        .mapInArrow(lambda batches: _write_blocks(batches, f"{path}/blocks", lines), CAPTURES)
        .write.parquet(f"{path}/directory")
    )


def _ranges(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[tuple, bytes]]:
    """Rows with ``file``, ``offset`` and ``length`` last, each with these bytes of the file.
    Rows that are sorted by place share reads."""
    system, root = fs.FileSystem.from_uri(folder)
    opened, source = None, None

    def read(rows):
        nonlocal opened, source
        name, start = rows[0][-3], rows[0][-2]
        if name != opened:
            if source is not None:
                source.close()
            opened, source = name, system.open_input_file(f"{root}/{name}")
        data = source.read_at(max(r[-2] + r[-1] for r in rows) - start, start)
        for row in rows:
            yield row, data[row[-2] - start : row[-2] - start + row[-1]]

    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if waiting:
                last = waiting[-1]
                near = last[-3] == row[-3] and 0 <= row[-2] - last[-2] <= last[-1] + GAP_BYTES
                if not near or row[-2] + row[-1] - waiting[0][-2] > READ_BYTES:
                    yield from read(waiting)
                    waiting = []
            waiting.append(row)
    if waiting:
        yield from read(waiting)
    if source is not None:
        source.close()


def _search_directory(batches, first_keys: list[bytes]):
    """For each URL, its key and the numbers of the blocks that can hold it."""
    for batch in batches:
        blocks, keys = [], []
        for key in {url_key(url) for url in batch.column(0).to_pylist()}:
            begin = max(bisect_left(first_keys, key[:KEY_BYTES]) - 1, 0)
            for block in range(begin, bisect_right(first_keys, key[:KEY_BYTES])):
                blocks.append(block)
                keys.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(keys, pa.binary())], names=["block", "key"])


def _search_blocks(batches, folder: str, places: list[tuple]):
    """The captures of each wanted (block, key), for rows sorted by block."""
    lines: list[bytes] = []
    loaded = None
    for batch in batches:
        rows = []
        for block, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block != loaded:
                place = _batch([places[block]], ["file", "offset", "length"], [pa.string(), pa.int64(), pa.int64()])
                lines = zlib.decompress(next(_ranges(iter([place]), folder))[1]).split(b"\n")
                loaded = block
            at = bisect_left(lines, key + b" ")
            while at < len(lines) and lines[at].startswith(key + b" "):
                rows.append((key, *json.loads(lines[at][len(key) :])))
                at += 1
        yield _batch(rows, ["key", "file", "offset", "length"], [pa.binary(), pa.string(), pa.int64(), pa.int64()])


def look_up(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in the first column of ``urls``, each once: ``key`` and the
    record's ``file``, ``offset`` and ``length``. URLs that were never captured give none."""
    # At most MOST_BLOCKS rows of KEY_BYTES and a place, and one for each writing task.
    directory = spark.read.parquet(f"{path}/directory").orderBy("key", "file", "offset").toArrow()
    shared = spark.sparkContext.broadcast([c.to_pylist() for c in directory.columns])

    def in_directory(batches):
        return _search_directory(batches, shared.value[0])

    def in_blocks(batches):
        return _search_blocks(batches, f"{path}/blocks", list(zip(*shared.value[1:], strict=True)))

    # Hot keys fill many blocks, which are searched apart.
    wanted = urls.select(urls.columns[0]).distinct().mapInArrow(in_directory, "block long, key binary").distinct()
    return wanted.repartitionByRange("block", "key").sortWithinPartitions("block", "key").mapInArrow(in_blocks, CAPTURES)


def read_records(path: str, captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of some captures, with columns as in ``RECORDS``. Ids come back as text;
    a revisit has no payload of its own. Without ``payloads`` that column is null."""

    def read(batches):
        rows: list[tuple] = []
        size = 0
        for _, data in _ranges(batches, f"{path}/archives"):
            row = parse_record(data)
            size += row[4] + 100
            rows.append(row if payloads else (*row[:-1], None))
            if size > READ_BYTES:
                yield as_batch(rows)
                rows, size = [], 0
        yield as_batch(rows)

    names = [column.split()[0] for column in RECORDS.split(", ")]

    def as_batch(rows):
        types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        return _batch(rows, names, types)

    places = captures.select("file", "offset", "length")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
