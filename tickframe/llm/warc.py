"""WARC archives as a Spark data source, and archives without repeated payloads.

Every record is a gzip member of its own that says in its header how long it
is. A reader decompresses a record's headers first and jumps to the next record
if the headers don't fit the query's filters, so unwanted payloads are never
unpacked. Members of other archives, which lack the length, are unpacked to find their end.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from tickframe.operators.joins import broadcast_if_small
from tickframe.storage import store

#: Columns that are headers of a record, and those headers' names.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
DATE = "1970-01-01T00:00:00Z"
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
#: What a header can't carry as it is: control characters, which could end it early, and blanks at its ends.
UNFIT = re.compile(r"[\x00-\x1F\x7F]|^\x20|\x20$")
#: Before the name of a header whose exact value is given percent-encoded, beside a fit version under its own name.
EXACT = "X-Exact-"
#: Headers whose values stand in angle brackets.
BRACKETED = {"record_id", "refers_to"}
#: Enough of a record to hold its headers in nearly every case.
HEAD = 1 << 14


def _member(record: bytes) -> bytes:
    """A gzip member with its compressed and plain length in an extra field named ``sl``."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _header(column: str, value: str) -> list[str]:
    """The header lines of a value: the value itself, or if it is unfit, an encoded one and what it stands for."""
    name, form = HEADERS[column], "<{}>" if column in BRACKETED else "{}"
    if not UNFIT.search(value):
        return [f"{name}: {form.format(value)}"]
    fit = UNFIT.sub(lambda m: quote(m[0]), value)
    return [f"{name}: {form.format(fit)}", f"{EXACT}{name}: {quote(value)}"]


def _value(column: str, fields: dict[str, str]) -> str | None:
    """A header column's value from the fields of a record."""
    name = HEADERS[column].lower()
    if (exact := fields.get(EXACT.lower() + name)) is not None:
        return unquote(exact)
    value = fields.get(name)
    if value and column in BRACKETED and value[0] == "<" and value[-1] == ">":
        return value[1:-1]
    return value


def location(path: str) -> str:
    """A folder's address as pyarrow knows it; Spark's names for S3 differ."""
    return re.sub(r"^s3[an]://", "s3://", path)


def record_bytes(row: dict) -> bytes:
    """One record as plain WARC 1.1. A revisit has the HTTP headers of its payload, with its length, but no payload."""
    payload = row["payload"] if row["record_type"] != "revisit" else None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['payload_bytes'] or 0}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Date: {DATE}", "Content-Type: application/http;msgtype=response"]
    lines += [line for c in HEADERS if row[c] is not None for line in _header(c, row[c])]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(http) + len(payload or b'')}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


def _fields(block: bytes) -> dict[str, str]:
    lines = [line.partition(b":") for line in block.split(b"\r\n")[1:]]
    return {k.decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, _, v in lines}


class _Records:
    """The records of one archive file, headers first."""

    def __init__(self, stream, wanted: dict[str, set]):
        self.stream, self.wanted, self.buffer = stream, wanted, b""

    def _fill(self, size: int) -> bytes:
        while len(self.buffer) < size and (more := self.stream.read(max(1 << 20, size - len(self.buffer)))):
            self.buffer += more
        return self.buffer

    def __iter__(self) -> Iterator[dict]:
        while self._fill(24):
            packed = self.buffer[:2] == b"\x1f\x8b"
            length = None
            if packed and self.buffer[3] == 4 and self.buffer[12:14] == b"sl" and len(self.buffer) >= 24:
                length = struct.unpack("<I", self.buffer[16:20])[0]
                self._fill(length)
            yield from self._packed(length) if packed else self._plain()

    def _packed(self, length: int | None) -> Iterator[dict]:
        unpack = zlib.decompressobj(31)
        if length:
            member, self.buffer = self.buffer[:length], self.buffer[length:]
            record = unpack.decompress(member, HEAD)
            while b"\r\n\r\n" not in record and unpack.unconsumed_tail:
                record += unpack.decompress(unpack.unconsumed_tail, HEAD)
            if (row := self._row(record)) is not None:
                yield self._payload(row, record + unpack.decompress(unpack.unconsumed_tail))
            return
        parts = [unpack.decompress(self.buffer)]
        while not unpack.eof and (more := self.stream.read(1 << 20)):
            parts.append(unpack.decompress(more))
        self.buffer, record = unpack.unused_data, b"".join(parts)
        if (row := self._row(record)) is not None:
            yield self._payload(row, record)

    def _plain(self) -> Iterator[dict]:
        if not self.buffer.strip():
            self.buffer = b""
            return
        size = len(self.buffer)
        while b"\r\n\r\n" not in self.buffer and len(self._fill(len(self.buffer) + 1)) > size:
            size = len(self.buffer)
        head = self.buffer.partition(b"\r\n\r\n")[0]
        length = len(head) + 4 + int(_fields(head)["content-length"]) + 4
        record, self.buffer = self._fill(length)[:length], self.buffer[length:]
        if (row := self._row(record)) is not None:
            yield self._payload(row, record)

    def _row(self, record: bytes) -> dict | None:
        """The record's header columns, or nothing if they don't fit the filters."""
        fields = _fields(record.partition(b"\r\n\r\n")[0])
        row = {c: _value(c, fields) for c in HEADERS}
        return row if all(row[c] in values for c, values in self.wanted.items()) else None

    @staticmethod
    def _payload(row: dict, record: bytes) -> dict:
        block = record.partition(b"\r\n\r\n")[2][:-4]
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        if row["record_type"] == "revisit":
            return row | {"payload_bytes": int(_fields(http).get("content-length", 0)), "payload": None}
        return row | {"payload_bytes": len(payload), "payload": payload}


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads whole archive files; equality and ``IN`` filters on header columns are applied before payloads."""

    def __init__(self, options: dict):
        self.path, self.split = location(options["path"]), int(options.get("splitbytes", FILE_BYTES))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo | In):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (isinstance(f, IsNotNull) and column in self.wanted):
                yield f

    def partitions(self) -> list[_Files]:
        """Files in groups of about ``splitbytes``: those that finished writes list, or else every archive in the folder."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = {f.path: f.size for f in store.get_file_info(fs.FileSelector(root)) if f.is_file}
        lists = [p for p in found if p.rpartition("/")[2].startswith("_written-")]
        if lists:
            names = {n for p in lists for n in store.open_input_stream(p).read().decode().split("\n") if n}
            found = {p: s for p, s in found.items() if p.rpartition("/")[2] in names}
        groups, size = [_Files([])], 0
        for path, length in sorted((p, s) for p, s in found.items() if p.endswith((".warc", ".warc.gz"))):
            if groups[-1].paths and size + length > self.split:
                groups.append(_Files([]))
                size = 0
            groups[-1].paths.append(path)
            size += length
        return groups

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as stream:
                for row in _Records(stream, self.wanted):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of up to ``filebytes``. Readers see a write's files once its driver has listed them."""

    def __init__(self, options: dict):
        self.path, self.limit = location(options["path"]).rstrip("/"), int(options.get("filebytes", FILE_BYTES))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        names, stream = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    stream = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                stream.write(_member(record_bytes(row)))
                if stream.tell() >= self.limit:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/_written-{uuid.uuid4().hex}") as stream:
            stream.write("\n".join(n for m in messages if m for n in m.paths).encode())


class WarcDataSource(DataSource):
    """``format("warc")``: archives in a folder on any store that pyarrow reaches."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filters passed on to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, 32 characters."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def page_id(record_id: Column) -> Column:
    """The page id, as text, in a record id that :func:`record_id` made; null if there is none."""
    return F.nullif(F.substring(record_id, 10, 1 << 30), F.lit(""))


def records(pages: DataFrame, page_id: str, url: str, payload: Column, min_bytes: int = 0) -> DataFrame:
    """``pages`` as archive records in which equal payloads of at least ``min_bytes`` are stored once.

    The row with the least ``page_id`` is the response, and the others revisit
    it. Rows that share this id are all responses, and a null id never leads
    others. A null payload is an empty one. Record ids are page ids after ``urn:page:``,
    with nothing there for a null one; digests follow ``sha1:``.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("uri"), F.coalesce(payload, F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn("size", F.octet_length("payload").cast("bigint"))
    groups = rows.filter(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Only digests and ids are exchanged to find the repeated payloads; the payloads stay where they are read.
    repeated = store(groups.filter("n > 1").select(F.col("digest").alias("key"), "first"), "repeated-payloads")
    marked = rows.join(broadcast_if_small(repeated), F.col("digest") == F.col("key"), "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    return marked.select(
        record_id(F.col("id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("uri").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, record_id(F.col("first"))).alias("refers_to"),
        F.col("size").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )
