"""WARC archives as a Spark data source.

``df.write.format("warc")`` writes records and ``spark.read.format("warc")``
reads them, one partition for each archive file.  The reader parses a
record's headers first.  Filters on header columns are evaluated there, and
the payload of a record that fails them is skipped, not decoded.

Payloads are stored as gzip-encoded HTTP bodies in uncompressed archives, so
a skipped record costs one seek.  Archives compressed as a whole
(``.warc.gz``) can be read too.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from spendwise.llm.shared import hot_values, join_salted, stored
from spendwise.session import new_run_folder

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# The header that holds each column; the payload itself is no header.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
ARROW = pa.schema(
    [(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in HEADERS] + [("payload", pa.binary())]
)
FILE_BYTES = 256 << 20  # an archive file is closed once it is this large
BATCH_BYTES = 8 << 20
MANIFEST = "manifest-"
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
GZIP_START = b"\x1f\x8b"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a local path or any URI that Arrow knows) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcSource(DataSource):
    """Options: ``path``; ``payload`` (``false`` leaves every payload null and undecoded)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; append or choose a new folder")
        return WarcWriter(self.options["path"])


def one_line(value: object) -> str:
    """A header value; line breaks would end the header."""
    return " ".join(str(value).split())


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; only those in a manifest count, so a lost task leaves nothing behind."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        files: list[str] = []
        out = None
        try:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    for record in batch.slice(start, 256).to_pylist():
                        if out is None:
                            files.append(f"{uuid.uuid4().hex}.warc")
                            out = store.open_output_stream(f"{root}/{files[-1]}")
                            out.write(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
                        out.write(encode_record(record))
                        if out.tell() >= FILE_BYTES:
                            out.close()
                            out = None
        finally:
            if out is not None:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}") as out:
            out.write("".join(f"{name}\n" for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Unlisted files are never read, so there is nothing to undo."""


def encode_record(record: dict) -> bytes:
    """One WARC record; a payload becomes a gzip-encoded HTTP response."""
    headers = [f"{h}: {one_line(record[c])}" for c, h in HEADERS.items() if record.get(c) is not None]
    block = b""
    if record.get("payload") is not None:
        body = gzip.compress(record["payload"], compresslevel=1, mtime=0)
        block = f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
        headers.append("Content-Type: application/http;msgtype=response")
    head = "\r\n".join(["WARC/1.1", *headers, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def joined_chunks(body: bytes) -> bytes:
    """A chunked HTTP body without its chunk sizes; one that isn't chunked stays as it is."""
    parts, at = [], 0
    while (size := CHUNK_SIZE.match(body, at)) is not None:
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    # A body that breaks off within its chunks keeps what has arrived.
    return b"".join(parts) if parts else body


def decode_payload(block: bytes) -> bytes:
    """The body of an HTTP message without its transfer and content encoding.

    Some archives keep these headers but store the body already decoded, or
    keep them under another name, so the body itself decides.
    """
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return block
    lines = [line.partition(b":") for line in head.lower().split(b"\r\n")[1:]]
    headers = {name.strip(): value.strip() for name, _, value in lines}
    if headers.get(b"transfer-encoding", b"").endswith(b"chunked"):
        body = joined_chunks(body)
    if headers.get(b"content-encoding") in (b"gzip", b"x-gzip") and body.startswith(GZIP_START):
        body = zlib.decompressobj(wbits=31).decompress(body)
    return body


def read_headers(file) -> dict[str, str] | None:
    """Headers of the next record, with lower-case names; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected the start of a WARC record, found {line[:40]!r}")
    headers: dict[str, str] = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.filters = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, root = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(root))
        listed = [f.path for f in found if f.base_name.startswith(MANIFEST)]
        if listed:
            names = {name for path in listed for name in store.open_input_stream(path).read().decode().split()}
        else:
            names = {f.base_name for f in found if f.base_name.endswith((".warc", ".warc.gz"))}
        # An empty table still needs one partition.
        return [ArchiveFile(f"{root}/{name}") for name in sorted(names)] or [ArchiveFile("")]

    def wanted(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = open_store(self.path)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as raw:
            file = gzip.open(raw) if partition.path.endswith(".gz") else raw
            while (headers := read_headers(file)) is not None:
                length = int(headers["content-length"])
                row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
                wanted = self.wanted(row)
                if wanted and self.payload and length:
                    row["payload"] = decode_payload(file.read(length))
                    size += len(row["payload"])
                else:
                    file.seek(length, 1)
                if wanted:
                    rows.append(row)
                if size >= BATCH_BYTES or len(rows) >= 2000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to ``spark``, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def page_number(column: str) -> Column:
    return F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")


def archive_pages(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    least_bytes: int = 100,
) -> None:
    """Write one record for each page to the archive folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a ``response`` and the others are ``revisit``
    records that refer to it and carry no payload.  Shorter payloads are
    always written out.  Null html is an empty payload, a null URL gives a
    record without one, and other columns are not looked at.
    """
    register(pages.sparkSession)
    pages = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("target_uri"),
        F.encode(F.coalesce(html_column, F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha256": F.sha2("payload", 256)})
    digests = stored(pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "sha256"), "page-digests")
    hot = hot_values(digests, "sha256")
    first = digests.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
    revisits = (
        join_salted(digests, first.where("pages > 1"), "sha256", "page_id", hot, "inner")
        .where("page_id > first_id")
        .select("page_id", "sha256", "first_id")
        .distinct()
    )
    is_revisit = F.col("first_id").isNotNull()
    pages.join(revisits, ["page_id", "sha256"], "left").select(
        page_urn("page_id").alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        page_urn("first_id").alias("refers_to"),
        F.concat(F.lit("sha256:"), "sha256").alias("payload_digest"),
        "payload_bytes",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Size, digest and type of each page record in the archive folder ``path``.

    Size and digest of a response are taken from the payload as it was read;
    those of a revisit are the ones its headers state.
    """
    register(spark)
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        page_number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "target_uri",
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder below the checkpoint folder and read the archives back."""
    path = new_run_folder(spark, "warc")
    archive_pages(pages, path)
    return read_pages(spark, path)

