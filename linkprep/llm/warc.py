"""Web pages as WARC archives: a writer and a sequential reader.

Every record is a gzip member of its own, so an archive can be read from any
record on and a damaged one spoils no other.  Pages with equal payloads are
stored once: the page with the largest id is the response, the others are
revisits that refer to it and keep the length and digest of the payload.

The reader goes through an archive once, in small pieces: it unpacks member by
member, takes as many bytes as the record's content length says, and compares
block and payload with their digests.  A mismatch or a cut-off archive raises
``ValueError``.

A null payload is stored as an empty one, a null address as ``about:blank``;
a page with a null id never stands for others and reads back with a null id.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.common import create_file, open_file, pick
from linkprep.session import materialize, scratch_path

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
NO_KEY = 1 << 64
MANIFEST = pa.schema([("path", pa.string()), ("records", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_name(key: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_KEY if key is None else key % NO_KEY)}>"


def named_key(name: str | None) -> int | None:
    """The page id that a record name holds."""
    if name is None or (key := uuid.UUID(name.strip("<>")).int) == NO_KEY:
        return None
    return key - NO_KEY if key >= NO_KEY // 2 else key


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One packed WARC record: a response, or a revisit of another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(key),
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = record_name(refers_to)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as pieces of its unpacked bytes."""
    rest = file.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            data = unpacker.unconsumed_tail or rest or file.read(READ_BYTES)
            if not data:
                raise ValueError("the archive ends inside a record")
            rest = b""
            yield unpacker.decompress(data, READ_BYTES * 4)
        rest = unpacker.unused_data or file.read(READ_BYTES)

    while rest:
        yield pieces()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Headers, HTTP headers and payload of each record, digests verified."""
    for pieces in members(file):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(pieces, b"") or _cut_off(pieces)
        head = _headers(bytes(data[:end]))
        size = int(head["content-length"])
        del data[: end + 4]
        for piece in pieces:
            data += piece
        if len(data) != size + 4 or data[size:] != b"\r\n\r\n":
            raise ValueError(f"{head['warc-record-id']}: the record is not as long as it says")
        block = bytes(data[:size])
        http, _, payload = block.partition(b"\r\n\r\n")
        checked = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if head["warc-type"] == "response" else {})
        for name, content in checked.items():
            if name in head and head[name] != f"sha1:{digest(content)}":
                raise ValueError(f"{head['warc-record-id']}: {name} does not match")
        yield head, _headers(http), payload


def _cut_off(pieces: Iterator[bytes]) -> bytes:
    for piece in pieces:
        if piece:
            return piece
    raise ValueError("a record ends inside its headers")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page under ``folder``; returns the archives' manifest.

    Payloads of fewer than ``least_bytes`` are stored with each page.
    """
    rows = pick(pages, key="page_id", url="url", html="html")
    rows = rows.select(F.col("key").cast("long").alias("key"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sum", F.unhex(F.sha1("payload")))
    stored = rows.filter(F.length("payload") >= least_bytes).groupBy("sum").agg(F.max("key").alias("response"))
    linked = rows.join(stored, "sum", "left").select("key", "url", "payload", F.when(F.col("response") != F.col("key"), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, path, file, size, count = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), "", None, 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if file is None:
                    path, size, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = create_file(path)
                packed = record(*(batch.column(name)[i].as_py() for name in ("key", "url", "payload", "refers_to")), date)
                file.write(packed)
                size, count = size + len(packed), count + 1
                if size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_pylist([{"path": path, "records": count}], MANIFEST)
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}], MANIFEST)

    return materialize(linked.mapInArrow(write, "path string, records long"), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives, each archive read by one task."""

    def row(head: dict[str, str], http: dict[str, str]) -> dict[str, Any]:
        return {
            "page_id": named_key(head["warc-record-id"]),
            "url": head.get("warc-target-uri"),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": head["warc-type"],
            "refers_to": named_key(head.get("warc-refers-to")),
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file:
                    rows = []
                    for head, http, _ in read_records(file):
                        rows.append(row(head, http))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, columns)


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write all pages as archives in the shared folder and read them back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "archives"), least_bytes))
