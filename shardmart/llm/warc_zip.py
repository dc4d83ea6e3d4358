"""WARC records packed in ZIP archives, read in place.

``write_archives`` turns web pages into archives.  Each holds two stored
members: ``records.warc.gz``, with every record compressed by itself, and
``index.txt``, which has a line with the offset and length of every record.  ``read_archives`` parses an archive's central
directory (ZIP64 included), finds both members inside the file, and reads each
record by its byte range.  Nothing is extracted or read as a whole.

Tasks write archives straight to shared storage under names of their own, and
only those that a finished task has reported are read; what a lost executor
leaves behind is ignored.

NULL pages have an empty payload.  Pages whose payload is NULL, empty or below
``MIN_SHARED`` bytes are written in full; of larger equal payloads only the
page with the smallest ``page_id`` is, and the others refer to it.  Pages
without a ``page_id`` are written in full and never referred to.  Repeated
rows of a page are written as often as they occur.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardmart.llm.arrow import utf8
from shardmart.session import materialize, scratch_dir

MIN_SHARED = 100
ARCHIVE_BYTES = 32 << 20
RECORDS, INDEX = "records.warc.gz", "index.txt"
SCHEMES = {"s3a": "s3", "s3n": "s3", "gcs": "gs", "abfss": "abfs"}

def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the page as an HTTP response, or only its headers if it repeats another page."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is None:
        body += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers["Content-Length"] = str(len(body))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if line)


def parse_record(raw: bytes) -> dict:
    """The page of a record; raises if a full payload doesn't match its digest."""
    head, _, body = raw.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    http, _, payload = body[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest")

    def number(name: str) -> int | None:
        text = headers.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(text) if text else None

    return {"page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "payload_bytes": int(parse_headers(http)["Content-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack("<QQQ", file.read_at(24, struct.unpack_from("<Q", locator, 8)[0] + 32))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, bytes_ = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{bytes_ // 8}Q", extra, 4))
                full, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (full, packed, header))
            extra = extra[4 + bytes_:]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        local_name, local_extra = struct.unpack("<HH", file.read_at(4, header + 26))
        found[name] = header + 30 + local_name + local_extra, full
        at += 46 + name_length + extra_length + comment_length
    return found


def arrow_uri(path: str) -> str:
    """A path as Arrow names it; Spark's clusters also know object stores under older schemes."""
    scheme, found, rest = path.partition("://")
    return SCHEMES.get(scheme, scheme) + found + rest


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path)) if ":/" in path else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame) -> DataFrame:
    """Write all pages (``page_id``, ``url``, ``html``) below the checkpoint folder; returns the paths of the archives."""
    folder = scratch_dir(pages.sparkSession, "warc")
    pages = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = pages.where(f"page_id is not null and length(payload) >= {MIN_SHARED}").select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    repeats = shared.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lines = io.BytesIO(), []

        def archive() -> pa.RecordBatch:
            files, base = _open(folder)
            files.create_dir(base, recursive=True)
            name = f"{uuid.uuid4().hex}.zip"
            with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
                packed.writestr(RECORDS, held.getbuffer())
                packed.writestr(INDEX, "".join(lines))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

        for batch in batches:
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                start = held.tell()
                held.write(gzip.compress(record(*(v.as_py() for v in page)), 6, mtime=0))
                lines.append(f"{start} {held.tell() - start}\n")
                if held.tell() >= ARCHIVE_BYTES:
                    yield archive()
                    held, lines = io.BytesIO(), []
        if lines:
            yield archive()

    return materialize(pages.join(repeats, "page_id", "left").select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in ``path``, one row per page; ``payloads`` adds the pages of full records."""
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint" + ", payload binary" * payloads
    out = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, name = _open(path)
            with files.open_input_file(name) as file:
                found = members(file)
                start, length = found[INDEX]
                base = found[RECORDS][0]
                rows, held = [], 0
                for line in file.read_at(length, start).decode().splitlines():
                    offset, size = map(int, line.split())
                    rows.append(parse_record(gzip.decompress(file.read_at(size, base + offset))))
                    held += size if payloads else 0
                    if len(rows) == 1000 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=out)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=out)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
