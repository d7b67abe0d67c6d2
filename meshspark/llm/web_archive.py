"""Web archives as seekable Zstandard bundles.

Each task writes its pages as WARC records into bundles on the shared store.
Records are grouped into independent Zstandard frames of about a megabyte, and a
bundle ends with a seek table in a skippable frame, so any frame can be read
alone and every Zstandard tool still reads the whole file.  The index, an
ordinary table, maps each record to its bundle, its frame and its offset within
the frame.

Of pages with the same payload of at least ``least_bytes``, the one with the
largest id is stored as ``response``; the others become ``revisit`` records that
refer to it and carry no payload.  Null pages have an empty payload.

Only bundles named by the index count: what a lost task left behind is never
read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.session import open_store, shared_uri

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Bytes of records that one task reads back.
TASK_BYTES = 32 << 20
#: Magic numbers of the skippable frame and of the seek table's footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = ("page_id bigint, bundle string, frame int, frame_start bigint, frame_bytes bigint,"
         " record_start bigint, record_bytes bigint")
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,"
          " payload_digest string, payload string")

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record as this module writes them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
        "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
        "refers_to": number("WARC-Refers-To"), "payload_bytes": size if revisit else len(payload),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload.decode("utf-8", "surrogatepass"),
    }


class _Bundle:
    """One archive file being written, frame by frame."""

    def __init__(self, folder: str):
        import zstandard

        self.uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        store, path = open_store(self.uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out, self.size, self.frames = store.open_output_stream(path, compression=None), 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.records: list[tuple[int | None, int, int]] = []
        self.buffer = io.BytesIO()

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.records.append((page_id, self.buffer.tell(), len(record)))
        self.buffer.write(record)
        return self.flush() if self.buffer.tell() >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Close the current frame; its records' rows for the index."""
        if not self.records:
            return []
        frame = self.compressor.compress(self.buffer.getvalue())
        self.out.write(frame)
        rows = [(page_id, self.uri, len(self.frames), self.size, len(frame), start, size)
                for page_id, start, size in self.records]
        self.frames.append((len(frame), self.buffer.tell()))
        self.size, self.records, self.buffer = self.size + len(frame), [], io.BytesIO()
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def read_seek_table(uri: str) -> list[tuple[int, int, int]]:
    """Start, compressed size and full size of each frame, from a bundle's footer."""
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        sizes = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
    starts, at = [], 0
    for packed, _ in sizes:
        starts.append(at)
        at += packed
    return [(start, *both) for start, both in zip(starts, sizes)]


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, content, refers_to`` of pages whose payload another page holds."""
    large = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "content")
    kept = (large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").drop("n"))
    return large.join(kept, "content").filter("page_id != refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write all pages below ``folder``; returns the index, itself stored there."""
    spark = pages.sparkSession
    folder = shared_uri(spark, folder)
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("html")) \
        .withColumn("content", F.sha2("html", 256))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [c.split()[0] for c in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {n: pa.array([r[i] for r in rows], pa.string() if n == "bundle" else pa.int32()
                             if n == "frame" else pa.int64()) for i, n in enumerate(names)})

        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                bundle = bundle or _Bundle(f"{folder}/bundles")
                payload = html.as_py().encode("utf-8", "surrogatepass")
                rows += bundle.add(page_id.as_py(), _record(
                    page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                if bundle.size >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            if rows:
                yield table(rows)
        if bundle and (rows := bundle.close()):
            yield table(rows)

    found = _revisits(pages, least_bytes)
    (pages.join(found, ["page_id", "content"], "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that index rows point to; each frame is fetched once.

    Filter the index first to read single records.  ``payload`` is null for
    revisits, and for all records if ``payloads`` is off.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        place, frame = None, b""
        schema = pa.schema([(f, pa.int64() if kind == "bigint" else pa.string())
                            for f, kind in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if place != (row["bundle"], row["frame_start"]):
                    place = row["bundle"], row["frame_start"]
                    store, path = open_store(row["bundle"])
                    with store.open_input_file(path) as file:
                        packed = file.read_at(row["frame_bytes"], row["frame_start"])
                    frame = zstandard.ZstdDecompressor().decompress(packed)
                record = parse_record(frame[row["record_start"]:row["record_start"] + row["record_bytes"]])
                if not payloads:
                    record["payload"] = None
                rows.append(record)
                held += len(record["payload"] or "")
                if held > 32 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    # The index is small; its archives, which tasks are to share evenly, are not.
    size = index.agg(F.sum("record_bytes")).first()[0] or 0
    return (index.repartition(1 + size // TASK_BYTES, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "record_start").mapInArrow(read, RECORD))
