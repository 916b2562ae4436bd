"""Web archives in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file: groups of WARC records, each group
compressed as a frame of its own, and at the end a skippable frame with the
seek table (the compressed and plain size of every frame).  Any Zstandard
reader unpacks the whole; a reader that knows the table unpacks one frame.  An
index maps each record to its bundle, its frame and the place in the frame.

Pages with the same payload are stored once: one record is the response, the
others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import read_table
from ..workspace import materialize, run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Numbers of the seekable format: the skippable frame's and the table's.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: str | None, url: str, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One WARC record.  A revisit names the record that holds its payload and
    carries the payload's size and digest, not the payload.  Records are named
    by page and payload, those of no page at random."""
    digest = payload_digest(payload)
    name = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}:{digest}"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>", f"WARC-Profile: {_REVISIT}"]
        payload = b""
    else:
        head.append("Content-Type: text/html")
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, content, where the next record starts)."""
    end = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    size = int(headers["Content-Length"])
    return headers, data[end + 4 : end + 4 + size], end + 8 + size


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given (compressed, plain) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(source, size: int) -> list[tuple[int, int, int]]:
    """(offset, compressed size, plain size) of each frame of an open bundle."""
    source.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * n)
    sizes, at, frames = struct.unpack(f"<{2 * n}I", source.read(8 * n)), 0, []
    for packed, plain in zip(sizes[::2], sizes[1::2]):
        frames.append((at, packed, plain))
        at += packed
    return frames


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}" if folder.startswith("/") else folder.replace("file:", "file://", 1))


class BundleWriter:
    """Writes records to one bundle after another and yields their index rows.

    A bundle gets its final name when it is complete.  Names are drawn anew by
    each attempt at a task, and only rows of the attempt that succeeds reach
    the index, so bundles of lost attempts are never read."""

    def __init__(self, folder: str, frame_bytes: int, bundle_bytes: int):
        import zstandard

        self.fs, self.root = _open(folder)
        self.fs.create_dir(self.root, recursive=True)
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.frame_bytes, self.bundle_bytes = frame_bytes, bundle_bytes
        self.out, self.frame, self.held = None, bytearray(), []

    def add(self, key: tuple, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name, self.frames, self.at = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.out = self.fs.open_output_stream(f"{self.root}/{self.name}.part")
        self.held.append((*key, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            yield from self.end_frame()
        if self.at >= self.bundle_bytes:
            self.close()

    def end_frame(self) -> Iterator[tuple]:
        packed = self.pack(bytes(self.frame))
        self.out.write(packed)
        for *key, offset, size in self.held:
            yield (*key, self.name, self.at, len(packed), offset, size)
        self.frames.append((len(packed), len(self.frame)))
        self.at += len(packed)
        self.frame, self.held = bytearray(), []

    def close(self) -> None:
        if self.out is not None:
            self.out.write(seek_table(self.frames))
            self.out.close()
            self.fs.move(f"{self.root}/{self.name}.part", f"{self.root}/{self.name}")
            self.out = None


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Store a record for every row of ``pages`` in bundles under ``folder``
    and return the index: page_id, bundle, frame_at, frame_size, offset, size.  All records bear the time of this call.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is the response and the others revisit it.  Rows that
    repeat both id and payload of a response are responses too.  A null
    payload is stored as an empty one, a null URL as an empty one, and rows
    without an id are always responses.  Other columns are not read."""
    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("_id"), F.coalesce(url_col, F.lit("")).alias("_url"), F.coalesce(payload_col, F.lit("")).cast("binary").alias("_payload")).withColumn("_digest", F.unhex(F.sha1("_payload")))
    groups = rows.where(F.length("_payload") >= min_revisit_bytes).groupBy("_digest").agg(F.max("_id").alias("_response"), F.min("_id").alias("_least")).where("_least < _response").select("_digest", "_response")
    # Only digests of several pages are in ``groups``, so it is often small enough to spare the payloads a shuffle;
    # otherwise adaptive execution splits the pages of a frequent digest.
    marked = rows.join(broadcast_if_small(materialize(groups)), "_digest", "left").select("_id", "_url", "_payload", F.when(F.col("_id") < F.col("_response"), F.col("_response")).alias("_refers_to"))
    types = [pages.select(F.col(id_col)).schema[0].dataType]
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(types[0]), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["page_id", "bundle", "frame_at", "frame_size", "offset", "size"])
        writer = BundleWriter(folder, frame_bytes, bundle_bytes)
        for batch in batches:
            done = []
            for page, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                page, refers_to = page.as_py(), refers_to.as_py()
                record = format_record(None if page is None else str(page), url.as_py(), payload.as_py(), date, None if refers_to is None else str(refers_to))
                done += writer.add((page,), record)
            if done:
                yield pack(done)
        if writer.held:
            yield pack(list(writer.end_frame()))
        writer.close()

    return materialize(marked.mapInArrow(run, f"page_id {id_type}, bundle string, frame_at long, frame_size long, offset long, size long"))


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, frame by frame: page_id,
    record_type, refers_to, payload_bytes, payload_digest, url and payload
    (null for revisits).  A response whose payload does not match its digest
    is an error."""
    id_type = index.schema["page_id"].dataType.simpleString()
    frames = index.groupBy("bundle", "frame_at", "frame_size").agg(F.collect_list(F.struct("page_id", "offset", "size")).alias("records"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        fs, root = _open(folder)
        for batch in batches:
            for frame in range(batch.num_rows):
                bundle, at, size, records = (batch.column(i)[frame].as_py() for i in range(4))
                with fs.open_input_file(f"{root}/{bundle}") as source:
                    source.seek(at)
                    data = unpack(source.read(size))
                rows = []
                for r in records:
                    headers, payload, _ = parse_record(data, r["offset"])
                    revisit = headers["WARC-Type"] == "revisit"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"record {headers['WARC-Record-ID']} in {bundle} is damaged")
                    rows.append((r["page_id"], headers["WARC-Type"], headers["WARC-Refers-To"][10:].rsplit(":", 1)[0] if revisit else None, int(headers["X-Payload-Length"]), digest, headers["WARC-Target-URI"], None if revisit else payload))
                columns = list(zip(*rows))
                types = [batch.column(3).type.value_type.field("page_id").type, pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "url", "payload"])

    rows = frames.mapInArrow(run, f"page_id {id_type}, record_type string, refers_to string, payload_bytes long, payload_digest string, url string, payload binary")
    return rows.withColumn("refers_to", F.col("refers_to").cast(id_type))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the bundles back and describe each record."""
    folder = os.path.join(run_dir(spark, "archive"), "bundles")
    index = write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
