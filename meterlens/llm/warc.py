"""Web archives: WARC records in seekable Zstandard bundles, and the way back to the pages.

A bundle holds groups of records, each compressed as a frame of its own, and ends with a seek table
(the seekable Zstandard format: sizes of all frames). Any Zstandard tool unpacks a bundle as one
WARC file. A reader that knows a record's frame and its offset in there unpacks only that frame;
``index`` lists both for every record.

Pages with the same payload are stored once: the record of the largest page_id is the response, and
the others are ``revisit`` records, which refer to it.

Spark's text writer puts the bundles in place, one to a file. It works on every file system that
Spark can reach, and leaves no files of tasks that failed. It writes the bytes as they are, and ends
each row with a separator, here the last four bytes of the seek table.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import read_table
from meterlens.session import job_folder

FRAME_BYTES = 1_000_000  # payload in a frame, or one record if that has more
BUNDLE_BYTES = 32_000_000  # compressed frames in a bundle, or one frame if that has more

# Numbers of the seekable Zstandard format, little-endian.
SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE_END = b"\xb1\xea\x92\x8f"
FOOTER_BYTES = 9

RECORD_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, "
    "archive string, frame int, frame_offset long, record_bytes long"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record. A revisit has the HTTP header of the page, but not its payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"), ("WARC-Date", date)]
    if url is not None:
        # control characters would end the field
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    fields.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def records(frame: bytes) -> Iterator[tuple[int, int, dict[str, str], dict[str, str], bytes]]:
    """The records of an unpacked frame: offset, length, WARC fields, HTTP fields and payload."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        fields = _fields(frame[at:body])
        end = body + int(fields["Content-Length"])
        payload = frame.index(b"\r\n\r\n", body, end) + 4
        yield at, end + 4 - at, fields, _fields(frame[body:payload]), frame[payload:end]
        at = end + 4


class Bundle:
    """Frames on their way into one file."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.bytes = 0

    def add(self, frame: bytes) -> None:
        self.frames.append(zstandard.compress(frame))
        self.sizes.append(len(frame))
        self.bytes += len(self.frames[-1])

    def packed(self) -> bytes:
        """All but the last four bytes of the file."""
        table = b"".join(struct.pack("<II", len(f), size) for f, size in zip(self.frames, self.sizes))
        head = struct.pack("<II", SKIPPABLE_FRAME, len(table) + FOOTER_BYTES)
        return b"".join(self.frames) + head + table + struct.pack("<IB", len(self.frames), 0)


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame in a bundle."""
    if not bundle.endswith(SEEKABLE_END):
        raise ValueError("the bundle has no seek table at its end")
    (n,) = struct.unpack_from("<I", bundle, len(bundle) - FOOTER_BYTES)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle[len(bundle) - FOOTER_BYTES - 8 * n : len(bundle) - FOOTER_BYTES]):
        frames.append((at, at + packed))
        at += packed
    return frames


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, payload, refers_to)`` of all ``pages (page_id, payload)`` whose payload another
    page with a larger id has too.

    The pages of a payload are combined before they are shuffled, so the join sees a payload that
    fills a large part of the pages as a single row on one side, and can split the other."""
    light = pages.select("page_id", "payload")
    largest = light.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return light.join(largest.filter("n > 1").drop("n"), "payload").filter("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Writes all ``pages (page_id, url, html)`` as WARC records into bundles below ``folder``,
    which must not exist. ``date`` is that of the records (default: now).

    A null html is an empty payload. A null url gives a record without one; blanks and control
    characters of a url are percent-encoded. Rows without a page_id can't be referred to, so they
    raise an error. Rows that repeat a page_id become records with the same identifier.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, size = Bundle(), [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bundle.packed()], pa.binary())], ["bundle"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if page_id is None:
                    raise ValueError("a page has no page_id")
                frame.append(record(page_id, url, (html or "").encode(), refers_to, date))
                size += len(frame[-1])
                if size >= FRAME_BYTES:
                    bundle.add(b"".join(frame))
                    frame, size = [], 0
                    if bundle.bytes >= BUNDLE_BYTES:
                        yield row()
                        bundle = Bundle()
        if frame:
            bundle.add(b"".join(frame))
        if bundle.frames:
            yield row()

    plain = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("payload"))
    known = plain.join(revisits(plain), ["page_id", "payload"], "left").select("page_id", "url", "html", "refers_to")
    (
        known.mapInArrow(run, "bundle binary").select(F.col("bundle").cast("string"))
        .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE_END.decode("latin-1"))
        .text(folder)
    )


def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, content)`` of the bundles; a task without pages may leave an empty file."""
    files = spark.read.format("binaryFile").load(folder)
    return files.filter("length > 0").select(F.substring_index("path", "/", -1).alias("archive"), "content")


def _entry(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    """Identifier, type, reference, url, payload length and digest of a record, checked against its payload."""
    page = lambda name: int(fields[name][1 + len(RECORD_ID) : -1]) if name in fields else None
    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
    if fields["WARC-Type"] == "response" and (payload_digest(payload), len(payload)) != (digest, length):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), fields.get("WARC-Target-URI"), length, digest


def index(spark: SparkSession, folder: str) -> DataFrame:
    """Reads all archives below ``folder`` back: one row per record, with the place to find it at
    (archive, frame, offset within the unpacked frame). Damaged payloads raise an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("archive", pa.string()),
            ("frame", pa.int32()), ("frame_offset", pa.int64()), ("record_bytes", pa.int64()),
        ])
        for batch in batches:
            for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
                bundle = content.as_py()
                for number, (start, end) in enumerate(seek_table(bundle)):
                    frame = zstandard.decompress(bundle[start:end])
                    rows = [(*_entry(*parts), archive, number, at, length) for at, length, *parts in records(frame)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)

    return _bundles(spark, folder).mapInArrow(run, INDEX)


def fetch(spark: SparkSession, folder: str, wanted: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, html)`` of the pages named in ``wanted (page_id)``, unpacking only their frames.

    ``entries`` is the ``index`` of the folder, best stored as a table. A revisit gives the payload
    of the record that it refers to. Pages that the index doesn't list are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch["content"], batch["places"].to_pylist()):
                bundle, at = content.as_py(), None
                table = seek_table(bundle)
                for place in sorted(places, key=lambda p: p["frame"]):
                    if place["frame"] != at:
                        at = place["frame"]
                        frame = zstandard.decompress(bundle[slice(*table[at])])
                    ((*_, payload),) = records(frame[place["frame_offset"] :][: place["record_bytes"]])
                    yield pa.RecordBatch.from_arrays([pa.array([place["page_id"]], pa.int64()), pa.array([payload.decode()])], ["stored_as", "html"])

    asked = wanted.select("page_id").distinct().join(entries, "page_id").select("page_id", F.coalesce("refers_to", "page_id").alias("stored_as"))
    stored = entries.filter("record_type = 'response'").join(asked.select(F.col("stored_as").alias("page_id")).distinct(), "page_id")
    places = stored.groupBy("archive").agg(F.collect_list(F.struct("page_id", "frame", "frame_offset", "record_bytes")).alias("places"))
    found = _bundles(spark, folder).join(places, "archive").select("content", "places").mapInArrow(run, "stored_as long, html string")
    return asked.distinct().join(found, "stored_as").select("page_id", "html")


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archives the whole table ``pages`` and returns what the archives hold, record by record."""
    folder = folder or job_folder(spark, "archives")
    write_archives(read_table(spark, root, "pages"), folder)
    return index(spark, folder)
