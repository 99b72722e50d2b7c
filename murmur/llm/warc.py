"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with
a seek table, a skippable frame that lists the sizes of all frames, so a reader
finds any frame without reading the others. The index maps each record to its
bundle, frame and offset within the frame. Of records with equal payloads one
holds the payload; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.plans.store import persist
from murmur.session import ship_package

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, bundle string, frame int, frame_offset long, record_bytes long"
RECORDS = ("record_id string, target_uri string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to string, payload binary")


def _open(uri: str, mode: str):
    """A file of a local, shared or remote folder."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri if re.match(r"\w+:/", uri) else f"file://{uri}")
    if mode == "w":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def warc_record(record_id: str, uri: str | None, payload: bytes, date: str, refers_to: str | None) -> bytes:
    """One record: a response with its payload, or, with ``refers_to``, a revisit without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = b"" if refers_to is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if uri is not None:
        # Only what would end or damage a header line is escaped.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f-\x9f]", lambda m: quote(m[0]), uri))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple]:
    """The records of one decompressed frame; a payload that doesn't fit its digest is an error."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        start, size = end + 4, int(head["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", start) + 4
        payload = frame[http_end:start + size]
        n_bytes = int(re.search(rb"Content-Length: (\d+)", frame[start:http_end])[1])
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
        uri, of = head.get("WARC-Target-URI"), head.get("WARC-Refers-To")
        yield (head["WARC-Record-ID"][1:-1], None if uri is None else unquote(uri), kind, digest, n_bytes,
               None if of is None else of[1:-1], payload if kind == "response" else None)
        at = start + size + 4


class BundleWriter:
    """Writes frames to one bundle and the seek table at its end."""

    def __init__(self, uri: str, frame_bytes: int):
        self.uri, self.frame_bytes = uri, frame_bytes
        self.out, self.frames, self.open_frame, self.size = _open(uri, "w"), [], io.BytesIO(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Returns the record's frame and its offset in the decompressed frame."""
        if self.open_frame.tell() and self.open_frame.tell() + len(record) > self.frame_bytes:
            self.end_frame()
        place = len(self.frames), self.open_frame.tell()
        self.open_frame.write(record)
        return place

    def end_frame(self) -> None:
        raw = self.open_frame.getvalue()
        if raw:
            packed = zstandard.ZstdCompressor(level=3).compress(raw)
            self.out.write(packed)
            self.frames.append((len(packed), len(raw)))
            self.size += len(packed)
            self.open_frame = io.BytesIO()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.out.close()


def seek_table(bundle) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed size of each frame, from the end of an open bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    bundle.seek(size - 9 - 8 * n)
    rows, at = [], 0
    for packed, raw in struct.iter_unpack("<II", bundle.read(8 * n)):
        rows.append((at, packed, raw))
        at += packed
    return rows


def read_record(bundle_uri: str, frame: int, frame_offset: int) -> tuple:
    """One record by its place in the index; only its frame is read."""
    with _open(bundle_uri, "r") as f:
        start, packed, raw = seek_table(f)[frame]
        f.seek(start)
        data = zstandard.ZstdDecompressor().decompress(f.read(packed), max_output_size=raw)
    return next(parse_records(data[frame_offset:]))


def choose_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, the largest page_id for all others, null for itself.

    Payloads below ``min_payload_bytes`` are never revisits. Rows that repeat the
    page_id of a group's response are responses too; null page_ids count as smallest.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("_digest", F.sha1(payload))
    # Written down, so that the join can split a digest that very many pages share.
    firsts = persist(pages.sparkSession, keyed.where(F.octet_length(payload) >= min_payload_bytes).groupBy("_digest")
                     .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "payloads")
    return (keyed.join(firsts, "_digest", "left")
            .withColumn("refers_to", F.when(~F.col("_kept").eqNullSafe(F.col("page_id")), F.col("_kept")))
            .drop("_digest", "_kept"))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", frame_bytes: int = 1 << 18,
                   bundle_bytes: int = 1 << 25) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``, ``refers_to``) and return the written index.

    A null html is an empty payload. Each attempt of a task writes bundles under
    new names, and the index lists only those of attempts that ended well; a
    lost executor can leave unlisted files behind but no record twice.
    """
    ship_package(pages.sparkSession)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for frame in frames:
            index = []
            for page, uri, body, of in zip(frame["page"], frame["url"], frame["html"], frame["of"]):
                if writer is None:
                    writer = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                record = warc_record(page, uri, (body or "").encode("utf-8", "surrogatepass"), date, of)
                index.append((page, writer.uri, *writer.add(record), len(record)))
                if writer.size >= bundle_bytes:
                    writer.close()
                    writer = None
            yield pd.DataFrame(index, columns=["record_id", "bundle", "frame", "frame_offset", "record_bytes"])
        if writer:
            writer.close()

    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = pages.select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("page"), "url", "html",
                        name("refers_to").alias("of"))
    return persist(pages.sparkSession, rows.mapInPandas(write, INDEX), "warc-index")


def read_archives(spark: SparkSession, index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles that ``index`` lists; frames are read one at a time."""
    ship_package(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bundle in (b for frame in frames for b in frame["bundle"]):
            with _open(bundle, "r") as f:
                for start, packed, raw in seek_table(f):
                    f.seek(start)
                    data = zstandard.ZstdDecompressor().decompress(f.read(packed), max_output_size=raw)
                    rows = [r if payloads else (*r[:-1], None) for r in parse_records(data)]
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return index.select("bundle").distinct().repartition(parts, "bundle").mapInPandas(read, RECORDS)
