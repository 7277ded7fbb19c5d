"""WARC archives in seekable Zstandard bundles: write pages, index the records, read any of them back.

A bundle is a file of independent Zstandard frames of about ``FRAME_BYTES`` each, ended by the
seek table of the public seekable format (a skippable frame), so any Zstandard tool reads it
and a reader can jump to one frame. The index maps each record to its bundle, its frame and
its place within the frame. Tasks write bundles below a shared folder; the index names only those of
tasks that ended well, so files left by a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.shared_tables import stored
from strata.llm.text_arrays import text_slices
from strata.session import full_path, scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Identifies a skippable frame that holds a seek table, and the end of that table.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

_INDEX = ("page_id long, bundle string, frame int, frame_start long, frame_bytes long, "
          "record_start long, record_bytes long")
_RECORD = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, "
           "payload_digest string, payload binary")


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record (headers without the payload) if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    revisit = refers_to is not None
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response"]
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if revisit else http + payload
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """(page_id, record_type, refers_to, url, payload_bytes, payload_digest, payload); a revisit has no payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = named["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(x) if (x := named[name][10:-1]) else None
    revisit = named["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {named['WARC-Record-ID']} does not have the digest of its header")
    return (page("WARC-Record-ID"), named["WARC-Type"], page("WARC-Refers-To") if revisit else None,
            named["WARC-Target-URI"], size, digest, None if revisit else payload)


class BundleWriter:
    """Writes records to one bundle and tells where each of them lies."""

    def __init__(self, path: str):
        self.path, self.compressor = path, zstandard.ZstdCompressor(level=3)
        system, name = _file(path)
        self.out = system.open_output_stream(name, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size, self.open_bytes = 0, 0
        self.records: list[tuple[int | None, bytes]] = []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Index rows of the frame that this record fills, if it does."""
        self.records.append((page_id, record))
        self.open_bytes += len(record)
        return self.end_frame() if self.open_bytes >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.records:
            return []
        frame = self.compressor.compress(b"".join(record for _, record in self.records))
        self.out.write(frame)
        rows, start = [], 0
        for page_id, record in self.records:
            rows.append((page_id, self.path, len(self.frames), self.size, len(frame), start, len(record)))
            start += len(record)
        self.frames.append((len(frame), start))
        self.size += len(frame)
        self.records, self.open_bytes = [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        return rows


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """(compressed bytes, content bytes) of each frame, read from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    return list(struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types)], names=names)


def _write_rows(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _INDEX.split(", ")]
    types = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
    writer = None
    for piece, payloads in text_slices(batches, "html"):
        rows: list[tuple] = []
        for page_id, url, refers_to, payload in zip(*(piece.column(x).to_pylist() for x in ("page_id", "url", "refers_to")), payloads):
            if writer is None:
                writer = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
            rows += writer.add(page_id, warc_record(page_id, url, payload, refers_to, date))
            if writer.size >= BUNDLE_BYTES:
                rows += writer.close()
                writer = None
        yield _batch(rows, names, types)
    if writer is not None:
        yield _batch(writer.close(), names, types)


def _digested(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.withColumn("digest", F.unhex(F.sha1(payload)))


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload, of ``least_bytes`` or more, a smaller page_id has too."""
    digests = _digested(pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)).select(
        "page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return (digests.join(first.where("refers_to < last").drop("last"), "digest").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of (page_id, url, html) to bundles in ``folder`` and return the stored index.

    Of equal payloads the one with the smallest page_id is written, the others refer to it. A
    null html is an empty payload. A page without an id is always written in full; a page without a
    url is named by its id. ``folder`` lies where Spark would look for it. Rows that repeat a page_id are records of their own.
    """
    folder = full_path(pages.sparkSession, folder)
    system, name = _file(folder)
    system.create_dir(name, recursive=True)
    typed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    rows = _digested(typed).join(repeated_payloads(typed, least_bytes), ["page_id", "digest"], "left")
    return stored(rows.mapInArrow(lambda batches: _write_rows(batches, folder, date), _INDEX), "archive-index")


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    opened, source, at, content = None, None, None, b""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows: list[tuple] = []
        held = 0
        for row in zip(*(batch.column(x).to_pylist() for x in ("bundle", "frame_start", "frame_bytes", "record_start", "record_bytes"))):
            bundle, frame_start, frame_bytes, start, size = row
            if bundle != opened:
                if source is not None:
                    source.close()
                system, name = _file(bundle)
                opened, source, at = bundle, system.open_input_file(name), None
            if frame_start != at:
                content, at = unpack.decompress(source.read_at(frame_bytes, frame_start)), frame_start
            rows.append(parse_record(content[start:start + size]))
            held += size
            if held >= 4 * FRAME_BYTES:
                yield _batch(rows, names, types)
                rows, held = [], 0
        yield _batch(rows, names, types)
    if source is not None:
        source.close()


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the index rows point to. Only their frames are read, each once if the rows are in order."""
    rows = index.select("bundle", "frame_start", "frame_bytes", "record_start", "record_bytes")
    return rows.mapInArrow(_read_rows, _RECORD)


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the folder below the shared folder, and list the records as read back."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "archives"),
                           "2024-01-01T00:00:00Z")
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
