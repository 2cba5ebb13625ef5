"""WARC archives as seekable Zstandard bundles.

Records are gathered into frames that decompress on their own; a skippable frame
at the end of each file holds the seek table (sizes of all frames). Writing also
returns an index from each record to its file, frame and place inside the frame,
so single records are read without touching the rest. Of records with equal
payloads, one is the response and the others only refer to it.

Files go to a folder that driver and executors share, under names that are never
used twice: a task that runs again writes new files, and only those in the index
count.

Defined cases: a NULL payload is an empty one; equal payloads below
``revisit_from`` bytes are all written whole; of equal payloads the row with the
largest id is the response (rows that repeat that id too); rows without an id are
written with an empty one and never referred to while an id exists; an empty
table writes no file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint, scratch_folder, stored_table

#: Numbers of the seekable format: the skippable frame that holds the table, and the mark at its end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SALTS = 32
_INDEX = "page_id long, path string, frame int, frame_start long, frame_bytes long, offset long, length long"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or b"")
    name = "" if page_id is None else page_id
    target = " ".join((url or f"urn:page:{name}").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Named fields, HTTP fields and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


class Bundle:
    """Writes records into one file; ``close`` adds the seek table and returns the index rows."""

    def __init__(self, folder: str, frame_bytes: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = _store(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.packer, self.frame_bytes = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(3), frame_bytes
        self.held, self.held_bytes, self.frames, self.size, self.rows = [], 0, [], 0, []

    def add(self, page_id: int | None, raw: bytes) -> None:
        self.rows.append([page_id, self.path, len(self.frames), self.size, 0, self.held_bytes, len(raw)])
        self.held.append(raw)
        self.held_bytes += len(raw)
        if self.held_bytes >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        if self.held:
            packed = self.packer.compress(b"".join(self.held))
            for row in self.rows[-len(self.held) :]:
                row[4] = len(packed)
            self.file.write(packed)
            self.frames.append((len(packed), self.held_bytes))
            self.size += len(packed)
            self.held, self.held_bytes = [], 0

    def close(self) -> list[list]:
        self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.rows


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """(start, compressed bytes, plain bytes) of every frame, read from the end of a bundle."""
    store, path = _store(path)
    with store.open_input_file(path) as file:
        count, _, mark = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        raw = file.read_at(8 * count, file.size() - 9 - 8 * count)
    frames, start = [], 0
    for packed, plain in struct.iter_unpack("<II", raw):
        frames.append((start, packed, plain))
        start += packed
    return frames


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_from: int = 1000,
    frame_bytes: int = 1 << 20,
    file_bytes: int = 1 << 28,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Writes every row as a record and returns the index, one row per record."""
    spark = pages.sparkSession
    folder = folder or scratch_folder(spark, "warc")
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    groups = rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = stored_table(spark, groups.select("digest", "first"), "repeated-payloads")  # its size tells Spark whether payloads must be shuffled
    groups = groups.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int")).join(groups, ["digest", "salt"], "left")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _INDEX.split(", ")]

        def index(bundle: Bundle) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*bundle.close(), strict=True)), strict=True)), schema=kinds)

        kinds = pa.schema([(n, pa.string() if n == "path" else pa.int32() if n == "frame" else pa.int64()) for n in names])
        bundle = None
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, body, digest, size, first = (c[i].as_py() for c in batch.columns)
                bundle = bundle or Bundle(folder, frame_bytes)
                bundle.add(page_id, record(page_id, url, body, digest, size, first, date))
                if bundle.size >= file_bytes:
                    yield index(bundle)
                    bundle = None
        if bundle:
            yield index(bundle)

    chosen = rows.select("id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "digest", "size", refers)
    return reliable_checkpoint(spark, chosen.mapInArrow(write, _INDEX))


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names: page_id, record_type, payload_digest, payload_bytes, refers_to, payload.

    Each frame is read and unpacked once while its records stand together. The
    digest of a response is computed from the payload that was read. Without
    ``payloads`` that column is NULL, and contents stay in the reading task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, at, plain = None, None, None, b""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, at = row["path"], None
                    store, inner = _store(path)
                    file = store.open_input_file(inner)
                if row["frame_start"] != at:
                    at = row["frame_start"]
                    plain = zstandard.ZstdDecompressor().decompress(file.read_at(row["frame_bytes"], at))
                found = parse_record(plain[row["offset"] : row["offset"] + row["length"]])
                fields, revisit = found["fields"], found["fields"]["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(found["payload"]).hexdigest()
                refers = int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2]) if revisit else None
                size = int(found["http"]["Content-Length"]) if revisit else len(found["payload"])
                name = fields["WARC-Record-ID"].strip("<>").rpartition(":")[2]
                out.append((int(name) if name else None, fields["WARC-Type"], digest, size, refers, found["payload"] if payloads and not revisit else None))
                if len(out) == 500:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

    return index.mapInArrow(
        read, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))
