"""WARC archives in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file: records grouped into frames that decompress
on their own, followed by the seek table of the Zstandard seekable format.  An
index maps each record to its frame and its place in the frame, so one record
costs one range read and one small decompression.

Bundles are written by the tasks that hold the pages, each under a new name.
The index is written last, through Spark's commit of task output, and names only
bundles of tasks that succeeded; files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import keep_table
from encore.plans.workspace import run_folder

#: Uncompressed bytes after which a frame ends, and compressed ones after which a bundle ends.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28

#: Zstandard seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, start long, length long"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"


def open_store(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder that executors share, such as ``file://`` or ``s3a://``."""
    location = re.sub(r"^s3[an]://", "s3://", location)
    return pyarrow.fs.FileSystem.from_uri(location if ":" in location else f"file://{location}")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle: compressed and uncompressed size of every frame before it."""
    entries = b"".join(struct.pack("<II", *frame) for frame in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle doesn't end with a seek table")
    file.seek(end - 9 - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * count))]
    offsets = [0]
    for size in sizes:
        offsets.append(offsets[-1] + size)
    return list(zip(offsets, sizes, strict=False))


def format_record(page: dict, captured_at: str) -> bytes:
    """One WARC/1.1 record: a whole HTTP response, or a revisit that names the response it repeats."""
    digest, revisits = page["digest"], page["refers_to"] is not None
    url = re.sub(r"[^!-~]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode("utf-8", "replace")), page["url"] or "")
    payload = b"" if revisits else (page["html"] or "").encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisits else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if revisits:
        header += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
        ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; a response's size and digest are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields[name].removeprefix("<urn:page:").rstrip(">")) != "None" else None
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    found = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"]}
    if found["record_type"] == "revisit":
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return found | {"refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "payload": None}
    digest = hashlib.sha256(payload).hexdigest()
    return found | {"refers_to": None, "payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, url, html, bytes, digest, refers_to``: the page whose payload a page repeats, else null."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest")
    )
    firsts = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(firsts, F.col("digest") == F.col("same"), "left").select(*rows.columns, refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 100, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Archive every page under ``folder`` and return the index of the records.

    ``pages`` has ``page_id, url, html``; a null html is an empty payload.  Of
    pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it.  Rows that
    repeat a ``page_id`` get a record each; those with the response's id are
    responses too, and so is a page with a null id.  An empty table gives no bundle.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3)
        name, file, frames, index, held, size = "", None, [], [], [], 0

        def end_frame() -> None:
            nonlocal held, size
            file.write(data := compressor.compress(b"".join(held)))
            frames.append((len(data), size))
            held, size = [], 0

        def end_bundle() -> pa.RecordBatch:
            nonlocal file, frames, index
            if held:
                end_frame()
            file.write(seek_table(frames))
            file.close()
            done = pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*index, strict=True), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["page_id", "bundle", "frame", "start", "length"],
            )
            file, frames, index = None, [], []
            return done

        for batch in batches:
            for i in range(batch.num_rows):
                page = {column: batch[column][i].as_py() for column in batch.schema.names}
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                record = format_record(page, captured_at)
                index.append((page["page_id"], name, len(frames), size, len(record)))
                held.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    end_frame()
                    if sum(written for written, _ in frames) >= BUNDLE_BYTES:
                        yield end_bundle()
        if file is not None:
            yield end_bundle()

    return keep_table(find_revisits(pages, least_bytes).mapInArrow(bundled, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, read from their frames.

    ``index`` may be the whole index or any rows of it; only frames with listed
    records are read, each once where its rows lie together, as they are written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, file, frames, at, data = None, None, [], None, b""
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows, held = [], 0
            for _, bundle, frame, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    name, at, file = bundle, None, store.open_input_file(f"{path}/{bundle}")
                    frames = read_seek_table(file)
                if frame != at:
                    offset, size = frames[frame]
                    file.seek(offset)
                    at, data = frame, unpack(file.read(size))
                record = parse_record(data[start : start + length])
                if not payloads:
                    record["payload"] = None
                rows.append(record)
                held += len(record["payload"] or b"")
                if held >= 16 * FRAME_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("url", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    return index.select("page_id", "bundle", "frame", "start", "length").mapInArrow(read, RECORDS)


def archive_folder(df: DataFrame) -> str:
    """A new shared folder for the bundles of one run."""
    return f"{run_folder(df.sparkSession, 'archives')}/bundles"
