"""Write web pages to dictionary-compressed WARC archives and read them back.

Each task writes one ``.warc.zst`` archive.  It trains a Zstandard dictionary on the first
records it holds, puts it in a leading skippable frame, and compresses every record as a frame
of its own, so readers can start at any record.  An archive with too few records to learn from
has no dictionary.  Archives of failed or repeated tasks are never listed in the manifest.

Of pages with equal payloads, the one with the smallest ``page_id`` is stored; the others
become ``revisit`` records that name it.  A null page is an empty payload.  Rows that repeat
both id and payload are all stored alike.  A page without an id comes after all others.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.scratch import Scratch

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 8 << 20
CHUNK = 1 << 20


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    stored = page["refers_to"] is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if stored else http
    head = {
        "WARC-Type": "response" if stored else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": None if stored else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if stored else f"<urn:page:{page['refers_to']}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _train(records: list[bytes]):
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too short records
        return None


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        records = (_record(page, date) for batch in batches for page in batch.to_pylist())
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                break
        if not first:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, dictionary, count = f"pages-{uuid.uuid4().hex}.warc.zst", _train(first), 0
        compressor = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                held = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
            for source in (first, records):
                for record in source:
                    out.write(compressor.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return run, "archive string, records long"


def write_archives(pages: DataFrame, folder: str, scratch: Scratch) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the manifest of archives."""
    digested = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    first = digested.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("held")).where("held > 1 and refers_to is not null").drop("held")
    repeats = digested.select("page_id", "digest").distinct().join(first, "digest").where("not (page_id <=> refers_to)")
    repeats = repeats.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    marked = digested.join(repeats, F.expr("page_id <=> _page and digest = _digest"), "left").select("page_id", "url", "html", "digest", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return scratch.save(marked.mapInArrow(*_write(folder, date)), "manifest")


def _frames(stream) -> Iterator[bytes]:
    """Records of an archive, one decompressed frame at a time."""
    import zstandard

    data, reader = stream.read(8), zstandard.ZstdDecompressor()
    magic, size = struct.unpack("<II", data)
    if magic == DICTIONARY_FRAME:
        reader, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size))), b""
    while data := data or stream.read(CHUNK):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = stream.read(CHUNK)
        data = frame.unused_data
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page, refers = (fields.get(name, "<urn:page:None>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    stored = fields["WARC-Type"] == "response"
    return (
        None if page == "None" else int(page),
        fields.get("WARC-Target-URI"),
        payload if stored else None,
        size,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        fields["WARC-Type"],
        None if refers == "None" else int(refers),
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for archives in batches:
        for archive in archives.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_stream(path, compression=None) as stream:
                rows = []
                for record in _frames(stream):
                    rows.append(_parse(record))
                    if len(rows) == 500:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives in a manifest; ``payload`` is null for revisits."""
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return manifest.select("archive").repartition("archive").mapInArrow(_read, schema)


def run_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report every record as read back."""
    scratch = Scratch(spark, "warc")
    manifest = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{scratch.root}/archives", scratch)
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
