"""Web archives (WARC): write records in parallel and read them back as a table of chunks.

A payload of any size is read as rows of (record, chunk number). Each row carries the payload's
length and SHA-1 up to there, so the last chunk has those of the whole payload and no step holds
a whole record. Payloads that occur more than once are stored once; the other records revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.tables import written
from ridegrid.operators.sizing import broadcast_if_small
from ridegrid.session import fresh_dir

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
MOST_READERS = 10_000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = """record_id string, record_type string, refers_to string, target_uri string, chunk_no bigint,
    is_last boolean, payload_bytes bigint, payload_digest string, chunk binary"""


def _header(row: dict, date: str) -> bytes:
    """The WARC and HTTP header lines of one record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisits = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisits else 'response'}",
        f"WARC-Record-ID: <urn:record:{row['id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((row['uri'] or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisits else row['size'])}",
    ]
    if revisits:
        lines += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:record:{row['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _write(folder: str, date: str):
    """Task function: write the rows to new archives and return their paths.

    Names are new for each attempt, and only returned paths count: what a lost task has written
    is never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            payloads = batch.column("payload").cast(pa.binary())
            for i, row in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                # One gzip member for each record, as readers of archives expect.
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                size += out.write(member.compress(_header(row, date)))
                payload = memoryview(payloads[i].as_buffer() or b"")
                for at in range(0, len(payload), CHUNK_BYTES):
                    size += out.write(member.compress(payload[at : at + CHUNK_BYTES]))
                size += out.write(member.compress(b"\r\n\r\n") + member.flush())
                count += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return run


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``records`` (``id``, ``uri``, ``payload`` as text) and return (``path``, ``records``) of the archives.

    Of records with equal payloads, the one with the smallest id holds the payload and the others
    refer to it. A null payload is an empty one, a null uri is ``about:blank``. Ids are unique
    integers; other columns are ignored. Without a ``folder``, a new one in the shared work area is used.
    """
    spark = records.sparkSession
    payload = F.coalesce("payload", F.lit(""))
    records = records.select("id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    held = records.select("id", "digest")
    firsts = held.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("refers_to < last")
    revisits = written(held.join(firsts, "digest").where("id > refers_to").select("id", "refers_to"), "revisits")
    rows = records.join(broadcast_if_small(revisits), "id", "left")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(rows.mapInArrow(_write(folder or fresh_dir(spark, "archives"), date), "path string, records bigint"), "archive-list")


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and their size in bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found, size


def record_chunks(stream: io.BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """All chunks of all records of one archive, in order; at most one chunk is held at a time."""
    while start := stream.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {start[:40]!r}")
        record, _ = _fields(stream)
        left, http = int(record["content-length"]), {}
        if record.get("content-type", "").startswith("application/http"):
            http, size = _fields(stream)
            left -= size
        kind = record["warc-type"]
        ids = [record.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to")]
        common = (ids[0], kind, ids[1], record.get("warc-target-uri"))
        if kind == "revisit":
            stored = record.get("warc-payload-digest", "").removeprefix("sha1:") or None
            size = int(http["content-length"]) if "content-length" in http else None
            stream.read(left)
            yield *common, 0, True, size, stored, b""
            continue
        digest, total, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError(f"record {ids[0]} ends early")
            left -= len(chunk)
            total += len(chunk)
            digest.update(chunk)
            yield *common, number, left == 0, total, base64.b32encode(digest.digest()).decode(), chunk
            number += 1
            if not left:
                break


def _read(chunk_bytes: int, with_data: bool):
    schema = pa.schema(
        [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string())]
        + [("chunk_no", pa.int64()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.binary())]
    )

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw:
                    plain = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                    for row in record_chunks(io.BufferedReader(plain, CHUNK_BYTES), chunk_bytes):
                        rows.append(row if with_data else (*row[:-1], None))
                        held += 200 + len(rows[-1][-1] or b"")
                        if held >= BATCH_BYTES:
                            yield table(rows)
                            rows, held = [], 0
        if rows:
            yield table(rows)

    return run


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives named in ``path``; see :data:`CHUNKS`.

    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) run up to and including the row's
    chunk. An empty payload has one empty chunk. A revisit has one row with the values its header
    states. Without ``with_data``, ``chunk`` is null.
    """
    readers = max(1, min(MOST_READERS, archives.count()))
    return archives.select("path").repartition(readers).mapInArrow(_read(chunk_bytes, with_data), CHUNKS)
