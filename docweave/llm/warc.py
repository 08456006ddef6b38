"""Web pages as WARC archives, and archives as a table of payload chunks.

Archives are written and read by the tasks as streams of compressed records. A reader sees a
payload as numbered chunks of bounded size with the digest of all bytes so far, so no record
is ever held as a whole.
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from docweave.llm.links import written
from docweave.session import new_run_dir

CHUNK_BYTES = 1 << 20
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", min_revisit_bytes: int = 100) -> DataFrame:
    """``(id, url, payload, size, digest, refers_to)`` of every page.

    ``refers_to`` is the smallest id with the same payload, null for that page itself and for
    payloads under ``min_revisit_bytes``. A null payload counts as empty.
    """
    rows = (pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
            .withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)}))
    copied = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(copied, "digest", "left")
            .select("id", "url", F.when(F.coalesce(F.col("first") != F.col("id"), F.lit(False)),
                                        F.lit(None)).otherwise(F.col("payload")).alias("payload"),
                    "size", "digest", F.when(F.col("first") != F.col("id"), F.col("first"))
                    .alias("refers_to")))


def _record(one, url, payload, size, digest, refers_to, date: str) -> tuple[bytes, bytes]:
    """The head of a record, WARC and HTTP headers, and its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    payload = b"" if refers_to is not None else payload
    target = quote(url, safe=string.punctuation) if url else f"urn:page:{one}"
    more = ([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
            if refers_to is not None else [])
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if more else 'response'}",
            f"WARC-Record-ID: <urn:page:{one}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", *more,
            "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http, payload


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` to gzipped WARC files in ``folder``; returns the ``path`` of each.

    Every task attempt writes files of its own and only finished ones are listed, so a lost
    or repeated attempt leaves files that nothing refers to.
    """
    def run(batches):
        where, base = fs.FileSystem.from_uri(folder)
        where.create_dir(base)
        stream, name = None, ""
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    stream = where.open_output_stream(f"{base}/{name}", compression=None)
                head, payload = _record(*row, date)
                with gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=1, mtime=0) as member:
                    for part in (head, payload, b"\r\n\r\n"):
                        member.write(part)
                if stream.tell() > FILE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return written(records.select("id", "url", "payload", "size", "digest", "refers_to")
                   .mapInArrow(run, "path string"), "archives")


def _headers(stream) -> dict[str, str]:
    out = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_chunks(stream, chunk_bytes: int):
    """Rows ``(record_id, record_type, refers_to, payload_bytes, chunk, data, digest, is_last)``."""
    while stream.readline():
        warc = _headers(stream)
        left = int(warc["content-length"])
        start = stream.tell()
        stream.readline()
        http = _headers(stream)
        left -= stream.tell() - start
        known = warc["warc-record-id"], warc["warc-type"], warc.get("warc-refers-to")
        size, digest, chunk = int(http["content-length"]), hashlib.sha256(), 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            left -= len(data)
            if not data and left:
                raise ValueError(f"{known[0]} is cut short")
            digest.update(data)
            text = (digest.hexdigest() if known[1] == "response"
                    else warc["warc-payload-digest"].removeprefix("sha256:"))
            yield *known, size, chunk, data, text, not left
            chunk += 1
            if not left:
                break
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads in the files that ``path`` names, in chunks numbered from 0.

    ``digest`` is the SHA-256 of the payload up to and with this chunk. A revisit has one
    empty chunk with the digest and ``payload_bytes`` of the payload it refers to.
    """
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "chunk", "data", "digest",
             "is_last"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(),
             pa.string(), pa.bool_()]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names)

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                where, name = fs.FileSystem.from_uri(path)
                with where.open_input_stream(name, compression=None) as raw, gzip.open(raw) as f:
                    rows, held = [], 0
                    for row in read_chunks(f, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 200
                        if held > 4 * chunk_bytes:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    # One task a file: by size, the few bytes of all paths would end in one task.
    files = max(1, archives.count())
    return archives.select("path").repartitionByRange(files, "path").mapInArrow(run, (
        "record_id string, record_type string, refers_to string, payload_bytes bigint, "
        "chunk bigint, data binary, digest string, is_last boolean"))


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and read them back as payload chunks.

    ``folder`` must be one that all executors share; by default it is a new one below the
    session's checkpoint folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(plan_records(pages, id_col, url_col, html_col), folder))
