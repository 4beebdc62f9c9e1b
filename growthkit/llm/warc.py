"""WARC archives: a writer that stores equal payloads once, and a sequential reader.

Archives are gzip files with one member per record.  They are written next to
each other under the shared folder by many tasks; a manifest table, committed by
Spark, lists the archives of the tasks that succeeded, so files of lost or
repeated attempts are never read.

The reader decompresses a few kilobytes at a time, takes each record's length from
its header and checks the payload against the digest stored with it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.scratch import Scratch
from growthkit.llm.words import batches

CHUNK = 1 << 16
#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 100
#: An archive is closed when it has grown past this size.
ARCHIVE_BYTES = 256 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def record(key: str, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the response ``first`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "revisit" if first else "response"), ("WARC-Record-ID", f"<urn:page:{key}>"),
               ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url:
        headers.append(("WARC-Target-URI", "".join(url.split())))
    if first:
        headers += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{first}>")]
    return _member(headers, http if first else http + payload)


class _Members:
    """The decompressed bytes of a gzip file, as a stream that starts each member anew."""

    def __init__(self, source: BinaryIO):
        self.source, self.left, self.ready, self.inflate = source, b"", b"", zlib.decompressobj(31)

    def more(self) -> bool:
        while True:
            if self.inflate.eof:
                self.left, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            data = self.inflate.unconsumed_tail or self.left or self.source.read(CHUNK)
            self.left = b""
            if not data:
                return False
            out = self.inflate.decompress(data, CHUNK)
            if out:
                self.ready += out
                return True

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self.more():
                raise EOFError("the archive ends within a header")
        line, self.ready = self.ready.split(b"\r\n", 1)
        return line

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError("the archive ends within a record")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part

    def headers(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found


def read_records(source: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """Records of an archive in order: ``key, type, refers_to, size, digest, payload``.

    ``size`` and ``digest`` are those of the full payload, which a revisit leaves
    to the response it refers to.  A response whose payload does not match its
    digest raises ``ValueError``.  With ``payloads=False`` no payload is kept in
    memory.
    """
    stream = _Members(source)
    while stream.ready or stream.more():
        stream.line()
        head = stream.headers()
        length = int(head["content-length"])
        kind, stored = head["warc-type"], head["warc-payload-digest"].partition(":")[2]
        body = b"".join(stream.take(length)) if length <= CHUNK or payloads else None
        if body is None:
            parts = stream.take(length)
            top = b""
            while b"\r\n\r\n" not in top:
                top += next(parts)
        else:
            parts, top = iter(()), body
        http, _, rest = top.partition(b"\r\n\r\n")
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        if kind == "response":
            sha, seen = hashlib.sha256(rest), len(rest)
            for part in parts:
                sha.update(part)
                seen += len(part)
            if sha.hexdigest() != stored or seen != size:
                raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        b"".join(stream.take(4))
        yield {"key": head["warc-record-id"][10:-1], "type": kind, "refers_to": head.get("warc-refers-to", "")[10:-1] or None,
               "size": size, "digest": stored, "payload": rest if payloads and kind == "response" else None}


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; returns the manifest: ``path, records, bytes`` of each archive.

    Of the pages whose payloads (the text in UTF-8; NULL is empty) are equal and
    of at least 100 bytes, the one with the smallest id is stored in full and the
    others refer to it.  Repeated rows of that id are each stored in full, and so
    are pages without an id.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    rows = pages.select(F.col(id).cast("bigint").alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("text"))
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    shared = (rows.where((F.octet_length("text") >= LEAST_SHARED) & F.col("id").isNotNull())
                  .select("id", digest.alias("digest")).groupBy("digest")
                  .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last"))
    shared = scratch.keep(shared.select("digest", "first"), "shared")
    # Only pages of repeated payloads need the join; the small side is a stored table, so a hot payload is split.
    rows = rows.withColumn("digest", digest).join(shared, "digest", "left").withColumn(
        "first", F.when(F.col("first") != F.col("id"), F.col("first")))
    folder = f"{scratch.path}/archives"

    def write(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        out, path, n, size, made = None, "", 0, 0, []
        for batch in batches(batches_in, "text"):
            for key, address, text, sha, first in zip(*(batch.column(c).to_pylist() for c in
                                                        ("id", "url", "text", "digest", "first"))):
                if out is None:
                    system.create_dir(root)
                    path, n, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(path, compression=None)
                member = record("" if key is None else str(key), address, text.encode(), sha,
                                None if first is None else str(first), date)
                out.write(member)
                n, size = n + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    made.append((path, n, size))
                    out = None
        if out is not None:
            out.close()
            made.append((path, n, size))
        if made:
            yield pa.RecordBatch.from_arrays([pa.array([folder + x[0][len(root):] for x in made]),
                                              pa.array([x[1] for x in made]), pa.array([x[2] for x in made])],
                                             names=["path", "records", "bytes"])

    manifest = rows.select("id", "url", "text", "digest", "first").mapInArrow(
        write, "path string, records bigint, bytes bigint")
    return scratch.keep(manifest, "manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in a manifest, one task per archive: see :func:`read_records`."""
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        names = ["key", "type", "refers_to", "size", "digest", "payload"]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in rows:
            for path in batch.column("path").to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                found, held = [], 0
                with system.open_input_stream(place, compression=None) as source:
                    for r in read_records(source, payloads):
                        found.append(r)
                        held += len(r["payload"] or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([x[n] for x in found], k) for n, k in zip(names, kinds)], names=names)
                            found, held = [], 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[n] for x in found], k) for n, k in zip(names, kinds)], names=names)

    tasks = max(1, min(manifest.count(), 10_000))
    return manifest.select("path").repartition(tasks, "path").mapInArrow(
        read, "key string, type string, refers_to string, size bigint, digest string, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives, read these back, and return what they hold of each page."""
    return read_archives(write_archives(pages), payloads=False).select(
        F.expr("try_cast(key AS bigint)").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast("bigint").alias("refers_to"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every crawled page through WARC archives."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
