"""Write web pages as WARC archives and read them back, payload chunk by chunk.

A payload travels as rows of ``(record, chunk number)`` with at most
``chunk_bytes`` of data each and the digest of everything up to and including
the chunk.  Writer and reader therefore hold one chunk at a time, whatever the
size of a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.settings import scratch_path

CHUNK = "page_id long, payload_id long, chunk int, data binary, end_bytes long, digest string, is_last boolean"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _batches(rows: Iterator[tuple], schema: pa.Schema, data_at: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``most`` bytes of data."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[data_at] or b"")
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_CHUNK_ARROW = pa.schema(
    [("page_id", pa.int64()), ("payload_id", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary()),
     ("end_bytes", pa.int64()), ("digest", pa.string()), ("is_last", pa.bool_())]
)


def payload_chunks(pages: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the pages' payloads (``html`` in UTF-8); an empty payload has one empty chunk.

    ``payload_id`` tells apart different payloads of one ``page_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for page, payload, html in zip(*(batch.column(c) for c in ("page_id", "payload_id", "html"))):
                    body = memoryview(html.as_buffer()) if html.is_valid else memoryview(b"")
                    sha = hashlib.sha1()
                    for chunk, start in enumerate(range(0, max(1, len(body)), chunk_bytes)):
                        part = body[start : start + chunk_bytes]
                        sha.update(part)
                        end = start + len(part)
                        kept = bytes(part) if with_data else None
                        yield page.as_py(), payload.as_py(), chunk, kept, end, sha.hexdigest(), end == len(body)

        yield from _batches(rows(), _CHUNK_ARROW, 3)

    return pages.select("page_id", F.xxhash64("html").alias("payload_id"), "html").mapInArrow(cut, CHUNK)


def _header(kind: str, page: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if kind == 'response' else 0)}",
    ]
    if kind == "revisit":
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files; returns their ``path`` and ``records``.

    Of the pages with one payload of at least ``min_revisit_bytes`` the one with
    the largest ``page_id`` is a response and the others are revisits of it.
    Rows equal in ``page_id`` and ``html`` are one record.  ``folder`` must be
    reachable from every executor.  A task that is run again writes a new file,
    and only files of finished tasks are returned, so read just those.
    """
    spark = pages.sparkSession
    records = payload_chunks(pages, with_data=False).where("is_last").select("page_id", "payload_id", "end_bytes", "digest")
    first = records.where(F.col("end_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    records = records.join(first, "digest", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urls = pages.select("page_id", F.xxhash64("html").alias("payload_id"), "url")
    no_text = F.lit(None).cast("string")
    parts = payload_chunks(pages).select("page_id", "payload_id", "chunk", "data", *[no_text.alias(c) for c in ("url", "digest")],
                                         F.lit(None).cast("long").alias("size"), F.lit(None).cast("long").alias("refers_to"))
    heads = records.select("page_id", "payload_id", F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("data"),
                           no_text.alias("url"), "digest", F.col("end_bytes").alias("size"), F.when(again, F.col("first_id")).alias("refers_to"))
    named = urls.select("page_id", "payload_id", F.lit(-2).alias("chunk"), F.lit(None).cast("binary").alias("data"), "url",
                        no_text.alias("digest"), F.lit(None).cast("long").alias("size"), F.lit(None).cast("long").alias("refers_to"))
    rows = parts.unionAll(heads).unionAll(named)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "page_id", "payload_id").sortWithinPartitions("page_id", "payload_id", "chunk")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        out, packer, last, url, revisit, n = None, None, None, None, False, 0
        for batch in batches:
            for page, payload, chunk, data, link, digest, size, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if (page, payload, chunk) == last:
                    continue
                last = page, payload, chunk
                if chunk == -2:
                    url = link
                elif chunk == -1:
                    if out is None:
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    else:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer, revisit, n = zlib.compressobj(1, zlib.DEFLATED, 31), refers_to is not None, n + 1
                    out.write(packer.compress(_header("revisit" if revisit else "response", page, url, size, digest, refers_to, date)))
                elif not revisit:
                    out.write(packer.compress(data))
        if out is not None:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n])], names=["path", "records"])

    return stored(spark, rows.mapInArrow(write, "path string, records long"), "archives")


def _page(urn: str) -> int | None:
    return None if urn == "<urn:page:None>" else int(urn[10:-1])


def _records(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of one archive; a revisit has a single row without data."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields, http = {}, {}
        for into in (fields, http):
            while (line := stream.readline().decode()).strip():
                key, _, value = line.partition(":")
                into[key.lower()] = value.strip()
        page, size = _page(fields["warc-record-id"]), int(http["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if fields["warc-type"] == "revisit":
            yield page, "revisit", _page(fields["warc-refers-to"]), 0, None, size, digest, True
            continue
        sha, end = hashlib.sha1(), 0
        for chunk in range(max(1, -(-size // chunk_bytes))):
            part = stream.read(min(chunk_bytes, size - end))
            sha.update(part)
            end += len(part)
            yield page, "response", None, chunk, part, end, sha.hexdigest(), end == size
        if sha.hexdigest() != digest:
            raise ValueError(f"payload of page {page} does not match its digest")


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """Chunk rows of the archives in column ``path``.

    ``page_id, record_type, refers_to, chunk, data, end_bytes, digest, is_last``;
    the last chunk of a response has the size and digest of what was read, the
    single row of a revisit those of the payload it stands for.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
         ("data", pa.binary()), ("end_bytes", pa.int64()), ("digest", pa.string()), ("is_last", pa.bool_())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path in batch.column("path").to_pylist():
                    files, inner = pafs.FileSystem.from_uri(path)
                    with files.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                        for row in _records(stream, chunk_bytes):
                            yield row if with_data else (*row[:4], None, *row[5:])

        yield from _batches(rows(), schema, 4)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    result = "page_id long, record_type string, refers_to long, chunk int, data binary, end_bytes long, digest string, is_last boolean"
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, result)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared scratch space."""
    return scratch_path(spark, "archives")
