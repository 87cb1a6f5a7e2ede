"""WARC archives with an index of every record.

Pages are written as gzip members, one record each, so that a record can be read
alone. The index is a Parquet table with file, offset, length, URL and digest of
every record. It is written by Spark from what the finished tasks return, so files of
lost or repeated tasks are never named in it. Reading starts from the index: the
selected records are sorted by place, neighbouring byte ranges are joined, and each
joined range is read at once.

Archives are opened with ``pyarrow.fs``, so the folder can be local, HDFS or an object
store.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from matchlake.session import cut_lineage

#: Archives are closed at this size.
ARCHIVE_BYTES = 256 << 20
#: Ranges at most this far apart are read together, up to RANGE_BYTES at once.
GAP_BYTES = 64 << 10
RANGE_BYTES = 8 << 20
#: Equal payloads of fewer bytes are stored again, as a reference isn't shorter.
REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                   ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                   ("record_type", pa.string())])
INDEX_SQL = ("file string, offset long, length long, page_id long, url string, "
             "payload_digest string, record_type string")
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary())])
RECORD_SQL = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record. A revisit holds the HTTP headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
            "Page-ID": page_id, "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Profile": None if refers_to is None else SAME_PAYLOAD, "Refers-To-Page-ID": refers_to,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """What a record says of its page, with the payload if it holds one."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of page {fields.get('Page-ID')} does not match its digest")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    return {"page_id": number["Page-ID"], "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number["Refers-To-Page-ID"], "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page as a record under ``folder`` and return the index.

    A null page is empty. Of equal payloads of at least ``REVISIT_BYTES`` bytes, the
    page with the smallest id is a response and the others are revisits of it; rows
    that repeat that id are responses too. Pages without an id are stored, but never
    referred to. Other columns are ignored; an empty table gives an empty index."""
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    # saved first, so that Spark can split the join of a payload with very many copies
    first = cut_lineage(pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.expr("case when not page_id <=> first then first end").alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out, offset = "", None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = packer.compress(record(page_id, url, html.encode(), digest, refers_to, date)) + packer.flush()
                    out.write(member)
                    rows.append((name, offset, len(member), page_id, url, digest,
                                 "response" if refers_to is None else "revisit"))
                    offset += len(member)
                    if offset >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)] if rows
                    else [pa.array([], f.type) for f in INDEX], schema=INDEX)
        finally:
            if out is not None:
                out.close()

    store, root = opened(folder)
    store.create_dir(root, recursive=True)
    index = f"{folder}/index"
    pages.mapInArrow(written, INDEX_SQL).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX_SQL).parquet(index)


def joined_ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) places that are read together."""
    held: list[tuple[int, int]] = []
    for offset, length in places:
        if held and (offset - sum(held[-1]) > GAP_BYTES or offset + length - held[0][0] > RANGE_BYTES):
            yield held
            held = []
        held.append((offset, length))
    if held:
        yield held


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of an index name, payloads included. Only
    their byte ranges are read; the digest of every payload is verified."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        for batch in batches:
            files = batch.column(0).to_pylist()
            places = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            start = 0
            while start < len(files):
                end = start
                while end < len(files) and files[end] == files[start]:
                    end += 1
                with store.open_input_file(f"{root}/{files[start]}") as archive:
                    for group in joined_ranges(places[start:end]):
                        base = group[0][0]
                        data = archive.read_at(sum(group[-1]) - base, base)
                        yield pa.RecordBatch.from_pylist(
                            [parsed(zlib.decompress(data[a - base : a - base + n], 31)) for a, n in group], RECORD)
                start = end

    # a range of an archive goes to one task, large archives to several; index rows are
    # small, so the tasks are counted by what they read
    tasks = (selected.agg(F.sum("length")).first()[0] or 0) // (2 * RANGE_BYTES) + 1
    return (selected.select("file", "offset", "length", F.expr(f"offset div {RANGE_BYTES}").alias("part"))
            .repartition(tasks, "file", "part").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInArrow(read, RECORD_SQL))
