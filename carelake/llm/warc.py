"""Web archives: pages written as WARC records, found again through an index.

Every task appends its records to archive files of its own in a shared folder, each record
compressed by itself so that it can be read alone, and returns an index row with the record's
file, offset, length, URL and digest. The index is a table; only it says which files count, so the
files of a task that failed half-way are never read. Records are read back by sorting the selected
index rows and fetching neighbouring records in one byte-range read.

A page whose payload equals another's isn't stored again: it becomes a revisit record that refers
to the page holding the payload. Files go through a file system that both the driver and the
executors reach, such as a mounted folder, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import work_folder
from carelake.sources.storage import Scratch

#: An archive file is closed at this size; one read fetches up to READ_BYTES, gaps included.
FILE_BYTES = 1 << 28
READ_BYTES = 1 << 23
GAP_BYTES = 1 << 16

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000

INDEX = ("page_id long, url string, payload_digest string, record_type string, "
         "path string, offset long, length long")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html, payload_digest and refers_to, the page that holds an equal payload.

    refers_to is NULL for the holder itself (the largest page_id of all with this payload), for
    payloads below REVISIT_BYTES and where no equal page has an id.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"),
                            F.sha1(html.cast("binary")).alias("payload_digest"))
    holders = (digested.where(F.octet_length("html") >= REVISIT_BYTES)
               .groupBy("payload_digest").agg(F.max("page_id").alias("_holder"),
                                              F.count(F.lit(1)).alias("_copies"))
               .where("_copies > 1").drop("_copies"))
    return (digested.join(holders, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("_holder").eqNullSafe(F.col("page_id")),
                                            F.col("_holder")))
            .drop("_holder"))


def _record(row: dict) -> bytes:
    """One record: WARC header, then the stored HTTP response, without its body in a revisit."""
    payload = row["html"].encode("utf-8")
    revisit = row["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}"]
    if row["page_id"] is not None:
        header.append(f"WARC-Record-ID: <urn:page:{row['page_id']}>")
    if row["url"] is not None:
        safe = "".join(f"%{ord(c):02X}" if c <= " " or c in "%\x7f" else c for c in row["url"])
        header.append(f"WARC-Target-URI: {safe}")
    header.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        header += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                   "identical-payload-digest"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row into archive files under `folder`; returns the index.

    `pages` has the columns of `mark_revisits`. Compute the index once, by writing it as a table:
    each time it is computed, the archives are written anew.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                pack = zlib.compressobj(4, wbits=31)
                data = pack.compress(_record(row)) + pack.flush()
                out.write(data)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append({"page_id": row["page_id"], "url": row["url"],
                             "payload_digest": row["payload_digest"], "record_type": kind,
                             "path": name, "offset": at, "length": len(data)})
                at += len(data)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)
        if out is not None:
            out.close()

    columns = pages.select("page_id", "url", "html", "payload_digest", "refers_to")
    return columns.mapInArrow(write, INDEX)


_INDEX_ARROW = pa.schema(
    [(n, pa.string() if t == "string" else pa.int64())
     for n, t in (c.strip().split(" ") for c in INDEX.split(","))])
_RECORD_ARROW = pa.schema(
    [(n, pa.string() if t == "string" else pa.int64())
     for n, t in (c.strip().split(" ") for c in RECORD.split(","))])


def read_record(data: bytes) -> dict:
    """The fields of one record; a revisit has no payload but its size and digest.

    A payload that differs from the size or digest in its record's headers is an error.
    """
    plain = zlib.decompress(data, wbits=31)
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page_id, refers_to = (fields.get(name) and int(fields[name][len("<urn:page:"):-1])
                          for name in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields.get('WARC-Record-ID')}")
    url = fields.get("WARC-Target-URI")
    return {"page_id": page_id, "record_type": fields["WARC-Type"],
            "refers_to": refers_to, "payload_bytes": size, "payload_digest": digest,
            "url": None if url is None else unquote(url),
            "payload": payload.decode() if fields["WARC-Type"] == "response" else None}


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name, with their payloads.

    Index rows are dealt out by stretches of a file and sorted, so that each task reads its
    records in order and fetches neighbours together.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            for path, start, size, records in _ranges(batch):
                with store.open_input_file(f"{root}/{path}") as file:
                    data = file.read_at(size, start)
                yield pa.RecordBatch.from_pylist(
                    [read_record(data[at - start:at - start + n]) for at, n in records],
                    schema=_RECORD_ARROW)

    stretch = F.floor(F.col("offset") / READ_BYTES)
    total = index.agg(F.sum("length").alias("n")).first()["n"] or 0
    return (index.select("path", "offset", "length")
            .repartition(1 + total // READ_BYTES, "path", stretch)
            .sortWithinPartitions("path", "offset").mapInArrow(read, RECORD))


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Neighbouring records of one file joined into reads of a bounded size."""
    path, start, end, records = None, 0, 0, []
    for name, at, size in zip(*(c.to_pylist() for c in batch.columns)):
        if records and (name != path or at > end + GAP_BYTES or at + size > start + READ_BYTES):
            yield path, start, end - start, records
            records = []
        if not records:
            path, start = name, at
        records.append((at, size))
        end = at + size
    if records:
        yield path, start, end - start, records


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages under the shared folder, then read every record back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to as the archives
    hold them. A NULL html is an empty payload.
    """
    spark = pages.sparkSession
    folder = os.path.join(work_folder(spark, "archives"), uuid.uuid4().hex)
    index = Scratch(spark).keep(write_archives(mark_revisits(pages), folder), "index")
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
