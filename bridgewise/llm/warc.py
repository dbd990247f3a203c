"""Write pages as WARC archives that store equal payloads once, and read them back.

Page headers are grouped by payload digest.  Of pages with equal payloads the one
with the largest id becomes a response record with the payload; the others
become revisit records that refer to it.  The join that tells each page
its original has a stored table on one side and the pages on the other, so that
Spark can split a payload shared by a large part of all pages.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.storage import open_folder, prepared, staged

PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 8 << 20
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _name(page_id: int | None) -> str:
    """A page's record id: made from its own, or unique if it has none."""
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE}{page_id}"


def _address(url: str | None, name: str) -> str:
    """The page's address without characters that would break a header; its record id if it has none."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else name


def record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(["WARC/1.1", *head, "\r\n"]).encode() + block + b"\r\n\r\n", 5, mtime=0)


def page_record(row: dict, written: str) -> bytes:
    """A response, or a revisit with the HTTP header alone, which keeps the payload's length."""
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = _name(row["page_id"])
    fields = {
        "WARC-Record-ID": f"<{name}>", "WARC-Date": written, "WARC-Target-URI": _address(row["url"], name),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response"}
    if row["refers_to"] is None:
        return record("response", fields, http + payload)
    original = {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}{row['refers_to']}>",
                "WARC-Refers-To-Target-URI": _address(row["refers_url"], _name(row["refers_to"]))}
    return record("revisit", fields | original, http)


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The page records of one archive; a response is checked against its digest."""
    stream = gzip.GzipFile(fileobj=file)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        number = lambda name: int(fields[name].strip("<>").removeprefix(PAGE)) if PAGE in fields.get(name, "") else None
        yield {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
               "payload_digest": digest, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
               "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html)`` to archives under ``folder``.

    Returns the staged list of archives, ``(file, n_records)``.  A null html is an
    empty payload.  A page without an id is stored in full, and pages that share an id
    never refer to each other.  Payloads under ``min_bytes`` are always stored in full.  Other
    columns are not read.  A repeated task writes a new file; the list names the
    one that counts.
    """
    spark = prepared(pages.sparkSession)
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    originals = staged(
        pages.where(F.octet_length(html) >= min_bytes).groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original"), "originals")
    known = F.when(F.col("original.page_id") != F.col("page_id"), F.col("original"))
    rows = pages.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", known["page_id"].alias("refers_to"), known["url"].alias("refers_url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
        name = path.rpartition("/")[2]
        store.create_dir(path.rpartition("/")[0], recursive=True)
        n = 0
        with store.open_output_stream(path, compression=None) as out:
            out.write(record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": written, "WARC-Filename": name,
                                          "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(page_record(row, written))
                    n += 1
        if n:
            yield pa.record_batch([pa.array([name]), pa.array([n])], ["file", "n_records"])
        else:
            store.delete_file(path)

    return staged(rows.mapInArrow(write, "file string, n_records long"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """``(page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload)`` of the listed archives.

    The payload of a revisit is null: it is that of the page it refers to.
    """
    spark = prepared(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                store, path = open_folder(f"{folder}/{name}")
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as file:
                    for found in read_records(file):
                        held.append(found)
                        size += len(found["payload"] or b"")
                        if size > READ_BYTES or len(held) == 5000:
                            yield pa.RecordBatch.from_pylist(held, RECORDS)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, RECORDS)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
