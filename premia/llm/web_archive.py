"""Web archives (WARC 1.1) compressed record by record, with a Zstandard dictionary in each file.

A file starts with a skippable frame that holds its dictionary, built from the
first records of the file; every record is a frame of its own, so that a reader
can begin at any record.  Small pages compress well, since what they have in
common is in the dictionary.  Pages with equal payloads are stored once: the one
with the smallest page_id as a response, the others as revisits that refer to it.

Spark's text writer moves the compressed records to storage.  Its line separator
is an empty skippable frame, which readers of Zstandard files pass over.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import among, not_among, written
from premia.session import run_dir

#: Bytes of records that a file's dictionary is built from, and its own size at most.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
LEVEL = 3
#: Skippable frames: a start of 16 possible values, then the length of what to skip.
SKIPPABLE, DICTIONARY_FRAME = 0x184D2A50, 0x184D2A5D
EMPTY_FRAME = (SKIPPABLE.to_bytes(4, "little") + bytes(4)).decode()
#: Compressed bytes looked at together when a frame's end is not known, and bytes handed to Spark at once.
READ_BYTES, BATCH_BYTES = 1 << 15, 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SOURCE = "page_id long, url string, html string, payload_bytes long, sha1 string, refers_to long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    """A page's record id: a UUID of version 8 that holds the page_id's 64 bits; the nil UUID for a null."""
    if page_id is None:
        return f"<{uuid.UUID(int=0).urn}>"
    bits = page_id & 2**64 - 1
    return f"<{uuid.UUID(int=(bits >> 32) << 96 | 8 << 76 | 2 << 62 | bits & 2**32 - 1).urn}>"


def page_id(record: str | None) -> int | None:
    """The page_id in a record id."""
    held = uuid.UUID(record[1:-1]).int if record else 0
    bits = held >> 96 << 32 | held & 2**32 - 1
    return None if not held else bits - (bits >> 63 << 64)


def base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def warc_record(row: dict, date: str) -> bytes:
    """A response with the page's html as payload, or a revisit without payload if the row refers to another page."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else (row["html"] or "").encode()
    size = row["payload_bytes"] if revisit else len(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:" + base32(row["sha1"] if revisit else hashlib.sha1(payload).hexdigest()),
        **({"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(row["refers_to"])} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parsed(record: bytes, payloads: bool) -> dict:
    """The fields of ``RECORD``; a response whose payload does not match its digest is an error."""
    lines, _, block = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    http, _, payload = block[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
    if not revisit and base32(hashlib.sha1(payload).hexdigest()) != digest:
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return {"page_id": page_id(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
            "refers_to": page_id(head.get("WARC-Refers-To")), "payload_bytes": int(http.rpartition(b": ")[2]),
            "payload_digest": digest, "payload": payload if payloads and not revisit else None}


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive file: its dictionary, if the records suffice to build one, then each record."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=LEVEL)
    except zstandard.ZstdError:  # too few records have anything in common
        dictionary = None
    if dictionary is not None:
        held = dictionary.as_bytes()
        yield DICTIONARY_FRAME.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held
    writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    yield from map(writer.compress, chain(sample, records))


def decompressed(archive: memoryview) -> Iterator[bytes]:
    """The records of one archive file."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        start = int.from_bytes(archive[at:at + 4], "little")
        if start & ~0xF == SKIPPABLE:
            end = at + 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            if start == DICTIONARY_FRAME:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(archive[at + 8:end])))
            at = end
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(archive[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The pages whose payload a page of smaller page_id holds too, as rows of ``SOURCE`` without html, with its sha256.

    Payloads are equal if their SHA-256 are.  Payloads that more than one page in
    1,000 holds are fewer than 1,000, so these are looked up in every task and
    their pages don't meet in one.
    """
    payload = F.coalesce("html", F.lit(""))
    facts = written(pages.select("page_id", "url", F.octet_length(payload).cast("long").alias("payload_bytes"),
                                 F.sha1(payload.cast("binary")).alias("sha1"), F.sha2(payload.cast("binary"), 256).alias("sha256")),
                    "page-payloads").where(F.col("payload_bytes") >= min_bytes)
    first = facts.groupBy("sha256").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = written(first, "repeated-payloads")
    common = F.col("n") * 1000 > facts.count()
    hot = F.broadcast(first.where(common).select("sha256", "refers_to"))
    rest = facts.join(hot, "sha256", "left_anti").join(first.where(~common).drop("n"), "sha256")
    return facts.join(hot, "sha256").unionByName(rest).where(F.col("page_id") > F.col("refers_to"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archive files in the new folder ``path``.

    A null html is an empty payload, a null url is stored as about:blank.  Equal
    payloads below ``min_bytes`` are all responses, as are repeated rows of the
    page that others refer to.  ``date`` is when the pages were fetched, by
    default now.
    """
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    again = written(revisits(pages, min_bytes), "revisits")
    rows, ids = pages.withColumnRenamed("page_id", "doc_id"), again.select(F.col("page_id").alias("doc_id")).distinct()
    # Other rows may share a revisit's page_id; they are told apart by payload.
    shared = among(rows, ids).withColumn("sha256", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)).join(
        again.select(F.col("page_id").alias("doc_id"), "sha256"), ["doc_id", "sha256"], "left_anti")
    responses = not_among(rows, ids).unionByName(shared.drop("sha256")).withColumnRenamed("doc_id", "page_id")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), 100) for row in batch.slice(start, 100).to_pylist())
        first = next(rows, None)
        if first is not None:
            for frame in compressed(warc_record(row, stamp) for row in chain([first], rows)):
                yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    responses.unionByName(again.drop("sha256"), allowMissingColumns=True).to(
        pages.sparkSession.createDataFrame([], SOURCE).schema).mapInArrow(archive, "frame binary").select(
        F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archive files in ``path``, with the columns of ``RECORD``.

    payload_bytes and payload_digest, a base32 SHA-1, describe the full payload,
    also for revisits; their payload is null, as all are without ``payloads``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (value for batch in batches for value in batch.column(0)):
            found, size = [], 0
            for record in decompressed(memoryview(archive.as_buffer())):
                found.append(parsed(record, payloads))
                size += len(record)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    path = run_dir(spark, "web-archive")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
