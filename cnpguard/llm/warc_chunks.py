"""Write and read WARC archives through a table of payload chunks.

No step holds a payload as one value once it is cut: a record is a run of rows
(record, chunk number, bytes), and its SHA-1 digest is carried from chunk to chunk. In
the archive a payload is stored with HTTP chunked transfer encoding, one chunk per line
of Spark's text format with CRLF line ends, so archives are written and read by Spark
itself, on any file system it knows, with its commit protocol and retries.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cnpguard.sources.tables import output_path, read_table, write_and_reload

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1000
CRLF = "\r\n"
HTTP_HEAD = ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8")

CHUNK_COLUMNS = "record long, id string, uri string, chunk int, data binary, bytes long, digest string, last boolean"
ARCHIVE_COLUMNS = ("id string, record_type string, refers_to string, uri string, chunk int, data binary, bytes long, "
                   "digest string, last boolean")


def chunk_table(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of payloads, written to shared storage.

    ``records`` has the columns id, uri and payload (binary). ``bytes`` and ``digest``
    cover the payload up to and including the chunk; ``last`` marks the final one. Each
    input row becomes its own record, also when ids repeat. Null payloads are empty ones.
    """
    payload = F.coalesce("payload", F.lit(b""))
    size = F.octet_length("payload")
    at = F.posexplode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes)))
    rows = records.select("id", "uri", payload.alias("payload")).withColumn(
        "record", F.monotonically_increasing_id()).select("record", "id", "uri", "payload", size.alias("size"), at).select(
        "record", "id", "uri", F.col("pos").alias("chunk"),
        F.substring(F.col("payload"), F.col("col") + 1, F.lit(chunk_bytes)).alias("data"),
        (F.col("col") + chunk_bytes >= F.col("size")).alias("last"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, total = hashlib.sha1(), 0
        for batch in batches:
            totals, hexes = [], []
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"].to_pylist(), strict=True):
                if chunk == 0:
                    running, total = hashlib.sha1(), 0
                running.update(data)
                total += len(data)
                totals.append(total)
                hexes.append(running.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["record"], batch["id"], batch["uri"], batch["chunk"], batch["data"], pa.array(totals, pa.int64()),
                 pa.array(hexes, pa.string()), batch["last"]],
                names=["record", "id", "uri", "chunk", "data", "bytes", "digest", "last"])

    return write_and_reload(rows.mapInArrow(digests, CHUNK_COLUMNS), "warc_chunks")


def find_revisits(chunks: DataFrame, order: F.Column, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One row per record with its type and, for revisits, the id of the response it repeats.

    Of equal payloads with at least ``min_bytes``, the record with the greatest ``order``
    is the response. That record is found by a partially aggregated maximum, so a payload
    that a third of all records share stays spread over the tasks.
    """
    ends = chunks.where("last").select("record", "id", "uri", "bytes", "digest", order.alias("place"))
    first = ends.where(F.col("bytes") >= min_bytes).groupBy(F.col("digest").alias("of"), F.col("bytes").alias("size")).agg(
        F.max(F.struct(F.col("place").alias("place"), F.col("record").alias("record"), F.col("id").alias("id"))).alias("first"))
    joined = ends.join(first, (F.col("digest") == F.col("of")) & (F.col("bytes") == F.col("size")), "left")
    repeats = F.col("first").isNotNull() & (F.col("first.record") != F.col("record"))
    return joined.select(
        "record", "id", "uri", "bytes", "digest", F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        F.when(repeats, F.col("first.id")).alias("refers_to"))


def _header_safe(value: F.Column) -> F.Column:
    """Header values hold no line breaks or other control characters."""
    return F.regexp_replace(value, r"[\x00-\x1F\x7F]", " ")


def _head(chunk_bytes: int, captured: str) -> F.Column:
    """The lines before a record's payload, joined by CRLF; revisits carry the HTTP head only."""
    revisit = F.col("record_type") == "revisit"
    full, rest = F.floor(F.col("bytes") / chunk_bytes), F.col("bytes") % chunk_bytes
    http = F.concat_ws(CRLF, *[F.lit(x) for x in HTTP_HEAD],
                       F.when(revisit, F.concat(F.lit("Content-Length: "), F.col("bytes")))
                       .otherwise(F.lit("Transfer-Encoding: chunked")))
    # Every chunk adds its hexadecimal length and two line ends; the body ends with a chunk of length 0.
    framing = full * (len(f"{chunk_bytes:x}") + 4) + F.when(rest > 0, F.length(F.hex(rest)) + 4).otherwise(0) + 5
    body = F.when(revisit, F.lit(0)).otherwise(F.col("bytes") + framing)
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce("id", F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured}"), F.concat(F.lit("WARC-Target-URI: "), _header_safe(F.col("uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:record:"), F.col("refers_to"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + 4 + body).cast("long")),
        F.lit(""), http, F.lit(""))


def write_archives(chunks: DataFrame, records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES,
                   captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write gzipped WARC files to ``path``: one per task, every record whole and in chunk order.

    Head and payload rows of a record meet by one shuffle on the record number, and a
    running window passes the record type to the payload rows, so the payloads of
    revisits are left out without a second pass.
    """
    heads = records.select("record", F.lit(-1).alias("chunk"), "record_type", _head(chunk_bytes, captured).alias("line"))
    text = F.concat(F.lower(F.hex(F.octet_length("data"))).cast("binary"), F.lit(CRLF).cast("binary"), F.col("data"))
    end = F.when(F.col("last"), F.lit("0" + 4 * CRLF))
    body = chunks.select(
        "record", "chunk", F.lit(None).cast("string").alias("record_type"),
        F.when(F.octet_length("data") == 0, F.lit(b"")).otherwise(F.concat(text, F.lit(CRLF).cast("binary"))).alias("part"),
        F.coalesce(end, F.lit("")).alias("end")).select(
        "record", "chunk", "record_type", F.concat("part", F.col("end").cast("binary")).alias("line"))
    # Each row is written with a CRLF behind it, so that one is cut off here.
    body = body.withColumn("line", F.substring(F.col("line"), F.lit(1), F.octet_length("line") - 2))
    rows = heads.withColumn("line", F.col("line").cast("binary")).unionByName(body)
    kind = F.first("record_type", ignorenulls=True).over(
        Window.partitionBy("record").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tail = F.when((F.col("kind") == "revisit") & (F.col("chunk") == -1), F.lit(CRLF + CRLF)).otherwise(F.lit(""))
    lines = rows.withColumn("kind", kind).where("kind = 'response' OR chunk = -1").select(
        F.concat("line", tail.cast("binary")).cast("string").alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", CRLF).text(path)


class _Record:
    """State of the record whose lines are being read."""

    def __init__(self) -> None:
        self.head: dict[str, str] = {}
        self.http: dict[str, str] = {}
        self.section = "warc"
        self.left = 0
        self.chunk = 0
        self.bytes = 0
        self.sha1 = hashlib.sha1()
        self.pending: bytes | None = None


def _urn(value: str | None) -> str | None:
    match = re.fullmatch(r"<urn:record:(.*)>", value or "")
    return match[1] if match else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of all records in the WARC files under ``path`` (see ``ARCHIVE_COLUMNS``).

    Lines are read in file order, and a payload chunk may itself span several lines, so
    memory holds one chunk at a time. A revisit gives a single row whose size and digest
    are those of the full payload, from its headers.
    """
    lines = spark.read.option("lineSep", CRLF).text(path).select(F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = _Record()
        names = [c.split()[0] for c in ARCHIVE_COLUMNS.split(", ")]
        types = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

        def row(data: bytes, size: int, digest: str, last: bool) -> tuple:
            return (_urn(r.head.get("warc-record-id")), r.head.get("warc-type"), _urn(r.head.get("warc-refers-to")),
                    r.head.get("warc-target-uri"), r.chunk, data, size, digest, last)

        def feed(line: bytes) -> Iterator[tuple]:
            nonlocal r
            if r.section == "data":
                r.pending = line if r.pending is None else r.pending + b"\r\n" + line
                if len(r.pending) < r.left:
                    return
                if r.bytes or r.chunk:
                    yield r.held
                    r.chunk += 1
                r.sha1.update(r.pending)
                r.bytes += len(r.pending)
                r.held = row(r.pending, r.bytes, r.sha1.hexdigest(), False)
                r.pending, r.section = None, "size"
            elif r.section == "size":
                r.left = int(line, 16)
                if r.left:
                    r.section = "data"
                else:
                    yield (*(r.held if r.bytes else row(b"", 0, r.sha1.hexdigest(), False))[:-1], True)
                    r = _Record()
            elif not line:
                if r.section == "warc" and r.head:
                    r.section = "http"
                elif r.section == "http":
                    if r.head["warc-type"] == "revisit":
                        yield row(b"", int(r.http["content-length"]),
                                  r.head["warc-payload-digest"].removeprefix("sha1:"), True)
                        r = _Record()
                    else:
                        r.section = "size"
            else:
                name, colon, value = line.decode("utf-8", "replace").partition(": ")
                if colon:
                    (r.head if r.section == "warc" else r.http)[name.lower()] = value

        for batch in batches:
            out = [x for line in batch["line"].to_pylist() for x in feed(line)]
            columns = zip(*out, strict=True) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return lines.mapInArrow(parse, ARCHIVE_COLUMNS)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and report each record as read."""
    pages = read_table(spark, source_dir, "pages")
    records = pages.select(F.col("page_id").cast("string").alias("id"), F.col("url").alias("uri"),
                           F.encode("html", "UTF-8").alias("payload"))
    chunks = chunk_table(records)
    path = output_path(spark, f"runs/warc-{uuid.uuid4().hex}")
    write_archives(chunks, find_revisits(chunks, F.col("id").cast("long")), path)
    return read_archives(spark, path).where("last").select(
        F.expr("try_cast(id AS long)").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
