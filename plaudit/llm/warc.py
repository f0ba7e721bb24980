"""Web archives (WARC 1.1) that store every payload once.

Payloads are compared by digest: only headers are grouped to find the first record of each
payload, and later ones become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.sources.workspace import land

#: Shorter payloads are stored with every record, as a reference would save nothing.
LEAST_BYTES = 100
#: Files are read whole, so they are kept short.
RECORDS_PER_FILE = 5_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member of less than 16 MiB ends in a zero byte, the highest of its length.
_MEMBER_BYTES = (16 << 20) - 1

RECORD_SCHEMA = "id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string"


def resolve_revisits(records: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """``records`` with ``refers_to``: the smallest id with the same payload, null for that
    record itself, for payloads under LEAST_BYTES and for those that stand alone."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    digest = F.sha2(payload, 256)
    headers = records.select(F.col(id_col).alias("first"), digest.alias("digest"), F.octet_length(payload).alias("size"))
    repeated = headers.where(F.col("size") >= LEAST_BYTES).groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("n"))
    # Written, so that the join can split a payload with very many copies.
    firsts = land(repeated.where("n > 1").select("digest", "first"), "first-records")
    later = F.when(~F.col(id_col).eqNullSafe(F.col("first")), F.col("first"))
    return records.withColumn("digest", digest).join(firsts, "digest", "left").withColumn("refers_to", later)


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str) -> None:
    """Write one record for each row of ``pages`` as gzipped WARC files in the new folder ``path``.

    Of rows with equal payloads the one with the smallest id becomes the response and the
    others revisits of it; rows that repeat this id are responses too. A null payload is
    empty, a null url leaves its header out, other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    resolved = resolve_revisits(rows, "id", "payload").select("id", "url", "refers_to", "digest",
        F.octet_length(F.coalesce("payload", F.lit(""))).alias("size"), F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"value": pa.array([_packed(_record(row, date))], pa.binary())})

    # The text writer ends every row with a separator: the zero byte that ends a gzip member.
    resolved.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _record(row: dict, date: str) -> bytes:
    payload = (row["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_name(row['id'])}>", f"WARC-Date: {date}"]
    if row["url"] is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', row['url'])}")
    lines.append(f"WARC-Payload-Digest: sha256:{row['digest']}")
    if revisit:
        lines += [f"WARC-Refers-To: <{_name(row['refers_to'])}>", f"WARC-Profile: {_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


def _name(record_id: int | None) -> str:
    return f"urn:page:{'' if record_id is None else record_id}"


def _packed(record: bytes) -> bytes:
    """The record as a gzip member, several if it is very long, without the last zero byte."""
    pieces = (record[i : i + _MEMBER_BYTES] for i in range(0, len(record), _MEMBER_BYTES))
    return b"".join(gzip.compress(piece, 4, mtime=0) for piece in pieces)[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``. Length and digest of a response are taken from
    its payload as stored, those of a revisit from its headers."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = list(_parsed(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))))
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return files.mapInArrow(run, RECORD_SCHEMA)


_ARROW = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def _parsed(stream: io.BufferedReader) -> Iterator[dict]:
    while stream.readline():
        head = _headers(stream)
        block = io.BufferedReader(io.BytesIO(stream.read(int(head["content-length"]))))
        stream.read(4)
        block.readline()
        size, payload = int(_headers(block)["content-length"]), block.read()
        number = lambda name: int(text) if (text := head.get(name, "").strip("<>").rpartition(":")[2]) else None
        revisit = head["warc-type"] == "revisit"
        yield {"id": number("warc-record-id"), "record_type": head["warc-type"], "refers_to": number("warc-refers-to"), "url": head.get("warc-target-uri"),
               "payload_bytes": size if revisit else len(payload),
               "payload_digest": head["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()}
