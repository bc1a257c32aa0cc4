"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a ``filedesc:`` record that names the format version;
the version decides which fields the header line of each record has.  The
last field is always the length of what follows.  Records are read by these
declared lengths, never by searching for the next header.

Archives are read and written by Spark, so they can lie in any store that it
reaches.  One archive file is read as a whole by a task: keep them to some
hundred megabytes, as archive writers usually do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import apart, map_batches

# Header fields by major version; the version block names the same fields.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file",
           "length"),
}
_RECORD = pa.schema([
    ("record_id", pa.string()), ("kind", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
    ("date", pa.string()), ("content_type", pa.string()), ("http", pa.binary()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_RECORD_SQL = ("record_id string, kind string, uri string, ip string, date string, "
               "content_type string, http binary, payload binary, payload_bytes bigint, "
               "payload_digest string")
MAX_RECORDS_PER_FILE = 200_000
EARLIEST = "00000101000000"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    packed = content[:2] == b"\x1f\x8b"
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if packed else io.BytesIO(content)


def read_arc(content: bytes, name: str) -> Iterator[dict]:
    """The records of one ARC file (plain or gzipped) as WARC fields.

    A record's identifier is derived from the archive's name and the record's
    position, so converting an archive again gives the same identifiers.
    """
    file, fields, number = _opened(content), ARC_FIELDS[b"1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        parts = line.strip().split(b" ")
        if parts[0].startswith(b"filedesc:"):
            # The version block's own header has the five fields of version 1.
            block = file.read(int(parts[-1]))
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            kind, http, payload = "warcinfo", b"", block
            values = dict(zip(ARC_FIELDS[b"1"], parts[:1] + parts[-4:]))
        else:
            # Addresses written with spaces leave surplus parts at the front.
            surplus = len(parts) - len(fields) + 1
            if surplus < 1:
                raise ValueError(f"{name}: record {number} lacks header fields")
            values = dict(zip(fields, [b" ".join(parts[:surplus]), *parts[surplus:]]))
            block = file.read(int(values["length"]))
            if len(block) != int(values["length"]):
                raise ValueError(f"{name}: record {number} is cut short")
            kind, http, payload = "resource", b"", block
            if block.startswith(b"HTTP/"):
                http, gap, payload = block.partition(b"\r\n\r\n")
                kind, http = "response", http + gap
        # Shorter dates mean the start of the time that they name.
        when = values["date"].decode()
        when += EARLIEST[len(when):]
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}>",
            "kind": kind, "uri": values["url"].decode("utf-8", "replace"),
            "ip": values["ip"].decode(),
            "date": f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z",
            "content_type": ("application/http; msgtype=response" if kind == "response" else
                             "application/warc-fields" if kind == "warcinfo" else
                             values["type"].decode()),
            "http": http, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload)}
        number += 1


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` payload bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def arc_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files under ``path``, with fields as WARC has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for name, content in zip(*batch.columns):
                    for row in read_arc(content.as_py(), name.as_py().rpartition("/")[2]):
                        yield row if payloads else row | {"payload": None}
        return _batches(rows(), _RECORD, 1 << 23)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return map_batches(files.select("path", "content"), run, _RECORD_SQL)


def mark_revisits(records: DataFrame, digests: DataFrame, order: Column) -> DataFrame:
    """Turn responses whose payload another response holds into revisits of it.

    ``digests`` are the same records without payloads.  Of equal payloads the
    record last by ``order`` (then by identifier) keeps its payload.  Only
    one small row per distinct payload is joined to the records.
    """
    keys = ["payload_digest", "payload_bytes"]
    kept = digests.where("kind = 'response'").groupBy(*keys).agg(
        F.max(F.struct(order.alias("order"), "record_id"))["record_id"].alias("kept_id"))
    again = (F.col("kind") == "response") & (F.col("kept_id") != F.col("record_id"))
    return records.join(apart(kept), keys, "left").withColumns({
        "refers_to": F.when(again, F.col("kept_id")),
        "kind": F.when(again, "revisit").otherwise(F.col("kind")),
        "payload": F.when(~F.coalesce(again, F.lit(False)), F.col("payload"))}).drop("kept_id")


def write_warc(records: DataFrame, path: str, compression: str = "gzip",
               max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write records as WARC 1.0 files into a new folder.

    Spark's text writer puts out the bytes as they are, whatever the payload
    holds, and ends each record with the two line breaks that the format asks
    for.  Compression covers a file as a whole.
    """
    payload = F.coalesce("payload", F.lit(b""))
    length = F.octet_length(F.col("http")) + F.octet_length(payload)
    fields = [("WARC-Type", F.col("kind")), ("WARC-Record-ID", F.col("record_id")),
              ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("uri")),
              ("WARC-IP-Address", F.col("ip")), ("WARC-Refers-To", F.col("refers_to")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
              ("Content-Type", F.col("content_type")), ("Content-Length", length.cast("string"))]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[
        F.when(value.isNotNull() & (value != ""), F.concat(F.lit(f"{name}: "), value))
        for name, value in fields])
    block = F.concat(F.col("http"), payload).cast("string")
    (records.select(F.concat(lines, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", compression)
     .option("maxRecordsPerFile", max_records_per_file).text(path))


def read_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file: identifiers, HTTP header and full-payload facts.

    Payloads are digested as read.  A revisit has none; its length is the one
    that the HTTP header gives and its digest the one that the record gives.
    """
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start where the one before it ends")
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        http, payload = "", block
        if head["content-type"].startswith("application/http"):
            first, gap, payload = block.partition(b"\r\n\r\n")
            http = (first + gap).decode("latin-1")
        size, digest = len(payload), payload_digest(payload)
        if head["warc-type"] == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            size = next((int(h.split(":")[1]) for h in http.split("\r\n")
                         if h.lower().startswith("content-length:")), None)
        yield {"record_id": head["warc-record-id"], "kind": head["warc-type"],
               "uri": head.get("warc-target-uri"), "date": head["warc-date"], "http": http,
               "refers_to": head.get("warc-refers-to"), "payload_bytes": size,
               "payload_digest": digest}


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files under ``path`` hold, a row per record, without payloads."""
    names = ("record_id", "kind", "uri", "date", "http", "refers_to", "payload_bytes",
             "payload_digest")
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for content in batch.column(0)
                for row in read_warc(content.as_py()))
        return _batches(rows, schema, 1 << 22)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return map_batches(files.select("content"), run, ", ".join(
        f"{n} {'bigint' if n == 'payload_bytes' else 'string'}" for n in names))


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column) -> None:
    """Convert the ARC files under ``arc_path`` to WARC files in a new folder.

    Responses with equal payloads become revisits of the last one by
    ``order``, an expression over the record's fields such as ``date``.
    """
    write_warc(mark_revisits(arc_records(spark, arc_path),
                             arc_records(spark, arc_path, payloads=False), order), warc_path)
