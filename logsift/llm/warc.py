"""WARC archives: write page captures, read records, and assemble transactions.

A capture is archived as three gzipped records: the request, the response, and a metadata
record with the key of the page and the payload's length.  A payload of at least
``MIN_REVISIT_BYTES`` bytes is stored once, with the capture of the smallest key; the others
become revisit records that refer to it.

``assemble`` joins request, response or revisit, and metadata records through their
``WARC-Concurrent-To`` headers, whichever side names the other, into one row per capture.

Defined cases: a NULL payload is empty.  Captures that repeat a key are archived each on
their own; the first in the table keeps the payload.  Of several requests or metadata
records for one capture the one with the smallest record id is shown, and counted are all.
Requests and metadata without a capture give a row without a response.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm import shard_files
from logsift.llm.tables import staged
from logsift.session import run_dir

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 8 << 20
SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def record(kind: str, record_id: str, uri: str, headers: dict[str, str], content: bytes) -> bytes:
    """One gzipped WARC record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Target-URI": uri, **headers,
             "Content-Length": str(len(content))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + content + b"\r\n\r\n", compresslevel=1, mtime=0)


def record_id(key: object, row: object, part: str) -> str:
    """The same identifier for the same capture, in whichever task it is needed."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{row}/{part}')}>"


def capture_records(row: dict, date: str) -> bytes:
    """The three records of one capture."""
    own, uri = record_id(row["key"], row["row"], "response"), " ".join((row["url"] or "").split())
    parts = urlsplit(uri) if "[" not in uri else urlsplit("")
    dated = {"WARC-Date": date}
    linked = dated | {"WARC-Concurrent-To": own}
    get = f"GET {parts.path or '/'}{'?' + parts.query if parts.query else ''} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    digest = {"WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row["first_row"] is None or (row["first_key"], row["first_row"]) == (row["key"], row["row"]):
        main = record("response", own, uri, dated | digest, http + row["payload"])
    else:
        first = record_id(row["first_key"], row["first_row"], "response")
        main = record("revisit", own, uri, dated | digest | {
            "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": first}, http)
    fields = {"payload-length": len(row["payload"])} | ({} if row["key"] is None else {"key": row["key"]})
    about = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    return record("request", record_id(row["key"], row["row"], "request"), uri,
                  linked | {"Content-Type": "application/http; msgtype=request"}, get.encode()) + main + \
        record("metadata", record_id(row["key"], row["row"], "metadata"), uri,
               linked | {"Content-Type": "application/warc-fields"}, about)


def write_archives(captures: DataFrame, key: str, url: str, payload: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive ``captures`` and return the ``path`` of each file."""
    folder = run_dir(captures.sparkSession, "archives")
    # Stored, because record ids follow from row numbers, which must be the same in both readings.
    marked = staged(captures.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.encode(F.col(payload), "UTF-8") if dict(captures.dtypes)[payload] == "string" else F.col(payload),
                   F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256)), "captures")
    # Stored first, so that a payload shared by very many captures is a join Spark can split.
    first = staged(
        marked.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", F.col("first.key").alias("first_key"), F.col("first.row").alias("first_row")),
        "first-captures")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path = None
        for batch in batches:
            if file is None:
                path, file = shard_files.create(folder, SUFFIX)
            for row in batch.to_pylist():
                file.write(capture_records(row, date))
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": path}])

    return staged(marked.join(first, "digest", "left").mapInArrow(write, "path string"), "archive-files")


def parse(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (names in lower case) and content of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, list[str]] = {}
        name = ""
        while (line := stream.readline().rstrip(b"\r\n")):
            text = line.decode("utf-8", "replace")
            if text[0] in " \t" and name:
                headers[name][-1] += " " + text.strip()
                continue
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers.setdefault(name, []).append(value.strip())
        yield headers, stream.read(int(headers.get("content-length", ["0"])[0]))


def as_row(headers: dict[str, list[str]], content: bytes, with_payload: bool) -> dict:
    """A record in the columns of ``RECORD``."""
    one = lambda name: headers.get(name, [None])[0]
    kind, stated = one("warc-type"), one("warc-payload-digest")
    row = {
        "record_id": one("warc-record-id"), "type": kind, "target_uri": one("warc-target-uri"),
        "concurrent_to": headers.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"),
        "payload_digest": stated and stated.rpartition(":")[2], "payload_bytes": None, "fields": None, "payload": None}
    if kind == "metadata":
        lines = (line.partition(":") for line in content.decode("utf-8", "replace").splitlines())
        row["fields"] = [(name.strip(), value.strip()) for name, colon, value in lines if colon]
    elif kind == "response":
        payload = content.partition(b"\r\n\r\n")[2] if content.startswith(b"HTTP/") else content
        row |= {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload)}
        if with_payload:
            row["payload"] = payload
    return row


def read_records(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives that ``files`` lists by ``path``.

    A response's digest and length are those of the payload as read.  ``with_payload=False``
    leaves the payload itself out, for jobs that only need those.
    """
    schema = pa.schema([
        *((name, pa.string()) for name in ("record_id", "type", "target_uri")),
        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with shard_files.open_file(path) as file, gzip.GzipFile(fileobj=file) as stream:
                rows, size = [], 0
                for headers, content in parse(stream):
                    rows.append(as_row(headers, content, with_payload))
                    size += len(content) if with_payload else 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # One archive to a task; their names alone would look too small to spread.
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORD)


def _smallest(kind: str, *columns: str) -> Column:
    return F.min(F.when(F.col("type") == kind, F.struct("record_id", "target_uri", *columns))).alias(kind)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response``, ``request``, ``metadata``.

    ``records`` is read several times, so pass a stored table.
    """
    captures = records.filter(F.col("type").isin("response", "revisit"))
    others = records.filter(F.col("type").isin("request", "metadata")).drop("payload")
    named = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id"))
    linked = others.withColumn("capture_id", F.explode_outer("concurrent_to")) \
        .unionByName(others.join(named, "record_id").select(*others.columns, "capture_id")) \
        .groupBy("capture_id").agg(
            _smallest("request"), F.min(F.when(F.col("type") == "metadata", F.struct(
                "record_id", "target_uri", F.to_json("fields").alias("json")))).alias("metadata"),
            F.count(F.when(F.col("type") == "request", 1)).alias("n_requests"),
            F.count(F.when(F.col("type") == "metadata", 1)).alias("n_metadata"))
    response = F.struct(*(c for c in captures.columns if c not in ("concurrent_to", "fields")))
    return captures.select(F.col("record_id").alias("capture_id"), response.alias("response")) \
        .join(linked, "capture_id", "full") \
        .withColumn("metadata", F.when(F.col("metadata").isNotNull(), F.struct(
            "metadata.record_id", "metadata.target_uri",
            F.from_json("metadata.json", "map<string,string>").alias("fields"))))
