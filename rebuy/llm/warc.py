"""Web archives: writing captures as WARC files and assembling them again.

A capture is up to three records: the response (or a revisit, when an equal
payload is stored elsewhere), the request that led to it and metadata.  Request
and metadata name the response in ``WARC-Concurrent-To``; joining on it gives
one nested row a capture.

Files are written and read through ``pyarrow.fs``; a list of the finished files
is kept beside them, so retried tasks leave nothing double.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.session import path_join

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_COMPRESSION_LEVEL = 1
_READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC files carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(capture_id: int, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{capture_id}')}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record(kind: str, identity: str, body: bytes, **fields: str | None) -> bytes:
    """One record as a gzip member; underscores in field names become hyphens."""
    named = {"WARC-Type": kind, "WARC-Record-ID": identity,
             **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
             "Content-Length": str(len(body))}
    head = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in named.items()).encode()
    packer = zlib.compressobj(_COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + head + b"\r\n" + body + _END) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_members(source) -> Iterator[bytes]:
    """Decompressed gzip members of an open file, one record each."""
    unpack, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := source.read(_READ_BYTES)):
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if parts and any(parts):
        raise ValueError("the last record of the file is cut off")


def parse_record(data: bytes) -> tuple:
    """A record's columns, in the order of ``read_records``.

    Size and digest are those of the full payload: computed for a response,
    read from the headers for a revisit, which stores no payload.
    """
    head, _, body = data[:-len(_END)].partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields["warc-type"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    payload, size = body, len(body)
    if kind in ("response", "revisit"):
        http, _, payload = body.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(_fields(http)["content-length"])
        elif payload_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    return (fields["warc-record-id"], kind, fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, size, payload)


def write_archive(captures: DataFrame, folder: str, date: str) -> None:
    """Writes captures ``capture_id, url, payload, request, metadata`` as WARC files.

    Of captures with equal payloads, that with the largest id is stored as
    response and the others as revisits to it.  A missing payload is empty; a
    missing request or metadata text gives no such record.  ``date`` is the
    ``WARC-Date`` of all records.
    """
    sizes = captures.select("capture_id", F.sha1(F.coalesce("payload", F.lit(b""))).alias("sha1"))
    original = sizes.groupBy("sha1").agg(F.max("capture_id").alias("refers_to"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (sizes.join(original, "sha1").filter("capture_id <> refers_to")
                .select("capture_id", "refers_to"))
    stored = (captures.select("capture_id", "url", "payload", "request", "metadata")
              .join(revisits, "capture_id", "left"))

    def records(row: dict) -> Iterator[bytes]:
        payload, own = row["payload"] or b"", record_id(row["capture_id"], "response")
        common = {"WARC_Date": date, "WARC_Target_URI": row["url"]}
        digest = f"sha1:{payload_digest(payload)}"
        http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        if row["refers_to"] is None:
            yield record("response", own, http + payload, WARC_Payload_Digest=digest,
                         Content_Type="application/http;msgtype=response", **common)
        else:
            yield record("revisit", own, http, WARC_Payload_Digest=digest,
                         WARC_Refers_To=record_id(row["refers_to"], "response"),
                         WARC_Profile=SAME_PAYLOAD, **common)
        for kind, mime in (("request", "application/http;msgtype=request"),
                           ("metadata", "application/warc-fields")):
            if row[kind] is not None:
                yield record(kind, record_id(row["capture_id"], kind), row[kind].encode(),
                             WARC_Concurrent_To=own, Content_Type=mime, **common)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        name, sink = f"captures-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                for data in records(dict(zip(batch.schema.names, row))):
                    sink.write(data)
        if sink is not None:
            sink.close()
            yield (name,)

    stored.mapInArrow(lambda batches: record_batches(write(batches), pa.schema(
        [("file", pa.string())])), "file string").write.parquet(path_join(folder, "files"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive folder, one row each, with their payloads."""
    files = spark.read.parquet(path_join(folder, "files"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    yield from map(parse_record, read_members(source))

    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        lambda batches: record_batches(read(batches), _RECORD_SCHEMA),
        "record_id string, record_type string, concurrent_to string, refers_to string, "
        "url string, payload_digest string, payload_bytes bigint, payload binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row a capture: ``record_id, response, request, metadata``.

    ``response`` nests all columns of the response or revisit record, ``request``
    those of its request (null without one) and ``metadata`` is the list of its
    metadata records.  Records whose response is not in the table belong to no
    capture and are left out.  ``records`` is read three times, so pass a written
    table.
    """
    nested = F.struct(*records.columns)
    held = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "record_id", nested.alias("response"))
    joined = held
    for kind in ("request", "metadata"):
        linked = (records.filter((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
                  .groupBy(F.col("concurrent_to").alias("record_id"))
                  .agg((F.min(nested) if kind == "request" else F.collect_list(nested)).alias(kind)))
        joined = joined.join(linked, "record_id", "left")
    return joined.withColumn("metadata", F.coalesce("metadata", F.array()))
