"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames, one per document, followed
by a document index and the seek table of the zstandard seekable format:
compressed size, decompressed size and checksum of every frame.  A reader
takes the table from the end of the file and decompresses only the frames it
needs; ordinary zstandard tools decompress the whole file, as index and table
sit in skippable frames.

Files are written and read through ``pyarrow.fs``, so the folder may be a
shared local path or an object-store or HDFS address that pyarrow can open.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.llm.token_ids import ID_BYTES, pack_ids, word_tokenizer
from rebuy.session import path_join

# Magic numbers of the zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

COMPRESSION_LEVEL = 1

_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_HEADER = struct.Struct("<II")

_MANIFEST_SCHEMA = pa.schema([("file_number", pa.int32()), ("file", pa.string()),
                              ("documents", pa.int64()), ("tokens", pa.int64())])
_DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                              ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableWriter:
    """Appends documents to one open file and ends it with index and table."""

    def __init__(self, sink):
        self._sink, self._entries, self._doc_ids = sink, [], []
        self._compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(ids), _checksum(ids)))
        self._doc_ids.append(doc_id)

    def finish(self) -> None:
        index = json.dumps(self._doc_ids).encode()
        frame = _HEADER.pack(SKIPPABLE_MAGIC, len(index)) + index
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), 0, _checksum(b"")))
        table = b"".join(self._entries) + _FOOTER.pack(len(self._entries), CHECKSUM_FLAG,
                                                      SEEKABLE_MAGIC)
        self._sink.write(_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


def read_frames(source, doc_ids: Collection[int] | None = None
                ) -> Iterator[tuple[int | None, int, int, bytes | None]]:
    """Yields ``(doc_id, start, n_tokens, ids)`` of one open file, in order.

    With ``doc_ids`` only those documents are read, decompressed and yielded.
    Raises ``ValueError`` when the table or a frame does not match.
    """
    size = source.size()
    source.seek(size - _FOOTER.size)
    count, flags, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
        raise ValueError("no seek table with checksums at the end of the file")
    table_bytes = count * _ENTRY.size + _FOOTER.size
    source.seek(size - table_bytes)
    entries = list(_ENTRY.iter_unpack(source.read(count * _ENTRY.size)))
    source.seek(size - table_bytes - _HEADER.size - entries[-1][0] + _HEADER.size)
    names = json.loads(source.read(entries[-1][0] - _HEADER.size))
    decompressor = zstandard.ZstdDecompressor()
    at, start, here = 0, 0, None
    for doc_id, (packed, length, checksum) in zip(names, entries):
        if doc_ids is None or doc_id in doc_ids:
            if here != at:
                source.seek(at)
            ids = decompressor.decompress(source.read(packed), max_output_size=length)
            here = at + packed
            if len(ids) != length or _checksum(ids) != checksum:
                raise ValueError(f"the frame of document {doc_id} is damaged")
            yield doc_id, start, length // ID_BYTES, ids
        at += packed
        start += length // ID_BYTES


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Encodes every document and writes the ids in ascending ``doc_id`` order.

    Files follow each other in that order; ``folder/manifest`` lists them with
    their document and token counts.  A file is listed only by the task attempt
    that finished it, so retried tasks leave nothing double.  Every document
    ends with ``end_id``; a missing text is that id alone.  Documents that
    share an id stay next to each other, by text; a missing id comes first.
    """
    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    end = pack_ids([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.zst"
        tokenizer, documents, tokens, sink = word_tokenizer(vocabulary), 0, 0, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if sink is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = SeekableWriter(sink)
                ids = tokenizer.encode(text.as_py()) + end
                writer.add(doc_id, ids)
                documents += 1
                tokens += len(ids) // ID_BYTES
        if sink is not None:
            writer.finish()
            sink.close()
            yield number, name, documents, tokens

    manifest = ordered.mapInArrow(lambda batches: record_batches(write(batches), _MANIFEST_SCHEMA),
                                  "file_number int, file string, documents bigint, tokens bigint")
    manifest.write.parquet(path_join(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str,
                     doc_ids: Collection[int] | None = None) -> DataFrame:
    """Documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before, over all files.
    ``doc_ids`` restricts reading to those documents' frames.
    """
    manifest = spark.read.parquet(path_join(folder, "manifest"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per file: the running sum and the dealing out stay cheap.
    files = manifest.select("file_number", "file", F.coalesce(
        F.sum("tokens").over(before), F.lit(0)).cast("bigint").alias("first"))
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    for doc_id, start, n_tokens, ids in read_frames(source, wanted):
                        yield doc_id, row["first"] + start, n_tokens, ids

    return files.repartitionByRange(max(1, manifest.count()), "file_number").mapInArrow(
        lambda batches: record_batches(read(batches), _DOCUMENT_SCHEMA),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary")
