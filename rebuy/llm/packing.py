"""Packing documents into training sequences of a fixed number of tokens.

Documents become pieces of at most ``capacity`` tokens, and pieces are placed
by bounded-space online best fit: a task keeps a fixed number of sequences
open, puts each piece where the least room would be left, and closes the
fullest sequence when a new one has to be opened beyond that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rebuy.llm.batches import record_batches
from rebuy.llm.token_ids import ID_BYTES, pack_ids, word_tokenizer

SEQUENCE_TOKENS = 2048
# Sequences a task keeps open.  More cost little memory and waste less room.
OPEN_SEQUENCES = 4096

_PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document, cut only where longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: ``start`` counts the
    document's tokens before the piece, ``ids`` holds little-endian unsigned
    32-bit ids.  Every document ends with ``end_id``, so an empty or missing
    text is one piece of one token.  Other columns of ``docs`` are left out.
    """
    end, step = pack_ids([end_id]), capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    yield doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, part

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: record_batches(cut(batches), _PIECE_SCHEMA),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary")


class OpenSequences:
    """The open sequences of a task, found by free room through one bitset.

    Bit ``f`` of ``_rooms`` is set while a sequence with ``f`` free tokens is
    open, so the best fit for a piece is the lowest set bit at or above its
    length, and the fullest sequence is the lowest set bit of all.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._rooms, self._open, self._opened = 0, 0, 0
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> int:
        sequences = self._by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self._rooms &= ~(1 << room)
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number for a piece and its offset in that sequence."""
        if not 0 <= length <= self._capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {self._capacity}")
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self._capacity, self._opened
            self._opened += 1
            if self._open >= self._limit:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        left = room - length
        if left:
            self._by_room[left].append(sequence)
            self._rooms |= 1 << left
            self._open += 1
        return sequence, self._capacity - room


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Pieces are dealt evenly over tasks by a hash of their document and piece
    number; each task takes its longest pieces first, so that short ones fill
    the gaps.  Pieces of one sequence follow each other without gaps from
    offset 0.  All other columns pass through; equal pieces are each placed.
    """
    key = F.xxhash64("doc_id", "piece")
    dealt = (pieces.drop("sequence_id", "offset").repartition(key)
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece"))
    schema = StructType(dealt.schema.fields + [StructField("sequence_id", LongType()),
                                               StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return dealt.mapInArrow(place, schema)
