"""Packing documents into training windows by solving for length mixes.

All ways to fill a window, or a half, quarter or smaller part of one, with at
most three documents are enumerated over rounded lengths.  A non-negative least
squares fit says how often to use each mix so that the corpus's lengths are used
up.  Every task lays its share of the documents out by these repeat counts, puts
what is left over into the remaining room, longest first, and closes the last
gaps with a small share of documents that may be cut anywhere.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.llm.token_ids import ID_BYTES, pack_ids, word_tokenizer
from rebuy.session import materialize

WINDOW_TOKENS = 4096
# Lengths are rounded up to multiples of a window's 128th part.
STEPS = 128
MIX_DOCUMENTS = 3
# Smallest part of a window that mixes fill, in steps.
LEAST_PART = 4
# One document in so many may be cut anywhere; so may those of two steps or less.
FILLER_SHARE = 8

_PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
_PLACED_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()),
    ("offset", pa.int64())])


class Mix(NamedTuple):
    """Documents of these rounded lengths (in steps), used ``repeats`` times in all."""

    lengths: tuple[int, ...]
    repeats: float


def length_mixes(steps: int = STEPS, most: int = MIX_DOCUMENTS) -> list[tuple[int, ...]]:
    """Every descending tuple of at most ``most`` lengths that fills a part of a window.

    Parts are the window and its halvings down to ``LEAST_PART`` steps.
    """
    found = []

    def extend(chosen: tuple[int, ...], room: int) -> None:
        if not room:
            found.append(chosen)
        elif len(chosen) < most:
            for length in range(min(room, chosen[-1] if chosen else room), 0, -1):
                extend((*chosen, length), room - length)

    part = steps
    while part >= LEAST_PART:
        extend((), part)
        part //= 2
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that makes ``a @ x`` closest to ``b``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    least = 1e-9 * max(1.0, np.abs(a.T @ b).max())
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= least:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                break
            # Go towards the solution until the first value reaches zero.
            share = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x = np.where(used, x + share * (best - x), 0.0)
            used &= x > 1e-12 * max(1.0, x.max())
            x[~used] = 0.0
        x = best
    return x


def plan_mixes(counts: dict[int, int], steps: int = STEPS) -> list[Mix]:
    """Mixes whose repeats use up ``counts`` documents of every rounded length."""
    if not counts:
        return []
    mixes = length_mixes(steps)
    uses = np.zeros((steps + 1, len(mixes)))
    for column, mix in enumerate(mixes):
        for length in mix:
            uses[length, column] += 1
    wanted = np.zeros(steps + 1)
    for length, n in counts.items():
        wanted[length] = n
    # A document left over costs as much room as it is long.
    weights = np.arange(steps + 1.0)
    total = wanted.sum()
    repeats = nonnegative_least_squares(uses * weights[:, None], wanted / total * weights) * total
    return [Mix(mix, float(n)) for mix, n in zip(mixes, repeats) if n > 0]


class _Leftovers:
    """Pieces by length; the longest one that fits a room is found through a bitset."""

    def __init__(self, pieces: list[tuple[int, int]]):
        self._by_length, self._lengths = defaultdict(list), 0
        for length, piece in pieces:
            self._by_length[length].append(piece)
            self._lengths |= 1 << length

    def __bool__(self) -> bool:
        return self._lengths > 0

    def take(self, room: int) -> tuple[int, int] | None:
        length = (self._lengths & ((2 << room) - 1)).bit_length() - 1
        if length < 0:
            return None
        pieces = self._by_length[length]
        piece = pieces.pop()
        if not pieces:
            self._lengths ^= 1 << length
        return length, piece


def lay_out(lengths: list[int], mixes: list[Mix], share: float,
            window: int = WINDOW_TOKENS, steps: int = STEPS) -> list[list[int]]:
    """Places whole pieces: the pieces (by number) of every sequence, in order.

    ``share`` is the part of the corpus that ``lengths`` are; the mixes' repeats
    are scaled by it and rounded.  Pieces that no mix uses go, longest first, where
    they fit, then into sequences of their own.
    """
    step = window // steps
    waiting = defaultdict(list)
    for piece, length in enumerate(lengths):
        waiting[-(-length // step)].append(piece)
    parts = []
    for mix in sorted(mixes, key=lambda m: -m.repeats):
        for _ in range(round(mix.repeats * share)):
            chosen = [waiting[length].pop() for length in mix.lengths if waiting[length]]
            if len(chosen) < len(mix.lengths):
                for piece in chosen:
                    waiting[-(-lengths[piece] // step)].append(piece)
                break
            parts.append((sum(mix.lengths), chosen))
    # From large to small, halved parts follow each other without crossing a window's end.
    parts.sort(key=lambda part: -part[0])
    sequences, filled = [], steps
    for size, chosen in parts:
        if filled == steps:
            sequences.append([])
            filled = 0
        sequences[-1].extend(chosen)
        filled += size
    left = _Leftovers([(lengths[p], p) for pieces in waiting.values() for p in pieces])
    at = 0
    while left:
        if at == len(sequences):
            sequences.append([])
        room = window - sum(lengths[p] for p in sequences[at])
        while (found := left.take(room)) is not None:
            sequences[at].append(found[1])
            room -= found[0]
        at += 1
    return sequences


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int,
                    window: int = WINDOW_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``window`` tokens with their checksums.

    ``start`` counts the document's tokens before a piece.  Only pieces that may be
    cut further carry their ``ids`` (little-endian unsigned 32-bit).
    """
    end, size = pack_ids([end_id]), window * ID_BYTES
    short = 2 * window // STEPS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                for at in range(0, len(ids), size):
                    part = ids[at:at + size]
                    length, start = len(part) // ID_BYTES, at // ID_BYTES
                    filler = length < window and (length <= short or zlib.crc32(
                        f"{doc_id}:{start}".encode()) % FILLER_SHARE == 0)
                    yield (doc_id, start, length, len(ids) // ID_BYTES, zlib.crc32(part),
                           part if filler else None)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: record_batches(cut(batches), _PIECE_SCHEMA),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary")


def fill_gaps(fillers: Iterator[tuple], gaps: list[tuple[int, int]], first_new: int,
              window: int) -> Iterator[tuple]:
    """Cuts ``(doc_id, start, doc_tokens, ids)`` rows to close gaps exactly.

    ``gaps`` are the open sequences and the tokens already in each.  What they do
    not take goes into new sequences, numbered from ``first_new``; the last of
    these is split into sequences of a power of two, which need no padding.
    """
    gaps = sorted(gaps, key=lambda gap: gap[1])  # the widest first
    last, held = first_new - 1, []

    def pieces(row: tuple, sequence: int, offset: int, length: int) -> tuple[tuple, tuple | None]:
        doc_id, start, doc_tokens, ids = row
        part, rest = ids[:length * ID_BYTES], ids[length * ID_BYTES:]
        n = len(part) // ID_BYTES
        return ((doc_id, start, n, doc_tokens, zlib.crc32(part), sequence, offset),
                (doc_id, start + n, doc_tokens, rest) if rest else None)

    held_tokens, at = 0, 0
    for row in fillers:
        while row is not None and at < len(gaps):
            sequence, offset = gaps[at]
            placed, row = pieces(row, sequence, offset, window - offset)
            yield placed
            gaps[at] = sequence, offset + placed[2]
            at += gaps[at][1] == window
        while row is not None:
            # Held back until a whole sequence is there, as the last one is split anew.
            take = min(len(row[3]) // ID_BYTES, window - held_tokens)
            held.append((row[0], row[1], row[2], row[3][:take * ID_BYTES]))
            rest = row[3][take * ID_BYTES:]
            row = (row[0], row[1] + take, row[2], rest) if rest else None
            held_tokens += take
            if held_tokens == window:
                last, offset = last + 1, 0
                for part in held:
                    placed, _ = pieces(part, last, offset, window)
                    yield placed
                    offset += placed[2]
                held, held_tokens = [], 0
    sizes = [1 << bit for bit in range(window.bit_length()) if held_tokens >> bit & 1]
    offset = 0
    for row in held:
        while row is not None:
            placed, row = pieces(row, last + 1, offset, sizes[-1] - offset)
            yield placed
            offset += placed[2]
            if offset == sizes[-1]:
                sizes.pop()
                last, offset = last + 1, 0


def pack_windows(docs: DataFrame, vocabulary: str, end_id: int,
                 window: int = WINDOW_TOKENS) -> DataFrame:
    """Where every part of every document lies in sequences of at most ``window`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids_crc32, sequence_id, offset``.  Each
    document ends with ``end_id``, so an empty or missing text is one token.  Parts
    of a sequence follow each other without gaps from offset 0.  Documents that
    share an id, or have none, are each packed; other columns are left out.
    ``window`` is a power of two of at least 128.
    """
    if window < STEPS or window & (window - 1):
        raise ValueError(f"a window must be a power of two of at least {STEPS} tokens")
    pieces = materialize(document_pieces(docs, vocabulary, end_id, window), "pieces")
    # At most one row for every rounded length.
    counts = {row["steps"]: row["n"] for row in
              pieces.filter("ids IS NULL").groupBy(
                  F.ceil(F.col("length") * STEPS / window).cast("int").alias("steps"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    mixes, total = plan_mixes(counts), sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 40
        whole, fillers = [], iter(())
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for row in rows:
            if row[5] is not None:
                fillers = (r[:2] + (r[3], r[5]) for r in _and_then(row, rows))
                break
            whole.append(row[:5])
        sequences = lay_out([row[2] for row in whole], mixes, len(whole) / max(total, 1), window)
        gaps = []
        for number, sequence in enumerate(sequences, start=first):
            offset = 0
            for piece in sequence:
                yield *whole[piece], number, offset
                offset += whole[piece][2]
            if offset < window:
                gaps.append((number, offset))
        yield from fill_gaps(fillers, gaps, first + len(sequences), window)

    dealt = pieces.repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(
        F.col("ids").isNotNull(), "doc_id", "start", "ids_crc32")
    return dealt.mapInArrow(
        lambda batches: record_batches(place(batches), _PLACED_SCHEMA),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint")


def _and_then(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest
