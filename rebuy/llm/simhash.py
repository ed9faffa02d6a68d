"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents whose fingerprints differ in few bits are linked, and each document
gets the smallest document id it can reach over links.  Only distinct
fingerprints are compared, so a group of exact copies costs one row.

Two fingerprints that differ in at most ``d`` bits agree on at least two of
``d + 2`` blocks of bits, so equal pairs of blocks bring every link together.
There, each fingerprint's Hamming distances to a table of reference
fingerprints rule out most pairs: distances to the same reference can differ
by no more than the distance of the pair.  Only survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.llm.components import connected_components
from rebuy.session import materialize

HASH_SEED = 42
FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Reference fingerprints of the distance table.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(16)], dtype=np.uint64)

# Shingles whose bits are counted at once.
_CHUNK = 1 << 16
_PRINT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    A bit is 1 if it is set in over half of the hashes of the text's word
    shingles, repeats included.  A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", total)
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, total, _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield doc_id, simhash(text.as_py(), shingle_words)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: record_batches(of(batches), _PRINT_SCHEMA),
        "doc_id bigint, fingerprint bigint")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks of every pair of ``max_distance + 2`` nearly equal blocks."""
    edges = np.linspace(0, FINGERPRINT_BITS, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def spanning_links(keys: np.ndarray, prints: np.ndarray, max_distance: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints with equal keys.

    ``keys`` must be grouped, with the distance to the first pivot ascending
    inside a key.  Returns positions of linked pairs.  A pair already connected
    by earlier links is skipped, so a key gives fewer links than rows.
    """
    count = len(keys)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    near = table[:, 0]
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    starts, group = np.flatnonzero(new_key), np.cumsum(new_key) - 1
    root = np.arange(count)

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    left, right, rows, step = [], [], np.arange(count), 0
    while True:
        step += 1
        rows = rows[rows + step < count]
        rows = rows[(group[rows + step] == group[rows])
                    & (near[rows + step] - near[rows] <= max_distance)]
        if not rows.size:
            break
        a = rows[root[rows] != root[rows + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= max_distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_distance]
        for i in a.tolist():
            x, y = top(i), top(i + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                left.append(i)
                right.append(i + step)
        while a.size and (root[root] != root).any():
            root = root[root]
        if step % 64 == 0:  # rows of a key that is connected throughout are done
            split = np.minimum.reduceat(root, starts) != np.maximum.reduceat(root, starts)
            rows = rows[split[group[rows]]]
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints are close.

    ``prints`` has one row a distinct fingerprint: ``node, fingerprint``.  The
    links connect every pair that differs in at most ``max_distance`` bits,
    directly or over other such links.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint")
                      for m in block_masks(max_distance)])
    pivot = F.lit(int(PIVOTS[:1].view(np.int64)[0])).cast("bigint")
    keyed = (prints.select("node", "fingerprint", F.explode(masks).alias("mask"))
             .select(F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias("key"),
                     F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)).alias("near"),
                     "fingerprint", "node")
             .repartition("key").sortWithinPartitions("key", "near"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in (0, 2, 3)])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1])  # the last key may go on
            held = rows[:, last:]
            if last:
                yield pairs(rows[:, :last])
        if held is not None:
            yield pairs(held)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        a, b = spanning_links(rows[0], rows[1].view(np.uint64), max_distance)
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["a", "b"])

    return keyed.mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Missing and wordless texts share fingerprint 0
    and are linked like any others; an empty table gives an empty result, and
    further columns of ``docs`` are left out.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = close_links(distinct.filter("node IS NOT NULL"), max_distance)
    components = connected_components(links)
    groups = (distinct.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Documents without near duplicates: one row of each group stays.

    It is one with the smallest ``doc_id``; a row without ``doc_id`` stays only if
    its whole group has none.  Rows are told apart even where their ids repeat.
    """
    # Written, so that a repeated task cannot number the rows anew.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"),
                                   shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id")
            .join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
