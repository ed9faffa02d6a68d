"""Removing lines that repeat an earlier line, exactly or nearly.

Lines are sets of word shingles, and a line goes when an earlier line of the
corpus has a Jaccard similarity of at least the threshold.  The join is exact:
a line's shingles are ordered from rare to frequent, and two similar lines must
share one of the first few, so only those are joined.  Pairs whose sizes, shared
positions or parity bits rule out the threshold are dropped, the rest is
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Hashed word counts that order the shingles: a shingle is as frequent as its
# rarest word at most.
COUNT_BUCKETS = 1 << 16
# Bits of the filters that let shared shingles and the texts of candidate lines
# through: 8 MB at any input size.
FILTER_BITS = 1 << 26
# A line's shingles set its parity bits, which are kept as 64-bit words.
PARITY_WORDS = 4

_SEED = 42
_KEPT_WORDS = 400_000
_KEPT_LINES = 500_000

# A shingle's number: its rarity class, then its hash.  Lines are sorted
# together by line number, class and hash, so the three share 64 bits.
_LINE_BITS, _CLASS_BITS = 16, 5
_HASH_BITS = 64 - _LINE_BITS - _CLASS_BITS
_GROUP_LINES, _GROUP_WORDS = 1 << _LINE_BITS, 1 << 19

_PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]
_LINE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("line_id", pa.int64()),
                          ("size", pa.int32()), *((p, pa.int64()) for p in _PARITY),
                          ("prefix", pa.list_(pa.int64()))])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_words(text: bytes | None) -> Iterator[tuple[int, list[bytes]]]:
    """Number and lower-cased words of each line that has words."""
    for number, line in enumerate((text or b"").lower().split(b"\n")):
        words = line.split()
        if words:
            yield number, words


def shingles(words: list[bytes]) -> set[int]:
    """64-bit hashes of a line's distinct shingles; a short line is one shingle."""
    starts = range(max(1, len(words) - SHINGLE_WORDS + 1))
    return {_signed(xxhash.xxh64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS]), _SEED))
            for i in starts}


def line_id(words: list[bytes]) -> int:
    return _signed(xxhash.xxh64_intdigest(b" ".join(words), _SEED))


class _WordHashes(dict):
    """Packed hashes of the words a task has met; starts afresh when full."""

    def __missing__(self, word: bytes) -> bytes:
        value = xxhash.xxh64_intdigest(word, _SEED).to_bytes(8, "little")
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = value
        return value


def least_overlap(size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Shared shingles that two sets of these sizes need at least."""
    return np.ceil(similarity / (1 + similarity) * (size_a + size_b) - 1e-9)


def shingle_sets(lines: list[list[bytes]], hashes: dict, rarity: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle numbers of lines, rare ones first, and each one's line.

    A line with fewer words than a shingle is one shingle.
    """
    counts = np.array([len(w) for w in lines])
    words = np.frombuffer(b"".join(hashes[w] for line in lines for w in line), "<u8")
    classes = rarity[words % COUNT_BUCKETS]
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(lines)), counts)
    places = np.arange(len(words))
    short = counts < SHINGLE_WORDS
    # A shingle starts at every word with enough words after it, and at the
    # first word of a short line.
    starts = places[(places + SHINGLE_WORDS <= ends[owner])
                    | (short[owner] & (places == (ends - counts)[owner]))]
    mixed = np.zeros(len(starts), np.uint64)
    rare = np.full(len(starts), 31, np.uint64)
    for k in range(SHINGLE_WORDS):
        at = starts + k
        inside = at < ends[owner[starts]]
        at = np.where(inside, at, 0)
        mixed = (mixed ^ np.where(inside, words[at], np.uint64(k))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        rare = np.where(inside, np.minimum(rare, classes[at]), rare)
    number = (rare << np.uint64(_HASH_BITS)) | (mixed >> np.uint64(64 - _HASH_BITS))
    line = owner[starts].astype(np.uint64) << np.uint64(64 - _LINE_BITS)
    sets = np.unique(line | number)
    return sets & np.uint64((1 << (64 - _LINE_BITS)) - 1), (sets >> np.uint64(64 - _LINE_BITS)
                                                            ).astype(np.int64)


def _word_rarity(docs: DataFrame) -> np.ndarray:
    """Rarity class (rounded log2 of the count) of every hashed word bucket."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("w"))
    counts = (words.groupBy(F.pmod(F.xxhash64("w"), F.lit(COUNT_BUCKETS)).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    classes = np.zeros(COUNT_BUCKETS, np.uint64)
    for row in counts:
        classes[row["bucket"]] = min(31, row["n"].bit_length())
    return classes


def _lines(docs: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Every line with words: its place, identity, set size and first shingles.

    A line that its task has already seen carries no shingles, so a frequent
    line enters the join once a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def described(lines: list[tuple], hashes: _WordHashes) -> Iterator[tuple]:
        new = [i for i, line in enumerate(lines) if line[3] is not None]
        found = {}
        if new:
            sets, owner = shingle_sets([lines[i][3] for i in new], hashes, shared.value)
            bounds = np.searchsorted(owner, np.arange(len(new) + 1)).tolist()
            signed = sets.view(np.int64)
            # A bit is set if an odd number of shingles falls on it.
            bit, word = np.uint64(1) << (sets & np.uint64(63)), sets >> np.uint64(6)
            parity = [np.bitwise_xor.reduceat(
                np.where(word % np.uint64(PARITY_WORDS) == k, bit, np.uint64(0)), bounds[:-1]
            ).view(np.int64).tolist() for k in range(PARITY_WORDS)]
            for k, i in enumerate(new):
                size = bounds[k + 1] - bounds[k]
                first = size - int(np.ceil(similarity * size - 1e-9)) + 1
                found[i] = (size, *(p[k] for p in parity),
                            signed[bounds[k]:bounds[k] + first].tolist())
        for i, (doc_id, number, identity, _) in enumerate(lines):
            yield doc_id, number, identity, *found.get(i, (None,) * (PARITY_WORDS + 2))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hashes, seen, held, words_held = _WordHashes(), set(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, words in line_words(text.as_py()):
                    identity = line_id(words)
                    known = identity in seen
                    if not known:
                        if len(seen) >= _KEPT_LINES:
                            seen.clear()
                        seen.add(identity)
                        words_held += len(words)
                    held.append((doc_id, number, identity, None if known else words))
                    if len(held) == _GROUP_LINES or words_held >= _GROUP_WORDS:
                        yield from described(held, hashes)
                        held, words_held = [], 0
        yield from described(held, hashes)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: record_batches(read(batches), _LINE_SCHEMA),
        "doc_id bigint, line int, line_id bigint, size int, "
        + "".join(f"{p} bigint, " for p in _PARITY) + "prefix array<bigint>")


def _bit_filter(numbers: DataFrame) -> bytes:
    """A bit for every number (modulo ``FILTER_BITS``) in the table's only column."""
    slot = F.pmod(numbers.columns[0], F.lit(FILTER_BITS)) + 1
    parts = (numbers.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1).tobytes()


def shared_shingles(lines: DataFrame, first: DataFrame) -> DataFrame:
    """A row for each of a line's first shingles that other lines may have as well.

    Most shingles occur in one line only.  They are found by counting the shingles
    alone, and a bit filter keeps them out of everything that follows.
    """
    described = lines.filter("prefix IS NOT NULL").select("line_id", "size", *_PARITY, "prefix")
    repeated = (described.select("line_id", F.explode("prefix").alias("key")).groupBy("key")
                .agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("a != b"))
    wanted = lines.sparkSession.sparkContext.broadcast(_bit_filter(repeated.select("key")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            prefixes = batch.column(batch.num_columns - 1)
            keys = prefixes.flatten().to_numpy()
            counts = prefixes.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(counts)), counts)
            places = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            before = np.where(places > 0, np.roll(keys, 1), 0)
            at = keys % FILTER_BITS
            kept = np.flatnonzero(bits[at >> 3] >> (at & 7) & 1)
            rows = [c.take(pa.array(owner[kept])) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*rows, pa.array(keys[kept]), pa.array(places[kept], pa.int32()), pa.array(before[kept])],
                names=[*batch.schema.names[:-1], "key", "place", "before"])

    schema = ("line_id bigint, size int, " + "".join(f"{p} bigint, " for p in _PARITY)
              + "key bigint, place int, before bigint")
    return described.mapInArrow(pick, schema).join(first, "line_id")


def earlier_candidates(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                       places: np.ndarray, parity: np.ndarray, before: np.ndarray,
                       asked: np.ndarray, similarity: float, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an earlier line and a line asked for that sizes and places allow.

    Rows are grouped by shingle, in corpus order inside a group; ``starts`` is
    where each row's group starts.  Unless ``every`` is set, a line gets only the
    nearest such line before it in each group, which keeps a group of many near
    copies as cheap as its rows.

    After a shared shingle at places ``p`` and ``q``, the overlap is at most the
    shorter remainder.  Sets differ in at least as many shingles as their parity
    bits do.  Lines that also share the shingle ``before`` this one meet in that
    one's group as well, so the pair is left to it.
    """
    none = np.array([], dtype=np.int64)
    left, right, rows, step = [none], [none], np.flatnonzero(asked), 0
    while rows.size:
        step += 1
        rows = rows[rows - step >= starts[rows]]
        other = rows - step
        most = np.minimum(sizes[rows] - places[rows], sizes[other] - places[other])
        least = least_overlap(sizes[rows], sizes[other], similarity)
        fits = (most >= least) & (np.bitwise_count(parity[:, rows] ^ parity[:, other]).sum(axis=0)
                                  <= sizes[rows] + sizes[other] - 2 * least)
        new = fits & ((before[rows] != before[other]) | (places[rows] == 0) | (places[other] == 0))
        left.append(ids[other[new]])
        right.append(ids[rows[new]])
        rows = rows if every else rows[~fits]
    return np.concatenate(left), np.concatenate(right)


def _candidates(shared: DataFrame, similarity: float,
                asked: DataFrame | None = None) -> DataFrame:
    """Distinct pairs of line ids: ``a`` comes before ``b`` and may be similar.

    ``shared`` comes from ``shared_shingles``.  Without ``asked``, every line is a ``b``,
    with its nearest candidates only; else just the lines of ``asked`` are, with all
    their candidates.
    """
    if asked is None:
        keyed = shared.withColumn("asked", F.lit(1).cast("bigint"))
    else:
        keyed = shared.join(asked.withColumn("asked", F.lit(1).cast("bigint")), "line_id", "left"
                            ).fillna({"asked": 0})
        keyed = keyed.join(keyed.filter("asked = 1").select("key").distinct(), "key", "left_semi")
    # Dealt by a hash of the key: Spark would drop a repartition by the join's own
    # key, and may then read the join's rows in parts that split a key.
    keyed = (keyed.repartition(F.xxhash64("key")).sortWithinPartitions("key", "first", "line_id")
             .select("key", "line_id", "size", "place", "before", "asked", *_PARITY))
    every = asked is not None

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1])  # the last key may go on
            held = rows[:, last:]
            if last:
                yield pairs(rows[:, :last])
        if held is not None:
            yield pairs(held)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        keys, ids = rows[:2]
        once = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]
        keys, ids, sizes, places, before, wanted, *parity = rows[:, once]
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(new_key)[np.cumsum(new_key) - 1]
        a, b = earlier_candidates(ids, starts, sizes, places, np.stack(parity).view(np.uint64),
                                  before, wanted == 1, similarity, every)
        a, b = np.unique(np.stack([a, b]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.mapInArrow(join, "a bigint, b bigint").distinct()


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``line_id, shingles`` of the wanted lines, found again in the documents.

    A bit filter of fixed size goes to every task and lets nearly only wanted
    lines through; the join afterwards is exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_bit_filter(ids))
    schema = pa.schema([("line_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        wanted, seen = shared.value, set()
        for batch in batches:
            for text in batch.column(0):
                for _, words in line_words(text.as_py()):
                    identity = line_id(words)
                    at = identity % FILTER_BITS
                    if wanted[at >> 3] >> (at & 7) & 1 and identity not in seen:
                        if len(seen) >= _KEPT_LINES:
                            seen.clear()
                        seen.add(identity)
                        yield identity, list(shingles(words))

    found = docs.select(F.col("text").cast("binary")).mapInArrow(
        lambda batches: record_batches(find(batches), schema),
        "line_id bigint, shingles array<bigint>")
    return found.join(ids, "line_id").dropDuplicates(["line_id"])


def _similar(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``line_id`` of every ``b`` whose Jaccard similarity to its ``a`` is high enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    sets = materialize(_texts(docs, ids), "line-sets")
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    return both.filter(F.col("shared") >= similarity * (
        F.size("set_a") + F.size("set_b") - F.col("shared")) - 1e-9).select(
            F.col("b").alias("line_id")).distinct()


def later_matches(docs: DataFrame, lines: DataFrame, first: DataFrame,
                  similarity: float) -> DataFrame:
    """``line_id`` of every line with a similar line before it.

    One such line is enough, so each line is compared with its nearest candidates
    first, and only lines that match none of them with all the others.
    """
    shared = materialize(shared_shingles(lines, first), "shared-shingles")
    nearest = materialize(_candidates(shared, similarity), "line-pairs")
    found = materialize(_similar(docs, nearest, similarity), "later-lines")
    unsure = nearest.select(F.col("b").alias("line_id")).distinct().join(
        found, "line_id", "left_anti")
    others = materialize(_candidates(shared, similarity, unsure)
                         .join(nearest, ["a", "b"], "left_anti"), "line-pairs")
    return found.unionByName(_similar(docs, others, similarity))


def kept_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, lines``: numbers of the lines with words that stay.

    Lines are in the order of ``doc_id`` and line number.  Of equal lines the
    first stays, unless a similar line comes before it.
    """
    lines = materialize(_lines(docs, _word_rarity(docs), similarity), "lines")
    first = materialize(lines.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "line")).alias("first")), "first-lines")
    later = later_matches(docs, lines, first, similarity)
    return (first.join(later, "line_id", "left_anti").groupBy(F.col("first.doc_id"))
            .agg(F.collect_list("first.line").alias("lines")))


def remove_repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one.

    Lines compare by their lower-cased words; lines without words are layout and
    stay.  ``n_chars``, where present, is counted anew.  All rows and columns are
    returned: a document may end up without words, a missing text stays missing.
    Documents are told apart by ``doc_id``.
    """
    kept = kept_lines(docs, similarity).toDF("_kept_doc", "_kept_lines")
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_doc"]), "left")
    names = docs.columns
    at = names.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, lines in zip(batch.column(at), batch.column(len(names))):
                text, lines = text.as_py(), set(lines.as_py() or ())
                if text is not None:
                    text = "\n".join(line for i, line in enumerate(text.split("\n"))
                                     if i in lines or not line.encode().split())
                texts.append(text)
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    result = joined.select(*[docs[c] for c in names], "_kept_lines").mapInArrow(
        rebuild, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.length("text").cast(kind))
    return result
