"""Finding word sequences that occur together more often than their parts suggest.

Every word of a text starts a suffix, of which the first few words matter.  All
suffixes with the same two leading words go to one task, which sorts its pointers
to them by multikey three-way quicksort: rows equal to the pivot word are the
occurrences of one phrase, so their number is its count, and partitions with too
few occurrences are not sorted any further.

Words are known by 64-bit hashes of language and word while phrases are counted;
their texts come back at the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.session import materialize

MAX_WORDS = 3
MIN_COUNT = 10
TOP_PHRASES = 2000
# A phrase goes if a longer one holds at least this share (in percent) of its occurrences.
COVERED_PERCENT = 50
SCORE_UNIT = 1_000_000
NO_LANGUAGE = "und"

# Two words that each make up at least this share of all words may form a pair too
# frequent for one task; there are at most so many such words.
HOT_WORDS = 1000

_SEED = 42
_KEPT_WORDS = 500_000
_GROUP_WORDS = 1 << 20
# Partitions of the quicksort below this size are counted directly.
_SMALL = 256

# Words are runs of anything but spaces and tabs; these characters end a piece of
# text, and no phrase crosses them.
_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_LETTERS + _BREAKS + b"\t",
                         _LETTERS.lower() + b"\n" * len(_BREAKS) + b" ")
_BREAK, _NOTHING = 0, 1


def text_tokens(text: bytes) -> list[bytes]:
    """Words in order, with ``b"\\n"`` where a piece ends; empty strings mean nothing."""
    return text.translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")


class _WordHashes(dict):
    """Hashes of one language's words that a task has met; starts afresh when full."""

    def __init__(self, lang: str):
        super().__init__()
        self._lang = lang.encode() + b"\0"
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.update({b"\n": _BREAK, b"": _NOTHING})

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self._restart()
        value = self[word] = word_hash(self._lang + word)
        return value


def word_hash(word: bytes) -> int:
    """Hash of language, a zero byte and word, as a signed number other than 0 and 1."""
    value = xxhash.xxh64_intdigest(word, _SEED) - (1 << 63)
    return value + 2 if value in (_BREAK, _NOTHING) else value


def _language_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").cast("binary").alias("text")).filter("text IS NOT NULL")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, hash, n`` of every word; ``word`` is lower-cased in A-Z."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].update(text_tokens(text.as_py()))
                if sum(map(len, held.values())) >= _KEPT_WORDS:
                    yield from _emptied(held)
        yield from _emptied(held)

    counted = _language_texts(docs).mapInArrow(
        lambda batches: record_batches(count(batches), schema), "lang string, word binary, n bigint")
    totals = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hash(lang.encode() + b"\0" + word) for lang, word in
                      zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.int64())],
                                             names=["lang", "word", "n", "hash"])

    return totals.mapInArrow(hashed, "lang string, word binary, n bigint, hash bigint")


def _emptied(held: dict[str, Counter]) -> Iterator[tuple]:
    for lang, words in held.items():
        yield from ((lang, word, n) for word, n in words.items() if word not in (b"", b"\n"))
    held.clear()


def suffixes(hashes: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of at least two words, cut after ``max_words``, and their counts.

    ``hashes`` has a 0 at every break; so have suffixes that a break cuts short.
    """
    padded = np.concatenate([hashes, np.zeros(max_words, np.int64)])
    rows = np.stack([padded[k:k + len(hashes)] for k in range(max_words)])
    rows = rows[:, (rows[0] != _BREAK) & (rows[1] != _BREAK)]
    for k in range(2, max_words):
        rows[k, rows[k - 1] == _BREAK] = _BREAK
    # Equal rows are found by one mixed number and then compared.
    mixed = np.zeros(rows.shape[1], np.uint64)
    for column in rows:
        mixed = (mixed ^ column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    rows = rows[:, order]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return rows[:, starts], np.diff(np.append(starts, rows.shape[1]))


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: list[int]
                      ) -> Iterator[tuple[list[int], int]]:
    """Prefixes of two or more words of the given suffixes, with their counts.

    ``words`` holds one suffix a column, ``counts`` how often each occurs.  Prefixes
    of ``d`` words with fewer than ``least[d - 1]`` occurrences are left out, together
    with all that begin with them.
    """
    stack = [(np.arange(words.shape[1]), 0, [])]
    while stack:
        rows, depth, prefix = stack.pop()
        if counts[rows].sum() < least[depth]:
            continue
        keys = words[depth][rows]
        if len(rows) <= _SMALL:
            totals: dict[int, int] = defaultdict(int)
            for key, n in zip(keys.tolist(), counts[rows].tolist()):
                totals[key] += n
            equal = [(key, n, None) for key, n in totals.items()]
        else:
            a, b, c = keys[0], keys[len(keys) // 2], keys[-1]
            pivot = max(min(a, b), min(max(a, b), c))
            same = rows[keys == pivot]
            equal = [(int(pivot), int(counts[same].sum()), same)]
            stack.append((rows[keys < pivot], depth, prefix))
            stack.append((rows[keys > pivot], depth, prefix))
        for key, n, same in equal:
            if key != _BREAK and n >= least[depth]:
                phrase = [*prefix, key]
                if depth:
                    yield phrase, n
                if depth + 1 < len(words):
                    stack.append((rows[keys == key] if same is None else same, depth + 1, phrase))


def phrase_counts(docs: DataFrame, hot_words: list[int], min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """``words, n``: hashes and count of each phrase of two or more words with enough
    occurrences.

    Suffixes are dealt by their two leading words.  Those that start with two of
    ``hot_words`` are dealt by all their words; the parts of such a pair's count are
    added up afterwards.
    """
    hot = np.array(sorted(hot_words), np.int64)
    columns = [f"w{k}" for k in range(max_words)]
    schema = ", ".join(f"{c} bigint" for c in columns) + ", n int, hot boolean"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _WordHashes] = {}
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in known:
                    known[lang] = _WordHashes(lang)
                hashes = np.array([*map(known[lang].__getitem__, text_tokens(text.as_py())), _BREAK],
                                  np.int64)
                held.append(hashes[hashes != _NOTHING])
                size += len(hashes)
                if size >= _GROUP_WORDS:
                    yield from described(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield from described(np.concatenate(held))

    def described(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows, counts = suffixes(hashes, max_words)
        both = np.isin(rows[0], hot) & np.isin(rows[1], hot)
        whole = pa.RecordBatch.from_arrays(
            [*map(pa.array, rows), pa.array(counts, pa.int32()), pa.array(both)],
            names=[*columns, "n", "hot"])
        for at in range(0, len(whole), 1 << 16):
            yield whole.slice(at, 1 << 16)

    rest = [F.when(F.col("hot"), F.col(c)) for c in columns[2:]]
    dealt = _language_texts(docs).mapInArrow(read, schema).repartition(
        F.xxhash64(*columns[:2], *rest))
    found_schema = pa.schema([("words", pa.list_(pa.int64())), ("n", pa.int64())])
    # Only the whole count of a hot pair can be too small, not a task's part of it.
    least = {False: [min_count] * max_words, True: [1, 1] + [min_count] * (max_words - 2)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = [np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in b.columns])
                for b in batches if len(b)]
        rows = np.concatenate(held, axis=1) if held else np.zeros((max_words + 2, 0), np.int64)
        del held
        for spread in (False, True):
            part = rows[:, rows[-1] == spread]
            yield from frequent_prefixes(part[:max_words], part[max_words], least[spread])

    return (dealt.mapInArrow(lambda batches: record_batches(count(batches), found_schema),
                             "words array<bigint>, n bigint")
            .groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def scored_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of each phrase's weakest cut.

    Cut after its first ``k`` words, a phrase that occurs ``a`` times has parts that
    occur ``l`` and ``r`` times; the cut scores ``a * a / (l * r)`` in millionths.
    """
    known = phrases.unionByName(words.select(F.array("hash").alias("words"), "n"))
    k = F.col("k")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("first", F.slice("words", F.lit(1), k))
            .withColumn("rest", F.slice("words", k + 1, F.size("words") - k)))
    # Whole-number division of products that may pass 64 bits.
    score = F.expr(f"{SCORE_UNIT} * (cast(n AS decimal(19)) * cast(n AS decimal(19)))"
                   " div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    joined = (cuts.join(known.toDF("first", "l"), "first").join(known.toDF("rest", "r"), "rest")
              .withColumn("score", score))
    weakest = joined.groupBy("words", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("words", "n", "cut.l", "cut.r", "cut.score")


def without_covered(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer phrase."""
    size = F.size("words")
    parts = (phrases.filter(size > 2)
             .withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
             .groupBy(F.slice("words", F.col("at"), F.col("length")).alias("words"))
             .agg(F.max("n").alias("longer")))
    return (scored.join(parts, "words", "left")
            .filter(F.coalesce(F.col("longer") * 100 < F.col("n") * COVERED_PERCENT, F.lit(True)))
            .drop("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the phrase, ``l`` and
    ``r`` its two parts, ``n`` all words of the language.  Ties go to the more frequent
    phrase, then to the first in byte order.  Repeated rows count as often as they
    occur; missing texts have no words, a missing language is ``und``.
    """
    counted = materialize(word_counts(docs), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    everything = counted.agg(F.sum("n")).collect()[0][0] or 0
    hot = [row["hash"] for row in
           counted.filter(F.col("n") * HOT_WORDS >= everything).select("hash").collect()]
    words = counted.filter(F.col("n") >= min_count)
    phrases = materialize(phrase_counts(docs, hot, min_count, max_words), "phrases")
    kept = without_covered(scored_phrases(phrases, words), phrases)
    named = (kept.select("*", F.posexplode("words").alias("at", "hash"))
             .join(words.select("hash", "lang", F.col("word").cast("string").alias("word")), "hash")
             .groupBy("words", "lang", "n", "l", "r", "score")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("texts")))
    phrase = F.array_join(F.col("texts.word"), " ")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.select("lang", phrase.alias("phrase"), F.col("n").alias("a"), "l", "r", "score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r",
                    F.col("total").alias("n"), "score"))
