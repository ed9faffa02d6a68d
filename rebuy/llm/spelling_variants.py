"""Grouping spellings of a corpus's words that differ by one letter.

Words are found through an index of grams of two to four characters.  Its
dictionary keeps the longer grams only where they are frequent, so that frequent
short grams are split up and no list of words gets long.  A word is decomposed
into the longest grams of the dictionary; one edit changes at most a known number
of them, so two words at one edit share one of that many and one more of their
rarest grams, at the same distance from the start or from the end.  Words that do
are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.session import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
# A spelling is a variant of one that is at least this many times as frequent.
FORM_RATIO = 2

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# Grams of one length that the dictionary holds at most.
DICTIONARY_GRAMS = 50_000
# Two marks at either end: with them, any edit of a word of five or more letters
# leaves its first or its last gram unchanged.
_START, _END = "\x02\x02", "\x03\x03"

_KEPT_WORDS = 500_000
# Index rows that are compared at once, and pairs checked letter by letter at once.
_GROUP_ROWS = 300_000
_GROUP_PAIRS = 100_000
# Runs of the letters A to Z and U+00C0 to U+00FF in UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT,
                min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n`` of every run of Latin letters that is long and frequent enough.

    Only A to Z are lower-cased.  Missing texts have no words.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(_WORD.findall((text.as_py() or b"").lower()))
                if len(held) >= _KEPT_WORDS:
                    yield from _long_words(held, min_letters)
                    held.clear()
        yield from _long_words(held, min_letters)

    counted = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(
        lambda batches: record_batches(count(batches), schema), "word binary, n bigint")
    return (counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
            .select(F.col("word").cast("string").alias("word"), "n"))


def _long_words(counts: Counter, min_letters: int) -> Iterator[tuple[bytes, int]]:
    # A letter above U+007F takes two bytes, the first of them C3.
    return ((word, n) for word, n in counts.items()
            if len(word) - word.count(b"\xc3") >= min_letters)


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams that are frequent among the distinct words, with their counts.

    A gram is kept if it makes up at least one in ``DICTIONARY_GRAMS`` of all grams of
    its length, which bounds their number.  With a gram, its beginnings are kept.
    """
    schema = pa.schema([("gram", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                marked = _START + word + _END
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    held.update(marked[at:at + size] for at in range(len(marked) - size + 1))
                if len(held) >= _KEPT_WORDS:
                    yield from held.items()
                    held.clear()
        yield from held.items()

    counts = words.select("word").mapInArrow(
        lambda batches: record_batches(count(batches), schema), "gram string, n bigint")
    # Shorter grams are more numerous than longer ones, so their total bounds all.
    letters = words.agg(F.sum(F.length("word") + len(_START + _END))).collect()[0][0] or 0
    return {row["gram"]: row["n"] for row in counts.groupBy("gram").agg(F.sum("n").alias("n"))
            .filter(F.col("n") * DICTIONARY_GRAMS >= letters).collect()}


def variable_grams(word: str, dictionary: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of the grams of a marked word that no other gram covers.

    At every place the longest gram of the dictionary counts, or else the shortest
    possible one.
    """
    found, covered = [], 0
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < min(at + LONGEST_GRAM, len(word)) and word[at:end + 1] in dictionary:
            end += 1
        if end > covered:
            found.append((at, word[at:end]))
            covered = end
    return found


def most_affected(grams: list[tuple[int, str]], length: int) -> int:
    """How many grams of a marked word of ``length`` characters one edit changes at most.

    A gram depends on the characters that the longest gram at its place could take,
    and on those of earlier grams that could grow over it.
    """
    changes = [0] * (length + 1)
    for at, gram in grams:
        first = max(0, at + len(gram) - 1 - LONGEST_GRAM)
        changes[first] += 1
        changes[min(length, at + LONGEST_GRAM)] -= 1
    at_once = np.cumsum(changes)
    return int(at_once[len(_START):length - len(_END) + 1].max())


def indexed_grams(word: str, dictionary: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a marked word, of which one edit leaves at least one unchanged."""
    grams = variable_grams(word, dictionary)
    rarest = sorted(grams, key=lambda g: (dictionary.get(g[1], 0), g[1], g[0]))
    return rarest[:most_affected(grams, len(word)) + 1]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _letter_parity(word: str) -> int:
    """A bit for every letter (modulo 64), set if it occurs an odd number of times."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def _close_rows(keys: np.ndarray, lengths: np.ndarray, parity: np.ndarray
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal keys whose lengths and letters allow a single edit.

    Rows are sorted by key and length.
    """
    rows, step, left, right, size = np.arange(len(keys)), 0, [], [], 0
    while rows.size:
        step += 1
        rows = rows[rows >= step]
        rows = rows[(keys[rows] == keys[rows - step]) & (lengths[rows] - lengths[rows - step] <= 1)]
        close = np.bitwise_count(parity[rows] ^ parity[rows - step]) <= 2
        right.append(rows[close])
        left.append(right[-1] - step)
        size += len(right[-1])
        if size >= _GROUP_PAIRS or not rows.size:
            yield np.concatenate(left), np.concatenate(right)
            left, right, size = [], [], 0


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words that are one edit apart, both ways.

    ``words`` has distinct words of at least ``MIN_LETTERS`` characters and their ``n``.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))
    key_schema = pa.schema([("key", pa.int64()), ("length", pa.int32()), ("parity", pa.int64()),
                            ("word", pa.string()), ("n", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = dictionary.value
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                marked, parity = _START + word + _END, _letter_parity(word)
                for at, gram in indexed_grams(marked, known):
                    # Before the edit, grams keep their distance from the start; after
                    # it, from the end.
                    for place in (at, at - len(marked)):
                        key = xxhash.xxh64_intdigest(f"{place} {gram}") - (1 << 63)
                        yield key, len(word), parity, word, n

    keyed = words.select("word", "n").mapInArrow(
        lambda batches: record_batches(index(batches), key_schema),
        "key bigint, length int, parity bigint, word string, n bigint")
    pair_schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= _GROUP_ROWS:
                table = pa.Table.from_batches(held)
                keys = table.column(0).to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                yield from found(table.slice(0, last))
                held, size = table.slice(last).to_batches(), len(table) - last
        if held:
            yield from found(pa.Table.from_batches(held))

    def found(rows: pa.Table) -> Iterator[tuple]:
        rows = rows.combine_chunks()
        keys, lengths, parity = (rows.column(i).to_numpy() for i in range(3))
        words, counts = rows.column(3), rows.column(4)
        for left, right in _close_rows(keys, lengths, parity.view(np.uint64)):
            if left.size:
                for a, b, n, m in zip(*(c.take(pa.array(i)).to_pylist() for c, i in (
                        (words, left), (words, right), (counts, left), (counts, right)))):
                    if one_edit(a, b):
                        yield a, b, m
                        yield b, a, n

    # Dealt by a hash of the key, so that no later step reads a key in parts.
    dealt = keyed.repartition(F.xxhash64("key")).sortWithinPartitions("key", "length")
    return dealt.mapInArrow(lambda batches: record_batches(compare(batches), pair_schema),
                            "word string, near string, near_n bigint").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends.

    ``forms`` has ``word, form`` and no circles.  Every step doubles the distance
    followed and writes its table, so a long chain takes few of them.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(roots.join(further, "root", "left").select("word", "root", "further"),
                           "roots")
        if step.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word's more frequent spelling: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit away (of equally frequent ones the
    first in code-point order), if it is at least ``ratio`` times as frequent, else
    null.  ``root`` follows forms to the last one and is the word itself where there is
    none.  ``n_near`` counts the words one edit away.  ``ratio`` is above 1.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("most"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("most.less") >= F.col("n") * ratio
    found = materialize(joined.select(
        "word", F.when(is_form, F.col("most.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("most.less")).alias("form_n")), "forms")
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(docs: DataFrame, min_count: int = MIN_COUNT,
                    min_letters: int = MIN_LETTERS, ratio: int = FORM_RATIO) -> DataFrame:
    """``spelling_forms`` of all words of the documents' texts."""
    if min_letters < MIN_LETTERS:
        raise ValueError(f"words need at least {MIN_LETTERS} letters")
    return spelling_forms(materialize(word_counts(docs, min_count, min_letters), "words"), ratio)
