"""Spelling variants against brute force.  All words and counts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rebuy.llm import spelling_variants as variants

WORDS = "word string, n bigint"


def edits(a: str, b: str) -> int:
    """Edit distance, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected_forms(counts: dict[str, int], ratio: int = 2) -> list[tuple]:
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and edits(a, b) == 1] for a in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("letters, longest", [("ab", 8), ("abcé", 9)])
def test_every_near_word_is_found(spark, letters, longest):
    rng = random.Random(5)
    counts = {"".join(rng.choices(letters, k=rng.randint(5, longest))): int(rng.paretovariate(0.7)) + 3
              for _ in range(350)}
    rows = variants.spelling_forms(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert sorted(tuple(r) for r in rows) == expected_forms(counts)


def test_a_small_dictionary_loses_no_near_word(monkeypatch, spark):
    monkeypatch.setattr(variants, "DICTIONARY_GRAMS", 40)
    rng = random.Random(6)
    counts = {"".join(rng.choices("abc", k=rng.randint(5, 8))): rng.randint(3, 50) for _ in range(300)}
    words = spark.createDataFrame(list(counts.items()), WORDS)
    assert len(variants.gram_dictionary(words)) <= 120
    rows = variants.spelling_forms(words).collect()
    assert sorted(tuple(r) for r in rows) == expected_forms(counts)


def test_words_of_texts_are_counted_and_followed_to_their_root(spark):
    texts = (["Garden gardens"] * 12 + ["GARDEN"] * 12 + ["gardem"] * 6 + [None, "", "x" * 50_000]
             + ["1gardenÀ2"] * 3 + ["gardemm", "short word"] * 3)
    docs = spark.createDataFrame([(None, t, 1) for t in texts], "doc_id bigint, text string, n int")
    found = {r["word"]: r for r in variants.group_spellings(docs).collect()}
    counts = Counter({"garden": 24, "gardens": 12, "gardem": 6, "gardenÀ": 3, "gardemm": 3, "short": 3})
    assert {w: r["n"] for w, r in found.items()} == counts
    assert found["gardemm"]["form"] == "gardem" and found["gardemm"]["root"] == "garden"
    assert found["short"]["form"] is None and found["short"]["root"] == "short"
    assert variants.group_spellings(docs.limit(0)).collect() == []


def test_one_edit_knows_all_three_edits():
    assert variants.one_edit("abcde", "abxde") and variants.one_edit("abcde", "abcdef")
    assert variants.one_edit("xabcde", "abcde")
    assert not variants.one_edit("abcde", "abcde") and not variants.one_edit("abcde", "bacde")
    assert not variants.one_edit("abcde", "abcdexy")
