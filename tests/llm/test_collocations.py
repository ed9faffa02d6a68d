"""Phrase mining against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rebuy.llm import collocations as phrases

DOC = "lang string, text string, n int, phrase string"
ASCII_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def expected(rows, min_count, top, longest=3):
    totals, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(zip(*[words[i:] for i in range(k)]))
    result = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            if any(100 * n >= 50 * a and len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, n in candidates.items()):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], start=1)]
    return sorted(result)


def sample_rows(seed: int, n: int):
    rng = random.Random(seed)
    words = ["The", "the", "cat", "sat", "É", "x y", "on", "a\x00b", "mat", "a"]
    gaps = [" ", " ", " ", "\t", "  ", ". ", "\n", " ; ", ",", "\r\n"]
    return [(rng.choice(["en", "en", "en", "de", None, ""]),
             "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 40))))
            for _ in range(n)] + [("en", None), (None, ""), ("de", "hot pair " * 3000)]


def test_phrases_match_brute_force(spark):
    rows = sample_rows(1, 300)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOC).repartition(5)
    for longest in (3, 4):
        found = phrases.collocations(docs, min_count=4, max_words=longest, top=40).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, 4, 40, longest)


def test_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([], DOC)
    assert phrases.collocations(docs).collect() == []


def test_quicksort_counts_every_frequent_prefix(monkeypatch):
    monkeypatch.setattr(phrases, "_SMALL", 4)
    rng = np.random.default_rng(2)
    words, counts = rng.integers(0, 6, (3, 3000)), rng.integers(1, 4, 3000)
    words[2, words[1] == 0] = 0  # nothing follows a break
    wanted = Counter()
    for (a, b, c), n in zip(words.T.tolist(), counts.tolist()):
        if a and b:
            wanted[a, b] += n
            if c:
                wanted[a, b, c] += n
    found = {tuple(p): n for p, n in phrases.frequent_prefixes(words, counts, [30] * 3)}
    assert found == {p: n for p, n in wanted.items() if n >= 30}
