"""Window packing: exact placement, little padding.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from rebuy.llm import window_packing as packing

DOC = "doc_id bigint, text string, length int, ids string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def padding(lengths, window: int) -> int:
    return sum(0 if n & (n - 1) == 0 else window - n for n in lengths)


def check_placement(rows, texts, vocabulary: str, window: int) -> int:
    """Every token lies in one part, sequences have no gaps; returns the padding."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for row in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            part = ids[at:at + row["length"]]
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            assert row["ids_crc32"] == zlib.crc32(part.tobytes())
            at += row["length"]
        assert at == len(ids)
    sequences: dict = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values(), default=0) <= window
    return padding(sequences.values(), window)


def test_documents_are_placed_whole_and_nearly_without_padding(spark, vocabulary):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["tree", "house", "river", "of"], k=int(rng.lognormvariate(4, 1))))
             for i in range(1500)} | {-1: None, -2: "", -3: "word " * 5000, -4: "same", -5: "same"}
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], DOC)
    rows = packing.pack_windows(docs, vocabulary, end_id=2, window=512).collect()
    padded = check_placement(rows, texts, vocabulary, 512)
    assert padded <= 0.01 * sum(r["length"] for r in rows)
    assert len(rows) < 1.5 * len(texts)


def test_small_tables(spark, vocabulary):
    one = spark.createDataFrame([(None, "a few words here", 1, None)], DOC)
    assert [r["length"] for r in packing.pack_windows(one, vocabulary, 2).collect()] == [4, 1]
    assert packing.pack_windows(one.limit(0), vocabulary, 2).collect() == []
    with pytest.raises(ValueError):
        packing.pack_windows(one, vocabulary, 2, window=1000)


def test_least_squares_finds_a_known_solution():
    rng = np.random.default_rng(1)
    a, x = rng.random((12, 30)), np.zeros(30)
    x[[3, 8, 21]] = 2.0, 0.5, 7.0
    found = packing.nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x, atol=1e-6)
    # Without any fitting direction the best answer is zero.
    assert packing.nonnegative_least_squares(np.ones((2, 3)), -np.ones(2)).tolist() == [0, 0, 0]


def test_mixes_fill_their_part_of_a_window():
    mixes = packing.length_mixes(16, 3)
    assert len(set(mixes)) == len(mixes)
    assert {sum(m) for m in mixes} == {16, 8, 4}
    assert all(list(m) == sorted(m, reverse=True) for m in mixes)
    lengths = [300, 212, 100, 100, 312] * 40
    plan = packing.plan_mixes({-(-n // 4): lengths.count(n) for n in set(lengths)})
    sequences = packing.lay_out(lengths, plan, 1.0, window=512)
    assert sorted(p for s in sequences for p in s) == list(range(len(lengths)))
    assert len(sequences) == 80
