"""Corpus operators against brute force and exact round trips, on built rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.llm import (line_dedup, metric_search, packing, quality,
                       sentencepiece_codec, simhash, token_files, warc)
from rebuy.llm.components import connected_components

DOC = "doc_id bigint, text string"
ODD_TEXTS = [None, "", " \n\t ", "one", "é ß\x0b日本 \U0001F600", "word " * 30_000, "same text here",
             "same text here"]


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def odd_documents(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], DOC)


def random_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def direct_ids(texts, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_packing_places_every_token_once(spark):
    pieces = packing.token_pieces(odd_documents(spark), vocabulary("word_bpe_49k.json"), 0, 128)
    rows = packing.pack_pieces(pieces, 128, open_sequences=4).collect()
    expected = direct_ids(ODD_TEXTS, 0)
    sequences: dict = {}
    for doc_id, ids in enumerate(expected):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        joined = b"".join(r["ids"] for r in own)
        assert np.frombuffer(joined, "<u4").tolist() == ids
        assert all(r["length"] == 128 for r in own[:-1])
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128


def test_best_fit_takes_the_tightest_room_and_closes_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)
    assert bins.place(9) == (2, 0)
    assert bins.place(8) == (3, 0)  # closes sequence 2, which has the least room
    assert bins.place(1) == (3, 8)
    with pytest.raises(ValueError):
        bins.place(11)


def test_token_files_return_what_was_written(spark, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(odd_documents(spark).repartition(3), folder,
                                  vocabulary("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    expected, start = direct_ids(ODD_TEXTS, 1), 0
    for row, ids in zip(rows, expected, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    some = token_files.read_token_files(spark, folder, [3, 6]).collect()
    assert {r["doc_id"]: r["start"] for r in some} == {i: rows[i]["start"] for i in (3, 6)}


def test_damaged_frame_is_noticed(spark, tmp_path):
    folder = tmp_path / "ids"
    token_files.write_token_files(odd_documents(spark).coalesce(1), str(folder),
                                  vocabulary("word_bpe_49k.json"), end_id=1)
    file = max(folder.glob("*.zst"), key=lambda f: f.stat().st_size)
    data = bytearray(file.read_bytes())
    data[9] ^= 255
    file.write_bytes(data)
    with pytest.raises(Exception):
        token_files.read_token_files(spark, str(folder)).collect()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 600) for _ in range(40)]
    texts += [t + " " + random_text(rng, 1 + k % 5) for k, t in enumerate(texts[:20])]
    docs = spark.createDataFrame(list(enumerate(texts + ODD_TEXTS, start=3)), DOC)
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: simhash.simhash((t or "").encode()) & (2**64 - 1)
              for i, t in enumerate(texts + ODD_TEXTS, start=3)}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in rows.items()} == group
    assert len(set(group.values())) < len(texts) - 5


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(11)
    one, two, three, four = (random_text(rng, 80) for _ in range(4))
    rows = [(None, one), (None, two), (7, two), (5, two), (5, two), (5, three), (None, four),
            (None, four)]
    found = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOC).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, one), (5, two), (5, three), (None, four)], key=str)


def test_close_fingerprints_are_never_missed():
    rng = np.random.default_rng(1)
    for _ in range(300):
        one = int(rng.integers(0, 2**63))
        other = one
        for bit in rng.choice(64, 3, replace=False):
            other ^= 1 << int(bit)
        assert any(one & m == other & m for m in simhash.block_masks(3))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (7, 7)], "x int, y int")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def brute_force_lines(texts: list[str | None]) -> list[str | None]:
    earlier, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.encode().lower().split()
            if words:
                own = set(line_dedup.shingles(words))
                repeated = any(len(own & e) >= 0.8 * len(own | e) for e in earlier)
                earlier.append(own)
                if repeated:
                    continue
            kept.append(line)
        out.append(None if text is None else "\n".join(kept))
    return out


def test_line_removal_matches_brute_force(spark):
    rng = random.Random(7)
    lines = [random_text(rng, rng.choice([1, 3, 5, 12, 40])) for _ in range(60)]
    near = [" ".join(w for i, w in enumerate(x.split()) if i != len(x.split()) - 1) for x in lines]
    texts = ["\n".join(rng.choices(lines + near + ["", "  "], k=rng.randint(1, 9)))
             for _ in range(50)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)],
                                 DOC + ", n_chars int, lines string")
    rows = line_dedup.remove_repeated_lines(docs.repartition(4)).orderBy("doc_id").collect()
    expected = brute_force_lines(texts)
    assert [r["text"] for r in rows] == expected
    assert [r["n_chars"] for r in rows] == [None if t is None else len(t) for t in expected]


def test_quality_counts_by_hand(spark):
    run = "a b c d e f g h"
    texts = [f"{run} x {run} # <b>", "l one\nl one\n\n\nl two\n", "z " * 10, None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    rows = quality.measure(docs).orderBy("doc_id").collect()
    assert [[r[m] for m in quality.MEASURES] for r in rows] == [
        [19, 21, 3, 0, 16], [6, 12, 0, 1, 0], [10, 10, 0, 0, 10], [0, 0, 0, 0, 0]]


def test_quality_score_rejects_foreign_text(spark):
    rng = random.Random(3)
    good, junk = ([random_text(rng, 1) for _ in range(200)] for _ in range(2))
    texts = [" ".join(rng.choices(good if i % 4 else [w.upper() + "!!" for w in junk], k=150))
             for i in range(400)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], DOC + ", kept string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 200)],
                                   "doc_id bigint, quality int, toxic int")
    held_out = quality.judge_documents(docs, labels).filter("doc_id >= 200").collect()
    assert np.mean([r["kept"] == (r["doc_id"] % 4 > 0) for r in held_out]) > 0.97
    without = quality.judge_documents(docs, labels.limit(0)).filter("NOT kept").count()
    assert without == 0


def test_quality_score_learns_from_every_trusted_document(spark):
    labels = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 2).alias("toxic"))
    trusted = quality.trusted_documents(labels.unionByName(labels))
    assert {r["doc_id"] for r in trusted.collect()} == set(range(0, 50_000, 2))


@pytest.mark.parametrize("n", [0, 1, 2, 500, 501, 1_700])
def test_low_quantile_covers_all_rows(spark, n):
    values = np.random.default_rng(n).normal(size=n)
    scores = spark.createDataFrame([(float(v),) for v in values], "score double")
    found = quality.low_quantile(scores, 0.002)
    assert found is None if n == 0 else found == pytest.approx(np.quantile(values, 0.002))


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (300, 12))
    vectors[50:120] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    data = spark.createDataFrame(rows, "id bigint, vector array<int>")
    found = metric_search.top_products(data, data.filter("id % 7 = 0")).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank + 1, i, int(scores[q, i])) for q in range(0, 300, 7) for rank, i in
                enumerate(sorted((i for i in range(300) if i != q),
                                 key=lambda i: (-scores[q, i], i))[:5])}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("sizes", [(10, 10 ** 7), (10, 10 ** 9), (10 ** 8,), (10, 10 ** 18)])
def test_top_products_of_large_components_are_exact(spark, sizes):
    """Scores beyond 64 bits count as the nearest 64-bit number."""
    draw = random.Random(7)
    vectors = [[draw.randint(-size, size) for _ in range(3)] for size in draw.choices(sizes, k=80)]
    data = spark.createDataFrame(list(enumerate(vectors)), "id bigint, vector array<bigint>")
    expected = set()
    for q in range(0, 80, 9):
        scores = {i: max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(vectors[q], v))))
                  for i, v in enumerate(vectors) if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, start=1)}
    found = metric_search.top_products(data, data.filter("id % 9 = 0")).collect()
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("count", [0, 1, 5])
def test_top_products_of_few_vectors(spark, count):
    vectors = [[i, 3 - i] for i in range(count)]
    data = spark.createDataFrame(list(enumerate(vectors)), "id bigint, vector array<int>")
    asked = spark.createDataFrame([(0, [0, 3]), (9, [1, 1])], "id bigint, vector array<int>")
    expected = set()
    for q, (x, y) in ((0, (0, 3)), (9, (1, 1))):
        best = sorted((-x * a - y * b, i) for i, (a, b) in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, start=1)}
    assert {tuple(r) for r in metric_search.top_products(data, asked).collect()} == expected


def test_unusable_vectors_are_left_out(spark):
    data = spark.createDataFrame([(1, [0.5, -0.001]), (2, [float("nan"), 0.0]), (3, None),
                                  (4, [None, 1.0]), (5, [float("inf"), 1.0]), (6, [3e38, 0.0]),
                                  (7, [9e6, 0.0])],
                                 "id bigint, v array<float>")
    found = {r[0]: r[1] for r in data.select("id", metric_search.quantized("v")).collect()}
    assert found == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: None, 7: [2304000000, 0]}


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/x", b"same", "GET /x", "note: 1"), (2, None, b"", None, None),
            (5, "http://a.example/y", b"same", "GET /y", None), (7, "u", b"\r\n\r\nWARC/1.1", "r", "m")]
    captures = spark.createDataFrame(
        rows, "capture_id bigint, url string, payload binary, request string, metadata string")
    warc.write_archive(captures.repartition(2), str(tmp_path / "w"), "2025-01-01T00:00:00Z")
    found = {r["record_id"]: r for r in warc.assemble_captures(
        warc.read_records(spark, str(tmp_path / "w"))).collect()}
    assert len(found) == 4
    for number, url, payload, request, metadata in rows:
        row = found[warc.record_id(number, "response")]
        assert row["response"]["record_type"] == ("revisit" if number == 1 else "response")
        assert row["response"]["payload_bytes"] == len(payload)
        assert row["response"]["payload_digest"] == warc.payload_digest(payload)
        assert bytes(row["response"]["payload"]) == (b"" if number == 1 else payload)
        assert (row["request"] and bytes(row["request"]["payload"]).decode()) == request
        assert [bytes(m["payload"]).decode() for m in row["metadata"]] == [metadata] * bool(metadata)
    assert found[warc.record_id(1, "response")]["response"]["refers_to"] == warc.record_id(5, "response")


PAGE = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
<header>Site</header><nav><a href="/a>b">Menu</a></nav><div class="cookie-notice">Accept<div>x</div></div>
<article><header><h1>Big  &amp; small</h1></header><p>One <b>bo</b>ld&nbsp;word<br>next</p><!-- <p>no</p> -->
<form>Sign</form><p>Two<p>Three &lt;b&gt;<section class="comments"><article>Reader</article></section>
</article><aside>Side</aside><footer>&copy; end</footer>"""


def test_piece_ids_match_the_library(spark):
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    texts = ODD_TEXTS + ["a  b c", " x", "x ", "    def f(x):\n        return x==1", "\t\x00 á"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = sentencepiece_codec.decode_ids(
        sentencepiece_codec.encode_texts(docs, model), model).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text or "")
        assert row["decoded"] == (text or "")


@pytest.mark.parametrize("operator", [
    line_dedup.remove_repeated_lines, simhash.near_duplicate_groups, simhash.drop_near_duplicates,
    lambda d: packing.pack_pieces(packing.token_pieces(d, vocabulary("word_bpe_49k.json"), 0)),
    lambda d: quality.judge_documents(d, d.select("doc_id", F.lit(1).alias("quality"),
                                                  F.lit(0).alias("toxic")))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOC)).count() == 0


def test_word_by_word_ids_equal_whole_text_ids():
    from rebuy.llm.token_ids import pack_ids, word_tokenizer
    text = "It's. I'LL, A's. É. Éa. <|endoftext|>. X<|endoftext|>, ÀB., ..,. 'S. 5. İ. ΟΔΟΣ,\nB\t c"
    assert word_tokenizer(vocabulary("word_bpe_49k.json")).encode(text) == pack_ids(
        direct_ids([text], 0)[0][:-1])
