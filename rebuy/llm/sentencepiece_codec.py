"""SentencePiece encoding and decoding with shared prefixes.

A text is cut into marked words, which no piece of the vocabulary crosses.  The
distinct words of a batch are sorted, so that they form a trie in depth-first
order: the forward state of a Viterbi search over pieces (best score and last
piece at every position) is kept for the prefix that a word shares with the one
before it, and only the rest is searched.

For unigram models the best score decides.  Byte-pair models allow a piece to
follow another only if merging the two strings gives back just these pieces;
that leaves the one path that merging the whole word would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.batches import record_batches
from rebuy.llm.token_ids import pack_ids

MARK = "\u2581"
BPE_MODEL = 2
# Marked words and pairs of pieces that a worker keeps, and text encoded at once.
KEPT_WORDS = 150_000
KEPT_PAIRS = 150_000
KEPT_WORD_CHARS = 64
GROUP_CHARS = 1_000_000

_WORDS = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as source:
            model.ParseFromString(source.read())
        normalizer = model.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are can be used")
        self._prefix = MARK if normalizer.add_dummy_prefix else ""
        self._merges = model.trainer_spec.model_type == BPE_MODEL
        self._pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces)
                        if p.type in (_NORMAL, _USER)}
        if any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", p) for p in self._pieces):
            raise ValueError("the vocabulary has pieces that cross words")
        self._longest = max(map(len, self._pieces))
        self._least = min(s for _, s in self._pieces.values()) - 10
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces)
                       if p.type == _BYTE}
        self._unknown = next((i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN), 0)
        self._surface = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL
            else " \u2047 ".encode() if p.type == _UNKNOWN
            else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self._follows: dict[str, bool] = {}
        self._words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces left after merging neighbours, best score and leftmost first."""
        parts = list(text)
        while True:
            best = max(((self._pieces[a + b][1], -i) for i, (a, b) in enumerate(
                zip(parts, parts[1:])) if a + b in self._pieces), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, piece: str, following: str) -> bool:
        pair = f"{piece}\0{following}"
        known = self._follows.get(pair)
        if known is None:
            if len(self._follows) >= KEPT_PAIRS:
                self._follows.clear()
            known = self._follows[pair] = self._merged(piece + following) == [piece, following]
        return known

    def _ids(self, piece: str) -> list[int]:
        if piece in self._pieces:
            return [self._pieces[piece][0]]
        return [self._bytes[b] for b in piece.encode()] if self._bytes else [self._unknown]

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """Packed ids of each word; sorted words share the work of their prefixes."""
        scores, last, before = [0.0], [""], ""
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, chosen = None, ""
                for start in range(end - 1, max(0, end - self._longest) - 1, -1):
                    piece = word[start:end]
                    known = self._pieces.get(piece)
                    if known is None and end - start > 1:
                        continue
                    score = scores[start] + (self._least if known is None else known[1])
                    if (best is None or score > best) and (
                            not self._merges or not start or self._may_follow(last[start], piece)):
                        best, chosen = score, piece
                        if self._merges:
                            break  # no other piece may end here
                scores.append(best)
                last.append(chosen)
            before, end, path = word, len(word), []
            while end:
                path.append(last[end])
                end -= len(last[end])
            yield pack_ids([i for piece in reversed(path) for i in self._ids(piece)])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a missing or empty text has none."""
        split = [_WORDS.findall(self._prefix + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = {w for words in split for w in words}
        if len(self._words) + len(distinct) > KEPT_WORDS:
            self._words.clear()
        new = sorted(distinct - self._words.keys())
        found = dict(zip(new, self.encode_sorted(new)))
        self._words.update((w, i) for w, i in found.items() if len(w) <= KEPT_WORD_CHARS)
        table = self._words if len(found) == 0 else {w: found.get(w) or self._words[w]
                                                     for w in distinct}
        return [b"".join(map(table.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_codec(model_file: str) -> PieceCodec:
    """The worker's codec for a model file, loaded once."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text, ids`` with little-endian unsigned 32-bit piece ids.

    A missing text has no ids.  Very long texts are encoded whole.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codec = piece_codec(model_file)
        for batch in batches:
            held, size = [], 0
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(row)
                size += len(row[1] or "")
                if size >= GROUP_CHARS:
                    yield from ((*r, i) for r, i in zip(held, codec.encode([t for _, t in held])))
                    held, size = [], 0
            yield from ((*r, i) for r, i in zip(held, codec.encode([t for _, t in held])))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: record_batches(encode(batches), schema),
        "doc_id bigint, text string, ids binary")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that a column of packed ``ids`` stands for."""
    names = encoded.columns
    at = names.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for batch in batches:
            texts = [None if ids is None else codec.decode(memoryview(ids).cast("I").tolist())
                     for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)
