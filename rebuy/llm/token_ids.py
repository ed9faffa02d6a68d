"""Token ids of texts from a ``tokenizers`` vocabulary file, as packed bytes.

For vocabularies that drop white space and case, a text's ids are the ids of
its space-separated words in order.  Words repeat far more often than they are
new, so each Python worker keeps the packed ids of the words it has met and
joins them; only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

# Words kept per worker, and the longest word worth keeping.  When the table
# is full it starts afresh: a smaller table costs time, never results.
KEPT_WORDS = 1_000_000
KEPT_WORD_CHARS = 64

ID_BYTES = 4


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Maps a word to its packed ids; ``encode`` does the same for a text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__()
        self._tokenizer = Tokenizer.from_file(vocabulary)

    def __missing__(self, word: str) -> bytes:
        # The vocabulary ignores case and cuts between letters and punctuation,
        # so many new words are known ones with a capital or a final mark.
        if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
            return self[word[:-1]] + self[word[-1]]
        if "A" <= word[:1] <= "Z":
            return self[word[0].lower() + word[1:]]
        ids = pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= KEPT_WORD_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of ``text``; a missing text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary file, loaded once."""
    return WordTokenizer(vocabulary)
