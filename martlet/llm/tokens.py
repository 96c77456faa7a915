"""Token ids of whole texts by a word-level BPE tokenizer file.

The tokenizer merges every word on its own, so a task merges a word once and
joins the answers. Texts with other characters than Latin ones, or with a
special token in them, go to the tokenizers library whole. Ids are packed, four
little-endian bytes each; null text is empty.

Texts are split one at a time and remembered words are bounded by bytes, so a
worker's memory does not grow with the number of different words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from martlet.llm.words import BARE, SETTLED, byte_letters

REMEMBERED_BYTES = 96 << 20  # per Python worker; only speed depends on it
ENTRY_BYTES = 200  # of a remembered word, besides its letters and ids


class MergedWords(dict):
    """Packed ids by word. A word is merged when it is first asked for."""

    def __init__(self, model, size: int = REMEMBERED_BYTES):
        self.tokenize, self.size, self.room = model.tokenize, size, size
        self.letters = str.maketrans(dict(enumerate(byte_letters())))

    def __missing__(self, word: str) -> bytes:
        found = self.tokenize(word.encode().decode("latin-1").translate(self.letters))
        ids = self[word] = np.array([token.id for token in found], "<u4").tobytes()
        self.room -= ENTRY_BYTES + len(word) + len(ids)
        return ids

    def forget(self) -> None:
        """Start anew if the words take more room than they may."""
        if self.room < 0:
            self.clear()
            self.room = self.size


class WordTokens:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = MergedWords(self.library.model)

    def encode(self, text: str | None) -> bytes:
        if text and ("<|" in text or not SETTLED.fullmatch(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.words.forget()
        return b"".join(map(self.words.__getitem__, BARE.findall((text or "").lower())))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
