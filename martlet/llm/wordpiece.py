"""Counting greedy word pieces with a longest-match automaton, without building the pieces.

The vocabulary is a trie. Where no edge continues a match, a state's failure
link leads to the state of the text that remains after the longest pieces have
been split off, and a count beside the link says how many those were. One pass
over the letters of a word therefore gives its number of pieces.

Many pieces are valid only at the end of a word. A mark before the last byte of
these pieces, and of every word, keeps them from matching elsewhere.

Text is normalised and split as the tokenizer file does it; texts with other
characters than Latin ones are split by the tokenizers library. Null and empty
texts have no words and no tokens.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.words import BARE, SETTLED

WORD_END = "</w>"
LAST = b"\xff"  # stands before a word's last byte; UTF-8 has no such byte


class PieceCounter:
    """``pieces``: non-empty byte strings. Bytes that no piece covers count as one token each."""

    def __init__(self, pieces: set[bytes]):
        pieces = pieces | {bytes([b]) for b in range(256)}
        self.edges: list[dict[int, int]] = [{}]
        accepts = [False]
        for piece in pieces:
            state = 0
            for byte in piece:
                if byte not in self.edges[state]:
                    self.edges[state][byte] = len(self.edges)
                    self.edges.append({})
                    accepts.append(False)
                state = self.edges[state][byte]
            accepts[state] = True
        # The state after the longest pieces are split off, and how many they were.
        self.failure, self.popped = [-1] * len(accepts), [0] * len(accepts)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in self.edges[parent].items():
                if accepts[state]:
                    self.failure[state], self.popped[state] = 0, 1
                else:
                    rest, popped = self.failure[parent], self.popped[parent]
                    while byte not in self.edges[rest]:
                        popped += self.popped[rest]
                        rest = self.failure[rest]
                    self.failure[state], self.popped[state] = self.edges[rest][byte], popped
                queue.append(state)

    def count(self, word: bytes) -> int:
        edges, failure, popped = self.edges, self.failure, self.popped
        state = total = 0
        for byte in word:
            while byte not in edges[state]:
                total += popped[state]
                state = failure[state]
            state = edges[state][byte]
        while state:
            total += popped[state]
            state = failure[state]
        return total


def ended(word: bytes) -> bytes:
    """``word`` with its last byte marked."""
    return word[:-1] + LAST + word[-1:]


@lru_cache(maxsize=1)
def _counter(path: str):
    from martlet.llm.bpe import byte_letters

    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    pieces = {ended(bytes([b])) for b in range(256)}
    for token in vocab:
        piece = bytes(byte_of[c] for c in token.removesuffix(WORD_END))
        pieces.add(ended(piece) if token.endswith(WORD_END) else piece)
    counter = PieceCounter(pieces - {b""})
    return lru_cache(maxsize=500_000)(lambda word: counter.count(ended(word.encode())))


@lru_cache(maxsize=1)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def split_words(text: str | None, path: str) -> list[str]:
    """The words of ``text`` that the tokenizer file at ``path`` would merge on their own."""
    if SETTLED.fullmatch(text or ""):
        return BARE.findall((text or "").lower())
    library = _library(path)
    clean = library.normalizer.normalize_str(text)
    return [clean[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(clean)]


def count_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` (long)."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces = _counter(path)
        words = [split_words(t, path) for t in texts]
        return pd.DataFrame({"n_words": map(len, words), "n_tokens": (sum(map(pieces, w)) for w in words)}, dtype="int64")

    return docs.withColumn("_counts", count(F.col(text))).select(
        *[c for c in docs.columns if c not in ("n_words", "n_tokens")], "_counts.n_words", "_counts.n_tokens"
    )
