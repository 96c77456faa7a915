"""A compact n-gram trie of smoothed probabilities, read through a memory map.

Level k holds the n-grams of k words, sorted by context and word. Every node
keeps its word, a quantised log10 probability, a quantised weight for what
follows it unseen, and the place where its successors begin. Those places never
fall, so they are stored as Elias-Fano sequences. A text is looked up from word
to word: the node of the words so far bounds the search for the next one.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

STEPS = 4096  # quantised log10 probabilities per factor of ten, down to 10 ** -16
STRENGTH = 400.0  # how many occurrences of a context the shorter context weighs as much as
U64 = np.uint64


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(logs * -STEPS), 65535).astype(np.uint16)


def _set_bits(words: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Place ``values`` at bit positions ``at``; they may reach into the next word."""
    place, shift = at >> 6, (at & 63).astype(U64)
    np.bitwise_or.at(words, place, values << shift)
    over = shift > 0
    np.bitwise_or.at(words, place[over] + 1, values[over] >> (U64(64) - shift[over]))


class EliasFano:
    """A sequence of integers that never falls: low bits packed, high bits as gaps in a bit string."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray, width: int):
        self.low, self.high, self.ranks, self.width = low, high, ranks, width

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * width // 64 + 2, U64)
        if width:
            _set_bits(low, np.arange(n) * width, (values & ((1 << width) - 1)).astype(U64))
        at = (values >> width) + np.arange(n)
        high = np.zeros((int(at[-1]) if n else 0) // 64 + 1, U64)
        np.bitwise_or.at(high, at >> 6, U64(1) << (at & 63).astype(U64))
        return cls(low, high, np.cumsum(np.bitwise_count(high), dtype=np.int64), width)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, i, side="right")
        rest, bits = i - (self.ranks[word] - np.bitwise_count(self.high[word])), self.high[word]
        at = word * 64
        for half in (32, 16, 8, 4, 2, 1):  # the position of the wanted one among the word's set bits
            below = np.bitwise_count(bits & U64((1 << half) - 1)).astype(np.int64)
            further = rest >= below
            rest, at = rest - below * further, at + half * further
            bits = np.where(further, bits >> U64(half), bits)
        found = at - i << self.width
        if self.width:
            place, shift = i * self.width >> 6, (i * self.width & 63).astype(U64)
            low = self.low[place] >> shift | np.where(shift > 0, self.low[place + 1] << (U64(64) - np.maximum(shift, U64(1))), U64(0))
            found |= (low & U64((1 << self.width) - 1)).astype(np.int64)
        return found


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays, backed by an unnamed file that is mapped into memory."""
    with tempfile.TemporaryFile() as file:
        for array in arrays:
            file.write(array.tobytes())
        file.write(b"\0")
        file.flush()
        view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    ends = np.cumsum([0, *(a.nbytes for a in arrays)]).tolist()
    return [np.frombuffer(view, a.dtype, len(a), start) for a, start in zip(arrays, ends)]


class NgramTrie:
    """``levels``: per length, the sorted (context node, word) pairs and how often each occurs.

    Contexts are numbers of pairs of the level before, those that never occur
    included; the trie leaves the latter out. ``unigram`` gives the log10
    probability of a word from its count.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], unigram, strength: float = STRENGTH):
        self.unseen = float(unigram(np.zeros(1))[0])
        self.words, self.logs, self.rest, self.follow = [], [], [], []
        seen_before = context_counts = None
        for k, (context, word, count) in enumerate(levels):
            seen = count > 0
            if k:  # a context past the last pair stands for the beginning of a text
                seen &= np.append(seen_before, False)[context]
            word, own = word[seen].astype(np.uint32), count[seen].astype(float)
            if k == 0:
                logs = unigram(own)
            else:
                node = (np.cumsum(seen_before) - 1)[context[seen]]
                starts = np.searchsorted(node, np.arange(len(context_counts) + 1))
                self.follow.append(EliasFano.of(starts))
                shorter = 10.0 ** self._logs(k - 1, self._suffixes(k, node, word))
                logs = np.log10((own + strength * shorter) / (context_counts[node] + strength))
            self.words.append(word)
            self.logs.append(quantise(logs))
            self.rest.append(quantise(np.log10(strength / (own + strength))))
            seen_before, context_counts = seen, own
            self.context = node if k else None
        follow = [part for f in self.follow for part in (f.low, f.high.view(U64), f.ranks)]
        flat = mapped([*follow, *self.words, *self.logs, *self.rest])
        self.follow = [EliasFano(*flat[3 * i : 3 * i + 3], f.width) for i, f in enumerate(self.follow)]
        n, flat = len(levels), flat[len(follow) :]
        self.words, self.logs, self.rest = flat[:n], flat[n : 2 * n], flat[2 * n :]

    def _suffixes(self, k: int, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Nodes of level k - 1 for n-grams of level k without their first word."""
        if k == 1:
            return np.searchsorted(self.words[0], word)
        return self.successors(k - 1, self._suffixes(k - 1, self.context[node], self.words[k - 1][node]), word)

    def _logs(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.logs[level][nodes] / -STEPS

    def successors(self, level: int, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The nodes of ``level`` for ``word`` after the nodes one level up; -1 where there is none."""
        found = np.full(len(node), -1)
        at = np.flatnonzero(node >= 0)
        low, end = self.follow[level - 1][node[at]], self.follow[level - 1][node[at] + 1]
        words, wanted, high = self.words[level], word[at], end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = low[open_] + high[open_] >> 1
            less = words[middle] < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        hit = np.flatnonzero(low < end)
        hit = hit[words[low[hit]] == wanted[hit]]
        found[at[hit]] = low[hit]
        return found

    def score(self, tokens: np.ndarray, end: int = 0) -> np.ndarray:
        """log10 probability of every token of texts that each close with ``end``, which also opens them."""
        place = np.minimum(np.searchsorted(self.words[0], tokens), max(len(self.words[0]) - 1, 0))
        if not len(self.words[0]):
            return np.full(len(tokens), self.unseen)
        node = np.where(self.words[0][place] == tokens, place, -1)
        logs = np.where(node >= 0, self._logs(0, node), self.unseen)
        opening = np.concatenate([[end], tokens[:-1]]) == end
        for level in range(1, len(self.words)):
            before = np.concatenate([[-1], node[:-1]])
            if level == 1:
                before[0] = 0 if self.words[0][0] == end else -1
            else:
                before[opening] = -1  # a text's first word knows nothing of the text before
            node = self.successors(level, before, tokens)
            backed = np.where(before >= 0, self.rest[level - 1][before] / -STEPS, 0.0)
            logs = np.where(node >= 0, self._logs(level, node), logs + backed)
        return logs
