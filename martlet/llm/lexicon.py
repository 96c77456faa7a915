"""A minimal acyclic transducer that maps words to their token ids.

Words share prefixes and suffixes in one automaton. Every arc carries the
number of words that sort before those behind it, so the sum along a word's
path is the word's rank, and the rank addresses its ids. The automaton is a
single file of integers that readers map into memory, so the Python workers
of one machine share its pages.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]], path: str) -> None:
    """Write the automaton of ``entries`` (non-empty word to ids) to a ``.npy`` file."""
    register: dict[tuple, int] = {}
    behind: list[int] = []  # words accepted from each state on

    def freeze(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The state with this future; equal futures are one state."""
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(register)
            behind.append(final + sum(behind[target] for _, target in arcs))
        return register[key]

    words = sorted(entries)
    open_states: list[list] = [[False, []]]  # along the latest word: final, arcs
    latest = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            open_states[-1][1].append((latest[len(open_states) - 1], freeze(final, arcs)))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(latest, word)) if a != b), min(len(latest), len(word)))
        close(shared)
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] = True
        latest = word
    close(0)
    root = freeze(*open_states[0])

    keys, targets, skips = [], [], []
    for (final, arcs), state in register.items():
        before = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += behind[target]
    finals = [int(final) for final, _ in register]
    ids = [entries[w] for w in words]
    starts = [0, *accumulate(map(len, ids))]
    parts = [keys, targets, skips, finals, starts, [i for x in ids for i in x]]
    np.save(path, np.array([root, *map(len, parts), *(x for part in parts for x in part)], dtype=np.int64))


class Lexicon:
    """Reads a compiled automaton; looks up many words at a time."""

    def __init__(self, path: str):
        flat = np.load(path, mmap_mode="r")
        self.root = int(flat[0])
        bounds = np.cumsum([7, *flat[1:7]])
        self.keys, self.targets, self.skips, self.finals, self.starts, self.ids = (
            flat[a:b] for a, b in zip(bounds, bounds[1:])
        )

        self.packed = self.ids.astype("<u4").tobytes()

    def packed_ids(self, ranks: np.ndarray) -> list[bytes]:
        """The ids of many words by rank, four bytes each; nothing where the rank is -1."""
        known = np.maximum(ranks, 0)
        starts, ends = 4 * self.starts[known], np.where(ranks < 0, 0, 4 * self.starts[known + 1])
        return [self.packed[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, -1 where it is unknown."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        found = np.full(len(words), -1, np.int64)
        alive = np.flatnonzero(sizes > 0)
        state, rank = np.full(len(alive), self.root), np.zeros(len(alive), np.int64)
        step = 0
        while len(alive) and len(self.keys):
            key = state << 8 | letters[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            alive, at, rank = alive[known], at[known], rank[known]
            state, rank = self.targets[at], rank + self.skips[at]
            step += 1
            ended = sizes[alive] == step
            accepted = ended & (self.finals[state] == 1)
            found[alive[accepted]] = rank[accepted]
            alive, state, rank = alive[~ended], state[~ended], rank[~ended]
        return found

    def outputs(self, rank: int) -> np.ndarray:
        return self.ids[self.starts[rank] : self.starts[rank + 1]]
