"""A minimal acyclic transducer: words in, positions in a sorted word list out.

The automaton shares prefixes and suffixes of its words.  Each edge carries the
number of words that sort before those reached through it, so the sum along a
word's path is the word's position, which indexes any per-word output.  The
arrays are flat, so a file of them can be memory-mapped by many processes.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(words: list[bytes], outputs: list[list[int]]) -> bytes:
    """Build the automaton over distinct, sorted, non-empty words; outputs[i] belongs to words[i]."""
    register: dict[tuple, int] = {}
    edges_of: list[tuple] = []
    path: list[list] = [[False, []]]  # per open state: whether a word ends here, and its edges (byte, target)

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in register:
                register[key] = len(edges_of)
                edges_of.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], register[key])

    previous = b""
    for word in words:
        if word <= previous:
            raise ValueError("words must be distinct, sorted and not empty")
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    root = len(edges_of)
    edges_of.append((path[0][0], tuple(path[0][1])))

    below = np.zeros(len(edges_of), np.int64)  # words accepted from each state; targets precede their sources
    keys, targets, skipped = [], [], []
    for state, (final, edges) in enumerate(edges_of):
        count = int(final)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skipped.append(count)
            count += int(below[target])
        below[state] = count
    final = np.array([f for f, _ in edges_of], np.int64)
    starts = np.cumsum([0, *map(len, outputs)])
    flat = [i for ids in outputs for i in ids]
    parts = [np.asarray(x, np.int64) for x in (keys, targets, skipped, final, starts, flat)]
    return np.concatenate([np.array([root, *map(len, parts)], np.int64), *parts]).tobytes()


class Lexicon:
    """Looks up many words at a time in a compiled automaton."""

    def __init__(self, numbers: np.ndarray):
        self.root = int(numbers[0])
        ends = 7 + np.cumsum(numbers[1:7])
        self.keys, self.targets, self.skipped, self.final, self.starts, self.flat = (
            numbers[end - size : end] for end, size in zip(ends, numbers[1:7])
        )

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        return cls(np.memmap(path, np.int64, "r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's position in the sorted list, or -1."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        alive = np.flatnonzero(lengths > 0)
        state = np.full(len(alive), self.root, np.int64)
        index = np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):
            wanted = state * 256 + letters[offsets[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            alive, at = alive[hit], at[hit]
            state, index = self.targets[at], index[hit] + self.skipped[at]
            step += 1
            ended = lengths[alive] == step
            accepted = ended & (self.final[state] == 1)
            found[alive[accepted]] = index[accepted]
            alive, state, index = alive[~ended], state[~ended], index[~ended]
        return found

    def output(self, position: int) -> list[int]:
        return self.flat[self.starts[position] : self.starts[position + 1]].tolist()
