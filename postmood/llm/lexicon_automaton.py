"""A minimal acyclic transducer from byte strings to id sequences.

Words that share an ending share the states that spell it.  Every edge carries
a number; the numbers along a word's path add up to the word's position in the
sorted word list, and that position selects the word's ids.  All tables live in
one flat integer file that tasks map into memory instead of loading.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HEADER = 4


class _State:
    __slots__ = ("edges", "final", "count", "number")

    def __init__(self) -> None:
        self.edges: dict[int, _State] = {}
        self.final = False
        self.count = 0
        self.number = -1

    def signature(self) -> tuple:
        return (self.final, *((byte, id(child)) for byte, child in self.edges.items()))


def build(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> np.ndarray:
    """Compile distinct, byte-sorted, non-empty words and their ids into one int64 array."""
    root, known = _State(), {}
    path: list[tuple[_State, int]] = []  # the last word's states, not yet shared

    def share(down_to: int) -> None:
        while len(path) > down_to:
            parent, byte = path.pop()
            child = parent.edges[byte]
            parent.edges[byte] = known.setdefault(child.signature(), child)

    previous = b""
    for word in words:
        common = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            common += 1
        share(common)
        state = path[-1][0].edges[path[-1][1]] if path else root
        for byte in word[common:]:
            state.edges[byte] = child = _State()
            path.append((state, byte))
            state = child
        state.final = True
        previous = word
    share(0)

    order: list[_State] = []
    stack = [(root, False)]
    while stack:  # children before parents, so that counts are ready
        state, done = stack.pop()
        if done:
            state.count = state.final + sum(child.count for child in state.edges.values())
            state.number = len(order)
            order.append(state)
        elif state.number == -1:
            state.number = -2
            stack.append((state, True))
            stack.extend((child, False) for child in state.edges.values() if child.number == -1)
    keys, targets, adds = [], [], []
    for state in order:
        before = int(state.final)
        for byte, child in state.edges.items():
            keys.append(state.number << 8 | byte)
            targets.append(child.number << 1 | child.final)
            adds.append(before)
            before += child.count
    by_key = np.argsort(keys, kind="stable") if keys else np.zeros(0, np.int64)
    lengths = np.array([len(x) for x in ids], np.int64)
    return np.concatenate([
        np.array([len(keys), len(words), lengths.sum(), root.number], np.int64),
        np.array(keys, np.int64)[by_key], np.array(targets, np.int64)[by_key],
        np.array(adds, np.int64)[by_key], np.concatenate([[0], lengths.cumsum()]).astype(np.int64),
        np.array([i for x in ids for i in x], np.int64)])


class Lexicon:
    """Looks words up in a compiled transducer, many words at a time."""

    def __init__(self, table: np.ndarray) -> None:
        edges, words, ids, self.root = (int(x) for x in table[:HEADER])
        parts = np.cumsum([HEADER, edges, edges, edges, words + 1, ids])
        self.keys, self.targets, self.adds, self.offsets, self.ids = (
            table[a:b] for a, b in zip(parts, parts[1:]))
        self.packed = memoryview(self.ids.astype("<u4").tobytes())
        self.ends = (4 * self.offsets).tolist()

    def positions(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's position in the lexicon, or -1 for a word it lacks."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not len(words):
            return found
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths.cumsum() - lengths
        alive = np.flatnonzero(lengths)
        state = np.full(len(alive), self.root, np.int64)
        position = np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):
            wanted = state << 8 | text[starts[alive] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            ok = self.keys[edge] == wanted
            alive, edge, position = alive[ok], edge[ok], position[ok] + self.adds[edge[ok]]
            target = self.targets[edge]
            step += 1
            ended = lengths[alive] == step
            final = ended & (target & 1).astype(bool)
            found[alive[final]] = position[final]
            alive, state, position = alive[~ended], target[~ended] >> 1, position[~ended]
        return found

    def packed_ids(self, position: int) -> bytes:
        """Ids of the word at a position, as little-endian unsigned 32-bit integers."""
        return bytes(self.packed[self.ends[position]:self.ends[position + 1]])
