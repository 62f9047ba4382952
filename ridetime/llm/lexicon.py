"""Frequent words and their token ids in a minimal acyclic automaton, one file that every worker maps into memory.

Words with common endings share states. Each transition carries a number, and
the sum along a word's path is the word's place in sorted order, which finds
its token ids in a table at the end of the file.
"""

from __future__ import annotations

import numpy as np

PARTS = (("keys", "<u8"), ("targets", "<u4"), ("numbers", "<u4"), ("accepts", "u1"), ("starts", "<u4"), ("ids", "<u4"))


def compiled(words: dict[bytes, list[int]]) -> bytes:
    """The file for ``words`` and their ids."""
    register: dict[tuple, int] = {}
    accepts, counts, arcs = [], [], []

    def settled(accept: bool, own: list[tuple[int, int]]) -> int:
        """The state that accepts and leads on alike, a new one if there is none."""
        key = accept, *own
        if key not in register:
            register[key] = len(accepts)
            number = int(accept)
            for letter, target in own:
                arcs.append((len(accepts) << 8 | letter, target, number))
                number += counts[target]
            accepts.append(accept)
            counts.append(number)
        return register[key]

    # The states along the latest word, which can still change: [accepts, transitions].
    path: list[list] = [[False, []]]
    before = b""
    order = sorted(words)
    for word in [*order, b""]:
        common = next((k for k, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        while len(path) - 1 > common:
            state = settled(*path.pop())
            path[-1][1].append((before[len(path) - 1], state))
        path += [[False, []] for _ in range(common, len(word))]
        path[-1][0] |= word in words
        before = word
    settled(*path.pop())
    keys, targets, numbers = np.array(arcs, np.uint64).reshape(-1, 3).T  # States are numbered as they settle, so keys are sorted.
    sizes = np.array([len(words[w]) for w in order], np.uint32)
    parts = {
        "keys": keys,
        "targets": targets,
        "numbers": numbers,
        "accepts": accepts,
        "starts": np.concatenate(([0], np.cumsum(sizes))),
        "ids": [k for w in order for k in words[w]],
    }
    arrays = [np.asarray(parts[name]).astype(kind) for name, kind in PARTS]
    return np.array([len(x) for x in arrays], "<i8").tobytes() + b"".join(x.tobytes() for x in arrays)


class Lexicon:
    """Looks words up in a compiled file, which stays on disk and is shared by all processes of a machine."""

    def __init__(self, path: str):
        sizes = np.fromfile(path, "<i8", len(PARTS))
        at = sizes.nbytes
        for (name, kind), size in zip(PARTS, sizes.tolist()):
            setattr(self, name, np.asarray(np.memmap(path, kind, "r", at, size)) if size else np.empty(0, kind))
            at += size * np.dtype(kind).itemsize

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian 32-bit integers, or None where the file doesn't have it."""
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(sizes) - sizes
        state = np.full(len(words), len(self.accepts) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        live, step = np.arange(len(words)), 0
        while len(live := live[sizes[live] > step]) and len(self.keys):
            key = (state[live] << 8 | letters[start[live] + step]).astype(np.uint64)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            state[live[~known]] = -1
            live, at = live[known], at[known]
            state[live] = self.targets[at]
            number[live] += self.numbers[at]
            step += 1
        known = (state >= 0) & (self.accepts[state] == 1) & ((step > 0) | (sizes == 0))
        number[~known] = 0
        starts, stops = (4 * self.starts[number].astype(np.int64)).tolist(), (4 * self.starts[number + known].astype(np.int64)).tolist()
        ids = memoryview(self.ids).cast("B") if len(self.ids) else b""
        return [bytes(ids[a:b]) if ok else None for a, b, ok in zip(starts, stops, known.tolist())]
