"""Suffix array of a byte string by grouping suffixes on their Lyndon prefixes.

First, groups of suffixes are taken from the greatest down. Each member points
to the nearest suffix before it that is in a lower group; those pointed to have
just had their Lyndon prefix lengthened and move to a group of their own right
above the one they leave. Then the groups are read from the smallest up: each
suffix read puts the suffixes that end at it in their groups, next in order.
Linear in the number of pointers followed, and nothing is renamed or sorted again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in lexicographic order."""
    n = len(text)
    first: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        first.setdefault(c, []).append(i)
    letters = sorted(first)
    members = [first[c] for c in letters]
    number = {c: g for g, c in enumerate(letters)}
    group = [number[c] for c in text]
    below = [g - 1 for g in range(len(letters))]
    above = [g + 1 for g in range(len(letters))]
    prev, done, order = [-1] * n, bytearray(n), []

    g = len(letters) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        members[g] = ()
        for i in own:
            done[i] = 1
        times: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and done[p]:
                p = prev[p]
            prev[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, k in times.items():
            moved.setdefault((k, group[p]), []).append(p)
        for k, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, high = len(below), above[old]
            members.append(moved[k, old])
            for p in moved[k, old]:
                group[p] = new
            below.append(old)
            above.append(high)
            above[old] = new
            below[high] = new
        if own:
            order.append(g)
        g = below[g]

    out: list[list[int]] = [[] for _ in below]
    placed = bytearray(n)

    def put_before(i: int) -> None:
        s = i - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            out[group[s]].append(s)
            s = prev[s]

    put_before(n)
    result: list[int] = []
    for g in reversed(order):
        for i in out[g]:
            put_before(i)
        result += out[g]
    return result
