"""Text that repeats itself: maximal periodic runs of words, found while the words are appended.

A run is a stretch of words with period ``q`` at least twice as long as ``q``.
For every power of two ``L``, each completed block of ``L`` words is a catcher
for the periods from ``4 L`` to ``8 L``: whatever is appended is compared with
the four blocks that lie so far back, by hashes of ``L`` words. A repeated
stretch of ``q`` words holds at least three whole blocks, so three matches in a
row at one distance start a comparison word by word, which ends at the first
difference. Shorter periods are compared directly. Stretches that still match
at the end of the text go on when more words are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.words import blocks, texts

#: Shorter runs are not reported, however small their period.
LEAST_WORDS = 12
#: Periods below this are compared word by word.
DIRECT = 8
MIX, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Catchers:
    """Finds the runs of a growing sequence of words, given as integers (equal words, equal integers).

    ``longest`` bounds the length of a run: periods over half of it are not looked for.
    """

    def __init__(self, longest: int = 2**62):
        self.longest = longest
        self.words = np.empty(0, np.int64)
        #: For each block length: the place of its first hash that is still held, and the hashes.
        self.levels: list[tuple[int, np.ndarray]] = [(0, np.empty(0, np.uint64))]
        #: For each period, where the stretch began that still matches at the end.
        self.open: dict[int, int] = {}
        self.found: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate((self.words, np.asarray(words, np.int64)))
        for period in [q for q in self.open if q >= DIRECT]:
            self.follow(period, self.open.pop(period), before)
        for period in range(1, DIRECT):
            self.compare(period, before)
        start, hashes = self.levels[0]
        self.levels[0] = start, np.concatenate((hashes, self.words[before:].astype(np.uint64) * MIX))
        k = 1
        while 8 * 2**k <= min(len(self.words), self.longest):
            if k == len(self.levels):
                self.levels.append((0, np.empty(0, np.uint64)))
            self.catch(2**k, k)
            k += 1
        for k, (start, hashes) in enumerate(self.levels):
            # Sixteen blocks reach as far back as the next windows and the first ones of a new level need.
            drop = max(0, len(hashes) // 2**k - 16) * 2**k
            self.levels[k] = start + drop, hashes[drop:]

    def compare(self, period: int, before: int) -> None:
        """Extends the stretches with a small period by the words from ``before`` on."""
        x = self.words
        lo = max(self.open.pop(period, before), period)
        if lo >= len(x):
            return
        same = x[lo:] == x[lo - period : len(x) - period]
        edge = np.flatnonzero(np.diff(same, prepend=False, append=False))
        start, stop = lo + edge[::2], lo + edge[1::2]
        if len(stop) and stop[-1] == len(x):
            self.open[period] = int(start[-1])
            start, stop = start[:-1], stop[:-1]
        long = stop - start + period >= max(LEAST_WORDS, 2 * period)
        self.found += [(a - period, b, period) for a, b in zip(start[long].tolist(), stop[long].tolist())]

    def catch(self, size: int, k: int) -> None:
        """Compares the new windows of ``size`` words with the catchers of that size."""
        lower, halves = self.levels[k - 1]
        start, held = self.levels[k]
        new = start + len(held)  # The first window whose hash is not known yet.
        left = halves[new - lower : len(halves) - size // 2]
        right = halves[new - lower + size // 2 :]
        hashes = np.concatenate((held, (left ^ (left >> np.uint64(29))) * TURN + right))
        self.levels[k] = start, hashes
        first = max(start + 4 * size, (new // size - 2) * size)
        windows = hashes[first - start :]
        if len(windows) <= 2 * size:
            return
        heads = hashes[::size]
        at, periods = [], []
        for back in range(4, 8):
            own = (first - start) // size - back
            skip = max(0, -own) * size
            other = np.repeat(heads[max(0, own) : max(0, own) + len(windows) // size + 1], size)[: max(0, len(windows) - skip)]
            match = windows[skip:] == other
            three = np.flatnonzero(match[2 * size :] & match[size:-size] & match[: -2 * size]) + skip + 2 * size
            at.append(first + three)
            periods.append(back * size + (first + three) % size)
        at, periods = np.concatenate(at), np.concatenate(periods)
        fresh = at >= new
        at, periods = at[fresh], periods[fresh]
        order = np.argsort(at, kind="stable")
        at, periods = at[order], periods[order]
        live = np.ones(len(at), bool)
        # A run with a smaller period repeats itself at every multiple too.
        smaller = [(a, b, q) for a, b, q in self.found if b - a >= 4 * q] if len(at) else []
        for a, b, q in smaller + [(a - q, len(self.words), q) for q, a in self.open.items()] * bool(len(at)):
            lo, hi = np.searchsorted(at, (a, b - size + 1))
            live[lo:hi] &= (periods[lo:hi] % q != 0) | (at[lo:hi] - periods[lo:hi] < a) | (periods[lo:hi] == q)
        done: dict[int, int] = {}
        for i, q in zip(at[live].tolist(), periods[live].tolist()):
            if q not in self.open and i >= done.get(q, 0):
                done[q] = self.follow(q, self.back(q, i), i)

    def back(self, period: int, place: int) -> int:
        """Where the stretch around ``place`` begins to equal the words ``period`` before."""
        x, step = self.words, 64
        while place > period:
            lo = max(period, place - step)
            differ = np.flatnonzero(x[lo:place] != x[lo - period : place - period])
            if len(differ):
                return lo + int(differ[-1]) + 1
            place, step = lo, 2 * step
        return place

    def follow(self, period: int, start: int, place: int) -> int:
        """Follows a stretch that matches from ``start`` to ``place`` to its end, and returns that."""
        x, step = self.words, 64
        while place < len(x):
            hi = min(len(x), place + step)
            differ = np.flatnonzero(x[place:hi] != x[place - period : hi - period])
            if len(differ):
                place += int(differ[0])
                if place - start >= period:
                    self.found.append((start - period, place, period))
                return place
            place, step = hi, 2 * step
        self.open[period] = start
        return place

    def runs(self) -> np.ndarray:
        """``(start, length, period)`` of every run so far, by start and period; the period is the smallest."""
        size = len(self.words)
        still = [(a - q, size, q) for q, a in self.open.items() if size - a + q >= max(LEAST_WORDS, 2 * q)]
        every = np.array(self.found + still, np.int64).reshape(-1, 3)
        every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
        # A stretch found at a multiple of its period has the same ends as with the period itself.
        every = every[np.concatenate(([True], (every[1:, :2] != every[:-1, :2]).any(axis=1)))[: len(every)]]
        every[:, 1] -= every[:, 0]
        return every[np.lexsort((every[:, 2], every[:, 0]))]


class Numbers(dict):
    """A number for each word, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def find_runs(block: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text of a block, which are looked for in one go: a number of its own ends each text."""
    number = Numbers()
    sizes = np.array([len(words) + 1 for words in block])
    ends = np.cumsum(sizes)
    joined = np.empty(int(sizes.sum()), np.int64)
    for k, words in enumerate(block):
        joined[ends[k] - sizes[k] : ends[k] - 1] = list(map(number.__getitem__, words))
        joined[ends[k] - 1] = -1 - k
    catchers = Catchers(int(sizes.max()))
    catchers.append(joined)
    runs = catchers.runs()
    cuts = np.searchsorted(runs[:, 0], ends)
    runs[:, 0] -= (ends - sizes)[np.searchsorted(ends, runs[:, 0], side="right")]
    return np.split(runs, cuts[:-1])


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces; of each run only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each text of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start
    and period, only the smallest period of a stretch) and ``collapsed``, the
    text's words with each run cut to its first period. A null or empty text
    has no runs and collapses to an empty one; repeated rows come back
    repeated, other columns are ignored, and an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(texts(batch.column("text"))):
                split = [text.split() for text in block]
                runs = find_runs(split)
                counts = np.cumsum([0, *map(len, runs)])
                fields = [pa.array(x) for x in np.concatenate(runs).T]
                found = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                short = pa.array([collapsed(*x) for x in zip(split, runs)], pa.binary()).cast(pa.string())
                yield pa.record_batch([batch.column("doc_id").slice(at, len(block)), found, short], ["doc_id", "runs", "collapsed"])
                at += len(block)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run; of equally long ones the first, then the one with the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("finer"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        "best.length",
        (-F.col("best.finer")).alias("period"),
        F.expr("1000 * best.length div -best.finer").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
