"""Packing token pieces into fixed-length sequences by patterns of a few lengths.

Only the histogram of piece lengths (at most as many rows as a sequence has
tokens) decides the packing. Patterns of one to three lengths that fill a
sequence exactly are enumerated; non-negative least squares fits how often each
is used; the counts are rounded, and what is left is packed best-fit. Pieces of
each length are then numbered and take the slots of their length in that order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.store import stored, table
from ridetime.llm.tokens import encoder

CAPACITY = 1024
PIECES = "doc_id long, piece int, start long, length long, tokens binary"


def cut(ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document: all but the first are full."""
    first = ids % capacity or min(ids, capacity)
    return [(0, first), *((k, capacity) for k in range(first, ids, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """Token ids of ``docs(doc_id, text)`` with ``end_id`` after each text, in pieces of at most ``capacity``.

    ``tokens`` has the ids as little-endian 32-bit integers. A null or empty
    text is one piece of one id. Repeated rows come back repeated.
    """
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = own.ids(text.as_py() or "") + end
                rows += [(doc_id, k, a, n, ids[4 * a : 4 * (a + n)]) for k, (a, n) in enumerate(cut(len(ids) // 4, capacity))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def patterns(capacity: int, grid: int = 32) -> np.ndarray:
    """Rows of three lengths that add up to ``capacity``, 0 for none: all pairs, and triples whose smallest is a multiple of ``grid``."""
    pairs = [(0, a, capacity - a) for a in range(1, capacity // 2 + 1)]
    triples = [(a, b, capacity - a - b) for a in range(grid, capacity // 3 + 1, grid) for b in range(a, (capacity - a) // 2 + 1)]
    return np.array(pairs + triples).reshape(-1, 3)


def fit_repeats(lengths: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats of each pattern whose pieces come closest to ``counts`` (by length) in least squares.

    Accelerated projected gradient; the step is one over a bound on the largest
    eigenvalue, which is a pattern's pieces times the most patterns with one length.
    """
    used = lengths > 0
    size = len(counts)
    share = np.bincount(lengths[used], minlength=size).max() * 3.0
    x = ahead = np.zeros(len(lengths))
    momentum = 1.0
    for _ in range(rounds):
        made = np.bincount(lengths.ravel(), np.repeat(ahead, 3) * used.ravel(), size)
        gradient = ((made - counts)[lengths] * used).sum(axis=1)
        new = np.maximum(0.0, ahead - gradient / share)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)`` that place every piece; ``counts[n]`` pieces have ``n`` tokens, the last index being the capacity."""
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    chosen = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0

    def take(lengths: list[int], most: int) -> None:
        each, needed = np.unique(lengths, return_counts=True)
        times = min(most, int((left[each] // needed).min()))
        if times > 0:
            left[each] -= times * needed
            chosen.append((lengths, times))

    shapes = patterns(capacity)
    repeats = fit_repeats(shapes, left.astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1e-3:
            break
        take([int(n) for n in shapes[k] if n], ceil(repeats[k]))
    while left.any():
        lengths, gap, free = [], capacity, left.copy()
        while gap and (fits := np.flatnonzero(free[: gap + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= lengths[-1]
        take(lengths, int(left.max()))
    return chosen


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``, lengths from 1 to ``capacity``.

    A length may hold any share of the rows: its pieces are numbered in
    many parts at once. Equal rows take different places. An empty table gives
    an empty result.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan(counts):
        offset = 0
        for n in lengths:
            slots.append((n, int(used[n]), int(used[n]) + times, sequences, offset))
            used[n] += times
            offset += n
        sequences += times
    parts = max(64, ceil(int(counts.sum()) / 20_000))
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = salted.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = salted.withColumn("within", within).join(earlier, ["length", "part"]).withColumn("rank", F.col("within") + F.col("earlier"))
    slot = F.broadcast(spark.createDataFrame(slots, "size long, low long, high long, first long, offset long"))
    fits = (F.col("length") == slot.size) & (F.col("rank") >= slot.low) & (F.col("rank") < slot.high)
    return numbered.join(slot, fits).select(*pieces.columns, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, tokens)``: the packed ids of each sequence, from pieces with their ``tokens``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda done, x: F.concat(done, x.tokens)).alias("tokens"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer or default_tokenizer())
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(stored(narrow, "pieces"))


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed(table(spark, sf_dir, "documents"))
