"""Mixing sources to target weights by cube-method balanced sampling.

A source whose target is r times its size gives every document floor(r) times,
and once more with probability r - floor(r). The cube method makes these
draws together: it moves the vector of probabilities through the null space of
the balancing constraints (how many documents, how many tokens) until nearly all
are 0 or 1, so both totals stay as planned. Blocks of documents fly at the same
time; what each leaves undecided, two documents at most, flies on together, and
only the last few of a source are landed with the constraints dropped. A source
that fits one block lands at once, whatever the size of the others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import product
from math import ceil
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.store import stored, table
from ridetime.llm.words import WORD

WEIGHTS = (1.0, 2.0, 3.0)
BLOCK = 2048


def fill_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total of ``sizes`` by ``weights``, no target above ``most`` times its size.

    The excess of those that reach their limit goes to the others by weight,
    again until none is above. Sources of size 0 get 0.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), {k for k, s in enumerate(sizes) if s > 0}
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] >= most * sizes[k]}
        if not full:
            for k in open_:
                targets[k] = unit * weights[k]
            break
        for k in full:
            targets[k] = most * sizes[k]
            left -= targets[k]
        open_ -= full
    return targets


def fly(chance: list[float], sizes: list[float], seed: str, land: bool) -> list[float]:
    """Move the chances of one block to 0 or 1, keeping their sum and the sum of ``chance * size``.

    Three undecided documents at a time span one direction that changes neither
    total; a step along it, forwards or backwards so that expectations stay,
    decides at least one. At most two stay undecided. To land, the last eight
    documents do not fly: all undecided ones together take the outcome that
    leaves the token total nearest to its plan. Then documents are taken in, left
    out or swapped as long as that brings the total nearer.
    """
    free = [k for k, x in enumerate(chance) if 1e-9 < x < 1 - 1e-9]
    whole = sum(chance[k] * sizes[k] for k in free)
    draw, chance, open_ = Random(seed), list(chance), []
    for k in range(len(chance) - 8 * land):
        if not 1e-9 < chance[k] < 1 - 1e-9:
            chance[k] = float(round(chance[k]))
            continue
        open_.append(k)
        if len(open_) == 3:
            a, b, c = (sizes[i] for i in open_)
            way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
            open_ = step(chance, open_, way, draw)
    if land:
        open_ += range(max(0, len(chance) - 8), len(chance))
        plan = sum(chance[k] * sizes[k] for k in open_)
        chosen = min(product((0.0, 1.0), repeat=len(open_)), key=lambda o: abs(sum(x * sizes[k] for k, x in zip(open_, o)) - plan))
        for k, x in zip(open_, chosen):
            chance[k] = x
        while change := nearer(chance, sizes, free, whole):
            for k in change:
                chance[k] = 1.0 - chance[k]
    return chance


def nearer(chosen: list[float], sizes: list[float], free: list[int], plan: float) -> list[int]:
    """The one or two documents whose change brings the total of the ``free`` ones nearest to ``plan``, none if no change does."""
    missing = plan - sum(chosen[k] * sizes[k] for k in free)
    left_out = sorted((sizes[k], k) for k in free if not chosen[k])
    best, change = abs(missing) - 1e-6, []
    # Taking one out and another one in instead; size 0 stands for neither.
    for out, own in [(0, []), *((sizes[k], [k]) for k in free if chosen[k])]:
        at = bisect_left(left_out, (missing + out, -1))
        for size, other in [(0, []), *((n, [k]) for n, k in left_out[max(0, at - 1) : at + 1])]:
            if abs(missing + out - size) < best:
                best, change = abs(missing + out - size), own + other
    return change


def step(chance: list[float], own: list[int], way: tuple[float, ...], draw: Random) -> list[int]:
    ahead = min((1 - chance[k]) / w if w > 0 else chance[k] / -w for k, w in zip(own, way) if w)
    back = min(chance[k] / w if w > 0 else (1 - chance[k]) / -w for k, w in zip(own, way) if w)
    move = ahead if draw.random() * (ahead + back) < back else -back
    for k, w in zip(own, way):
        chance[k] = min(1.0, max(0.0, chance[k] + move * w))
        if chance[k] < 1e-9 or chance[k] > 1 - 1e-9:
            chance[k] = float(round(chance[k]))
    return [k for k in own if 0 < chance[k] < 1]


def flight(rows: DataFrame, seed: int, land: bool) -> DataFrame:
    """One flight over ``rows(source, doc_id, size, times, chance, open)``.

    ``open`` bounds how many rows of the source are undecided; it sets the number of blocks.
    """
    blocks = F.ceil(F.col("open") / BLOCK)
    block = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), blocks)

    def decide(own: pa.Table) -> pa.Table:
        own = own.sort_by([("size", "descending"), ("doc_id", "ascending")])
        seed_here = f"{seed} {own['source'][0]} {own['doc_id'][0]} {own.num_rows}"
        chance = fly(own["chance"].to_pylist(), own["size"].to_pylist(), seed_here, land)
        return own.set_column(own.schema.get_field_index("chance"), "chance", pa.array(chance, pa.float64()))

    flown = rows.groupBy("source", block.alias("block")).applyInArrow(decide, rows.schema)
    return stored(flown.withColumn("open", 2 * blocks), "flight")


def mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]], most: float = 3.0, seed: int = 0) -> DataFrame:
    """How many words of each row of ``docs(doc_id, source, text)`` the mix takes.

    ``weights`` gives each source's share for the list of sources, in code-point
    order with null last: a mix has few enough sources to weigh one by one, and
    only their totals reach the driver. All rows of ``docs`` are decided, each
    0 to ``most`` times. Null, empty and blank texts have size 0 and take 0
    words. Reruns over the same rows agree. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = {r.source: (r.size, r.docs) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    names = sorted(totals, key=lambda x: (x is None, x or ""))
    targets = fill_targets([totals[x][0] for x in names], weights(names), most)
    known = [(x, totals[x][0], t, totals[x][1]) for x, t in zip(names, targets)]
    planned = F.broadcast(spark.createDataFrame(known, "name string, source_size long, target double, open long"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sized.join(planned, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "doc_id", "size", F.floor(ratio).alias("times"), (ratio - F.floor(ratio)).alias("chance"), "open"
    )
    decided, left = [], max((docs for _, docs in totals.values()), default=0)
    while left > BLOCK:
        flown = flight(rows.where(F.col("open") > BLOCK), seed + len(decided) + 1, land=False)
        decided.append(flown.where("chance in (0, 1)"))
        rows = rows.where(F.col("open") <= BLOCK).union(flown.where("chance not in (0, 1)"))
        left = 2 * ceil(left / BLOCK)
    every = flight(rows, seed, land=True)
    for part in decided:
        every = every.union(part)
    times = (F.col("times") + F.col("chance")).cast("long")
    return every.join(planned.drop("open"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times"), "source"
    )


def rising_weights(names: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return [WEIGHTS[k % len(WEIGHTS)] for k in range(len(names))]


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, repeating, takes."""
    return mix(table(spark, sf_dir, "documents"), rising_weights)
