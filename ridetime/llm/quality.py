"""Quality classifier: a linear support vector machine on naive Bayes scaled n-gram indicators.

Each text becomes the set of its hashed character n-grams. An indicator is
scaled by the log-count ratio of its n-gram between the two classes, each text
to unit length; a hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.labels import held_out, labelled_sample, log_odds, logistic, probability
from ridetime.llm.store import table
from ridetime.llm.words import blocks, texts

GRAM = 5
BITS = 18
MOST_ROWS = 1 << (32 - BITS)


@dataclass(frozen=True)
class Model:
    """``weights`` and ``squares`` hold each bucket's share of the margin and of the text's squared length."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float


def gram_sets(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text, concatenated, and how many each text has.

    A text is read with a space before and after it, so an empty one has none.
    """
    sizes = np.array([len(x) for x in block], np.int64) + 2
    at = np.frombuffer(b"".join(b" %b " % x for x in block), np.uint8)
    if len(at) < GRAM:
        return np.empty(0, np.uint32), np.zeros(len(block), np.int64)
    value = np.zeros(len(at) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        value = value * np.uint32(0x01000193) ^ at[k : k + len(value)]
    value = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    row = np.repeat(np.arange(len(block), dtype=np.uint32), sizes)
    inside = row[: len(value)] == row[GRAM - 1 :]
    keys = np.sort((row[: len(value)][inside] << np.uint32(BITS)) | value[inside])
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & np.uint32((1 << BITS) - 1), np.bincount(keys >> np.uint32(BITS), minlength=len(block))


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    stops = np.cumsum(counts)
    return ends[stops] - ends[stops - counts]


def small_blocks(rows: Iterator[bytes]) -> Iterator[list[bytes]]:
    for block in blocks(rows):
        for lo in range(0, len(block), MOST_ROWS):
            yield block[lo : lo + MOST_ROWS]


def fit(sets: list[np.ndarray], labels: np.ndarray, prior: float, cost: float = 1.0, epochs: int = 12) -> Model:
    """Fit on n-gram sets; ``prior`` is the log-odds of class 1 among all labels.

    Every fifth row is kept out of the weights and turns margins into
    probabilities. With rows of one class only (or none), every text scores the prior.
    """
    positive = labels == 1
    if positive.all() or not positive.any():
        return Model(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, prior)
    held = np.arange(len(sets)) % 5 == 4 if len(sets) >= 50 else np.zeros(len(sets), bool)
    counts = []
    for kind in (True, False):
        own = [s for s, p, h in zip(sets, positive, held) if p == kind and not h] or [np.empty(0, np.uint32)]
        seen = 1.0 + np.bincount(np.concatenate(own), minlength=1 << BITS)
        counts.append(seen / seen.sum())
    ratio = np.log(counts[0] / counts[1])
    rows = [(s, ratio[s] / max(np.sqrt((ratio[s] ** 2).sum()), 1e-12)) for s in sets]
    weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    train, sign = np.flatnonzero(~held), np.where(positive, 1.0, -1.0)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(train):
            at, x = rows[i]
            step = (1.0 - sign[i] * (weights[at] @ x + bias)) / 2.0
            new = min(max(dual[i] + step, 0.0), cost)
            change, dual[i] = (new - dual[i]) * sign[i], new
            weights[at] += change * x
            bias += change
    margins = np.array([weights[at] @ x + bias for at, x in rows])
    slope, offset = logistic(margins[held], positive[held], prior) if held.any() else (2.0, prior)
    return Model(weights * ratio, ratio**2, slope, offset + slope * bias)


def scores(model: Model, rows: Iterator[bytes]) -> Iterator[np.ndarray]:
    for block in small_blocks(rows):
        grams, counts = gram_sets(block)
        margin = row_sums(model.weights[grams], counts) / np.sqrt(np.maximum(row_sums(model.squares[grams], counts), 1e-12))
        yield probability(model.slope * margin + model.offset)


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500, most_chars: int = 200_000) -> Model:
    """Fit on a bounded sample: at most ``rows_per_class`` labelled texts of each class, none over ``most_chars``.

    Only the n-gram sets of these rows reach the driver.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_sets([x])[0].tobytes() for x in texts(batch.column("text"))]
            yield pa.record_batch({"grams": pa.array(found, pa.binary()), "label": batch.column("label")})

    sample = labelled_sample(docs, labels, "quality", rows_per_class, most_chars).mapInArrow(sets, "grams binary, label int").collect()
    return fit([np.frombuffer(r.grams, np.uint32) for r in sample], np.array([r.label for r in sample], np.int64), log_odds(labels, "quality"))


def quality_score(model: Model, column: str = "text") -> F.Column:
    """Probability that a text is of good quality; null reads as an empty text."""

    @F.arrow_udf("double")
    def scored(values: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *scores(model, texts(values))]), pa.float64())

    return scored(column)


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = train(docs, labels.where(~held_out(5, 0)))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)
    )
