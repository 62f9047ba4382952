"""Bounded labelled samples, held-out folds and score calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold by CRC-32 of the decimal doc_id; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, most_chars: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labels of each class (0 and 1), chosen by a hash of doc_id.

    Labels other than 0 and 1, null ids and texts over ``most_chars`` take no part.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= most_chars)
    return short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label")


def log_odds(labels: DataFrame, label: str) -> float:
    """Log-odds of class 1 among all labels, smoothed."""
    one, zero = labels.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    return float(np.log((one + 1) / (zero + 1)))


def logistic(x: np.ndarray, y: np.ndarray, prior: float, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn ``x`` into log-odds of ``y``, by Newton steps, lightly regularised.

    The sample may hold the classes in other proportions than all labels do;
    the offset is moved to ``prior``, the log-odds among all labels.
    """
    a = b = 0.0
    for _ in range(rounds):
        p = probability(a * x + b)
        w = p * (1 - p)
        g = np.array([((p - y) * x).sum() + 0.01 * a, (p - y).sum() + 0.01 * b])
        h = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
        if abs(step).max() < 1e-9:
            break
    return float(a), float(b + prior - np.log((y.sum() + 1) / ((1 - y).sum() + 1)))


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
