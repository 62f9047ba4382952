"""Toxic spans: a linear-chain conditional random field over words.

Two states, clean and toxic. A word's evidence is a sum over its features (the
word and its beginnings), and transitions let toxic words carry to their
neighbours. Forward-backward gives each word's toxic marginal; their sum gives
the document's score, and words above one half give the offending offsets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.labels import held_out, labelled_sample, log_odds, logistic, probability
from ridetime.llm.store import table
from ridetime.llm.words import blocks, texts

BITS = 18
PREFIXES = range(4, 10)
EDGES = b".,;:!?'\"()*#$%&|<>[]-"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MOST_CACHED = 500_000


@dataclass(frozen=True)
class Model:
    """``evidence`` by feature; ``step[i, j]`` weighs state j after i, ``start[j]`` a first word's state."""

    evidence: np.ndarray
    step: np.ndarray
    start: np.ndarray
    slope: float
    offset: float


def features(word: bytes) -> list[int]:
    """Feature numbers of a lower-cased word: its stripped form and the first 4 to 9 bytes of that."""
    bare = word.strip(EDGES)
    found = {crc32(bare[:k]) for k in PREFIXES if k < len(bare)} | {crc32(b"=" + bare)}
    return [x & ((1 << BITS) - 1) for x in found]


def marginals(weight: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic marginal of every word, and expected transitions, for texts laid end to end.

    ``weight`` is how much likelier a word is in the toxic state; ``first`` marks
    first words. A first word's transition ignores the state before it, so one
    chain over all texts equals a chain for each. The chain is cut into as many
    columns as each has rows: all columns advance together, first for the
    2 x 2 product of each, then from the true state at each column's top.
    """
    n = len(weight)
    rows = int(np.sqrt(n)) + 1
    columns = -(-n // rows)
    pad = rows * columns - n
    w = np.concatenate((weight, np.ones(pad))).reshape(columns, rows).T.copy()
    fresh = np.concatenate((first, np.ones(pad, bool))).reshape(columns, rows).T
    m = np.empty((rows, 2, 2, columns))
    for i in (0, 1):
        for j in (0, 1):
            m[:, i, j] = np.where(fresh, start[j], step[i, j]) * (w if j else 1.0)

    product = np.repeat(np.eye(2)[:, :, None], columns, axis=2)
    for t in range(rows):
        product = product[:, :1] * m[t, 0] + product[:, 1:] * m[t, 1]
        product /= product.sum(axis=(0, 1))
    before, after = np.empty((2, columns)), np.empty((2, columns))
    state = np.array([0.5, 0.5])
    for c in range(columns):
        before[:, c] = state
        state = state @ product[:, :, c]
        state /= state.sum()
    state = np.array([0.5, 0.5])
    for c in reversed(range(columns)):
        after[:, c] = state
        state = product[:, :, c] @ state
        state /= state.sum()
    forward, backward = np.empty((rows + 1, 2, columns)), np.empty((rows, 2, columns))
    forward[0] = before
    for t in range(rows):
        x = forward[t, 0] * m[t, 0] + forward[t, 1] * m[t, 1]
        forward[t + 1] = x / x.sum(axis=0)
    backward[-1] = after
    for t in range(rows - 1, 0, -1):
        x = m[t, :, 0] * backward[t, 0] + m[t, :, 1] * backward[t, 1]
        backward[t - 1] = x / x.sum(axis=0)
    both = forward[1:] * backward
    toxic = (both[:, 1] / both.sum(axis=1)).T.reshape(-1)[:n]
    pair = forward[:-1, :, None] * m * backward[:, None]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return toxic, (pair * ~fresh[:, None, None]).sum(axis=(0, 3))


def word_labels(words: list[list[bytes]], toxic: np.ndarray, least: float = 1.5, share: float = 0.03) -> list[np.ndarray]:
    """Label words from labelled texts: toxic are words of toxic texts with a feature that is rare elsewhere.

    A feature counts if ``share`` of the toxic texts (and at least three) have it
    and its smoothed log-ratio of text shares is ``least`` or more.
    """
    seen = np.zeros((2, 1 << BITS))
    for own, kind in zip(words, toxic):
        seen[int(kind), list({f for w in set(own) for f in features(w)})] += 1
    ratio = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((~toxic).sum() + 1))
    strong = (ratio >= least) & (seen[1] >= max(3.0, share * toxic.sum()))
    known = {w: bool(strong[features(w)].any()) for own, kind in zip(words, toxic) if kind for w in set(own)}
    return [np.array([kind and known[w] for w in own], bool) for own, kind in zip(words, toxic)]


def fit(rows: list[bytes], toxic: np.ndarray, prior: float, rounds: int = 20, rate: float = 0.7) -> Model:
    """Fit by Adagrad on the conditional likelihood of the word labels, from transitions as counted in them.

    Without texts of both classes every text scores ``prior``, the log-odds among all labels.
    """
    words = [x.lower().split() for x in rows]
    evidence = np.zeros(1 << BITS)
    if toxic.all() or not toxic.any():
        return Model(evidence, np.ones((2, 2)), np.ones(2), 0.0, prior)
    kinds = np.concatenate(word_labels(words, toxic))
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for own in words for w in own], np.int64)
    sizes = np.array([len(x) for x in words])
    first = np.zeros(len(ids), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    each = [features(w) for w in number]
    feature, owner = np.array([f for x in each for f in x]), np.repeat(np.arange(len(each)), [len(x) for x in each])
    pairs = np.bincount((kinds[:-1] * 2 + kinds[1:])[~first[1:]], minlength=4).reshape(2, 2)
    wanted = np.bincount(ids, kinds, len(each))
    starts = np.array([(~kinds[first]).sum(), kinds[first].sum()])
    step, start = np.log((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 1)), np.log((starts + 0.5) / (starts.sum() + 1))
    squares, more = np.full(1 << BITS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        score = np.bincount(owner, evidence[feature], len(each))
        found, moved = marginals(np.exp(np.clip(score, -20, 20))[ids], first, np.exp(step), np.exp(start))
        gradient = np.bincount(feature, (wanted - np.bincount(ids, found, len(each)))[owner], 1 << BITS) - 0.02 * evidence
        squares += gradient**2
        evidence += rate * gradient / np.sqrt(squares)
        change = pairs - moved - 0.02 * step
        more += change**2
        step += 0.3 * rate * change / np.sqrt(more)
    model = Model(evidence, np.exp(step), np.exp(start), 1.0, 0.0)
    amounts = np.array([amount(x) for x in tagged(model, rows, {})])
    slope, offset = logistic(amounts, toxic.astype(float), prior)
    return Model(model.evidence, model.step, model.start, slope, offset)


def amount(toxic: np.ndarray) -> float:
    """How much of a text is toxic, on a log scale. Squares keep many faint marginals of a long text from adding up."""
    return float(np.log((toxic**2).sum() + 0.01))


def tagged(model: Model, block: list[bytes], known: dict[bytes, float]) -> list[np.ndarray]:
    """Toxic marginal of each word of each text. ``known`` keeps the evidence of words seen before."""
    words = [x.lower().split() for x in block]
    sizes = np.array([len(x) for x in words])
    if not sizes.sum():
        return [np.empty(0)] * len(block)
    if len(known) > MOST_CACHED:
        known.clear()
    for w in set().union(*words).difference(known):
        known[w] = float(np.exp(min(20.0, max(-20.0, sum(model.evidence[f] for f in features(w))))))
    weight = np.fromiter((known[w] for own in words for w in own), float, sizes.sum())
    first = np.zeros(len(weight), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return np.split(marginals(weight, first, model.step, model.start)[0], np.cumsum(sizes)[:-1])


def spans(text: bytes, toxic: np.ndarray) -> list[dict]:
    """Runs of words whose marginal is over one half, as character offsets (end excluded)."""
    found: list[list[int]] = []
    last = -2
    for k, word in enumerate(WORD.finditer(text)):
        if toxic[k] > 0.5:
            if k == last + 1:
                found[-1][1] = word.end()
            else:
                found.append([word.start(), word.end()])
            last = k
    return [{"start": len(text[:a].decode()), "end": len(text[:b].decode())} for a, b in found]


def toxicity(model: Model, column: str = "text") -> Column:
    """``struct(score, spans)`` of a text column; null reads as an empty text, which scores by the prior."""

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def judged(values: pa.Array) -> pa.Array:
        out, known = [], {}
        for block in blocks(texts(values)):
            for text, toxic in zip(block, tagged(model, block, known)):
                score = probability(model.slope * amount(toxic) + model.offset)
                out.append({"score": float(score), "spans": spans(text, toxic) if (toxic > 0.5).any() else []})
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return judged(column)


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1200, most_chars: int = 50_000) -> Model:
    """Fit on a bounded sample: at most ``rows_per_class`` labelled texts of each class, none over ``most_chars``."""
    sample = labelled_sample(docs, labels, "toxic", rows_per_class, most_chars).collect()
    return fit([r.text.encode() for r in sample], np.array([r.label == 1 for r in sample], bool), log_odds(labels, "toxic"))


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learnt from the labelled ones outside the held-out fold."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = train(docs, labels.where(~held_out(3, 1)))
    judged = docs.select("doc_id", held_out(3, 1).alias("held_out"), toxicity(model).alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score", F.when(F.col("found.score") >= 0.7, 1).otherwise(0).alias("predicted"), "found.spans"
    )
