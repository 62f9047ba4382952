"""Token ids by a byte-pair vocabulary with word ends: frequent words from a lexicon, all others merged exactly.

White space always separates tokens of these vocabularies, so a text's ids are
those of its words. The words that fill most of the corpus are counted,
encoded once and compiled into a file (``lexicon``); the others are merged.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetime.llm.lexicon import Lexicon, compiled
from ridetime.llm.store import shared_file, stored, table
from ridetime.llm.tokens import byte_of
from ridetime.llm.words import blocks, texts

#: Words are frequent if they are at least one in so many, so there are never more than that.
ONE_IN = 2_000_000
MOST_CACHED = 500_000
#: Longer words are merged with a heap, so that their time doesn't grow with the square of their length.
LONG = 100
TOKENS = 2**24
NONE = 2**62
#: Characters before this one have no composed forms to look for and are letters, or not, in every version of Unicode.
BEYOND_LATIN = "\u0250"


class WordPieces:
    """Exact ids of single words by the vocabulary file's text."""

    def __init__(self, text: str):
        file = json.loads(text)
        model, added = file["model"], file["added_tokens"]
        split = next(x for x in file["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        end = model["end_of_word_suffix"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or regex.search(r"\s", t["content"]) for t in added) or not end:
            raise ValueError("the vocabulary's special tokens, or words without an end mark, are not supported")
        vocabulary = model["vocab"]
        #: The splitter's own tables settle what counts as a letter beyond Latin, as Unicode versions differ.
        self.splitter = Tokenizer.from_str(text)
        self.letters = letters = byte_of()
        self.special = {t["content"]: t["id"] for t in added}
        self.specials = regex.compile("|".join(sorted(map(regex.escape, self.special), key=len, reverse=True)) or r"(?!)")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.inside = {b: vocabulary[c] for c, b in letters.items()}
        self.last = {b: vocabulary[c + end] for c, b in letters.items()}
        #: For each pair that can be joined, its rank among the merges times ``TOKENS``, plus the new token.
        self.pairs = {(vocabulary[a], vocabulary[b]): rank * TOKENS + vocabulary[a + b] for rank, (a, b) in enumerate(model["merges"])}
        self.names = {k: name for name, k in (vocabulary | self.special).items()}
        #: Pieces merged and words encoded before.
        self.cached: dict[bytes, list[int]] = {}
        self.encoded: dict[bytes, bytes] = {}

    def packed(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if len(self.encoded) > MOST_CACHED:
            self.encoded.clear()
        new = [w for w in words if w not in self.encoded]
        self.encoded.update((w, np.array(self.word(w.decode()), "<u4").tobytes()) for w in new)
        return list(map(self.encoded.__getitem__, words))

    def word(self, word: str) -> list[int]:
        """The ids of a stretch of text without white space at its ends."""
        ids, at = [], 0
        for found in self.specials.finditer(word):
            ids += self.plain(word[at : found.start()]) + [self.special[found.group()]]
            at = found.end()
        return ids + self.plain(word[at:])

    def plain(self, text: str) -> list[int]:
        if text.isascii() or max(text) < BEYOND_LATIN:
            lower = text.lower()
            pieces = [lower.encode()] if lower.isalpha() else [piece.encode() for piece in self.pieces.findall(lower)]
        else:
            split = self.splitter.pre_tokenizer.pre_tokenize_str(self.splitter.normalizer.normalize_str(text))
            pieces = [bytes(map(self.letters.__getitem__, piece)) for piece, _ in split]
        return [k for piece in pieces for k in self.merged(piece)]

    def merged(self, piece: bytes) -> list[int]:
        if piece not in self.cached:
            if len(self.cached) > MOST_CACHED:
                self.cached.clear()
            ids = [self.inside[b] for b in piece[:-1]] + [self.last[piece[-1]]]
            self.cached[piece] = self.merge_long(ids) if len(ids) > LONG else self.merge(ids)
        return self.cached[piece]

    def merge(self, ids: list[int]) -> list[int]:
        """Joins the neighbours that come first among the merges until none are left to join."""
        find = self.pairs.get
        joins = [find(pair, NONE) for pair in zip(ids, ids[1:])]
        while joins and (best := min(joins)) < NONE:
            k = joins.index(best)
            ids[k] = best % TOKENS
            del ids[k + 1], joins[k]
            if k:
                joins[k - 1] = find((ids[k - 1], ids[k]), NONE)
            if k < len(joins):
                joins[k] = find((ids[k], ids[k + 1]), NONE)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of the pairs that can be joined."""
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))

        def offer(k: int) -> tuple | None:
            found = self.pairs.get((ids[k], ids[after[k]])) if k >= 0 and after[k] >= 0 else None
            return found and (found, k, ids[k], ids[after[k]])

        queue = [x for k in range(len(ids)) if (x := offer(k))]
        heapify(queue)
        while queue:
            join, k, left, right = heappop(queue)
            other = after[k]
            if ids[k] != left or other < 0 or ids[other] != right:
                continue
            ids[k], ids[other], after[k] = join % TOKENS, -1, after[other]
            if after[k] >= 0:
                before[after[k]] = k
            for x in (offer(before[k]), offer(k)):
                if x:
                    heappush(queue, x)
        return [x for x in ids if x >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names, joined by spaces: these vocabularies come without a decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def frequent_words(docs: DataFrame, one_in: int = ONE_IN) -> list[bytes]:
    """The words that are at least one in ``one_in`` of all texts' words, and not found only once. Each task sends one row for a word it counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def sums() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "times"])

        for batch in batches:
            for text in texts(batch.column("text")):
                counts.update(w for w in text.split() if len(w) <= LONG)
            if len(counts) > MOST_CACHED:
                yield sums()
                counts.clear()
        yield sums()

    counted = stored(docs.select("text").mapInArrow(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times")).where("times > 1"), "word-counts")
    total = counted.agg(F.sum("times")).first()[0] or 0
    return [bytes(r.word) for r in counted.where(F.col("times") * one_in >= total).select("word").collect()]


@lru_cache(maxsize=1)
def opened(tokenizer: str, lexicon: str) -> tuple[WordPieces, Lexicon]:
    """One vocabulary and one mapped lexicon a process."""
    return WordPieces(tokenizer), Lexicon(SparkFiles.get(lexicon))


def word_tokens(docs: DataFrame, tokenizer: str, one_in: int = ONE_IN) -> DataFrame:
    """Token ids of ``docs(doc_id, text, ...)`` and the text that they decode to.

    Returns ``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded``.
    ``tokenizer`` is the path of a vocabulary file. A null or empty text has no
    ids and decodes to an empty one. Repeated rows come back repeated, other
    columns are ignored, and an empty table gives an empty result. Which words
    are frequent (at least one in ``one_in``) decides only the speed, not the ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    own = WordPieces(content)
    words = {w: own.word(w.decode()) for w in frequent_words(docs, one_in)}
    lexicon = shared_file(docs.sparkSession, "lexicon", compiled(words))
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)  # A vocabulary file of a few MB, whatever the input.

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, known = opened(vocabulary.value, lexicon)
        for batch in batches:
            at = 0
            for block in blocks(texts(batch.column("text"))):
                split = [text.split() for text in block]
                distinct = list(set().union(*split))
                ids = dict(zip(distinct, known.find(distinct)))
                rare = [w for w, x in ids.items() if x is None]
                ids.update(zip(rare, exact.packed(rare)))
                whole = [b"".join(map(ids.__getitem__, words)) for words in split]
                decoded = [exact.decode(np.frombuffer(x, "<u4")) for x in whole]
                columns = [batch.column("doc_id").slice(at, len(block)), pa.array(whole, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])
                at += len(block)

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary, decoded string")


def token_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text they decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_tokens(docs, path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """The token counts and digests of all documents."""
    return token_report(table(spark, sf_dir, "documents"))
