"""Token ids of texts by a byte-level BPE tokenizer file, with a memory for words seen before."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of this tokenizer family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Coarser pieces that the pattern never splits across: a word with the space before it, or white space.
CHUNK = re.compile(r"\s+(?!\S)| ?\S+|\s")
#: White space to Python only; texts that hold these are encoded whole.
SEPARATORS = re.compile("[\x1c-\x1f]")
MOST_CACHED = 1_000_000


def byte_of() -> dict[str, int]:
    """The printable stand-ins of such vocabulary files: a printable Latin-1 character is itself, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class Encoder(dict):
    """Maps a chunk of text to its ids as little-endian 32-bit integers.

    Ids rise in the order of merges in these files, which lets the faster
    encoder work from the vocabulary alone. Names of special tokens in a text give
    those tokens, as the vocabulary file's own library has it.
    """

    def __init__(self, path: str):
        super().__init__()
        own, letters = Tokenizer.from_file(path), byte_of()
        special = {t.content: k for k, t in own.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in word): k for word, k in own.get_vocab().items() if word not in special}
        self.special = {name: np.uint32(k).astype("<u4").tobytes() for name, k in special.items()}
        self.specials = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.fast.encode_ordinary(chunk), "<u4").tobytes()
        if len(self) > MOST_CACHED:
            self.clear()
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if self.specials.search(text):
            parts = self.specials.split(text)  # Every second one is a special token.
            return b"".join(self.special[x] if k % 2 else self.plain(x) for k, x in enumerate(parts))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder a process."""
    return Encoder(path)
