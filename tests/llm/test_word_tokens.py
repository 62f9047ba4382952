"""Token ids against the tokenizers library, and the lexicon file against a dictionary. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridetime.llm import lexicon, word_tokens

SAMPLES = ["", " ", "Hello, wörld's  12", "ΑΣ ΟΔΟΣ", "İx é é", "x<|endoftext|>y <|startoftext|>", "漢字 가 한", "a　b\x1cc\x85d​e", "😀😀 !!</w>", None]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def own_ids(pieces, text):
    return [k for word in text.encode().split() for k in pieces.word(word.decode())]


def test_ids_of_every_kind_of_character(path, library):
    with open(path, encoding="utf-8") as file:
        pieces = word_tokens.WordPieces(file.read())
    texts = [f"a{chr(c)}B" for c in range(0x110000) if c % 7 == 0 and not 0xD800 <= c < 0xE000] + [x for x in SAMPLES if x]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own_ids(pieces, text) == expected.ids, text
    rnd = random.Random(3)
    for size in (5, 99, 101, 20_000):
        text = "".join(rnd.choices("abcdefghijklmnop", k=size))
        assert own_ids(pieces, text) == library.encode(text, add_special_tokens=False).ids


def test_the_lexicon_finds_its_words_only(tmp_path):
    rnd = random.Random(4)

    def word(letters):
        return "".join(rnd.choices(letters, k=rnd.randint(0, 7))).encode()

    for words in ({}, {b"a": [1]}, {word("abcé"): rnd.choices(range(9), k=rnd.randint(0, 4)) for _ in range(4000)}):
        place = tmp_path / str(len(words))
        place.write_bytes(lexicon.compiled(words))
        asked = [*words, b"", *(word("abcdé") for _ in range(2000))]
        found = lexicon.Lexicon(str(place))
        assert found.find(asked) == [np.array(words[w], "<u4").tobytes() if w in words else None for w in asked]
    assert len(found.accepts) < len(words)  # Endings are shared.


@pytest.mark.parametrize("one_in", [0, 200, 10_000])
def test_texts_come_back(spark, path, library, one_in):
    rnd = random.Random(5)
    words = [f"Wort{k}," for k in range(50)] + ["the", "of", "ing's"]
    texts = dict(enumerate(SAMPLES + [" ".join(rnd.choices(words, k=rnd.randint(1, 300))) for _ in range(40)] + ["z" * 200_000]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS word")
    found = {r.doc_id: r for r in word_tokens.word_tokens(rows, path, one_in).collect()}
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        assert found[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_tables(spark, path):
    rows = spark.createDataFrame([(None, "a b"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_tokens) for r in word_tokens.token_report(rows, path).collect()) == [("1", 1), ("1", 1), ("None", 2)]
    assert word_tokens.token_report(rows.limit(0), path).collect() == []
