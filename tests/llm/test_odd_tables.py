"""Every operator and pipeline stage on odd rows: nulls, empty and long texts, ties, repeats, clashing columns, no rows.

All texts are made up for the tests.
"""

import random

import pytest

import corpus_pipeline
from ridetime.llm import archive, fingerprints, mixing, packing, quality, rules, simhash, suffixes, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use inside, to show that such columns do no harm.
CLASHING = {"score": 1, "part": 2, "place": 3, "fingerprint": 4, "label": 5, "kept": 6, "size": 7}


def corpus():
    rnd = random.Random(5)
    words = [f"word{k}" for k in range(400)]
    rows = [(k, " ".join(rnd.choices(words, k=60)), "en", f"s{k % 3}", 0) for k in range(1, 41)]
    same = " ".join(rnd.choices(words, k=80))
    rows += [(50, same, "en", "s0", 0), (51, same, None, None, None), (52, same + "\n", "en", "s1", 0)]
    rows += [(60, None, "en", "s1", None), (61, "", "en", "s1", 0), (62, " \t\n", "en", "s2", 3), (63, "ünïcödé 漢字 \U0001f600", "en", "s2", 0)]
    rows += [(64, " ".join(rnd.choices(words, k=60_000)), "en", "s2", 0), (65, "x" * 300_000, "en", "s0", 0), (66, "bad!! " * 500, "en", "s0", 0)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(corpus(), SCHEMA)
    for name, value in CLASHING.items():
        df = df.selectExpr("*", f"{value} as {name}")
    return df.cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, k % 2, (k // 2) % 2) for k in range(1, 41)] + [(60, 0, 1), (61, None, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "rules": rules.quality_rules,
    "fingerprints": fingerprints.fingerprints_after_edit,
    "mix": lambda d: mixing.mix(d, mixing.rising_weights),
    "repeats": suffixes.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_a_row(docs, name):
    ids = sorted(r.doc_id for r in OPERATORS[name](docs).collect())
    assert ids == sorted(r[0] for r in corpus())


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_a_null_id_and_repeated_rows(spark, name):
    rows = [(None, "a lonely text", "en", "s", 0), (1, "twice the same", "en", "s", 0), (1, "twice the same", "en", "s", 0)]
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]


def test_classifiers(spark, docs, labels):
    for model, column in ((quality.train(docs, labels), quality.quality_score), (toxicity.train(docs, labels), lambda m: toxicity.toxicity(m)["score"])):
        scores = [r[0] for r in docs.select(column(model)).collect()]
        assert len(scores) == len(corpus()) and all(0 <= s <= 1 for s in scores)
    none = labels.limit(0)
    assert {r[0] for r in docs.select(quality.quality_score(quality.train(docs, none))).collect()} == {0.5}
    assert {r[0] for r in docs.select(toxicity.toxicity(toxicity.train(docs, none))["score"]).collect()} == {0.5}


def test_stages_keep_the_columns_of_documents(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for rows in (docs.select("doc_id", "text", "lang", "source", "n_chars"), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path)).collect()


def test_stages_tell_rows_without_ids_apart(spark):
    rnd = random.Random(11)
    a, b, c, d = (" ".join(f"{x}{rnd.randint(0, 999)}" for _ in range(40)) for x in "abcd")

    def after(stage, rows):
        found = stage(spark, spark.createDataFrame([(k, text, "en", source, 0) for k, text, source in rows], SCHEMA), "")
        return sorted((str(r.doc_id), r.text, r.source) for r in found.collect())

    rows = [(1, a, "s"), (None, a, "s"), (None, b, "s"), (None, c, "s"), (5, d, "s"), (5, d, "s")]
    assert after(corpus_pipeline.keep_one_of_each_group, rows) == [("1", a, "s"), ("5", d, "s"), ("None", b, "s"), ("None", c, "s")]
    rows = [(1, a, "s"), (None, a + b, "s"), (None, c, "s"), (5, d, "s"), (5, d, "s")]
    assert after(corpus_pipeline.cut_repeated_text, rows) == [("1", a, "s"), ("5", d, "s"), ("None", b, "s"), ("None", c, "s")]
    rows = [(None, f"{source} {k}", source) for source in "st" for k in range(30)]
    drawn = after(corpus_pipeline.mix_sources, rows)
    assert [sum(x[2] == source for x in drawn) for source in "st"] == [20, 40]


def test_a_cut_spoils_no_other_characters(spark):
    same = "".join(random.Random(12).choices("abcdefgh ", k=80))
    # é and è begin with the same byte, which the cut takes along. The replacement characters are part of the made-up texts.
    rows = [(1, f"one \ufffd {same}é"), (2, f"two \ufffd{same}è \ufffd end"), (3, "three \ufffd")]
    docs = spark.createDataFrame([(k, text, "en", "s", 0) for k, text in rows], SCHEMA)
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "two \ufffd \ufffd end", 3: "three \ufffd"}


def test_pages(spark, tmp_path):
    rows = [(1, None, None), (2, "no scheme", ""), (3, "http://A.ORG", "x" * 200), (4, "http://a.org/\r\nX: 1", "x" * 200), (None, "http://b.com/de/", "x" * 200),
            (5, "HTTP://b.com/fr/?q", "short"), (6, "http://b.com/fr/#f", "short"), (6, "http://b.com/fr/#f", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as digest", "3 as t1")
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert judged[1][:3] == judged[2][:3] == ("", "", None)
    assert judged[3][:3] == ("a.org", "", None)
    assert judged[None] == ("b.com", "/de/", "com/de/", "block")
    archive.write_archive(pages, str(tmp_path / "a"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archive.read_records(spark, str(tmp_path / "a")).collect()}
    assert found == {1: ("response", None, 0), 2: ("response", None, 0), 3: ("response", None, 200), 4: ("revisit", 3, 200), None: ("revisit", 3, 200),
                     5: ("response", None, 5), 6: ("response", None, 5)}
    restored = {r.page_id: bytes(r.payload).decode() for r in archive.restore_records(spark, str(tmp_path / "a")).collect()}
    assert restored == {r[0]: r[2] or "" for r in rows}
    empty = pages.limit(0)
    assert url_filter.judge_urls(empty, url_filter.RULES).collect() == []
    archive.write_archive(empty, str(tmp_path / "b"))
    assert archive.read_records(spark, str(tmp_path / "b")).collect() == []
