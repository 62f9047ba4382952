"""The methods against plain versions of the same thing. All texts are made up for the tests."""

import random
import re
from itertools import product

import numpy as np

from ridetime.llm import fingerprints, mixing, packing, simhash, suffixes, toxicity, url_filter
from ridetime.llm.components import connected_components
from ridetime.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorting():
    rnd = random.Random(1)
    for _ in range(3000):
        text = bytes(rnd.choices(b"abc"[: rnd.randint(1, 3)], k=rnd.randint(0, 20)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def cut_run_by_run(texts):
    seen, expected = set(), {}
    for k, text in texts.items():
        data = text.encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, run in enumerate(own):
            if run in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        expected[k] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, x in zip(data, gone) if not x))
    return expected


def cut_by_suffixes(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.without_repeats(rows, part_bytes=2000).collect()}


def test_repeated_bytes_are_cut_exactly(spark):
    rnd = random.Random(2)
    passages = ["".join(rnd.choices("abcdé \n", k=k)) for k in (49, 50, 51, 120, 300)]
    texts = {}
    for k in range(60):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else "".join(rnd.choices("xyz ", k=rnd.randint(0, 90))) for _ in range(4)]
        text = "".join(parts)
        texts[k] = text[: rnd.randint(0, len(text))] if rnd.random() < 0.3 else text
    texts[70], texts[71] = "ab" * 200, "ab" * 150
    assert cut_by_suffixes(spark, texts) == cut_run_by_run(texts)


def test_every_copy_of_an_earlier_passage_is_cut(spark):
    rnd = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "
    texts = {}
    for k, size in enumerate((50, 51, 80, 300)):
        passage, before, after, other = ("".join(rnd.choices(letters, k=n)) for n in (size, 70, 70, 90))
        texts[10 * k] = other + passage + other[::-1]
        texts[10 * k + 1] = f"{before}{passage}{after}\n" * 6
        texts[10 * k + 2] = f"{after}{passage}{before}\n" * 3 + f"{other[:40]}{passage}{before[:30]}\n" * 3
    expected = cut_run_by_run(texts)
    assert expected[1][1] == 6 * 50
    assert cut_by_suffixes(spark, texts) == expected


def test_text_between_repeated_phrases_stays(spark):
    rnd = random.Random(13)
    texts = {}
    for k in range(300):
        # Tables and logs look like this: one phrase again and again, with numbers that change between.
        phrase = "".join(rnd.choices("abcdefgh ", k=rnd.randint(20, 34)))
        lines = [f"{phrase}{rnd.randint(10, 99)}" for _ in range(rnd.randint(4, 12))]
        texts[2 * k] = "\n".join(lines)
        for _ in range(2):
            lines[rnd.randrange(len(lines))] = f"{phrase}{rnd.randint(10, 99)}"
        texts[2 * k + 1] = "\n".join(lines)
    assert cut_by_suffixes(spark, texts) == cut_run_by_run(texts)


def test_texts_without_ids_are_documents_of_their_own(spark):
    rnd = random.Random(14)
    a, b, c = ("".join(rnd.choices("abcdefgh ", k=90)) for _ in range(3))
    rows = spark.createDataFrame([(1, a), (None, a + b), (None, c), (None, c)], "doc_id long, text string")
    found = sorted((r.doc_id is None, r.n_removed, bytes(r.kept).decode()) for r in suffixes.without_repeats(rows).collect())
    assert found == sorted([(False, 0, a), (True, 90, b), (True, 0, c), (True, 0, c)])


def test_close_fingerprints_are_linked_like_all_pairs(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [np.uint64(0), *(np.uint64(1) << np.uint64(k) for k in range(12))]
    points = np.unique(np.concatenate([rnd.integers(0, 2**63, 1500, dtype=np.uint64), *(c ^ a ^ b for c in [centres] for a in flips for b in flips)]))
    root = list(range(len(points)))
    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count(points[i + 1 :] ^ points[i]) <= 2) + i + 1:
            a, b = i, int(j)
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
    rows = spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fingerprint long")
    found = {r.node: r.label for r in connected_components(simhash.linked_fingerprints(rows, 2, shard_rows=100)).collect()}
    groups = {}
    for k, x in enumerate(points.view(np.int64)):
        top = k
        while root[top] != top:
            top = root[top]
        groups.setdefault(top, set()).add(found.get(int(x), int(x)))
    assert all(len(labels) == 1 for labels in groups.values())
    assert len({next(iter(x)) for x in groups.values()}) == len(groups)


def test_dense_points_are_linked_without_all_pairs():
    points = np.unique(np.array([(1 << a) | (1 << b) for a in range(40) for b in range(40)], np.uint64))
    root = np.arange(len(points))
    for a, b in simhash.close_pairs(points, 2):
        assert (np.bitwise_count(points[a] ^ points[b]) <= 2).all()
        root = simhash.joined(len(points), np.concatenate((np.arange(len(points)), a)), np.concatenate((root, b)))
    assert set(root) == {0}


def test_equal_texts_have_equal_roots_and_edits_are_located(spark):
    one = "\n".join(f"line {k} of the text" for k in range(40))
    two = one.replace("line 17", "Line 17")
    row = spark.createDataFrame([(one, two, one + "")], "a string, b string, c string").select(
        *(fingerprints.root(fingerprints.leaves(x)) for x in ("a", "b", "c")), fingerprints.changed_paragraphs("a", "b").alias("where")).first()
    assert row[0] == row[2] != row[1]
    assert row["where"] == [17]


def test_next_text_follows_descending_ids_over_ranges(spark):
    ids = random.Random(4).sample(range(10**12), 300)
    rows = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(rows, range_rows=20).collect()}
    order = sorted(ids, reverse=True)
    assert found == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_flight_keeps_count_and_tokens():
    rnd = random.Random(6)
    sizes = [rnd.randint(1, 500) for _ in range(3000)]
    chance = [0.37] * 3000
    done = mixing.fly(chance, sizes, "seed", land=False)
    assert sum(0 < x < 1 for x in done) <= 2
    assert abs(sum(done) - sum(chance)) < 1e-6
    assert abs(sum(a * b for a, b in zip(done, sizes)) - sum(a * b for a, b in zip(chance, sizes))) < 1e-3


def test_a_large_source_does_not_change_the_draws_of_small_ones(spark):
    rnd = random.Random(10)
    small = [(100 * s + k, f"s{s}", "w " * int(rnd.paretovariate(1) * 5 + 1)) for s in range(8) for k in range(20)]

    def drawn(count, words):
        rows = small + [(10_000 + k, "z", "w " * words) for k in range(count)]
        found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), lambda names: [1e9] * 8 + [1.0], most=1.5)
        return {r.doc_id: r.times for r in found.collect() if r.source != "z"}

    assert drawn(3000, 5) == drawn(30, 500)


def test_small_sources_meet_their_targets(spark):
    rnd = random.Random(15)
    rows = [(100 * s + k, f"s{s}", "w " * rnd.randint(1, 900)) for s in range(12) for k in range(50)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), mixing.rising_weights).collect()
    for source in {r[1] for r in rows}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.01 * own[0].target


def test_targets_fill_up_to_their_limit():
    assert mixing.fill_targets([10, 1000, 0], [3.0, 1.0, 5.0]) == [30.0, 980.0, 0.0]


def test_a_plan_places_every_piece():
    rnd = np.random.default_rng(7)
    counts = np.bincount(np.minimum(rnd.integers(1, 90, 5000), 64), minlength=65)
    chosen = packing.plan(counts)
    placed = np.zeros(65, int)
    for lengths, times in chosen:
        assert sum(lengths) <= 64
        for n in lengths:
            placed[n] += times
    assert (placed == counts).all()
    assert sum(times for _, times in chosen) <= 1.01 * (counts @ np.arange(65)) / 64 + 1


def test_packed_sequences_hold_the_documents(spark):
    texts = {k: "some words here " * (k * 7 % 900) for k in range(80)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.token_pieces(rows, packing.default_tokenizer())
    placed = packing.pack(pieces)
    whole = {r.sequence_id: bytes(r.tokens) for r in packing.sequences(placed).collect()}
    own = packing.encoder(packing.default_tokenizer())
    back = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        back[r.doc_id] = back.get(r.doc_id, b"") + whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    assert back == {k: own.ids(t) + b"\2\0\0\0" for k, t in texts.items()}
    assert max(map(len, whole.values())) <= 4096


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_tokenizer())
    own = packing.encoder(packing.default_tokenizer())
    for text in ("", "a  b", "a \n b\n\nc ", "\t x", "don't  it's", "\x1c a\x1db", "日本 語 123 abc!!", "é ü 　z", "<|endoftext|> x", "a <|endoftext|>\n b", "x<|endoftext|><|endoftext|>",
                 "<|endoftext| >", "\x1d <|endoftext|>"):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_marginals_equal_summing_over_all_paths():
    rnd = np.random.default_rng(8)
    weight, first = np.exp(rnd.normal(size=19)), np.zeros(19, bool)
    first[[0, 7, 8]] = True
    step, start = np.exp(rnd.normal(size=(2, 2))), np.exp(rnd.normal(size=2))
    found, _ = toxicity.marginals(weight, first, step, start)
    for a, b in ((0, 7), (7, 8), (8, 19)):
        total, toxic = 0.0, np.zeros(b - a)
        for path in product((0, 1), repeat=b - a):
            v = start[path[0]] * np.prod([weight[a + k] for k, s in enumerate(path) if s])
            v *= np.prod([step[i, j] for i, j in zip(path, path[1:])])
            total, toxic = total + v, toxic + v * np.array(path)
        assert np.allclose(toxic / total, found[a:b])


def test_offending_words_are_located():
    text = "ein Wört foul foul, gut".encode()
    assert toxicity.spans(text, np.array([0, 0, 0.9, 0.8, 0.1])) == [{"start": 9, "end": 19}]
    assert text.decode()[9:19] == "foul foul,"


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    sections = {"en": 620, "fr": 300, "de": 40, "it": 40}
    urls = [f"http://big.com/{x}/{k}" for x, n in sections.items() for k in range(n)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(rows, {"com/fr/": "allow", "com/de/": "block"}).collect()}
    assert found == {("en", "allow"), ("fr", "allow"), ("de", "block"), ("it", "allow")}


def test_sections_deep_in_a_path_are_judged_apart(spark):
    deep = "http://a.org/x/y/z/v"
    urls = [f"{deep}/{x}/{name}{k}" for x in ("good", "bad") for name in ("known", "other") for k in range(30)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"a.org/x/y/z/v/good/known": "allow", "a.org/x/y/z/v/bad/known": "block"}
    found = {(r.path.split("/")[5], r.verdict, r.template) for r in url_filter.judge_urls(rows, rules).collect()}
    assert found == {("good", "allow", "x/y/z/v/good/*/"), ("bad", "block", "x/y/z/v/bad/*/")}


def test_a_place_with_many_different_segments_gets_one_template_for_each_kind_of_page(spark):
    urls = [f"http://a.com/user/{k}/{page}" for k in range(200) for page in ("posts", "spam", "likes")] + ["http://a.com/" + "trap/" * 1000] * 3
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    # Rules cover the pages of the users whose numbers begin with 1: their spam pages are blocked.
    rules = {f"a.com/user/{k}/{page}": "block" if page == "spam" else "allow" for k in (1, 12, 17, 20, 33) for page in ("posts", "spam")}
    found = url_filter.judge_urls(rows, rules).where("not path like '/trap%'")
    pages = {(r.template, r.verdict) for r in found.where("rule is null").collect()}
    assert pages == {("user/*/posts/", "allow"), ("user/*/spam/", "block"), ("user/*/likes/", "allow")}
