"""Periodic runs against trying every period. All texts are made up for the tests."""

import random

import numpy as np

from ridetime.llm import runs


def every_period(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i - q, j), q)
            i = max(i + 1, j)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repetitive(rnd, size, kinds):
    words = [rnd.randrange(kinds)]
    while len(words) < size:
        if rnd.random() < 0.5:
            words += rnd.choices(range(kinds), k=rnd.randint(1, 30))
        else:
            period = rnd.randint(1, max(1, len(words) // 2))
            for _ in range(rnd.randint(period, 5 * period)):
                words.append(words[-period])
    return words[:size]


def test_runs_equal_trying_every_period():
    rnd = random.Random(1)
    for _ in range(300):
        words = repetitive(rnd, rnd.randint(1, 260), rnd.choice([1, 2, 3, 5, 50]))
        whole, growing = runs.Catchers(), runs.Catchers()
        whole.append(np.array(words))
        at = 0
        while at < len(words):
            size = rnd.choice([1, 1, 1, 7, 40])
            growing.append(np.array(words[at : at + size]))
            at += size
        assert list(map(tuple, whole.runs().tolist())) == list(map(tuple, growing.runs().tolist())) == every_period(words)


def test_reports(spark):
    rnd = random.Random(2)
    texts = {k: " \n".join(f"w{x}" for x in repetitive(rnd, rnd.randint(1, 400), 9)) for k in range(60)}
    texts |= {100: None, 101: "", 102: " \t\n", 103: "é " * 30_000, 104: "one two three"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS best")
    found = {r.doc_id: r for r in runs.periodic_runs(rows).collect()}
    report = {r.doc_id: r for r in runs.run_report(rows).collect()}
    assert found.keys() == report.keys() == texts.keys()
    for k, text in texts.items():
        words = (text or "").split()
        expected = every_period(words) if len(words) < 1000 else [(0, 30_000, 1)]
        assert [tuple(r) for r in found[k].runs] == expected
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(report[k])[1:5] == (len(expected), *best)
        assert report[k].exponent_milli == (1000 * best[1] // best[2] if expected else None)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "x " * 12), (1, "x " * 12)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.runs)) for r in runs.periodic_runs(rows).collect()) == [("1", 1), ("1", 1), ("None", 0)]
    assert runs.run_report(rows.limit(0)).collect() == []
