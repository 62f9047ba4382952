"""Tolerance choice from match counts per window."""

from ridetime.operators.trips import ideal_tolerances


def _choose(spark, counts):
    counts = list(counts) + [counts[-1]] * (12 - len(counts))
    df = spark.createDataFrame([("r", 1, 2, counts)], "route string, depart_id int, dest_id int, n_by_hour array<bigint>")
    r = ideal_tolerances(df).first()
    return r["tolerance_h"], r["n_rows"]


def test_levels_off_at_first_hour(spark):
    assert _choose(spark, [100, 102]) == (1, 100)


def test_growth_of_exactly_three_percent_continues(spark):
    assert _choose(spark, [100, 103, 103]) == (2, 103)


def test_zero_counts_are_skipped(spark):
    assert _choose(spark, [0, 0, 50, 50]) == (3, 50)


def test_no_match_gives_cap(spark):
    assert _choose(spark, [0]) == (12, 0)


def test_steady_growth_hits_cap(spark):
    assert _choose(spark, [100 * 2 ** i for i in range(12)]) == (12, 100 * 2 ** 11)
