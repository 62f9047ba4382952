"""Forward as-of join: boundaries, keys, nulls, and agreement with a brute-force search."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ridetime.operators.asof import asof_forward

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _left(spark, rows):
    return spark.createDataFrame(rows, "id int, k string, t timestamp_ntz")


def _right(spark, rows):
    return spark.createDataFrame(rows, "k string, a timestamp_ntz")


def _run(spark, left, right, tol_s):
    out = asof_forward(_left(spark, left), _right(spark, right), "t", "a", ["k"], tol_s)
    return {r["id"]: r["a"] for r in out.collect()}


def test_tolerance_bounds_are_inclusive(spark):
    secs = [-1, 0, 7200, 7201]
    got = {}
    for i, s in enumerate(secs):
        got[i] = _run(spark, [(i, "v", T0)], [("v", T0 + dt.timedelta(seconds=s))], 7200)[i]
    assert got[0] is None
    assert got[1] == T0
    assert got[2] == T0 + dt.timedelta(hours=2)
    assert got[3] is None


def test_two_departures_share_one_arrival(spark):
    arr = T0 + dt.timedelta(hours=1)
    got = _run(spark, [(1, "v", T0), (2, "v", T0 + dt.timedelta(minutes=10))], [("v", arr)], 7200)
    assert got == {1: arr, 2: arr}


def test_keys_and_nulls_never_cross(spark):
    arr = T0 + dt.timedelta(minutes=5)
    got = _run(spark, [(1, "v", T0), (2, None, T0), (3, "w", T0)], [("v", arr), (None, arr)], 7200)
    assert got == {1: arr, 2: None, 3: None}


def test_match_across_midnight_and_day_buckets(spark):
    late = dt.datetime(2025, 3, 1, 23, 50)
    arr = dt.datetime(2025, 3, 2, 0, 20)
    got = _run(spark, [(1, "v", late)], [("v", arr)], 12 * 3600)
    assert got == {1: arr}


def test_unmatched_rows_and_repeats_are_kept(spark):
    got = asof_forward(
        _left(spark, [(1, "v", T0), (1, "v", T0), (2, "v", T0 + dt.timedelta(hours=5))]),
        _right(spark, [("v", T0 + dt.timedelta(minutes=1))]), "t", "a", ["k"], 3600,
    ).collect()
    assert len(got) == 3
    assert sorted(r["a"] is None for r in got) == [False, False, True]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40 * 3600)), min_size=1, max_size=12),
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40 * 3600)), max_size=12),
    st.integers(1, 13 * 3600),
)
def test_equals_brute_force(spark, lefts, rights, tol):
    left = [(i, k, T0 + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(lefts)]
    right = [(k, T0 + dt.timedelta(seconds=s)) for k, s in rights]
    want = {}
    for i, k, t in left:
        cands = [a for rk, a in right if rk == k and t <= a <= t + dt.timedelta(seconds=tol)]
        later = [a for rk, a in right if rk == k and a >= t]
        best = min(later) if later else None
        want[i] = best if best is not None and best in cands else None
    assert _run(spark, left, right, tol) == want
