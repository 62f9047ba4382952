"""Properties of queries that no single SQL statement states, checked on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ridetime.plans import queries as q


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quantiles_within_rank_tolerance(spark, sf):
    approx = {(r["route"], r["depart_id"], r["dest_id"]): r for r in q.approx_segment_duration_quantiles(spark, sf).collect()}
    samples = {}
    for r in q.segment_trip_samples(spark, sf).select("route", "depart_id", "dest_id", "travel_minutes").collect():
        samples.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert set(approx) == set(samples)
    for key, vals in samples.items():
        vals.sort()
        n = len(vals)
        assert approx[key]["n"] == n
        for col, qq in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = approx[key][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(qq * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (key, col)


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, sf):
    exact = {r["column_name"]: r["n_distinct"] for r in q.stop_event_distinct_profile(spark, sf).collect()}
    approx = {r["column_name"]: r["n_distinct_approx"] for r in q.approx_distinct_profile(spark, sf).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_sample_is_reproducible_and_whole(spark, sf):
    a = q.sample_stop_events(spark, sf, n=15, seed=3).collect()
    b = q.sample_stop_events(spark, sf, n=15, seed=3).collect()
    c = q.sample_stop_events(spark, sf, n=15, seed=4).collect()
    def key(rows):
        return sorted((r["source_file"], r["line_no"]) for r in rows)

    assert key(a) == key(b) and len(set(key(a))) == 15
    assert key(a) != key(c)


def test_departure_profile_grid(spark, sf):
    prof = q.departure_profile(spark, sf)
    assert prof.count() == q.segment_travel_means(spark, sf).count() * 7 * 24
    assert prof.filter(F.isnan("predicted") | F.col("predicted").isNull()).count() == 0
