"""Properties: spacing of kept stops, monotone match counts, partition independence, plan shape."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from ridetime.operators import network as net
from ridetime.operators import trips as tr
from ridetime.operators.asof import asof_forward
from ridetime.plans.pipeline import Pipeline

R = 6_371_000.0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def test_kept_stops_are_spaced_and_greedy(spark):
    rnd = random.Random(11)
    stops = [(i, 23 + rnd.random() * 0.2, 120 + rnd.random() * 0.2, rnd.randrange(1, 500)) for i in range(80)]
    traffic = spark.createDataFrame([("r", s, t) for s, _, _, t in stops], "route string, stop_id int, trips_recorded bigint")
    cat = spark.createDataFrame([(s, la, lo, True) for s, la, lo, _ in stops], "stop_id int, lat double, lon double, has_coords boolean")
    seqs = spark.createDataFrame([("r", s, s) for s, _, _, _ in stops], "route string, stop_id int, stop_seq int")
    kept = {r["stop_id"] for r in net.thin_stops(traffic, cat, seqs, spark.createDataFrame([("r",)], "route string")).collect()}
    pos = {s: (la, lo) for s, la, lo, _ in stops}
    assert all(_hav(pos[a], pos[b]) >= 4000 for a in kept for b in kept if a < b)
    # Greedy in traffic order: every rejected stop is within 4 km of a kept stop visited before it.
    order = sorted(stops, key=lambda s: (-s[3], s[0]))
    seen = []
    for s, la, lo, _ in order:
        if s in kept:
            seen.append(s)
        else:
            assert any(_hav(pos[k], (la, lo)) < 4000 for k in seen)


def test_match_counts_never_fall_and_results_ignore_partitioning(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "sf0.001"))
    curve = tr.curve_rows(p.tolerance_curve()).collect()
    by = {}
    for r in curve:
        by.setdefault((r["route"], r["depart_id"], r["dest_id"]), []).append((r["hours"], r["n_matched"], r["n_departures"]))
    for rows in by.values():
        rows.sort()
        counts = [c for _, c, _ in rows]
        assert counts == sorted(counts) and counts[-1] <= rows[0][2]
    a = tr.departure_matches(p.clean_events(), p.segments())
    b = tr.departure_matches(p.clean_events().repartition(7, "plate"), p.segments().repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_have_no_cartesian_product_or_python(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "sf0.001"))
    for df in (tr.departure_matches(p.clean_events(), p.segments()), tr.tolerance_curve(p.departure_matches(), p.segments())):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan
    matches_plan = tr.departure_matches(p.clean_events(), p.segments())._jdf.queryExecution().executedPlan().toString()
    assert matches_plan.count("Exchange hashpartitioning") == 1
    # The shuffle keys include the day bucket, so one busy vehicle or route is split by day.
    ex = matches_plan[matches_plan.index("Exchange hashpartitioning"):].split(")")[0]
    assert "_b" in ex and ex.count("_k") == 4


def test_asof_ignores_input_partitioning(spark):
    t0 = dt.datetime(2025, 3, 1)
    rnd = random.Random(5)
    left = [(i, rnd.choice("abc"), t0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))) for i in range(300)]
    right = [(rnd.choice("abc"), t0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))) for _ in range(300)]
    L = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    Rt = spark.createDataFrame(right, "k string, a timestamp_ntz")
    one = asof_forward(L.coalesce(1), Rt.coalesce(1), "t", "a", ["k"], 7200)
    many = asof_forward(L.repartition(9), Rt.repartition(5), "t", "a", ["k"], 7200)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.filter(F.col("a").isNotNull()).count() > 0
