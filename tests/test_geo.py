"""Nearest-stop search: grid answers equal a brute-force scan."""

import math
import random

from ridetime.operators import geo

R = 6_371_000.0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def test_grid_search_equals_brute_force(spark):
    rnd = random.Random(3)
    stops = [(i, f"s{i}", f"U{i}", 23 + rnd.random(), 120 + rnd.random(), True) for i in range(60)]
    stops.append((999, "nowhere", "U999", None, None, False))
    pings = [("P", 1, "X", "t", 23 + rnd.random() * 1.2 - 0.1, 120 + rnd.random() * 1.2 - 0.1) for _ in range(150)]
    pings += [("P", 1, "X", "t", -40.0, -60.0), ("P", 1, "X", "t", None, 120.5)]  # far away; no coordinates
    cat = spark.createDataFrame(stops, "stop_id int, name_zh string, stop_uid string, lat double, lon double, has_coords boolean")
    pdf = spark.createDataFrame(pings, "PlateNumb string, RouteID int, SubRouteID string, GPSTime string, PositionLat double, PositionLon double")
    got = sorted(
        ((r["PositionLat"], r["PositionLon"]), r["nearest_stop_uid"], r["distance_m"]) for r in geo.nearest_stop(pdf, cat).collect()
        if r["PositionLat"] is not None
    )
    want = []
    for p in pings:
        if p[4] is None:
            continue
        d, sid = min((_hav((p[4], p[5]), (s[3], s[4])), s[0]) for s in stops if s[5])
        want.append(((p[4], p[5]), f"U{sid}", round(d, 2)))
    want.sort()
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(abs(x[2] - y[2]) < 0.011 for x, y in zip(got, want))
    nulls = [r for r in geo.nearest_stop(pdf, cat).collect() if r["PositionLat"] is None]
    assert nulls and nulls[0]["distance_m"] is None and nulls[0]["nearest_stop_uid"] is None


def test_route_search_and_unknown_route(spark):
    rs = spark.createDataFrame(
        [("R", "A", "UA", 1, 1, 23.0, 120.0), ("R", "B", "UB", 2, 2, 23.1, 120.0), ("R", "C", "UC", 3, 3, None, None)],
        "SubRouteID string, StopNameZh_tw string, StopUID string, StopID int, StopSequence int, PositionLat double, PositionLon double",
    )
    pings = spark.createDataFrame(
        [("P", "R", "t1", 23.09, 120.0), ("P", "Z", "t2", 23.0, 120.0), ("P", "R", "t3", None, None)],
        "PlateNumb string, SubRouteID string, GPSTime string, PositionLat double, PositionLon double",
    )
    got = {r["GPSTime"]: (r["nearest_stop_uid"], r["distance_m"]) for r in geo.nearest_route_stop(pings, rs).collect()}
    assert got["t1"][0] == "UB" and abs(got["t1"][1] - round(_hav((23.09, 120.0), (23.1, 120.0)), 2)) < 0.011
    assert got["t2"] == (None, None)
    assert got["t3"] == (None, None)


def test_adaptive_cells_are_exact_for_dense_and_sparse_stops(spark):
    rnd = random.Random(8)
    centres = [(25.0, 121.5), (22.6, 120.3)]
    stops = [(i, 23 + 2 * rnd.random(), 120 + 2 * rnd.random()) for i in range(60)]
    stops += [(100 + i, *(c + rnd.gauss(0, 0.01) for c in centres[i % 2])) for i in range(900)]
    stops += [(2000 + i, 24.0, 121.0) for i in range(60)]  # More stops at one place than a cell should hold.
    places = [(s[1] + rnd.gauss(0, 0.02), s[2] + rnd.gauss(0, 0.02)) for s in stops[::3]] + [(24.0, 121.0), (90.0, 0.0), (-24.0, -59.0), (20.1, 179.9)]
    places += [(21 + 5 * rnd.random(), 119 + 4 * rnd.random()) for _ in range(100)]
    cat = spark.createDataFrame([(i, f"s{i}", f"U{i}", a, b, True) for i, a, b in stops],
                                "stop_id int, name_zh string, stop_uid string, lat double, lon double, has_coords boolean")
    pings = spark.createDataFrame([(k, *p) for k, p in enumerate(places)] + [(-1, None, 1.0), (-2, float("nan"), 1.0)], "k int, PositionLat double, PositionLon double")
    found = {r.k: r for r in geo.nearest_stop(pings, cat).collect()}
    assert len(found) == len(places) + 2 and found[-1].distance_m is found[-2].distance_m is None
    for k, p in enumerate(places):
        best = min(_hav(p, s[1:]) for s in stops)
        own = next(s for s in stops if f"U{s[0]}" == found[k].nearest_stop_uid)
        assert abs(_hav(p, own[1:]) - best) < 1e-3 and abs(found[k].distance_m - best) < 0.011
    assert found[len(stops[::3])].nearest_stop_uid == "U2000"
    nothing = geo.nearest_stop(pings, cat.limit(0)).collect()
    assert len(nothing) == len(places) + 2 and all(r.distance_m is None for r in nothing)
