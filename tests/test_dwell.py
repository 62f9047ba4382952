"""Visits at stops: runs that go on over midnight are one visit, and equal those of a plain loop over the pings."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridetime.operators.dwell import dwell_times

PINGS = "PlateNumb string, SubRouteID string, GPSTime string, PositionLat double, PositionLon double"
STOPS = "SubRouteID string, StopUID string, StopNameZh_tw string, PositionLat double, PositionLon double"
# About 5 m, 60 m and 600 m from the first stop; the second stop is 110 m north of it.
NORTH = {"at": 0.00005, "between": 0.00054, "away": 0.0054}


@pytest.fixture(scope="module")
def stops(spark):
    rows = spark.createDataFrame([("R1", "U1", "first", 24.0, 121.0), ("R1", "U2", "second", 24.001, 121.0)], STOPS)
    # The catalogue's other columns don't matter here.
    return rows.withColumns({"StopSequence": F.lit(1), "Direction": F.lit("0"), "StopID": F.lit("1")})


def visits_by_loop(track):
    """``track``: (time, place) of one vehicle in order."""
    found = []
    for stop, near in (("U1", ("at", "between")), ("U2", ("between",))):
        open_visit = None
        before = None
        for time, place in track:
            if place not in near:
                open_visit = None
            elif open_visit and time - before <= timedelta(seconds=300):
                open_visit[2:] = [time, open_visit[3] + 1]
            else:
                open_visit = [stop, time, time, 1]
                found.append(open_visit)
            before = time
    return sorted(map(tuple, found))


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_over_midnight_equal_a_plain_loop(spark, stops, seed):
    rnd = random.Random(seed)
    time, place, track = datetime(2025, 3, 1, 22), "at", []
    while time < datetime(2025, 3, 4, 2):
        # Parked over the second midnight and the whole day after it.
        parked = datetime(2025, 3, 2, 23) < time < datetime(2025, 3, 4, 1)
        place = "at" if parked else rnd.choice([place, place, *NORTH])
        track.append((time, place))
        time += timedelta(seconds=240 if parked else rnd.choice([60, 120, 300, 301]))
    rows = [("P1", "R1", f"{t:%Y-%m-%dT%H:%M:%S}+08:00", 24.0 + NORTH[p], 121.0) for t, p in track]
    got = dwell_times(spark.createDataFrame(rows, PINGS), stops).collect()
    assert sorted((r.StopUID, r.arrived_at, r.left_at, r.n_pings) for r in got) == visits_by_loop(track)
    assert max(r.dwell_seconds for r in got) > 86_400


def test_pings_of_a_visit_cannot_be_over_a_day_apart(spark, stops):
    with pytest.raises(ValueError):
        dwell_times(spark.createDataFrame([], PINGS), stops, max_gap_s=86_401)
