"""Named-stop travel times and same-day matching on hand-built clean events."""

import datetime as dt

from ridetime.operators import trips as tr

SCHEMA = "route string, plate string, direction string, stop string, stop_id int, stop_seq int, event string, time timestamp_ntz, day_of_week string"


def _ev(route, plate, stop, event, t):
    return (route, plate, "去程", stop, 1, 1, event, t, "Mon")


def test_midnight_trip_kept_by_window_dropped_by_same_day(spark):
    rows = [
        _ev("R1", "P1", "A", "離站", dt.datetime(2025, 3, 1, 23, 50)),
        _ev("R1", "P1", "B", "進站", dt.datetime(2025, 3, 2, 0, 20)),
        # Another route's arrival by the same vehicle counts for named stops.
        _ev("R1", "P2", "A", "離站", dt.datetime(2025, 3, 3, 8, 0)),
        _ev("R2", "P2", "B", "進站", dt.datetime(2025, 3, 3, 8, 45)),
        # Too late for the two-hour window.
        _ev("R1", "P3", "A", "離站", dt.datetime(2025, 3, 4, 8, 0)),
        _ev("R1", "P3", "B", "進站", dt.datetime(2025, 3, 4, 10, 0, 1)),
        # A name with a trailing space is another stop.
        _ev("R1", "P4", "A", "離站", dt.datetime(2025, 3, 5, 8, 0)),
        _ev("R1", "P4", "B ", "進站", dt.datetime(2025, 3, 5, 8, 30)),
    ]
    clean = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["plate"], r["arrival_route"], r["duration_min"]) for r in tr.named_stop_travel_times(clean, "A", "B", "去程").collect())
    assert got == [("P1", "R1", 30.0), ("P2", "R2", 45.0)]
    same = sorted((r["plate"], r["trip_date"]) for r in tr.named_stop_travel_times(clean, "A", "B", "去程", same_day=True).collect())
    assert same == [("P2", dt.date(2025, 3, 3))]
