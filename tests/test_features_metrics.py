"""Rush bands, time split, holiday flags, and the scorecard metric conventions."""

import datetime as dt
from ridetime.operators import features as fe


def test_rush_band_bounds(spark):
    times = ["07:29:59", "07:30:00", "09:30:00", "09:30:01", "16:30:00", "20:00:00", "20:00:01"]
    rows = [(dt.datetime.combine(dt.date(2025, 3, 3), dt.time.fromisoformat(t)),) for t in times]
    df = spark.createDataFrame(rows, "departure_time timestamp_ntz")
    got = [r["band"] for r in fe.with_rush_band(df).orderBy("departure_time").collect()]
    assert got == ["not_rush", "morning_rush", "morning_rush", "not_rush", "evening_rush", "evening_rush", "not_rush"]


def test_split_includes_whole_last_training_day(spark):
    rows = [(dt.datetime(2025, 12, 31, 23, 59, 59),), (dt.datetime(2026, 1, 1, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "departure_time timestamp_ntz")
    got = [r["split"] for r in fe.time_split(df).orderBy("departure_time").collect()]
    assert got == ["train", "test"]
    assert fe.time_split(df, "2030-01-01").filter("split = 'test'").count() == 0


def test_missing_calendar_date_is_not_a_holiday(spark):
    trips = spark.createDataFrame([(dt.datetime(2025, 5, 1, 8),), (dt.datetime(2025, 5, 2, 8),)], "departure_time timestamp_ntz")
    cal = spark.createDataFrame([(dt.date(2025, 5, 1), True, True)], "cal_date date, is_holiday boolean, is_long_holiday boolean")
    got = [(r["is_holiday"], r["is_long_holiday"]) for r in fe.with_holidays(trips, cal).orderBy("departure_time").collect()]
    assert got == [(True, True), (False, False)]


def _scored(spark, errors, basis=100.0):
    rows = [("r", 1, 2, basis + e, basis, basis) for e in errors]
    return spark.createDataFrame(rows, "route string, depart_id int, dest_id int, predicted double, actual double, basis double")


def _two_subsets(spark):
    """Weekday trips of 10 and 20 minutes, a weekend trip of 30: the pooled mean is 20."""
    rows = [("r", 1, 2, "weekday", 10.0, 10.0), ("r", 1, 2, "weekday", 20.0, 18.5), ("r", 1, 2, "weekend", 30.0, 33.0), ("r", 1, 2, "weekend", 9.0, None)]
    return spark.createDataFrame(rows, "route string, depart_id int, dest_id int, subset string, actual double, predicted double")


def test_speeds_outside_the_bounds_are_implausible(spark):
    trips = [("r", 1, 2, dt.datetime(2025, 3, 3, h), m) for h, m in ((8, 10.0), (8, 20.0), (9, 2.0))] + [("r", 3, 4, dt.datetime(2025, 3, 3, 8), 5.0)]
    trips = spark.createDataFrame(trips, "route string, depart_id int, dest_id int, departure_time timestamp_ntz, travel_minutes double")
    metres = spark.createDataFrame([("r", 1, 2, 5000.0)], "route string, depart_id int, dest_id int, distance_m double")
    got = {(r.depart_id, r.hour): (r.n_trips, r.median_kmh, r.implausible) for r in fe.speed_profile(trips, metres).collect()}
    assert got == {(1, 8): (2, 20.0, False), (1, 9): (1, 150.0, True), (1, None): (3, 30.0, False), (3, 8): (1, None, True), (3, None): (1, None, True)}
