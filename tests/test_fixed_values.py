"""Values at the edges: constant labels, text that only looks like a time or number, missing coordinates."""

import os

from pyspark.sql import functions as F

from ridetime.functions.timeparse import feed_wall_clock
from ridetime.operators.events import in_period
from ridetime.operators.geo import nearest_stop
from ridetime.sources.feed import INT_TEXT_REGEX
from ridetime.sources.tables import listing_signature

import pytest


def test_times_and_integers_take_the_whole_text(spark):
    texts = ["2025-03-01T07:30:00+08:00", "2025-03-01T07:30:60+08:00", "2025-03-01T07:30:00+08:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(feed_wall_clock("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]
    numbers = spark.createDataFrame([("12",), ("12\n",)], "t string").select(F.col("t").rlike(INT_TEXT_REGEX)).collect()
    assert [r[0] for r in numbers] == [True, False]


def test_pings_without_a_position_stay(spark):
    stops = spark.createDataFrame([(1, "A", "U1", 25.0, 121.0, True)], "stop_id int, name_zh string, stop_uid string, lat double, lon double, has_coords boolean")
    pings = spark.createDataFrame([(1, 25.001, 121.0), (2, float("nan"), 121.0), (3, None, 121.0), (4, -25.0, -59.0)],
                                  "id int, PositionLat double, PositionLon double")
    assert {r.id: r.nearest_stop_uid for r in nearest_stop(pings, stops).collect()} == {1: "U1", 2: None, 3: None, 4: "U1"}


def test_period_needs_its_time_column(spark):
    with pytest.raises(ValueError):
        in_period(spark.createDataFrame([("x",)], "GPSTime string"), start="2025-01-01")


def test_listing_sees_files_in_subfolders(spark, tmp_path):
    os.makedirs(tmp_path / "y=1" / "m=1")
    before = listing_signature(spark, str(tmp_path))
    (tmp_path / "y=1" / "m=1" / "new.parquet").write_text("x")
    assert listing_signature(spark, str(tmp_path)) != before
