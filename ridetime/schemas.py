"""Feed schema, domain vocabulary and calendar constants."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a landed stop-event CSV, in file order.
FEED_COLUMNS = [
    "PlateNumb", "OperatorID", "OperatorNo", "RouteUID", "RouteID",
    "RouteNameZh_tw", "RouteNameEn", "SubRouteUID", "SubRouteID",
    "SubRouteNameZh_tw", "SubRouteNameEn", "Direction", "StopUID", "StopID",
    "StopNameZh_tw", "StopNameEn", "StopSequence", "MessageType", "DutyStatus",
    "BusStatus", "A2EventType", "GPSTime", "TripStartTimeType", "TripStartTime",
    "TransTime", "SrcRecTime", "SrcTransTime", "SrcUpdateTime", "UpdateTime",
]

# Feed columns the fixed schema types as 32-bit integers.
INT_COLUMNS = ["OperatorID", "OperatorNo", "RouteID", "StopID", "StopSequence"]

# The expected header line of a landed file (after an optional byte-order mark).
FEED_HEADER = ",".join(FEED_COLUMNS)
BOM = "﻿"

# Typed feed schema: the integer columns as int, all others as strings,
# plus the provenance columns every landed row carries.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

# Raw (as landed) schema: every feed cell is text.
RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

# Domain labels as they appear in the feed.
DEPARTURE = "離站"        # A2EventType: vehicle leaves the stop
ARRIVAL = "進站"          # A2EventType: vehicle arrives at the stop
ACTUAL_DISPATCH = "實際發車時間"  # TripStartTimeType kept by cleaning
DUTY_START = "開始"       # DutyStatus: duty started
RETURN_DIRECTION = "返程"

# English three-letter weekday names, Monday first; list position is the code.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
WEEKEND = ["Sat", "Sun"]

# Periods of the raw feed used for the route vocabulary (inclusive dates).
TRAIN_START = "2025-03-01"
TRAIN_END = "2025-12-31"
TEST_START = "2026-01-01"
TEST_END = "2026-02-28"

# Last departure date of the training split of trip samples.
LAST_TRAIN_DATE = "2025-12-31"

# Stop thinning and tolerance search defaults.
MIN_STOP_SPACING_M = 4000.0
MAX_TOLERANCE_H = 12
TOLERANCE_GROWTH_PCT = 103  # n(h+1) must stay under 103% of n(h)

EARTH_RADIUS_M = 6_371_000.0
