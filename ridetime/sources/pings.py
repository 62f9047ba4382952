"""GPS ping reading: declared schema, lenient parsing of ping times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridetime.functions.timeparse import feed_wall_clock

PING_COLUMNS = [
    "PlateNumb", "OperatorID", "RouteID", "SubRouteID", "Direction", "DutyStatus", "BusStatus",
    "Speed", "Azimuth", "GPSTime", "PositionLat", "PositionLon",
]


def parse_pings(pings: DataFrame) -> DataFrame:
    """All ping columns plus ``ping_time`` (null when GPSTime is not a real feed time); no row dropped."""
    return pings.select(*PING_COLUMNS).withColumn("ping_time", feed_wall_clock("GPSTime"))
