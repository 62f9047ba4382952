"""How long vehicles stay at the stops of their route, from regularly reported pings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.geo import haversine_m
from ridetime.functions.timeparse import epoch_seconds, feed_wall_clock
from ridetime.schemas import EARTH_RADIUS_M
from ridetime.sources.catalogue import dedup_route_stops


def _located(df: DataFrame) -> DataFrame:
    """Coordinates that are not numbers become null."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("PositionLat", "PositionLon")})


def dwell_times(pings: DataFrame, route_stops: DataFrame, radius_m: float = 100.0, max_gap_s: int = 300) -> DataFrame:
    """One row per visit: a longest run of a vehicle's consecutive pings within ``radius_m`` of a stop of its sub-route.

    Pings of a run are at most ``max_gap_s`` apart. Pings without a position or
    a real time don't count, and of several at one time only the one with the
    lowest position does. A vehicle may be at two neighbouring stops at once.

    Pings meet only the stops of their sub-route in their own or a neighbouring
    band of latitude as high as the radius. Runs are found for each vehicle and
    day. Those that hold a day's first or last ping may go on across midnight
    and are then stitched together, so no task sorts a vehicle's whole history.
    """
    if max_gap_s > 86_400:
        raise ValueError("pings of a visit can be a day apart at most")
    vehicle = ["PlateNumb", "SubRouteID"]
    in_time = Window.partitionBy(*vehicle, "_day").orderBy("time")
    band_height = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001

    def band(lat: str) -> Column:
        return F.floor(F.col(lat) / band_height)

    located = _located(pings).select(*vehicle, feed_wall_clock("GPSTime").alias("time"), "PositionLat", "PositionLon").dropna()
    located = located.withColumn("_day", F.to_date("time"))
    before = F.lag("time").over(Window.partitionBy(*vehicle, "_day").orderBy("time", "PositionLat", "PositionLon"))
    single = located.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") < F.col("time")))
    after_gap = epoch_seconds("time") - epoch_seconds("_before") > max_gap_s
    numbered = single.withColumns({
        "_n": F.row_number().over(in_time),
        "_last": F.lead("time").over(in_time).isNull(),
        "_trip": F.sum(F.coalesce(after_gap, F.lit(False)).cast("int")).over(in_time),
        "_band": band("PositionLat"),
    })

    stops = dedup_route_stops(_located(route_stops)).dropna(subset=["SubRouteID", "PositionLat", "PositionLon"]).select(
        "SubRouteID", "StopUID", "StopNameZh_tw", F.col("PositionLat").alias("_lat"), F.col("PositionLon").alias("_lon"),
        F.explode(F.sequence(band("PositionLat") - 1, band("PositionLat") + 1)).alias("_band"),
    )
    at_stop = numbered.join(stops, ["SubRouteID", "_band"]).filter(haversine_m("PositionLat", "PositionLon", "_lat", "_lon") < radius_m)

    # Within a run, the ping's number and its rank among the pings at the stop grow together.
    stop = [*vehicle, "StopUID", "StopNameZh_tw"]
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*stop, "_day").orderBy("time"))
    visits = at_stop.withColumn("_run", run).groupBy(*stop, "_day", "_trip", "_run").agg(
        F.min("time").alias("arrived_at"), F.max("time").alias("left_at"), F.count("*").alias("n_pings"),
        (F.min("_n") == 1).alias("_from_start"), F.max("_last").alias("_to_end"))

    # Only visits at a day's border are put in order over all days; the others keep their day as a key.
    visits = visits.withColumn("_inner_day", F.when(~F.col("_from_start") & ~F.col("_to_end"), F.col("_day")))
    in_order = Window.partitionBy(*stop, "_inner_day").orderBy("arrived_at")
    visits = visits.withColumn("_left_before", F.lag("left_at").over(in_order))
    pause = epoch_seconds("arrived_at") - epoch_seconds("_left_before")
    goes_on = F.col("_from_start") & F.lag("_to_end").over(in_order) & (pause <= max_gap_s)
    visits = visits.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    visits = visits.withColumn("_visit", F.sum("_new").over(in_order)).groupBy(*stop, "_inner_day", "_visit").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("left_at").alias("left_at"), F.sum("n_pings").alias("n_pings"))
    return visits.select(*stop, "arrived_at", "left_at", "n_pings",
                         (epoch_seconds("left_at") - epoch_seconds("arrived_at")).cast("long").alias("dwell_seconds"))
