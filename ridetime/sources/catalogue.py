"""Stop catalogue and route-stop catalogue: one record per key under a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stop_catalogue(bus_stops: DataFrame) -> DataFrame:
    """One row per StopID.

    Preference: records with both coordinates, then the smallest
    (lat, lon), then the smallest name, then StopUID. ``has_coords`` is false
    when no record has both coordinates; lat and lon are then null.
    """
    both = F.col("PositionLat").isNotNull() & F.col("PositionLon").isNotNull()
    best = F.min(
        F.struct(
            (~both).alias("no_coords"),
            F.when(both, F.col("PositionLat")).alias("lat"),
            F.when(both, F.col("PositionLon")).alias("lon"),
            F.col("StopNameZh_tw").alias("name_zh"),
            F.col("StopUID").alias("stop_uid"),
            F.col("StopNameEn").alias("name_en"),
        )
    )
    return (
        bus_stops.groupBy(F.col("StopID").alias("stop_id"))
        .agg(best.alias("b"))
        .select(
            "stop_id", "b.stop_uid", "b.name_zh", "b.name_en", "b.lat", "b.lon", (~F.col("b.no_coords")).alias("has_coords")
        )
    )


def dedup_route_stops(route_stops: DataFrame) -> DataFrame:
    """One row per (SubRouteID, StopNameZh_tw): coordinates first, then lowest sequence, then lowest StopUID."""
    both = F.col("PositionLat").isNotNull() & F.col("PositionLon").isNotNull()
    w = Window.partitionBy("SubRouteID", "StopNameZh_tw").orderBy(
        (~both).asc(), F.col("StopSequence").asc_nulls_last(), F.col("StopUID").asc_nulls_last(),
        F.col("StopID").asc_nulls_last(), F.col("PositionLat").asc_nulls_last(), F.col("PositionLon").asc_nulls_last()
    )
    return (
        route_stops.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("SubRouteID", "StopNameZh_tw", "StopUID", "StopID", "StopSequence", "PositionLat", "PositionLon")
    )


STOP_CATALOGUE_SQL = """
SELECT stop_id, stop_uid, name_zh, name_en, lat, lon, has_coords FROM (
  SELECT StopID AS stop_id, StopUID AS stop_uid, StopNameZh_tw AS name_zh, StopNameEn AS name_en,
         CASE WHEN PositionLat IS NOT NULL AND PositionLon IS NOT NULL THEN PositionLat END AS lat,
         CASE WHEN PositionLat IS NOT NULL AND PositionLon IS NOT NULL THEN PositionLon END AS lon,
         bool_or(PositionLat IS NOT NULL AND PositionLon IS NOT NULL) OVER (PARTITION BY StopID) AS has_coords,
         row_number() OVER (PARTITION BY StopID ORDER BY
             (PositionLat IS NOT NULL AND PositionLon IS NOT NULL) DESC,
             CASE WHEN PositionLat IS NOT NULL AND PositionLon IS NOT NULL THEN PositionLat END NULLS FIRST,
             CASE WHEN PositionLat IS NOT NULL AND PositionLon IS NOT NULL THEN PositionLon END NULLS FIRST,
             StopNameZh_tw, StopUID, StopNameEn NULLS FIRST) AS rn
  FROM bus_stops) WHERE rn = 1
"""

DEDUP_ROUTE_STOPS_SQL = """
SELECT SubRouteID, StopNameZh_tw, StopUID, StopID, StopSequence, PositionLat, PositionLon FROM (
  SELECT *, row_number() OVER (PARTITION BY SubRouteID, StopNameZh_tw ORDER BY
      (PositionLat IS NOT NULL AND PositionLon IS NOT NULL) DESC, StopSequence NULLS LAST, StopUID NULLS LAST,
      StopID NULLS LAST, PositionLat NULLS LAST, PositionLon NULLS LAST) AS rn
  FROM route_stops) WHERE rn = 1
"""
