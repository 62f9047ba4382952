"""Hand-kept network corrections: splicing faulty stops out of routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.operators.trips import HOUR_S, SEG


def remove_stops(selected: DataFrame, overrides: DataFrame) -> DataFrame:
    """Selected stops without the (route, stop) pairs marked 'remove_stop', renumbered 1..n;
    routes left with fewer than two stops are dropped."""
    rm = overrides.filter(F.col("action") == "remove_stop").select(F.col("SubRouteID").alias("route"), F.col("StopID").alias("stop_id"))
    kept = selected.join(rm, ["route", "stop_id"], "left_anti")
    w = Window.partitionBy("route").orderBy("position")
    kept = kept.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("route"))
    )
    return kept.filter(F.col("_n") >= 2).drop("_n")


def carry_tolerances(new_segments: DataFrame, old_tolerances: DataFrame, matches: DataFrame, max_h: int = 12) -> DataFrame:
    """New segments take the old tolerance of the segment with the same route and destination
    (``max_h`` when none); matches are recounted within that tolerance."""
    old = old_tolerances.select("route", "dest_id", F.col("tolerance_h").alias("_old")).dropDuplicates(["route", "dest_id"])
    segs = new_segments.join(old, ["route", "dest_id"], "left").withColumn(
        "tolerance_h", F.coalesce("_old", F.lit(max_h)).cast("int")
    ).drop("_old")
    counts = matches.join(segs.select(*SEG, "tolerance_h"), SEG).groupBy(*SEG).agg(
        F.count_if(F.col("gap_s") <= F.col("tolerance_h") * HOUR_S).alias("n_rows")
    )
    return segs.join(counts, SEG, "left").select(
        "route", "position", "depart_id", "dest_id", "tolerance_h", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
