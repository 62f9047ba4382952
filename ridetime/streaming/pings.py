"""Continuous nearest-stop assignment for GPS pings.

Each micro-batch of new pings is matched against the fixed stop catalogue
with the grid search of the batch job and written to its own batch folder
(overwritten on a re-run), so restarts never duplicate or lose pings. The
stops are prepared once for all batches, and the pings of a batch are dealt to
all cores, as a landed file is often read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridetime.operators.geo import StopLookup, nearest_stop, stop_lookup

PING_SCHEMA = T.StructType([
    T.StructField("PlateNumb", T.StringType()), T.StructField("OperatorID", T.IntegerType()),
    T.StructField("RouteID", T.IntegerType()), T.StructField("SubRouteID", T.StringType()),
    T.StructField("Direction", T.StringType()), T.StructField("DutyStatus", T.StringType()),
    T.StructField("BusStatus", T.StringType()), T.StructField("Speed", T.DoubleType()),
    T.StructField("Azimuth", T.DoubleType()), T.StructField("GPSTime", T.StringType()),
    T.StructField("PositionLat", T.DoubleType()), T.StructField("PositionLon", T.DoubleType()),
])

OUT_COLUMNS = ["PlateNumb", "RouteID", "SubRouteID", "GPSTime", "PositionLat", "PositionLon"]


def match_batch(pings: DataFrame, stops: DataFrame | StopLookup, out_dir: str, batch_id: int) -> None:
    dealt = pings.select(*OUT_COLUMNS).repartition(pings.sparkSession.sparkContext.defaultParallelism)
    nearest_stop(dealt, stops).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def start_ping_matching(spark: SparkSession, ping_dir: str, catalogue: DataFrame, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(PING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(ping_dir)
    stops = stop_lookup(catalogue)
    w = stream.writeStream.foreachBatch(lambda df, bid: match_batch(df, stops, out_dir, bid)).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_matched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch_id")
