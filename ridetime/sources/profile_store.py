"""Profiles of landed files: small, stored once for each file, and merged for any range of landing dates.

A profile has the file's number of rows and, for each column, its number of
nulls and a theta sketch of its values. Sketches of several files merge into the
sketch of all their rows, so old files are never read again. A sketch is exact
up to ``2 ** SKETCH_SIZE`` different values; beyond, its standard error is 0.8%.

Each run writes a folder of its own. One that was stopped has no ``_SUCCESS``
marker: nobody reads it, and the next run profiles its files again.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.operators.events import comparable_text
from ridetime.sources.tables import _fs, is_complete

SKETCH_SIZE = 14
PROFILE = ("file_name string, landed_at timestamp_ntz, n_rows long, "
           "columns array<struct<column_name: string, n_nulls: long, sketch: binary>>")


def file_profiles(rows: DataFrame, files: DataFrame, file_column: str = "source_file") -> DataFrame:
    """One profile for each of ``files(file_name, landed_at)``, from its rows; a file may have none."""
    fields = list(rows.schema)
    # A sketch skips empty texts, so each value gets a mark in front.
    sketches = [F.theta_sketch_agg(F.concat(F.lit("="), comparable_text(f)), SKETCH_SIZE).alias(f"s{i}") for i, f in enumerate(fields)]
    nulls = [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
    found = rows.groupBy(F.col(file_column).alias("file_name")).agg(F.count("*").alias("n_rows"), *nulls, *sketches)
    columns = F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), F.coalesce(f"n{i}", F.lit(0)).alias("n_nulls"), F.col(f"s{i}").alias("sketch"))
        for i, f in enumerate(fields)
    ))
    return files.join(found, "file_name", "left").select(
        "file_name", "landed_at", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), columns.alias("columns"))


class ProfileStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def profiles(self) -> DataFrame:
        """The profile of every file handled so far."""
        fs, root = _fs(self.spark, self.folder)
        runs = [str(s.getPath()) for s in fs.listStatus(root)] if fs.exists(root) else []
        done = [r for r in runs if is_complete(self.spark, r)]
        return self.spark.read.schema(PROFILE).parquet(*done) if done else self.spark.createDataFrame([], PROFILE)

    def add(self, rows: DataFrame, files: DataFrame) -> None:
        """Profile those of ``files(file_name, landed_at)`` that have no profile yet; only their rows are profiled."""
        new = files.select("file_name", "landed_at").dropDuplicates(["file_name"]).join(self.profiles(), "file_name", "left_anti").checkpoint()
        if not new.isEmpty():
            own = rows.join(new, rows["source_file"] == new["file_name"], "left_semi")
            file_profiles(own, new).write.parquet(f"{self.folder}/run-{uuid.uuid4().hex}")

    def by_month(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Rows, nulls and distinct values of each column by landing month, and over all months (null month).

        Only files that landed from ``first`` to ``last`` count. A null counts as one more distinct value.
        """
        day = F.to_date("landed_at")
        chosen = self.profiles().filter((day >= F.lit(first) if first else F.lit(True)) & (day <= F.lit(last) if last else F.lit(True)))
        month = F.when(F.col("n_rows") > 0, F.trunc("landed_at", "month"))
        one = chosen.select(month.alias("own_month"), "n_rows", F.inline("columns"))
        # A file without rows counts for the total only, so that each column has one even if there are no rows.
        total = F.lit(None).cast("date")
        months = F.when(F.col("own_month").isNull(), F.array(total)).otherwise(F.array("own_month", total))
        each = one.withColumn("month", F.explode(months))
        return each.groupBy("column_name", "month").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"),
            F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"),
        ).select("column_name", "month", "n_rows", "n_nulls",
                 (F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)) + (F.col("n_nulls") > 0).cast("int")).cast("long").alias("n_distinct_approx"))
