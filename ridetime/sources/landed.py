"""Readers for files as they land: daily stop-event CSVs, dimension CSVs and API feeds.

Line numbers are exact without shuffling rows: every file split is read by
one task and its rows stay contiguous and in order within that task, so a
row's position in its split follows from ``monotonically_increasing_id``
minus the split's smallest id; the lines of earlier splits of the same file
come from a per-split count (one row per split) and a running sum per file.
That per-split table is sent to every task, so that rows stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridetime.schemas import BOM, FEED_COLUMNS
from ridetime.sources.exports import flatten_one_level

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

_MASK = (1 << 33) - 1


def _with_positions(df: DataFrame) -> DataFrame:
    """Adds ``_file`` and ``_pos``: the file name and the zero-based row position within the file."""
    df = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
    return with_positions(df)


def _numbered(df: DataFrame) -> DataFrame:
    return df.withColumn("_rid", F.monotonically_increasing_id().bitwiseAND(F.lit(_MASK)))


def split_counts(df: DataFrame, *more: Column) -> DataFrame:
    """One row per file split: its first row id, its rows (``_n``), and ``more`` aggregates of them."""
    return _numbered(df).groupBy("_file", "_start").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"), *more)


def with_positions(df: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Adds ``_pos`` to the rows of file splits, known by ``_file`` and ``_start``.

    ``splits`` are the ``split_counts`` of the same rows, where they are known already.
    """
    splits = (split_counts(df) if splits is None else splits).select("_file", "_start", "_first", "_n")
    df = _numbered(df)
    w = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = df.join(F.broadcast(splits), ["_file", "_start"])
    return out.withColumn("_pos", F.col("_before") + F.col("_rid") - F.col("_first")).drop("_start", "_rid", "_first", "_n", "_before")


def read_events_csv(spark: SparkSession, paths) -> DataFrame:
    """Landed stop-event CSVs as text cells, with ``source_file`` and ``line_no`` (the header is line 1).

    Cells stay text so that the typed-parse audit sees every value as landed.
    An empty cell is null, a quoted empty one is empty text, and quotes within
    quoted cells are doubled. A cell can't hold a line break.
    """
    # Cells equal to ``nullValue`` become null. By default that is the empty text; no cell holds a line break.
    df = spark.read.schema(RAW_CSV_SCHEMA).options(header=True, escape='"', nullValue="\n").csv(paths)
    df = _with_positions(df)
    return df.select(*FEED_COLUMNS, F.col("_file").alias("source_file"), (F.col("_pos") + 2).cast("long").alias("line_no"))


def landed_manifest(spark: SparkSession, paths) -> DataFrame:
    """One row per landed file: name, first line, line count, size and landing time.

    Hadoop's line reader drops a UTF-8 byte-order mark at the start of a file,
    so ``header_line`` never carries one (a mark is never a reason to reject).
    """
    t = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("byte_size"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    first = t.filter(F.col("_start") == 0).groupBy("file_name").agg(F.min_by("value", "_id").alias("header_line"))
    meta = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.first("byte_size").alias("byte_size"),
        F.first("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    return meta.join(first, "file_name").select("file_name", "header_line", "line_count", "byte_size", "landed_at")


def read_dimension(spark: SparkSession, path: str, text_columns=("RouteID", "SubRouteID", "RouteUID", "SubRouteUID")) -> DataFrame:
    """A dimension CSV with inferred types, except route ids, which stay text (leading zeros matter)."""
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in inferred.fields]
    return spark.read.schema(T.StructType(fields)).option("header", True).csv(path)


def _strip_bom_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c[1:] if c.startswith(BOM) else c for c in df.columns])


def read_feed(spark: SparkSession, path: str, fmt: str = "ndjson") -> DataFrame:
    """A landed API feed as a flat table: 'csv', 'ndjson' (one object per line) or 'json' (one document).

    A byte-order mark before the first column name is dropped, and struct
    columns are flattened one level to ``parent_child`` columns.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    elif fmt == "ndjson":
        df = spark.read.json(path)
    elif fmt == "json":
        df = spark.read.option("multiLine", True).json(path)
    else:
        raise ValueError("fmt must be 'csv', 'ndjson' or 'json'")
    return flatten_one_level(_strip_bom_names(df))
