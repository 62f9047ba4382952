"""Cleaning, filtering and profiling of stop events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ridetime.functions.timeparse import feed_wall_clock, weekday_name
from ridetime.schemas import ACTUAL_DISPATCH

CLEAN_COLUMNS = ["route", "plate", "direction", "stop", "stop_id", "stop_seq", "event", "time", "day_of_week"]


def with_feed_time(events: DataFrame) -> DataFrame:
    """Adds ``time``: the parsed wall clock of ``GPSTime`` (null when unparseable)."""
    return events.withColumn("time", feed_wall_clock("GPSTime"))


def clean_events(accepted: DataFrame) -> DataFrame:
    """Actual-dispatch rows with a parseable time, projected to nine columns.

    No deduplication: repeated reports stay, as the trip matching counts them.
    """
    kept = with_feed_time(accepted.filter(F.col("TripStartTimeType") == ACTUAL_DISPATCH)).filter(
        F.col("time").isNotNull()
    )
    return kept.select(
        F.col("SubRouteID").alias("route"),
        F.col("PlateNumb").alias("plate"),
        F.col("Direction").alias("direction"),
        F.col("StopNameZh_tw").alias("stop"),
        F.col("StopID").alias("stop_id"),
        F.col("StopSequence").alias("stop_seq"),
        F.col("A2EventType").alias("event"),
        "time",
        weekday_name("time").alias("day_of_week"),
    )


def cleaning_counts(accepted: DataFrame) -> DataFrame:
    """Rows kept and dropped by cleaning, with drops for unparseable GPSTime counted apart."""
    t = feed_wall_clock("GPSTime")
    dispatch = F.col("TripStartTimeType") == ACTUAL_DISPATCH
    return accepted.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(dispatch & t.isNotNull()).alias("rows_kept"),
        F.count_if(~F.coalesce(dispatch, F.lit(False))).alias("dropped_other_trip_start_type"),
        F.count_if(dispatch & t.isNull()).alias("dropped_unparseable_time"),
    )


def for_routes(df: DataFrame, routes=None, prefix: str | None = None, column: str = "route") -> DataFrame:
    """Rows of the given route ids and/or route ids starting with ``prefix``."""
    cond = F.lit(True)
    if routes is not None:
        cond = cond & F.col(column).isin(list(routes))
    if prefix is not None:
        cond = cond & F.col(column).startswith(prefix)
    return df.filter(cond)


def in_period(df: DataFrame, start: str | None = None, end: str | None = None, step_days: int | None = None,
              time_col: str = "time", prefix: str | None = None, text_col: str = "GPSTime") -> DataFrame:
    """Rows whose date lies in [start, end] (whole days), optionally every ``step_days``-th day from start,
    and/or whose raw time text starts with ``prefix`` (such as '2025-03-01T07')."""
    d = F.to_date(F.col(time_col)) if time_col in df.columns else None
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & F.col(text_col).startswith(prefix)
    if d is None:
        if start is not None or end is not None or step_days is not None:
            raise ValueError(f"no column {time_col!r} to compare with dates")
        return df.filter(cond)
    if start is not None:
        cond = cond & (d >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (d <= F.to_date(F.lit(end)))
    if step_days:
        cond = cond & (F.pmod(F.datediff(d, F.to_date(F.lit(start))), F.lit(step_days)) == 0)
    return df.filter(cond)


def weekly_sample_days(clean: DataFrame, start: str = "2025-03-03", end: str = "2026-02-28", step: int = 7) -> DataFrame:
    """Per covered day (start, start + step, ...): clean events, routes and plates."""
    return (
        in_period(clean, start, end, step)
        .groupBy(F.to_date("time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("route").alias("n_routes"),
            F.count_distinct("plate").alias("n_plates"),
        )
    )


def split_route_id(df: DataFrame, column: str = "SubRouteID") -> DataFrame:
    """Line (id without direction digit), base line, variant and direction digit."""
    c = F.col(column)
    n = F.length(c)
    return (
        df.withColumn("line", F.expr(f"substr(`{column}`, 1, length(`{column}`) - 1)"))
        .withColumn("base_line", F.expr(f"substr(`{column}`, 1, greatest(length(`{column}`) - 2, 0))"))
        .withColumn("variant", F.when(n >= 2, F.substring(c, -2, 1)))
        .withColumn("direction", F.when(n >= 1, F.substring(c, -1, 1)))
    )


def line_of_subroute(accepted: DataFrame) -> DataFrame:
    """Each sub-route id split into line, base line, variant and direction, with its row count."""
    counts = accepted.filter(F.col("SubRouteID").isNotNull()).groupBy(F.col("SubRouteID")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    return split_route_id(counts).select(
        F.col("SubRouteID").alias("route"), "line", "base_line", "variant", "direction", "n_events"
    )


def stop_event_counts(clean: DataFrame) -> DataFrame:
    """Clean events per (route, stop_id, event), null stop_id as its own group."""
    return clean.groupBy("route", "stop_id", "event").agg(F.count(F.lit(1)).alias("n"))


def time_coverage(clean: DataFrame, by: str = "route") -> DataFrame:
    """Earliest and latest time, rows, days and plates per group of clean events."""
    return clean.groupBy(by).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(F.to_date("time")).alias("n_days"),
        F.count_distinct("plate").alias("n_plates"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column, one row per column, from a single aggregation pass."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return _unpivot(wide, df.columns, "nulls")


def comparable_text(field: StructField) -> Column:
    """A column's values as texts, equal only for equal values; adding zero makes -0.0 and 0.0 one text."""
    c = F.col(f"`{field.name}`")
    return (c + F.lit(0.0) if field.dataType.typeName() in ("double", "float") else c).cast("string")


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, a null counting as one more value.

    Each row gives one narrow ``(column, value)`` pair per column. Equal pairs
    are dropped before the shuffle and again after it, and only numbers of
    pairs are summed up, so no column's values meet in one task.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("column"), comparable_text(f).alias("value")) for i, f in enumerate(df.schema)))
    distinct = df.select(F.inline(pairs)).distinct()
    wide = distinct.agg(*(F.count_if(F.col("column") == i).alias(c) for i, c in enumerate(df.columns)))
    return _unpivot(wide, df.columns, "n_distinct")


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Distinct counts per column from HyperLogLog++ sketches, nulls as one value.

    Sketches are fixed-size and merge map-side, so one pass over the feed
    costs no shuffle of values. Columns whose estimate is at most
    ``exact_below`` are recounted exactly in a second, narrow pass: few
    distinct values survive map-side deduplication, so it stays cheap, and
    small counts come out exact.
    """
    aggs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs.append((F.approx_count_distinct(col, rsd) + F.max(col.isNull().cast("int"))).alias(c))
    approx = df.agg(*aggs).first().asDict()
    small = [c for c, v in approx.items() if v is not None and v <= exact_below]
    exact = {}
    if small:
        exact_aggs = [
            (F.count_distinct(F.col(f"`{c}`")) + F.max(F.col(f"`{c}`").isNull().cast("int"))).alias(c) for c in small
        ]
        exact = df.select(*[F.col(f"`{c}`") for c in small]).agg(*exact_aggs).first().asDict()
    rows = [(c, int(exact.get(c, approx[c]) or 0)) for c in df.columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, n_distinct_approx bigint")


def _unpivot(wide: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    renamed = wide.select(*[F.col(f"`{c}`").cast("long").alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = renamed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias(value_name)) for i, c in enumerate(columns)])
        ).alias("s")
    )
    return stacked.select("s.column_name", f"s.{value_name}")


def sample_rows(df: DataFrame, n: int = 20, seed: int = 7, key=("source_file", "line_no")) -> DataFrame:
    """n rows chosen by a seeded hash of their key: reproducible, every row has a chance.

    Uses a top-n (``orderBy`` + ``limit``), which Spark runs as per-partition
    top-n followed by a merge of n rows per partition.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.orderBy(h, *key).limit(n)


def ordered(df: DataFrame, keys: list, n: int | None = None) -> DataFrame:
    """Report order over ``keys`` (Columns or names, e.g. ``F.col("n").desc()``), optionally the first n rows.

    With ``n`` Spark runs a top-n: each partition keeps n rows before the merge.
    """
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out


def keep_routes(df: DataFrame, routes: DataFrame, column: str = "route") -> DataFrame:
    """Rows of the listed routes (a semi-join; the route list is a small dimension)."""
    return df.join(routes.select(F.col(routes.columns[0]).alias(column)).distinct(), column, "left_semi")


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union of frames by column name (all rows kept)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def one_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first under ``order`` (make it a total order, or ties pick any row)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
