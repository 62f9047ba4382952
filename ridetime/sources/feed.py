"""Landed stop-event files: header audit, typed-parse audit and ingest.

A landed file is judged whole: one bad header or one row whose integer
columns fail the typed parse rejects every row of that file. The audit scans
only the provenance and integer columns (column pruning keeps the scan narrow)
and aggregates per file, so only one row per file reaches the join that
selects accepted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.schemas import BOM, FEED_COLUMNS, FEED_HEADER, FEED_SCHEMA, INT_COLUMNS

# Text that the fixed schema accepts for a 32-bit integer column.
INT_TEXT_REGEX = r"^[+-]?[0-9]+\z"


def _bad_int(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & (~col.rlike(INT_TEXT_REGEX) | col.try_cast("int").isNull())


def bad_row_flag() -> Column:
    """True when any integer column holds non-null text that is not a 32-bit integer."""
    flag = F.lit(False)
    for c in INT_COLUMNS:
        flag = flag | _bad_int(c)
    return flag


def _header_names() -> Column:
    return F.array(*[F.lit(c) for c in FEED_COLUMNS])


def header_checks(feed_files: DataFrame) -> DataFrame:
    """Per landed file: ``has_bom``, ``header_ok`` and ``mismatch_at`` (null when ok)."""
    h = F.col("header_line")
    bare = F.when(h.startswith(BOM), F.substring(h, 2, 1 << 30)).otherwise(h)
    names = F.split(bare, ",", -1)
    expected = _header_names()
    n = F.size(names)
    common = F.least(n, F.lit(len(FEED_COLUMNS)))
    first_diff = F.array_min(
        F.filter(F.sequence(F.lit(1), common), lambda i: F.element_at(names, i) != F.element_at(expected, i))
    )
    mismatch = F.coalesce(first_diff, F.when(n != len(FEED_COLUMNS), common + 1)).cast("int")
    return feed_files.select(
        "file_name",
        "header_line",
        h.startswith(BOM).alias("has_bom"),
        (bare == F.lit(FEED_HEADER)).alias("header_ok"),
        mismatch.alias("mismatch_at"),
    )


def audit_headers(feed_files: DataFrame) -> DataFrame:
    """Landed files whose header differs from the feed schema's header."""
    return (
        header_checks(feed_files)
        .filter(~F.col("header_ok"))
        .select("file_name", "header_line", "has_bom", "mismatch_at")
    )


def audit_files(raw_events: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per landed file: rows, rows failing the typed parse, header check, reject flag."""
    per_file = (
        raw_events.select("source_file", *INT_COLUMNS)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad_row_flag()).alias("bad_rows"))
    )
    return judge_files(per_file, feed_files)


def judge_files(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The audit of landed files whose rows are counted already: ``per_file(source_file, rows, bad_rows)``."""
    heads = header_checks(feed_files)
    out = heads.join(per_file, heads.file_name == per_file.source_file, "left").select(
        "file_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        "header_ok",
    )
    return out.withColumn("rejected", (F.col("bad_rows") > 0) | ~F.col("header_ok"))


def rejection_reason() -> Column:
    """Why an audited file is rejected; empty for a good one."""
    return F.concat_ws(
        ",",
        F.when(~F.col("header_ok"), F.lit("header_mismatch")),
        F.when(F.col("bad_rows") > 0, F.lit("bad_integer_rows")),
    )


def rejection_report(audit: DataFrame) -> DataFrame:
    """Rejected files with their reasons."""
    return audit.filter("rejected").select("file_name", "rows", "bad_rows", rejection_reason().alias("reason"))


def file_date(file_name: Column, landed_at: Column | None = None) -> Column:
    """Date a landed file belongs to: the yyyymmdd in its name, else its landing date."""
    digits = F.regexp_extract(file_name, r"(\d{8})", 1)
    d = F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
    return F.coalesce(d, F.to_date(landed_at)) if landed_at is not None else d


def typed_events(raw_events: DataFrame) -> DataFrame:
    """Cast the integer feed columns; all other columns stay as landed."""
    cols = [F.col(c).try_cast("int").alias(c) if c in INT_COLUMNS else F.col(c) for c in FEED_COLUMNS]
    return raw_events.select(*cols, "source_file", "line_no")


def accepted_events(raw_events: DataFrame, audit: DataFrame, feed_files: DataFrame | None = None) -> DataFrame:
    """Typed rows of accepted files, with ``file_date`` for partitioned storage.

    ``audit`` has one row per landed file. That list goes to every task, so
    the wide rows stay where they are read.
    """
    ok = audit.filter(~F.col("rejected")).select(F.col("file_name").alias("source_file"))
    if feed_files is not None:
        ok = ok.join(feed_files.select(F.col("file_name").alias("source_file"), "landed_at"), "source_file", "left")
        fdate = file_date(F.col("source_file"), F.col("landed_at"))
    else:
        fdate = file_date(F.col("source_file"))
    ok = ok.select("source_file", fdate.alias("file_date"))
    return typed_events(raw_events).join(F.broadcast(ok), "source_file", "inner").select(
        *[F.col(f.name) for f in FEED_SCHEMA.fields], "file_date"
    )


def feed_columns_only(df: DataFrame) -> DataFrame:
    """The 31 output columns of the ingested feed (drops storage partition columns)."""
    return df.select(*[f.name for f in FEED_SCHEMA.fields])


# DuckDB statement of the accepted typed rows (views stop_events, feed_files).
ACCEPTED_EVENTS_SQL = (
    """
WITH heads AS (
  SELECT file_name,
         CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) ELSE header_line END = '"""
    + FEED_HEADER
    + """' AS header_ok
  FROM feed_files
),
bad AS (
  SELECT source_file,
         count(*) FILTER (WHERE """
    + " OR ".join(
        f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?[0-9]+') OR TRY_CAST({c} AS INTEGER) IS NULL))"
        for c in INT_COLUMNS
    )
    + """) AS bad_rows
  FROM stop_events GROUP BY source_file
),
ok_files AS (
  SELECT h.file_name FROM heads h LEFT JOIN bad b ON b.source_file = h.file_name
  WHERE h.header_ok AND coalesce(b.bad_rows, 0) = 0
)
SELECT """
    + ", ".join(f"TRY_CAST({c} AS INTEGER) AS {c}" if c in INT_COLUMNS else c for c in FEED_COLUMNS)
    + """, source_file, line_no
FROM stop_events WHERE source_file IN (SELECT file_name FROM ok_files)
"""
)
