"""Landed-file audit: headers, typed parse, whole-file rejection."""

from ridetime.schemas import BOM, FEED_COLUMNS, FEED_HEADER
from ridetime.sources import feed

RAW = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, line_no long"


def _row(fname, line, **cells):
    base = {c: "1" if c in ("OperatorID", "OperatorNo", "RouteID", "StopID", "StopSequence") else "x" for c in FEED_COLUMNS}
    base.update(cells)
    return tuple(base[c] for c in FEED_COLUMNS) + (fname, line)


def test_files_judged_whole(spark):
    swapped = FEED_HEADER.replace("StopNameZh_tw,StopNameEn", "StopNameEn,StopNameZh_tw")
    files = spark.createDataFrame(
        [("good.csv", FEED_HEADER), ("bom.csv", BOM + FEED_HEADER), ("bad.csv", FEED_HEADER),
         ("swap.csv", swapped), ("empty.csv", FEED_HEADER), ("big.csv", FEED_HEADER), ("full.csv", FEED_HEADER)],
        "file_name string, header_line string",
    )
    rows = [
        _row("good.csv", 2), _row("good.csv", 3, StopID=None, StopSequence="-7"),
        _row("bom.csv", 2, RouteID="+12"),
        _row("bad.csv", 2), _row("bad.csv", 3, OperatorNo="7.0"),
        _row("swap.csv", 2),
        _row("big.csv", 2, StopID="99999999999"),
        # Full-width digits are not ASCII integers.
        _row("full.csv", 2, StopSequence="１２"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    audit = {r["file_name"]: (r["rows"], r["bad_rows"], r["header_ok"], r["rejected"]) for r in feed.audit_files(raw, files).collect()}
    assert audit["good.csv"] == (2, 0, True, False)
    assert audit["bom.csv"] == (1, 0, True, False)
    assert audit["bad.csv"] == (2, 1, True, True)
    assert audit["swap.csv"] == (1, 0, False, True)
    assert audit["empty.csv"] == (0, 0, True, False)
    assert audit["big.csv"][3] and audit["full.csv"][3]
    acc = feed.accepted_events(raw, feed.audit_files(raw, files)).collect()
    assert sorted((r["source_file"], r["line_no"]) for r in acc) == [("bom.csv", 2), ("good.csv", 2), ("good.csv", 3)]
    assert {r["RouteID"] for r in acc} == {1, 12}


def test_header_mismatch_position(spark):
    names = FEED_HEADER.split(",")
    files = spark.createDataFrame(
        [("a", ",".join(names[:5])), ("b", FEED_HEADER + ",Extra"), ("c", names[0] + ",X," + ",".join(names[2:])),
         ("d", BOM + FEED_HEADER), ("e", "")],
        "file_name string, header_line string",
    )
    got = {r["file_name"]: (r["has_bom"], r["mismatch_at"]) for r in feed.audit_headers(files).collect()}
    assert got == {"a": (False, 6), "b": (False, 30), "c": (False, 2), "e": (False, 1)}


def test_rows_of_accepted_files_are_not_shuffled(spark):
    """Even where nothing is small enough to be broadcast by itself, as with very long lists of files."""
    raw = spark.createDataFrame([_row("good.csv", 2)], RAW)
    audit = spark.createDataFrame([("good.csv", False)], "file_name string, rejected boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted = feed.accepted_events(raw, audit)
        plan = accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and accepted.count() == 1
