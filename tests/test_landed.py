"""Readers of landed files: exact line numbers, manifests, dimensions and feeds (files built here)."""

import json

from ridetime.plans.pipeline import Pipeline
from ridetime.schemas import BOM, FEED_COLUMNS, FEED_HEADER
from ridetime.sources.landed import landed_manifest, read_dimension, read_events_csv, read_feed
from ridetime.sources import feed


def _line(i, bad=False):
    cells = {c: f"{c}{i}" for c in FEED_COLUMNS}
    for c in ("OperatorID", "OperatorNo", "RouteID", "StopID", "StopSequence"):
        cells[c] = str(i)
    if bad:
        cells["StopID"] = "N/A"  # deliberately corrupt cell, made up for the test
    return ",".join(cells[c] for c in FEED_COLUMNS)


def test_csv_line_numbers_and_audit(spark, tmp_path):
    d = tmp_path / "landed"
    d.mkdir()
    (d / "day1.csv").write_text("\n".join([BOM + FEED_HEADER] + [_line(i) for i in range(50)]) + "\n", encoding="utf-8")
    (d / "day2.csv").write_text("\n".join([FEED_HEADER, _line(1), _line(2, bad=True)]) + "\n", encoding="utf-8")
    (d / "day3.csv").write_text(FEED_HEADER + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_events_csv(spark, str(d))
        got = sorted((r["source_file"], r["line_no"], r["PlateNumb"]) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 52
    day1 = [(ln, p) for f, ln, p in got if f == "day1.csv"]
    assert day1 == [(i + 2, f"PlateNumb{i}") for i in range(50)]
    man = {r["file_name"]: r for r in landed_manifest(spark, str(d)).collect()}
    assert man["day1.csv"]["line_count"] == 51 and man["day3.csv"]["line_count"] == 1
    assert man["day1.csv"]["header_line"] == FEED_HEADER
    audit = {r["file_name"]: r["rejected"] for r in feed.audit_files(rows, landed_manifest(spark, str(d))).collect()}
    assert audit == {"day1.csv": False, "day2.csv": True, "day3.csv": False}


def test_dimension_keeps_route_ids_as_text(spark, tmp_path):
    p = tmp_path / "routes.csv"
    p.write_text("SubRouteID,RouteID,StopID,PositionLat\n048401,0484,100,23.5\n0968A1,0968,101,23.6\n", encoding="utf-8")
    df = read_dimension(spark, str(p))
    rows = sorted((r["SubRouteID"], r["RouteID"], r["StopID"]) for r in df.collect())
    assert rows == [("048401", "0484", 100), ("0968A1", "0968", 101)]
    assert dict(df.dtypes)["PositionLat"] == "double"


def test_feeds_flatten_one_level_without_bom(spark, tmp_path):
    recs = [{"RouteUID": "U1", "RouteName": {"Zh_tw": "甲", "En": "A"}, "Ops": [1, 2]},
            {"RouteUID": "U2", "RouteName": {"Zh_tw": "乙", "En": None}, "Ops": []}]
    nd = tmp_path / "feed.ndjson"
    nd.write_text("\n".join(json.dumps(r, ensure_ascii=False) for r in recs) + "\n", encoding="utf-8")
    doc = tmp_path / "feed.json"
    doc.write_text(json.dumps(recs, ensure_ascii=False), encoding="utf-8")
    csv = tmp_path / "feed.csv"
    csv.write_text(BOM + "RouteUID,City\nU1,Keelung\n", encoding="utf-8")
    for path, fmt in ((nd, "ndjson"), (doc, "json")):
        df = read_feed(spark, str(path), fmt)
        assert {"RouteName_Zh_tw", "RouteName_En", "RouteUID", "Ops"} <= set(df.columns)
        got = sorted((r["RouteUID"], r["RouteName_En"]) for r in df.collect())
        assert got == [("U1", "A"), ("U2", None)]
    assert read_feed(spark, str(csv), "csv").columns == ["RouteUID", "City"]


def test_ingest_of_a_csv_folder_equals_the_table(spark, tmp_path):
    """Made-up rows with quotes, commas, outer spaces, empty text and nulls, landed as CSV files and as tables."""
    texts = ['say "hi", he', " padded ", "", None, "back\\slash", "末站　"]

    def cells(i, bad=False):
        row = {c: texts[(i + k) % len(texts)] for k, c in enumerate(FEED_COLUMNS)}
        row |= {c: str(i) for c in ("OperatorID", "OperatorNo", "RouteID", "StopID", "StopSequence")}
        return [("7.0" if bad and c == "StopID" else row[c]) for c in FEED_COLUMNS]

    files = {"feed_20250301.csv": [cells(i) for i in range(9)], "feed_20250302.csv": [cells(1), cells(2, bad=True)], "feed_20250303.csv": []}
    landed = tmp_path / "csv" / "landed"
    landed.mkdir(parents=True)
    for name, rows in files.items():
        lines = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) for row in rows]
        (landed / name).write_text("\n".join([FEED_HEADER, *lines]) + "\n", encoding="utf-8")
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, line_no long"
    table = [(*row, name, i + 2) for name, rows in files.items() for i, row in enumerate(rows)]
    spark.createDataFrame(table, schema).write.parquet(str(tmp_path / "tables" / "stop_events.parquet"))
    landed_manifest(spark, str(landed)).write.parquet(str(tmp_path / "tables" / "feed_files.parquet"))
    got, want = (sorted(map(repr, Pipeline(spark, str(tmp_path / d)).accepted_events().collect())) for d in ("csv", "tables"))
    assert got == want and len(got) == 9
    assert [r.file_name for r in Pipeline(spark, str(tmp_path / "csv")).rejected_files().collect()] == ["feed_20250302.csv"]
