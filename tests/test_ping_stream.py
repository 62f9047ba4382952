"""The ping stream on made-up pings."""

from ridetime.operators import geo
from ridetime.streaming.pings import PING_SCHEMA, read_matched, start_ping_matching


def test_stops_are_prepared_once_for_all_batches(spark, tmp_path, monkeypatch):
    stops = spark.createDataFrame([(1, "U1", "甲", 25.0, 121.0, True), (2, "U2", "乙", 25.1, 121.1, True)],
                                  "stop_id int, stop_uid string, name_zh string, lat double, lon double, has_coords boolean")
    land, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for lat in (25.01, 25.09, None):
        ping = {f.name: None for f in PING_SCHEMA} | {"PlateNumb": "AAA-001", "PositionLat": lat, "PositionLon": 121.05}
        spark.createDataFrame([ping], PING_SCHEMA).coalesce(1).write.mode("append").parquet(land)
    built, cells = [], geo.stop_cells
    monkeypatch.setattr(geo, "stop_cells", lambda *args: built.append(1) or cells(*args))
    start_ping_matching(spark, land, stops, out, str(tmp_path / "progress")).awaitTermination()
    assert {(r.PositionLat, r.nearest_stop_uid) for r in read_matched(spark, out).collect()} == {(25.01, "U1"), (25.09, "U2"), (None, None)}
    assert len(built) == 1
