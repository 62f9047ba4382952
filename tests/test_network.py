"""Stop ranking, sequences and greedy thinning on hand-built routes."""

from datetime import datetime

from pyspark.sql import functions as F

from ridetime.operators import network as net
from ridetime.operators.events import for_routes
from ridetime.schemas import ARRIVAL, DEPARTURE

KM_LAT = 1 / 111.19493  # degrees of latitude per kilometre (R = 6,371 km)


def test_thinning_keeps_far_stops_and_rejected_block_nothing(spark):
    traffic = spark.createDataFrame(
        [("r", 1, 30), ("r", 2, 20), ("r", 3, 10)], "route string, stop_id int, trips_recorded bigint"
    )
    cat = spark.createDataFrame(
        [(1, 23.0, 120.0, True), (2, 23.0 + 3 * KM_LAT, 120.0, True), (3, 23.0 + 6 * KM_LAT, 120.0, True)],
        "stop_id int, lat double, lon double, has_coords boolean",
    )
    seqs = spark.createDataFrame([("r", 1, 1), ("r", 2, 2), ("r", 3, 3)], "route string, stop_id int, stop_seq int")
    routes = spark.createDataFrame([("r",)], "route string")
    got = [(r["position"], r["stop_id"]) for r in net.thin_stops(traffic, cat, seqs, routes).orderBy("position").collect()]
    assert got == [(1, 1), (2, 3)]


def test_thinning_skips_stops_without_coordinates_and_orders_by_sequence(spark):
    traffic = spark.createDataFrame(
        [("r", 1, 5), ("r", 2, 50), ("r", 3, 40), ("r", 4, 40)], "route string, stop_id int, trips_recorded bigint"
    )
    cat = spark.createDataFrame(
        [(1, 23.0, 120.0, True), (2, None, None, False), (3, 23.2, 120.0, True), (4, 23.4, 120.0, True)],
        "stop_id int, lat double, lon double, has_coords boolean",
    )
    # Stop 4 has no sequence (0); stops 3 and 1 have 2 and 1.
    seqs = spark.createDataFrame([("r", 1, 1), ("r", 3, 2)], "route string, stop_id int, stop_seq int")
    routes = spark.createDataFrame([("r",)], "route string")
    got = [(r["position"], r["stop_id"], r["stop_seq"]) for r in net.thin_stops(traffic, cat, seqs, routes).orderBy("position").collect()]
    assert got == [(1, 4, 0), (2, 1, 1), (3, 3, 2)]


def test_rank_top_half_only_for_long_routes(spark):
    rows = [("a", i, 100 - i) for i in range(9)] + [("b", i, 100 - i) for i in range(10)]
    traffic = spark.createDataFrame(rows, "route string, stop_id int, trips_recorded bigint")
    got = {r["route"]: r["n"] for r in net.rank_stops(traffic, top_half=True).groupBy("route").count().withColumnRenamed("count", "n").collect()}
    assert got == {"a": 9, "b": 5}


def test_rank_ties_to_lower_stop_id(spark):
    traffic = spark.createDataFrame([("r", 9, 5), ("r", 3, 5)], "route string, stop_id int, trips_recorded bigint")
    got = {r["stop_id"]: r["rank"] for r in net.rank_stops(traffic).collect()}
    assert got == {3: 1, 9: 2}


def test_stop_sequence_most_frequent_with_conflicts(spark):
    rows = [("r", 1, 7)] * 5 + [("r", 1, 5)]
    clean = spark.createDataFrame(rows, "route string, stop_id int, stop_seq int")
    r = net.stop_sequences(clean).first()
    assert (r["stop_seq"], list(r["conflicts"]), r["n_conflicting_rows"]) == (7, [5], 1)


def test_stop_traffic_takes_larger_count(spark):
    rows = [("r", 1, "進站")] * 21 + [("r", 1, "離站")] * 22 + [("r", 1, "other")]
    clean = spark.createDataFrame(rows, "route string, stop_id int, event string")
    r = net.stop_traffic(clean).first()
    assert (r["arrivals"], r["departures"], r["trips_recorded"]) == (21, 22, 22)


def test_segments_pair_consecutive_positions(spark):
    sel = spark.createDataFrame([("r", 1, 10), ("r", 2, 20), ("r", 3, 30)], "route string, position int, stop_id int")
    got = [(r["position"], r["depart_id"], r["dest_id"]) for r in net.segments(sel).orderBy("position").collect()]
    assert got == [(1, 10, 20), (2, 20, 30)]


def test_keep_routes_ordered_and_stack(spark):
    from ridetime.operators.events import keep_routes, ordered, stack

    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2), ("a", 5)], "route string, n int")
    routes = spark.createDataFrame([("a",), ("c",), ("a",)], "r string")
    kept = keep_routes(df, routes)
    assert sorted((r["route"], r["n"]) for r in kept.collect()) == [("a", 3), ("a", 5), ("c", 2)]
    top = ordered(kept, [F.col("n").desc(), "route"], 2).collect()
    assert [(r["route"], r["n"]) for r in top] == [("a", 5), ("a", 3)]
    assert stack([df, df.select("n", "route")]).count() == 8


def test_period_prefix_and_one_per_key(spark):
    import datetime as dt

    from ridetime.operators.events import in_period, one_per_key

    rows = [("2025-03-01T07:10:00+08:00", dt.datetime(2025, 3, 1, 7, 10), "a", 2),
            ("2025-03-08T07:10:00+08:00", dt.datetime(2025, 3, 8, 7, 10), "a", 1),
            ("2025-03-09T08:00:00+08:00", dt.datetime(2025, 3, 9, 8, 0), "b", 1)]
    df = spark.createDataFrame(rows, "GPSTime string, time timestamp_ntz, k string, v int")
    assert in_period(df, "2025-03-01", "2025-03-08", 7).count() == 2
    assert in_period(df, prefix="2025-03-0").count() == 3 and in_period(df, prefix="2025-03-09T08").count() == 1
    got = sorted((r["k"], r["v"]) for r in one_per_key(df, ["k"], ["v", "GPSTime"]).collect())
    assert got == [("a", 1), ("b", 1)]


def test_repeated_reports_count_once_in_the_traffic_of_a_stop_name(spark):
    at = [datetime(2025, 3, 3, 8, m) for m in range(3)]
    rows = [("r", "s", ARRIVAL, at[0]), ("r", "s", ARRIVAL, at[0]), ("r", "s", DEPARTURE, at[1]), ("r", "s", DEPARTURE, at[2]), ("r", "s", None, at[2]), ("r", None, ARRIVAL, at[0])]
    clean = spark.createDataFrame(rows, "route string, stop string, event string, time timestamp_ntz")
    assert sorted(map(tuple, net.stop_name_traffic(clean).collect()), key=str) == [("r", "s", 1, 2, 2), ("r", None, 1, 0, 1)]


def test_routes_by_id_and_by_prefix(spark):
    df = spark.createDataFrame([("1801",), ("1802",), ("2801",), (None,)], "route string")

    def kept(**which):
        return sorted(r.route for r in for_routes(df, **which).collect())

    assert kept(routes=["1801", "2801"]) == ["1801", "2801"]
    assert kept(prefix="18") == ["1801", "1802"]
    assert kept(routes=["1801", "2801"], prefix="18") == ["1801"]
