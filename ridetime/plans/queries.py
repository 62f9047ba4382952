"""Named queries: each takes a SparkSession and the folder of source tables.

Every query reads the source Parquet tables (stop_events, feed_files,
bus_stops, ...) in ``base_dir`` through a :class:`Pipeline`, whose stage
tables are shared by all queries over the same inputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.operators import dwell
from ridetime.operators import events as ev
from ridetime.operators import features as fe
from ridetime.operators import geo
from ridetime.operators import network as net
from ridetime.operators import trips as tr
from ridetime.plans.pipeline import Params, Pipeline
from ridetime.schemas import DEPARTURE
from ridetime.sources import catalogue as cat
from ridetime.sources import feed
from ridetime.sources.pings import parse_pings
from ridetime.sources.profile_store import ProfileStore

SEG = ["route", "depart_id", "dest_id"]


def _p(spark: SparkSession, base_dir: str, **params) -> Pipeline:
    return Pipeline(spark, base_dir, Params(**params) if params else None)


# ---------------------------------------------------------------- ingest and audits


def ingest_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of accepted landed files (stored partitioned by file date)."""
    return _p(spark, base_dir).accepted_events()


def audit_feed_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose header line differs from the feed schema, with the first differing position."""
    return feed.audit_headers(_p(spark, base_dir).source("feed_files"))


def audit_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, rows failing the typed parse, header check and whether the file is rejected."""
    return _p(spark, base_dir).file_audit()


def clean_stop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events (written as a table), with the rows dropped by cleaning counted beside them."""
    p = _p(spark, base_dir)
    p.cleaning_counts()
    return p.clean_events()


def stop_event_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the raw stop-event feed (one pass)."""
    return ev.null_profile(_p(spark, base_dir).source("stop_events"))


def stop_event_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values per raw feed column, a null counting as one value."""
    return ev.distinct_profile(_p(spark, base_dir).source("stop_events"))


def monthly_feed_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per feed column and landing month, merged from stored profiles of the files."""
    p = _p(spark, base_dir)
    store = ProfileStore(spark, p.stage_path("file_profiles"))
    store.add(p.source("stop_events"), p.source("feed_files"))
    return store.by_month()


def approx_distinct_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values per raw feed column from mergeable sketches, exact when small."""
    return ev.approx_distinct_profile(_p(spark, base_dir).source("stop_events"))


def stop_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events per sub-route, stop and event kind."""
    return ev.stop_event_counts(_p(spark, base_dir).clean_events())


def feed_time_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last event time, rows, days and vehicles per sub-route of the clean feed."""
    return ev.time_coverage(_p(spark, base_dir).clean_events())


def weekly_sample_days(spark: SparkSession, base_dir: str, start: str = "2025-03-03", end: str = "2026-02-28", step: int = 7) -> DataFrame:
    """Clean events, routes and vehicles on every seventh day of a date range."""
    return ev.weekly_sample_days(_p(spark, base_dir).clean_events(), start, end, step)


def line_of_subroute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sub-route id split into line, base line, variant and direction digit."""
    return ev.line_of_subroute(_p(spark, base_dir).accepted_events())


def sample_stop_events(spark: SparkSession, base_dir: str, n: int = 20, seed: int = 7) -> DataFrame:
    """A reproducible seeded sample of raw feed rows for spot checks."""
    raw = _p(spark, base_dir).source("stop_events")
    return ev.sample_rows(raw, n, seed).select("source_file", "line_no", "PlateNumb", "SubRouteID", "StopID", "A2EventType", "GPSTime")


def route_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sub-routes present only in the route catalogue or only in the accepted feed."""
    p = _p(spark, base_dir)
    return net.route_discrepancies(p.source("route_stops"), p.accepted_events())


# ---------------------------------------------------------------- catalogues and feeds


def stop_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per stop id, preferring complete coordinates, then a fixed order."""
    return _p(spark, base_dir).stop_catalogue()


def dedup_route_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """One route-catalogue row per sub-route and stop name, for nearest-stop matching."""
    return cat.dedup_route_stops(_p(spark, base_dir).source("route_stops"))


def parse_gps_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPS pings with their times parsed; unparseable values become null."""
    return parse_pings(_p(spark, base_dir).source("gps_pings"))


# ---------------------------------------------------------------- network


def route_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sub-routes seen in both the training and test periods, with zero-based codes."""
    return _p(spark, base_dir).route_vocabulary()


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed route and weekday codes shared by training, testing and serving."""
    return fe.category_codes(_p(spark, base_dir).route_vocabulary())


def stop_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded visits per sub-route and stop: the larger of arrivals and departures."""
    return _p(spark, base_dir).stop_traffic()


def stop_traffic_rank(spark: SparkSession, base_dir: str, top_half: bool = False) -> DataFrame:
    """Stops ranked by traffic within each sub-route, optionally the busier half of long routes."""
    return net.rank_stops(_p(spark, base_dir).stop_traffic(), top_half)


def top_stops_by_traffic(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k busiest route stops of the whole network."""
    return net.top_stops(_p(spark, base_dir).stop_traffic(), k)


def stop_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent stop sequence per sub-route and stop, with conflicting ones."""
    return _p(spark, base_dir).stop_sequences()


def select_route_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-recorded stops of each supported sub-route, at least 4 km apart, in route order."""
    p = _p(spark, base_dir)
    p.supported_routes()
    return p.selected_stops()


def route_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive pairs of selected stops: the segments whose travel times are modelled."""
    return _p(spark, base_dir).segments()


def route_stop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and selected stops per sub-route, with the short-route flags."""
    p = _p(spark, base_dir)
    return net.route_stop_counts(p.clean_events(), p.thinned_stops())


def drop_excluded_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vocabulary route marked kept, excluded by hand, or with too few stops."""
    p = _p(spark, base_dir)
    return net.route_status(p.route_vocabulary(), p.source("network_overrides"), p.thinned_stops())


def routes_without_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supported routes left without a stop list."""
    p = _p(spark, base_dir)
    return net.routes_without_stops(p.route_vocabulary(), p.source("network_overrides"), p.selected_stops())


def selected_stops_with_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected stops with names and coordinates from the catalogue."""
    p = _p(spark, base_dir)
    return net.with_stop_details(p.selected_stops(), p.stop_catalogue()).select(
        "route", "position", "stop_id", "name_zh", "name_en", "lat", "lon"
    )


def segment_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle length of every segment."""
    p = _p(spark, base_dir)
    return net.segment_distances(p.segments(), p.stop_catalogue())


def journey_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every origin and later destination the journey service can answer."""
    return net.journey_catalogue(_p(spark, base_dir).selected_stops())


def events_at_stops(spark: SparkSession, base_dir: str, event: str | None = None, direction: str | None = None) -> DataFrame:
    """Clean events at the selected stops, with the columns trip matching needs."""
    p = _p(spark, base_dir)
    c = p.clean_events()
    if event is not None:
        c = c.filter(F.col("event") == event)
    if direction is not None:
        c = c.filter(F.col("direction") == direction)
    return c.join(p.selected_stops().select("route", "stop_id"), ["route", "stop_id"], "left_semi").select(
        "route", "plate", "stop_id", "event", "time"
    )


# ---------------------------------------------------------------- tolerances and trips


def next_arrival_asof(spark: SparkSession, base_dir: str, window_h: float = 2) -> DataFrame:
    """Each segment departure with the vehicle's next arrival at the segment end within a window."""
    p = _p(spark, base_dir)
    window_s = int(round(window_h * 3600))
    return tr.next_arrival(p.departure_matches(int(-(-window_s // 3600))), window_s)


def tolerance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched departures of every segment for windows of 1 to 12 hours."""
    return tr.curve_rows(_p(spark, base_dir).tolerance_curve())


def ideal_tolerances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment, the smallest window in hours at which matches stop growing (written as a table)."""
    return _p(spark, base_dir).tolerances()


def tolerance_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments and matches per chosen window, and segments with no match."""
    return tr.tolerance_audit(_p(spark, base_dir).tolerances())


def apply_stop_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments and windows after splicing hand-listed faulty stops out of the routes."""
    return _p(spark, base_dir).corrected_tolerances()


def daily_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment-days with fewer origin departures than destination arrivals (lost records)."""
    p = _p(spark, base_dir)
    return tr.daily_imbalance(p.clean_events(), p.segments())


def segment_trip_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip samples (train and test stored as separate partitions), with null counts per column written beside them."""
    p = _p(spark, base_dir)
    p.stage("trip_sample_null_counts", lambda: ev.null_profile(p.trip_samples()))
    return p.trip_samples().select(
        *SEG, "plate", "departure_time", "arrival_time", "travel_minutes", "minutes_from_midnight", "day_of_week", "split"
    )


def named_stop_travel_times(spark: SparkSession, base_dir: str, origin: str | None = None, destination: str | None = None,
                            direction: str | None = None, window_h: float = 2, routes=None) -> DataFrame:
    """Travel times between two named stops. Without names, the busiest segment's stop names are used."""
    p = _p(spark, base_dir)
    if origin is None or destination is None or direction is None:
        origin, destination, direction = _busiest_named_pair(p) or ("", "", "")
    return tr.named_stop_travel_times(p.clean_events(), origin, destination, direction, int(window_h * 3600), routes)


def same_day_travel_times(spark: SparkSession, base_dir: str, origin: str | None = None, destination: str | None = None,
                          direction: str | None = None, window_h: float = 2, routes=None) -> DataFrame:
    """Named-stop travel times where the arrival must fall on the departure's date (trips over midnight are lost)."""
    p = _p(spark, base_dir)
    if origin is None or destination is None or direction is None:
        origin, destination, direction = _busiest_named_pair(p) or ("", "", "")
    return tr.named_stop_travel_times(p.clean_events(), origin, destination, direction, int(window_h * 3600), routes, same_day=True)


def _most_trained_pair(p: Pipeline) -> tuple[str, str, str] | None:
    """Stop names and direction of the segment with most training trips; None without any.

    Each is the most frequent one among the route's events at its stop, by itself; ties go to the lowest text.
    """
    top = p.trip_samples().filter("split = 'train'").groupBy(*SEG).count().orderBy(F.desc("count"), *SEG).first()
    if top is None:
        return None

    def most_frequent(column: str, stop_id: int) -> str:
        there = p.clean_events().filter((F.col("route") == top["route"]) & (F.col("stop_id") == stop_id)).dropna(subset=[column])
        found = there.groupBy(column).count().orderBy(F.desc("count"), column).first()
        return found[column] if found else ""

    return most_frequent("stop", top["depart_id"]), most_frequent("stop", top["dest_id"]), most_frequent("direction", top["depart_id"])


def _busiest_named_pair(p: Pipeline) -> tuple[str, str, str] | None:
    """Stop names and direction of the segment with most trip samples (the default example pair); None without trips.

    Names come from the clean events at each stop (any event kind), the most
    frequent (name, direction) first; every tie is broken by value.
    """
    top = p.trip_samples().groupBy(*SEG).count().orderBy(F.col("count").desc(), *SEG).limit(1)
    names = p.clean_events().groupBy("route", "stop_id", "stop", "direction").count()
    a = names.select("route", F.col("stop_id").alias("depart_id"), F.col("stop").alias("o"), "direction", F.col("count").alias("n1"))
    b = names.select("route", F.col("stop_id").alias("dest_id"), F.col("stop").alias("d"), F.col("count").alias("n2"))
    row = (
        top.join(a, ["route", "depart_id"]).join(b, ["route", "dest_id"])
        .orderBy(F.col("n1").desc(), F.col("n2").desc(), "o", "d", "direction").first()
    )
    return (row["o"], row["d"], row["direction"]) if row else None


def plausible_trips(spark: SparkSession, base_dir: str, lo: float = 20, hi: float = 120) -> DataFrame:
    """Trip samples with durations inside plausible bounds."""
    return tr.plausible_trips(segment_trip_samples(spark, base_dir), lo, hi).select(
        *SEG, "plate", "departure_time", "travel_minutes", "split"
    )


def train_test_split(spark: SparkSession, base_dir: str, last_train_date: str = "2025-12-31") -> DataFrame:
    """Trip samples split in time at a separating date."""
    t = _p(spark, base_dir).trip_samples()
    return fe.time_split(t, last_train_date).select(*SEG, "departure_time", "travel_minutes", "split")


def trip_rush_bands(spark: SparkSession, base_dir: str, morning=fe.MORNING_RUSH, evening=fe.EVENING_RUSH) -> DataFrame:
    """Trip samples labelled with the rush band of their departure."""
    t = _p(spark, base_dir).trip_samples()
    return fe.with_rush_band(t, morning=morning, evening=evening).select(*SEG, "departure_time", "travel_minutes", "band")


def trip_holiday_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip samples with holiday and long-holiday flags of their departure date."""
    p = _p(spark, base_dir)
    return fe.with_holidays(p.trip_samples(), p.source("holiday_calendar")).select(
        *SEG, "departure_time", "travel_minutes", "is_holiday", "is_long_holiday"
    )


def weekend_weights(spark: SparkSession, base_dir: str, weekend_weight: float = 2) -> DataFrame:
    """Training weight and evaluation subset of every trip sample."""
    return fe.with_weekend_weight(_p(spark, base_dir).trip_samples(), weekend_weight).select(
        *SEG, "departure_time", "weight", "subset"
    )


def segment_travel_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, count and spread of training minutes per segment (written as a table)."""
    return _p(spark, base_dir).segment_means()


def encoded_trip_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready trip samples for train and test (written as separate tables)."""
    return _p(spark, base_dir).encoded().select(*fe.ENCODED_COLUMNS)


def build_training_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs every stage from landed files to encoded features, writing each table; resumable."""
    p = _p(spark, base_dir)
    p.accepted_events()
    p.cleaning_counts()
    p.supported_routes()
    p.selected_stops()
    p.tolerances()
    p.trip_samples()
    p.segment_means()
    return p.encoded().select(*fe.ENCODED_COLUMNS)


def trip_duration_histogram(spark: SparkSession, base_dir: str, width: float = 5) -> DataFrame:
    """Trip durations per split in fixed-width minute bins."""
    return fe.histogram(_p(spark, base_dir).trip_samples(), width)


def daily_trip_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day trips per segment with each day's trip count."""
    return fe.daily_trip_profile(_p(spark, base_dir).trip_samples())


def extreme_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments with implausibly long trips."""
    return fe.extreme_segments(_p(spark, base_dir).trip_samples())


def segment_duration_summary(spark: SparkSession, base_dir: str, morning=fe.MORNING_RUSH, evening=fe.EVENING_RUSH) -> DataFrame:
    """Quartiles, fences and outlier counts per segment, weekday and rush band."""
    return fe.duration_summary(_p(spark, base_dir).trip_samples(), morning, evening)


def approx_segment_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile minutes per segment."""
    return fe.approx_quantiles(_p(spark, base_dir).trip_samples())


# ---------------------------------------------------------------- baseline and metrics


# ---------------------------------------------------------------- models


def _model_scored(p: Pipeline) -> DataFrame:
    return p.test_predictions().select(*SEG, "departure_time", "subset", F.col("label").alias("actual"), "predicted", "travel_s")


def train_network_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and score the weighted network model on the test period."""
    return _p(spark, base_dir).test_predictions().select(*SEG, "departure_time", "label", "predicted")


def score_test_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reloads the saved model and scores the encoded test rows in bulk."""
    from ridetime.operators.models import NetworkModel

    p = _p(spark, base_dir)
    p.network_model()
    model = NetworkModel.load(spark, p.model_dir())
    test = p.encoded().filter("split = 'test'")
    return model.score(test).select(*SEG, "departure_time", "label", "predicted")


def model_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network model's inputs ranked by importance."""
    return _p(spark, base_dir).network_model().feature_importance()


def departure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model minutes for every segment with a training mean, weekday and whole hour."""
    p = _p(spark, base_dir)
    grid = p.segment_means().select(
        *SEG, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    ).select(*SEG, "weekday", F.explode(F.sequence(F.lit(0), F.lit(1380), F.lit(60))).alias("minute_of_day"))
    scored = p.network_model().score_segments(grid)
    return scored.select(*SEG, F.col("weekday").cast("int").alias("weekday"), F.col("minute_of_day").cast("int").alias("minute_of_day"), "predicted")


# ---------------------------------------------------------------- journeys


# ---------------------------------------------------------------- pings


def nearest_stop_to_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every GPS ping with its exact nearest catalogued stop and the distance."""
    p = _p(spark, base_dir)
    pings = p.source("gps_pings").select("PlateNumb", "RouteID", "SubRouteID", "GPSTime", "PositionLat", "PositionLon")
    return geo.nearest_stop(pings, p.stop_catalogue())


def nearest_route_stop_to_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every GPS ping with the nearest stop on its own sub-route and the distance."""
    p = _p(spark, base_dir)
    pings = p.source("gps_pings").select("PlateNumb", "SubRouteID", "GPSTime", "PositionLat", "PositionLon")
    return geo.nearest_route_stop(pings, cat.dedup_route_stops(p.source("route_stops")))


def vehicle_trace(spark: SparkSession, base_dir: str, route: str | None = None, direction: str | None = None,
                  plate: str | None = None, duty_status: str = "開始", max_m: float | None = 100.0) -> DataFrame:
    """One vehicle's trace; without arguments, the vehicle with most duty-start pings is shown."""
    p = _p(spark, base_dir)
    pings = p.source("gps_pings")
    if route is None or direction is None or plate is None:
        top = (
            pings.filter(F.col("DutyStatus") == duty_status)
            .groupBy("SubRouteID", "Direction", "PlateNumb").count()
            .orderBy(F.col("count").desc(), "SubRouteID", "Direction", "PlateNumb").first()
        )
        route, direction, plate = (top["SubRouteID"], top["Direction"], top["PlateNumb"]) if top else ("", "", "")
    return geo.vehicle_trace(pings, cat.dedup_route_stops(p.source("route_stops")), route, direction, plate, duty_status, max_m)


def ping_dwell_times(spark: SparkSession, base_dir: str, radius_m: float = 100, max_gap: int = 300) -> DataFrame:
    """Time each vehicle spends near each stop of its sub-route, one row per visit."""
    p = _p(spark, base_dir)
    return dwell.dwell_times(p.source("track_pings"), p.source("route_stops"), radius_m, max_gap)


# ---------------------------------------------------------------- incremental trips


# ---------------------------------------------------------------- feed quality


def stop_name_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded visits per sub-route and stop name, by distinct times, so a repeated report counts once."""
    return net.stop_name_traffic(_p(spark, base_dir).clean_events())


def segment_record_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment and month, the share of departures whose vehicle is seen arriving within the segment's window."""
    p = _p(spark, base_dir)
    arrivals = tr.segment_arrivals(p.clean_events(), p.segments())
    return tr.record_completeness(p.departure_matches(), arrivals, p.tolerances())


def diagnose_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why segments find few trips: days and vehicles in common, and trips against the direction."""
    p = _p(spark, base_dir)
    return tr.diagnose_segments(p.clean_events(), p.segments(), p.tolerances(), p.departure_matches(), p.stop_sequences())


def stop_pair_speed_profile(spark: SparkSession, base_dir: str, min_kmh: float = 10, max_kmh: float = 100) -> DataFrame:
    """Median speed per segment and departure hour (null: all hours), flagging implausible ones."""
    return fe.speed_profile(_p(spark, base_dir).trip_samples(), segment_distances(spark, base_dir), min_kmh, max_kmh)
