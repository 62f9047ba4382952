"""Route vocabulary, stop traffic and the choice of well-recorded stops.

Everything here aggregates events down to (route, stop) grain first; only
those small per-route tables are grouped per route (bounded by the stops of a
route, never by the number of events).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.geo import haversine_m
from ridetime.schemas import (
    ARRIVAL,
    DEPARTURE,
    MIN_STOP_SPACING_M,
    TEST_END,
    TEST_START,
    TRAIN_END,
    TRAIN_START,
)


def route_vocabulary(accepted: DataFrame, train=(TRAIN_START, TRAIN_END), test=(TEST_START, TEST_END)) -> DataFrame:
    """Sub-routes seen in both the training and test periods, coded 0..n-1 in binary string order.

    The period comes from the date prefix of the raw ``GPSTime``. The ranking
    runs over the aggregated route list only (one row per route).
    """
    prefix = F.substring("GPSTime", 1, 10)
    d = F.when(prefix.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(prefix, F.lit("yyyy-MM-dd")).cast("date"))
    per_route = (
        accepted.select("SubRouteID", d.alias("d"))
        .filter(F.col("SubRouteID").isNotNull() & F.col("d").isNotNull())
        .groupBy("SubRouteID")
        .agg(
            F.count_if(F.col("d").between(F.to_date(F.lit(train[0])), F.to_date(F.lit(train[1])))).alias("n_train"),
            F.count_if(F.col("d").between(F.to_date(F.lit(test[0])), F.to_date(F.lit(test[1])))).alias("n_test"),
        )
        .filter("n_train > 0 AND n_test > 0")
    )
    return per_route.select(
        F.col("SubRouteID").alias("route"),
        (F.row_number().over(Window.orderBy("SubRouteID")) - 1).cast("int").alias("route_code"),
    )


def excluded_routes(overrides: DataFrame) -> DataFrame:
    return overrides.filter(F.col("action") == "exclude_route").select(F.col("SubRouteID").alias("route")).distinct()


def supported_routes(vocabulary: DataFrame, overrides: DataFrame) -> DataFrame:
    """Vocabulary routes not excluded by hand."""
    return vocabulary.join(excluded_routes(overrides), "route", "left_anti")


def stop_traffic(clean: DataFrame) -> DataFrame:
    """Per (route, stop_id): arrivals, departures and the larger of the two."""
    return (
        clean.filter(F.col("stop_id").isNotNull())
        .groupBy("route", "stop_id")
        .agg(
            F.count_if(F.col("event") == ARRIVAL).alias("arrivals"),
            F.count_if(F.col("event") == DEPARTURE).alias("departures"),
        )
        .withColumn("trips_recorded", F.greatest("arrivals", "departures"))
    )


def stop_name_traffic(clean: DataFrame) -> DataFrame:
    """Per (route, stop name): distinct arrival and departure times, and the larger count.

    A null route or name forms a group of its own; other event kinds count for neither.
    """

    def times(kind: str) -> Column:
        return F.count_distinct(F.when(F.col("event") == kind, F.col("time")))

    return (
        clean.filter(F.col("event").isin(ARRIVAL, DEPARTURE))
        .groupBy("route", "stop")
        .agg(times(ARRIVAL).alias("arrivals"), times(DEPARTURE).alias("departures"))
        .withColumn("trips_recorded", F.greatest("arrivals", "departures"))
    )


def rank_stops(traffic: DataFrame, top_half: bool = False) -> DataFrame:
    """Stops ranked per route by traffic (ties to the lower stop id); optionally the busier half of long routes."""
    w = Window.partitionBy("route").orderBy(F.col("trips_recorded").desc(), F.col("stop_id").asc())
    out = traffic.select(
        "route", "stop_id", "trips_recorded",
        F.row_number().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("route")).alias("n_stops"),
    )
    if top_half:
        keep = F.when(F.col("n_stops") >= 10, F.greatest(F.lit(1), F.floor(F.col("n_stops") / 2))).otherwise(F.col("n_stops"))
        out = out.filter(F.col("rank") <= keep)
    return out


def top_stops(traffic: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (route, stop) pairs; a top-k, so only k rows per partition move."""
    top = traffic.orderBy(F.col("trips_recorded").desc(), "route", "stop_id").limit(k)
    w = Window.orderBy(F.col("trips_recorded").desc(), "route", "stop_id")
    return top.select(F.row_number().over(w).alias("rank"), "route", "stop_id", "trips_recorded")


def stop_sequences(clean: DataFrame) -> DataFrame:
    """Most frequent sequence per (route, stop_id), ties to the lowest, with conflicting ones."""
    counts = (
        clean.filter(F.col("stop_id").isNotNull() & F.col("stop_seq").isNotNull())
        .groupBy("route", "stop_id", "stop_seq")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_stop = counts.groupBy("route", "stop_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("stop_seq").alias("seq"))).alias("best"),
        F.collect_list("stop_seq").alias("seqs"),
        F.sum("n").alias("total"),
    )
    return per_stop.select(
        "route",
        "stop_id",
        F.col("best.seq").alias("stop_seq"),
        F.array_sort(F.filter("seqs", lambda s: s != F.col("best.seq"))).alias("conflicts"),
        (F.col("total") + F.col("best.neg_n")).alias("n_conflicting_rows"),
    )


def _too_close(a: Column, b: Column, min_m: float) -> Column:
    return haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]) < F.lit(min_m)


def thin_stops(traffic: DataFrame, catalogue: DataFrame, sequences: DataFrame, routes: DataFrame,
               min_m: float = MIN_STOP_SPACING_M, top_half: bool = False) -> DataFrame:
    """Greedy traffic-first thinning of each route's stops (all routes, before dropping short ones).

    Stops are visited by traffic (desc), ties to the lower id; stops without
    coordinates are skipped; a stop is kept unless it lies strictly under
    ``min_m`` from an already kept stop (rejected stops block nothing). Kept
    stops are ordered by their sequence (0 when unknown), then pick order.
    The fold is an ``aggregate`` over one array per route.
    """
    cand = rank_stops(traffic, top_half).select("route", "stop_id", "trips_recorded") if top_half else traffic
    coords = catalogue.filter("has_coords").select("stop_id", "lat", "lon")
    cand = (
        cand.join(routes.select("route"), "route", "left_semi")
        .join(coords, "stop_id")
        .join(sequences.select("route", "stop_id", "stop_seq"), ["route", "stop_id"], "left")
    )
    per_route = cand.groupBy("route").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("trips_recorded")).alias("neg_trips"),
                    F.col("stop_id").alias("stop_id"),
                    F.col("trips_recorded").alias("trips_recorded"),
                    F.col("lat").alias("lat"),
                    F.col("lon").alias("lon"),
                    F.coalesce(F.col("stop_seq"), F.lit(0)).alias("stop_seq"),
                )
            )
        ).alias("cands")
    )
    empty = F.filter("cands", lambda x: F.lit(False))
    kept = F.aggregate(
        "cands",
        empty,
        lambda acc, s: F.when(F.exists(acc, lambda k: _too_close(k, s, min_m)), acc).otherwise(
            F.concat(acc, F.array(s))
        ),
    )
    ordered = F.array_sort(
        F.transform(kept, lambda s, i: F.struct(s["stop_seq"].alias("seq"), i.alias("pick"), s.alias("s")))
    )
    return per_route.select("route", F.posexplode(ordered).alias("pos", "k")).select(
        "route",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("k.s.stop_id").alias("stop_id"),
        F.col("k.s.stop_seq").cast("int").alias("stop_seq"),
        F.col("k.s.trips_recorded").alias("trips_recorded"),
    )


def select_stops(thinned: DataFrame, min_stops: int = 2) -> DataFrame:
    """Routes keeping at least ``min_stops`` thinned stops."""
    n = F.count(F.lit(1)).over(Window.partitionBy("route"))
    return thinned.withColumn("_n", n).filter(F.col("_n") >= min_stops).drop("_n")


def segments(selected: DataFrame) -> DataFrame:
    """Consecutive stop pairs of each route: n stops give n - 1 segments."""
    w = Window.partitionBy("route").orderBy("position")
    return (
        selected.select("route", "position", F.col("stop_id").alias("depart_id"),
                        F.lead("stop_id").over(w).alias("dest_id"))
        .filter(F.col("dest_id").isNotNull())
    )


def route_stop_counts(clean: DataFrame, thinned: DataFrame) -> DataFrame:
    """Observed stops per route with clean events, stops kept by thinning, and flags."""
    observed = clean.groupBy("route").agg(F.count_distinct("stop_id").alias("observed"))
    kept = thinned.groupBy("route").agg(F.count(F.lit(1)).alias("selected"))
    out = observed.join(kept, "route", "left").select(
        "route", "observed", F.coalesce("selected", F.lit(0)).cast("long").alias("selected")
    )
    return out.withColumn("under_ten", F.col("observed") < 10).withColumn("single_stop", F.col("selected") == 1)


def route_status(vocabulary: DataFrame, overrides: DataFrame, thinned: DataFrame) -> DataFrame:
    """Per vocabulary route: 'excluded', 'too_few_stops' or 'kept', with stops kept by thinning."""
    kept = thinned.groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    ex = excluded_routes(overrides).withColumn("_ex", F.lit(True))
    out = vocabulary.select("route").join(ex, "route", "left").join(kept, "route", "left")
    n = F.when(F.col("_ex"), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    status = F.when(F.col("_ex"), "excluded").when(n < 2, "too_few_stops").otherwise("kept")
    return out.select("route", status.alias("status"), n.alias("n_selected"))


def routes_without_stops(vocabulary: DataFrame, overrides: DataFrame, selected: DataFrame) -> DataFrame:
    """Supported (not excluded) routes without a stop list."""
    return supported_routes(vocabulary, overrides).select("route").join(
        selected.select("route").distinct(), "route", "left_anti"
    )


def route_discrepancies(route_stops: DataFrame, accepted: DataFrame) -> DataFrame:
    """Sub-routes found only in the route catalogue or only in the accepted feed."""
    cat = route_stops.select(F.col("SubRouteID").alias("route")).filter(F.col("route").isNotNull()).distinct()
    feed = accepted.select(F.col("SubRouteID").alias("route")).filter(F.col("route").isNotNull()).distinct()
    return cat.join(feed, "route", "left_anti").withColumn("source", F.lit("catalogue_only")).unionByName(
        feed.join(cat, "route", "left_anti").withColumn("source", F.lit("feed_only"))
    )


def with_stop_details(df: DataFrame, catalogue: DataFrame, key: str = "stop_id") -> DataFrame:
    """Adds name_zh ('?' when unknown), name_en, lat and lon from the catalogue."""
    cat = catalogue.select(F.col("stop_id").alias(key), "name_zh", "name_en", "lat", "lon")
    return df.join(cat, key, "left").withColumn("name_zh", F.coalesce("name_zh", F.lit("?")))


def segment_distances(segs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Haversine length of each segment from the catalogue coordinates of its ends."""
    a = catalogue.select(F.col("stop_id").alias("depart_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = catalogue.select(F.col("stop_id").alias("dest_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    return segs.join(a, "depart_id", "left").join(b, "dest_id", "left").select(
        "route", "depart_id", "dest_id", haversine_m("lat1", "lon1", "lat2", "lon2").alias("distance_m")
    )


def journey_catalogue(selected: DataFrame) -> DataFrame:
    """Every (origin, later destination) pair of selected stops per route.

    Destinations are generated with ``sequence`` and resolved by an equi-join
    on (route, position); the output is inherently quadratic in the stops of
    a route, which thinning keeps small.
    """
    n = selected.groupBy("route").agg(F.max("position").alias("n"))
    origins = selected.join(n, "route").select(
        "route",
        F.col("position").alias("origin_pos"),
        F.col("stop_id").alias("origin_id"),
        F.explode(F.sequence(F.col("position") + 1, F.greatest(F.col("n"), F.col("position") + 1))).alias("dest_pos"),
    )
    dests = selected.select("route", F.col("position").alias("dest_pos"), F.col("stop_id").alias("dest_id"))
    out = origins.join(dests, ["route", "dest_pos"])
    return out.select(
        "route",
        F.expr("substr(route, 1, length(route) - 1)").alias("line"),
        F.expr("substr(route, length(route), 1)").alias("direction"),
        "origin_id", "dest_id",
        F.col("origin_pos").cast("int").alias("origin_pos"),
        F.col("dest_pos").cast("int").alias("dest_pos"),
        (F.col("dest_pos") - F.col("origin_pos")).cast("int").alias("n_legs"),
    )
