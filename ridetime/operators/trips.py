"""Trip reconstruction: departures matched to the vehicle's next arrival.

Departures and arrivals at segment ends come from one equi-join of clean
events with a small "segment ends" table (two rows per segment, so each event
maps to at most one segment per kind). The forward as-of match runs once per
event set with the largest tolerance; tolerance search and trip samples then
filter and count its output instead of re-joining per candidate window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.functions.timeparse import epoch_seconds, minutes_from_midnight, weekday_name
from ridetime.operators.asof import asof_forward
from ridetime.schemas import ARRIVAL, DEPARTURE, LAST_TRAIN_DATE, MAX_TOLERANCE_H, TOLERANCE_GROWTH_PCT

SEG = ["route", "depart_id", "dest_id"]
HOUR_S = 3600


def segment_departures(clean: DataFrame, segs: DataFrame) -> DataFrame:
    ends = segs.select("route", F.col("depart_id").alias("stop_id"), "depart_id", "dest_id")
    return (
        clean.filter(F.col("event") == DEPARTURE)
        .select("route", "stop_id", "plate", "time")
        .join(ends, ["route", "stop_id"])
        .select(*SEG, "plate", F.col("time").alias("departure_time"))
    )


def segment_arrivals(clean: DataFrame, segs: DataFrame) -> DataFrame:
    ends = segs.select("route", F.col("dest_id").alias("stop_id"), "depart_id", "dest_id")
    return (
        clean.filter(F.col("event") == ARRIVAL)
        .select("route", "stop_id", "plate", "time")
        .join(ends, ["route", "stop_id"])
        .select(*SEG, "plate", F.col("time").alias("arrival_time"))
    )


def departure_matches(clean: DataFrame, segs: DataFrame, window_s: int = MAX_TOLERANCE_H * HOUR_S) -> DataFrame:
    """Every departure at a segment start with the vehicle's next arrival at its end within ``window_s``.

    One row per departure row (repeats kept); ``arrival_time`` and ``gap_s``
    are null when nothing arrives in the window. Keys: route, segment, plate.
    """
    m = asof_forward(
        segment_departures(clean, segs),
        segment_arrivals(clean, segs),
        "departure_time",
        "arrival_time",
        [*SEG, "plate"],
        window_s,
    )
    gap = F.when(
        F.col("arrival_time").isNotNull(), epoch_seconds("arrival_time") - epoch_seconds("departure_time")
    )
    return m.withColumn("gap_s", gap.cast("long"))


def next_arrival(matches: DataFrame, window_s: int) -> DataFrame:
    """The as-of result within ``window_s`` (unmatched kept), from matches of a window at least as wide."""
    hit = F.col("gap_s") <= F.lit(window_s)
    return matches.select(
        *SEG, "plate", "departure_time",
        F.when(hit, F.col("arrival_time")).alias("arrival_time"),
        F.when(hit, F.col("gap_s")).alias("gap_seconds"),
    )


def tolerance_curve(matches: DataFrame, segs: DataFrame, max_h: int = MAX_TOLERANCE_H) -> DataFrame:
    """Per segment and h in 1..max_h: departures matched within h hours, and all departures.

    One partial aggregation over the matches; segments without departures get zeros.
    """
    aggs = [F.count(F.lit(1)).alias("n_departures")] + [
        F.count_if(F.col("gap_s") <= F.lit(h * HOUR_S)).alias(f"n{h}") for h in range(1, max_h + 1)
    ]
    counts = matches.groupBy(*SEG).agg(*aggs)
    out = segs.select(*SEG).join(counts, SEG, "left")
    arr = F.array(*[F.coalesce(F.col(f"n{h}"), F.lit(0)) for h in range(1, max_h + 1)])
    return out.select(*SEG, F.coalesce("n_departures", F.lit(0)).alias("n_departures"), arr.alias("n_by_hour"))


def curve_rows(curve: DataFrame) -> DataFrame:
    """The curve as one row per (segment, hours)."""
    return curve.select(*SEG, "n_departures", F.posexplode("n_by_hour").alias("i", "n_matched")).select(
        *SEG, (F.col("i") + 1).cast("int").alias("hours"), F.col("n_matched").cast("long"),
        F.col("n_departures").cast("long"),
    )


def ideal_tolerances(curve: DataFrame, max_h: int = MAX_TOLERANCE_H, growth_pct: int = TOLERANCE_GROWTH_PCT) -> DataFrame:
    """Smallest h < max_h with n(h) > 0 and 100 n(h+1) < growth_pct n(h), else max_h; n_rows = n(h).

    Integer comparison, so a growth of exactly the threshold keeps searching.
    """
    n = F.col("n_by_hour")
    hs = F.filter(
        F.sequence(F.lit(1), F.lit(max_h - 1)),
        lambda h: (F.element_at(n, h) > 0) & (F.element_at(n, h + 1) * 100 < F.element_at(n, h) * growth_pct),
    )
    tol = F.coalesce(F.array_min(hs), F.lit(max_h)).cast("int")
    return curve.select(*SEG, tol.alias("tolerance_h"), n).select(
        *SEG, "tolerance_h", F.element_at("n_by_hour", F.col("tolerance_h")).cast("long").alias("n_rows")
    )


def tolerance_audit(tolerances: DataFrame) -> DataFrame:
    """Segments and matches per tolerance value, and segments with no match."""
    return tolerances.groupBy("tolerance_h").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("n_rows").cast("long").alias("total_rows"),
        F.count_if(F.col("n_rows") == 0).alias("zero_match_segments"),
    )


def with_split(df: DataFrame, time_col: str = "departure_time", last_train_date: str = LAST_TRAIN_DATE) -> DataFrame:
    """'train' when the date of ``time_col`` is on or before ``last_train_date``, else 'test'."""
    return df.withColumn(
        "split", F.when(F.to_date(time_col) <= F.to_date(F.lit(last_train_date)), "train").otherwise("test")
    )


def trip_samples(matches: DataFrame, tolerances: DataFrame, last_train_date: str = LAST_TRAIN_DATE) -> DataFrame:
    """Departures whose next arrival lies within their segment's tolerance, with features and split."""
    tol = tolerances.select(*SEG, "tolerance_h")
    kept = matches.join(tol, SEG).filter(F.col("gap_s") <= F.col("tolerance_h") * HOUR_S)
    out = kept.select(
        *SEG, "plate", "departure_time", "arrival_time",
        (F.col("gap_s") / 60.0).alias("travel_minutes"),
        F.col("gap_s").alias("travel_s"),
        minutes_from_midnight("departure_time").alias("minutes_from_midnight"),
        weekday_name("departure_time").alias("day_of_week"),
    )
    return with_split(out, "departure_time", last_train_date)


def plausible_trips(trips: DataFrame, lo: float = 20, hi: float = 120) -> DataFrame:
    """Trips with lo <= travel_minutes <= hi."""
    return trips.filter(F.col("travel_minutes").between(lo, hi))


def named_stop_travel_times(clean: DataFrame, origin: str, destination: str, direction: str,
                            window_s: int = 2 * HOUR_S, routes=None, same_day: bool = False) -> DataFrame:
    """Departures from a named stop matched by plate to the next arrival at another named stop.

    Matching is by plate on any route (the route list, if given, restricts
    both sides first). With ``same_day`` the calendar date joins the key, so
    an arrival after midnight is never taken. Rows with a null are dropped.
    """
    ev = clean if routes is None else clean.filter(F.col("route").isin(list(routes)))
    dep = ev.filter((F.col("stop") == origin) & (F.col("event") == DEPARTURE) & (F.col("direction") == direction)).select(
        "plate", F.col("route").alias("departure_route"), F.col("time").alias("departure_time")
    )
    arr = ev.filter((F.col("stop") == destination) & (F.col("event") == ARRIVAL) & (F.col("direction") == direction)).select(
        "plate", F.col("route").alias("arrival_route"), F.col("time").alias("arrival_time")
    )
    by = ["plate"]
    if same_day:
        dep = dep.withColumn("trip_date", F.to_date("departure_time"))
        arr = arr.withColumn("trip_date", F.to_date("arrival_time"))
        by = ["plate", "trip_date"]
    m = asof_forward(dep, arr, "departure_time", "arrival_time", by, window_s,
                     right_cols=["arrival_route", "arrival_time"])
    dur = ((epoch_seconds("arrival_time") - epoch_seconds("departure_time")) / 60.0).alias("duration_min")
    if same_day:
        out = m.select("plate", "trip_date", "departure_time", "arrival_time", dur)
    else:
        out = m.select("plate", "departure_route", "arrival_route", "departure_time", "arrival_time", dur)
    return out.dropna()


def daily_imbalance(clean: DataFrame, segs: DataFrame) -> DataFrame:
    """Segment-days with fewer origin departures than destination arrivals."""
    dep = segment_departures(clean, segs).select(*SEG, F.to_date("departure_time").alias("event_date"), F.lit(1).alias("d"))
    arr = segment_arrivals(clean, segs).select(*SEG, F.to_date("arrival_time").alias("event_date"), F.lit(0).alias("d"))
    return (
        dep.unionByName(arr)
        .groupBy(*SEG, "event_date")
        .agg(F.count_if(F.col("d") == 1).alias("departures"), F.count_if(F.col("d") == 0).alias("arrivals"))
        .filter(F.col("departures") < F.col("arrivals"))
    )


def record_completeness(matches: DataFrame, arrivals: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Departures, arrivals and matched departures per segment and month (its first day).

    A departure counts in its own month, even if its arrival falls in the next.
    """
    within = F.coalesce(F.col("gap_s") <= F.col("tolerance_h") * HOUR_S, F.lit(False))
    left = matches.join(tolerances.select(*SEG, "tolerance_h"), SEG).select(
        *SEG, F.trunc("departure_time", "month").alias("month"), F.lit(1).alias("d"), F.lit(0).alias("a"), within.cast("int").alias("m")
    )
    right = arrivals.select(*SEG, F.trunc("arrival_time", "month").alias("month"), F.lit(0).alias("d"), F.lit(1).alias("a"), F.lit(0).alias("m"))
    counts = left.unionByName(right).groupBy(*SEG, "month").agg(
        F.sum("d").alias("departures"), F.sum("a").alias("arrivals"), F.sum("m").alias("matched")
    )
    return counts.withColumn("matched_share", F.try_divide("matched", "departures"))


def diagnose_segments(clean: DataFrame, segs: DataFrame, tolerances: DataFrame, matches: DataFrame, sequences: DataFrame) -> DataFrame:
    """Per segment, what its departures and arrivals have in common and how many trips run either way within an hour."""
    dep = matches.select(*SEG, "plate", F.to_date("departure_time").alias("day"), F.lit(True).alias("d"), F.lit(False).alias("a"))
    arr = segment_arrivals(clean, segs).select(*SEG, "plate", F.to_date("arrival_time").alias("day"), F.lit(False).alias("d"), F.lit(True).alias("a"))
    both = dep.unionByName(arr)

    def seen(by: str) -> DataFrame:
        return both.filter(F.col(by).isNotNull()).groupBy(*SEG, by).agg(F.max("d").alias("d"), F.max("a").alias("a")).groupBy(*SEG).agg(
            F.count_if("d").alias("departure_days"), F.count_if("a").alias("arrival_days"), F.count_if(F.col("d") & F.col("a")).alias("shared")
        )

    days = seen("day").withColumnRenamed("shared", "shared_days")
    plates = seen("plate").select(*SEG, F.col("shared").alias("shared_plates"))
    forward = matches.groupBy(*SEG).agg(F.count_if(F.col("gap_s") <= HOUR_S).alias("forward_1h"))
    turned = segs.select("route", F.col("dest_id").alias("depart_id"), F.col("depart_id").alias("dest_id"))
    back = departure_matches(clean, turned, HOUR_S).groupBy(
        "route", F.col("dest_id").alias("depart_id"), F.col("depart_id").alias("dest_id")
    ).agg(F.count_if(F.col("gap_s") <= HOUR_S).alias("reverse_1h"))
    out = tolerances.select(*SEG, "tolerance_h", "n_rows")
    for part in (days, plates, forward, back):
        out = out.join(part, SEG, "left")
    for end in ("depart_id", "dest_id"):
        out = out.join(sequences.select("route", F.col("stop_id").alias(end), F.col("n_conflicting_rows").alias(f"_{end}")), ["route", end], "left")
    counts = ["departure_days", "arrival_days", "shared_days", "shared_plates", "forward_1h", "reverse_1h"]
    conflicts = F.coalesce("_depart_id", F.lit(0)) + F.coalesce("_dest_id", F.lit(0))
    return out.select(*SEG, "tolerance_h", "n_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), conflicts.cast("long").alias("sequence_conflicts"))
