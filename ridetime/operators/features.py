"""Trip-sample features, target encoding and descriptive summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.stats import interpolated_quantiles, values_at_ranks
from ridetime.functions.timeparse import rush_band, weekday_code_of_name
from ridetime.operators.trips import SEG, with_split
from ridetime.schemas import LAST_TRAIN_DATE, WEEKDAYS, WEEKEND


MORNING_RUSH = ("07:30:00", "09:30:00")
EVENING_RUSH = ("16:30:00", "20:00:00")


def with_rush_band(trips: DataFrame, time_col: str = "departure_time", morning=MORNING_RUSH, evening=EVENING_RUSH) -> DataFrame:
    """Adds ``band``: 'morning_rush', 'evening_rush' (inclusive clock bounds) or 'not_rush'."""
    return trips.withColumn("band", rush_band(time_col, morning, evening))


def with_holidays(trips: DataFrame, calendar: DataFrame, time_col: str = "departure_time") -> DataFrame:
    """Holiday flags of the departure date; dates missing from the calendar are false.

    The calendar has one row per date, so it is a bounded dimension.
    """
    cal = calendar.select(F.col("cal_date").alias("_d"), "is_holiday", "is_long_holiday")
    out = trips.join(F.broadcast(cal), F.to_date(F.col(time_col)) == F.col("_d"), "left")
    return out.drop("_d").withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False))).withColumn(
        "is_long_holiday", F.coalesce("is_long_holiday", F.lit(False))
    )


def with_weekend_weight(trips: DataFrame, weekend_weight: float = 2.0) -> DataFrame:
    weekend = F.col("day_of_week").isin(WEEKEND)
    return trips.withColumn("weight", F.when(weekend, F.lit(float(weekend_weight))).otherwise(F.lit(1.0))).withColumn(
        "subset", F.when(weekend, "weekend").otherwise("weekday")
    )


def time_split(trips: DataFrame, last_train_date: str = LAST_TRAIN_DATE) -> DataFrame:
    return with_split(trips.drop("split"), "departure_time", last_train_date)


def segment_means(trips: DataFrame) -> DataFrame:
    """Unsmoothed mean, count and sample standard deviation of training minutes per segment.

    The mean sums whole seconds before dividing, so it does not depend on
    the order in which partitions are combined.
    """
    return (
        trips.filter(F.col("split") == "train")
        .groupBy(*SEG)
        .agg(
            (F.sum("travel_s") / (F.count(F.lit(1)) * 60.0)).alias("mean_minutes"),
            F.count(F.lit(1)).alias("n_trips"),
            F.stddev_samp("travel_minutes").alias("sd_minutes"),
        )
    )


def encode(trips: DataFrame, vocabulary: DataFrame, means: DataFrame, weekend_weight: float = 2.0) -> DataFrame:
    """Model-ready rows: route code, training segment mean (null when unseen), minute, weekday code, weight, label."""
    out = (
        trips.join(vocabulary, "route")
        .join(means.select(*SEG, "mean_minutes"), SEG, "left")
        .transform(lambda d: with_weekend_weight(d, weekend_weight))
    )
    return out.select(
        "split", "route", F.col("route_code").cast("int").alias("route_code"), "depart_id", "dest_id", "mean_minutes",
        F.col("minutes_from_midnight").cast("int").alias("minutes_from_midnight"),
        weekday_code_of_name("day_of_week").alias("weekday"),
        "weight", "subset", F.col("travel_minutes").alias("label"),
        "plate", "departure_time", "travel_s",
    )


ENCODED_COLUMNS = [
    "split", "route", "route_code", "depart_id", "dest_id", "mean_minutes", "minutes_from_midnight", "weekday",
    "weight", "subset", "label",
]


def category_codes(vocabulary: DataFrame) -> DataFrame:
    spark = vocabulary.sparkSession
    days = spark.createDataFrame([(d, i) for i, d in enumerate(WEEKDAYS)], "label string, code int")
    return vocabulary.select(F.lit("route").alias("kind"), F.col("route").alias("label"), F.col("route_code").cast("int").alias("code")).unionByName(
        days.select(F.lit("weekday").alias("kind"), "label", "code")
    )


def histogram(trips: DataFrame, width: float = 5.0, by: str = "split", value: str = "travel_minutes") -> DataFrame:
    b = F.floor(F.col(value) / F.lit(width))
    return trips.groupBy(by, b.alias("_bin")).agg(F.count(F.lit(1)).alias("n")).select(
        by, (F.col("_bin") * F.lit(width)).cast("double").alias("bin_start"), "n"
    )


def daily_trip_profile(trips: DataFrame) -> DataFrame:
    """Same-day trips with the day's trip count per segment (a window bounded by one segment-day)."""
    same = trips.filter(F.to_date("arrival_time") == F.to_date("departure_time")).withColumn(
        "trip_date", F.to_date("departure_time")
    )
    w = Window.partitionBy(*SEG, "trip_date")
    return same.select(*SEG, "trip_date", "departure_time", "travel_minutes", F.count(F.lit(1)).over(w).alias("trips_that_day"))


def extreme_segments(trips: DataFrame, lo: float = 250, hi: float = 300) -> DataFrame:
    """Segments with a trip over ``hi`` minutes, or one strictly between ``lo`` and ``hi``."""
    t = F.col("travel_minutes")
    per = trips.groupBy(*SEG).agg(
        F.min(F.struct((-t).alias("neg"), F.col("departure_time").alias("dep"))).alias("top"),
        F.count_if(t > lo).alias("n_over_250"),
        F.count_if((t > lo) & (t < hi)).alias("n_between"),
    )
    max_m = -F.col("top.neg")
    band = F.when(max_m > hi, "over_300").when(F.col("n_between") > 0, "250_300")
    return per.select(*SEG, band.alias("band"), max_m.alias("max_minutes"), F.col("top.dep").alias("max_departure"), "n_over_250").filter(
        F.col("band").isNotNull()
    )


def duration_summary(trips: DataFrame, morning=MORNING_RUSH, evening=EVENING_RUSH) -> DataFrame:
    """Quartiles, Tukey fences and outlier counts per (segment, weekday, rush band)."""
    keys = [*SEG, "day_of_week", "band"]
    banded = with_rush_band(trips, morning=morning, evening=evening)
    q = interpolated_quantiles(banded, keys, "travel_minutes", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("lower_fence", F.col("q1") - 1.5 * iqr).withColumn("upper_fence", F.col("q3") + 1.5 * iqr)
    counts = banded.groupBy(*keys, "travel_minutes").agg(F.count(F.lit(1)).alias("_c"))
    out_n = counts.join(q.select(*keys, "lower_fence", "upper_fence"), keys).groupBy(*keys).agg(
        F.sum(F.when((F.col("travel_minutes") < F.col("lower_fence")) | (F.col("travel_minutes") > F.col("upper_fence")), F.col("_c")).otherwise(0)).cast("long").alias("n_outliers")
    )
    return q.join(out_n, keys).select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_fence", "upper_fence", "n_outliers")


def approx_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10/p50/p90 per segment from mergeable sketches (one pass, partial aggregation)."""
    p = F.percentile_approx("travel_minutes", [0.1, 0.5, 0.9], accuracy)
    return trips.groupBy(*SEG).agg(F.count(F.lit(1)).alias("n"), p.alias("p")).select(
        *SEG, "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90")
    )


def segment_medians(trips: DataFrame) -> DataFrame:
    """Median training minutes per segment (mean of the two middle values for even counts)."""
    train = trips.filter(F.col("split") == "train")
    r = values_at_ranks(train, SEG, "travel_minutes", {
        "_lo": lambda n: F.floor((n - 1) / 2), "_hi": lambda n: F.ceil((n - 1) / 2),
    })
    return r.select(*SEG, ((F.col("_lo") + F.col("_hi")) / 2).alias("median_minutes"))


def speed_profile(trips: DataFrame, distances: DataFrame, min_kmh: float = 10, max_kmh: float = 100) -> DataFrame:
    """Median minutes and speed per segment and departure hour, and over all hours (null hour).

    Speeds outside the bounds, or none at all, are implausible.
    """
    hours = trips.select(*SEG, "travel_minutes", F.explode(F.array(F.hour("departure_time"), F.lit(None).cast("int"))).alias("hour"))
    medians = hours.groupBy(*SEG, "hour").agg(F.count("*").alias("n_trips"), F.median("travel_minutes").alias("median_minutes"))
    kmh = F.try_divide(F.col("distance_m") / 1000, F.col("median_minutes") / 60)
    wrong = F.coalesce((F.col("median_kmh") < min_kmh) | (F.col("median_kmh") > max_kmh), F.lit(True))
    return medians.join(distances.select(*SEG, "distance_m"), SEG, "left").withColumn("median_kmh", kmh).select(
        *SEG, "hour", "n_trips", "distance_m", "median_minutes", "median_kmh", wrong.alias("implausible")
    )
