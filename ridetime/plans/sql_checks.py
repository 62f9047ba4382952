"""DuckDB statements that state what each query returns, formulated independently
of the Spark plans (ASOF JOIN for trip matching, a recursive CTE for stop
thinning). Tests run them over the same Parquet tables, registered as views
under their table names, and compare the results with the Spark queries.

Each stage is a named CTE; a query's statement chains the stages it needs.
"""

from __future__ import annotations

from ridetime.schemas import FEED_COLUMNS
from ridetime.sources.catalogue import DEDUP_ROUTE_STOPS_SQL, STOP_CATALOGUE_SQL
from ridetime.sources.feed import ACCEPTED_EVENTS_SQL

RAW_COLUMNS = FEED_COLUMNS + ["source_file", "line_no"]


def _chain(stages: list[str], final: str) -> str:
    parts = ",\n".join(f"{name} AS ({STAGES[name]})" for name in stages)
    return f"WITH RECURSIVE {parts}\n{final}"


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine metres, R = 6,371,000."""
    return (
        f"(12742000.0 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def _r2(x: str) -> str:
    """Round to 2 decimals, halves away from zero, on the shortest decimal form of the double."""
    return f"CAST(round(CAST(CAST(round({x}, 9) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


SEGKEY = "route, depart_id, dest_id"

STAGES: dict[str, str] = {}
STAGES["accepted_events"] = ACCEPTED_EVENTS_SQL
STAGES["clean_events"] = r"""
SELECT SubRouteID AS route, PlateNumb AS plate, Direction AS direction, StopNameZh_tw AS stop, StopID AS stop_id,
       StopSequence AS stop_seq, A2EventType AS event, t AS time, strftime(t, '%a') AS day_of_week
FROM (SELECT *, CASE WHEN regexp_full_match(GPSTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+08:00')
                     THEN try_strptime(substr(GPSTime, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS t
      FROM accepted_events WHERE TripStartTimeType = '實際發車時間')
WHERE t IS NOT NULL
"""
STAGES["stop_catalogue"] = STOP_CATALOGUE_SQL
STAGES["route_vocabulary"] = r"""
SELECT route, (row_number() OVER (ORDER BY route) - 1)::INTEGER AS route_code FROM (
  SELECT SubRouteID AS route FROM (
    SELECT SubRouteID, CASE WHEN regexp_full_match(substr(GPSTime, 1, 10), '\d{4}-\d{2}-\d{2}')
                            THEN CAST(try_strptime(substr(GPSTime, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM accepted_events WHERE SubRouteID IS NOT NULL)
  GROUP BY SubRouteID
  HAVING count(*) FILTER (WHERE d BETWEEN DATE '2025-03-01' AND DATE '2025-12-31') > 0
     AND count(*) FILTER (WHERE d BETWEEN DATE '2026-01-01' AND DATE '2026-02-28') > 0)
"""
STAGES["supported_routes"] = """
SELECT v.route FROM route_vocabulary v
WHERE NOT EXISTS (SELECT 1 FROM network_overrides o WHERE o.action = 'exclude_route' AND o.SubRouteID = v.route)
"""
STAGES["stop_traffic"] = """
SELECT route, stop_id,
       count(*) FILTER (WHERE event = '進站') AS arrivals,
       count(*) FILTER (WHERE event = '離站') AS departures,
       greatest(count(*) FILTER (WHERE event = '進站'), count(*) FILTER (WHERE event = '離站')) AS trips_recorded
FROM clean_events WHERE stop_id IS NOT NULL GROUP BY route, stop_id
"""
STAGES["seq_counts"] = """
SELECT route, stop_id, stop_seq, count(*) AS n FROM clean_events
WHERE stop_id IS NOT NULL AND stop_seq IS NOT NULL GROUP BY route, stop_id, stop_seq
"""
STAGES["stop_sequences"] = """
SELECT b.route, b.stop_id, b.stop_seq,
       coalesce(list_sort(list(c.stop_seq) FILTER (WHERE c.stop_seq <> b.stop_seq)), []::INTEGER[]) AS conflicts,
       coalesce(sum(c.n) FILTER (WHERE c.stop_seq <> b.stop_seq), 0)::BIGINT AS n_conflicting_rows
FROM (SELECT route, stop_id, stop_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY route, stop_id ORDER BY n DESC, stop_seq) AS rn FROM seq_counts)
      WHERE rn = 1) b
JOIN seq_counts c ON c.route IS NOT DISTINCT FROM b.route AND c.stop_id = b.stop_id
GROUP BY b.route, b.stop_id, b.stop_seq
"""
STAGES["thin_candidates"] = """
SELECT t.route, t.stop_id, t.trips_recorded, c.lat, c.lon, coalesce(s.stop_seq, 0) AS seq,
       row_number() OVER (PARTITION BY t.route ORDER BY t.trips_recorded DESC, t.stop_id) AS k
FROM stop_traffic t
JOIN supported_routes r ON r.route = t.route
JOIN stop_catalogue c ON c.stop_id = t.stop_id AND c.has_coords
LEFT JOIN stop_sequences s ON s.route = t.route AND s.stop_id = t.stop_id
"""
STAGES["thin_walk"] = f"""
SELECT route, 0::BIGINT AS k,
       []::STRUCT(stop_id INTEGER, lat DOUBLE, lon DOUBLE, seq INTEGER, trips BIGINT, pick BIGINT)[] AS kept
FROM (SELECT DISTINCT route FROM thin_candidates)
UNION ALL
SELECT w.route, w.k + 1,
       CASE WHEN len(list_filter(w.kept, lambda e: {_hav('e.lat', 'e.lon', 'c.lat', 'c.lon')} < 4000)) > 0 THEN w.kept
            ELSE list_append(w.kept, {{'stop_id': c.stop_id, 'lat': c.lat, 'lon': c.lon, 'seq': c.seq,
                                       'trips': c.trips_recorded, 'pick': c.k}}) END
FROM thin_walk w JOIN thin_candidates c ON c.route = w.route AND c.k = w.k + 1
"""
STAGES["thinned_stops"] = """
SELECT route, (row_number() OVER (PARTITION BY route ORDER BY s.seq, s.pick))::INTEGER AS position,
       s.stop_id AS stop_id, s.seq::INTEGER AS stop_seq, s.trips AS trips_recorded
FROM (SELECT route, unnest(kept) AS s FROM (
        SELECT route, kept, row_number() OVER (PARTITION BY route ORDER BY k DESC) AS rn FROM thin_walk) WHERE rn = 1)
"""
STAGES["selected_stops"] = """
SELECT * FROM thinned_stops WHERE route IN (SELECT route FROM thinned_stops GROUP BY route HAVING count(*) >= 2)
"""
STAGES["route_segments"] = """
SELECT route, position, depart_id, dest_id FROM (
  SELECT route, position, stop_id AS depart_id, lead(stop_id) OVER (PARTITION BY route ORDER BY position) AS dest_id
  FROM selected_stops) WHERE dest_id IS NOT NULL
"""
STAGES["seg_departures"] = """
SELECT s.route, s.depart_id, s.dest_id, e.plate, e.time AS departure_time
FROM clean_events e JOIN route_segments s ON e.route = s.route AND e.stop_id = s.depart_id
WHERE e.event = '離站'
"""
STAGES["seg_arrivals"] = """
SELECT s.route, s.depart_id, s.dest_id, e.plate, e.time AS arrival_time
FROM clean_events e JOIN route_segments s ON e.route = s.route AND e.stop_id = s.dest_id
WHERE e.event = '進站' AND e.plate IS NOT NULL
"""
STAGES["matches"] = """
SELECT d.route, d.depart_id, d.dest_id, d.plate, d.departure_time, a.arrival_time,
       date_diff('second', d.departure_time, a.arrival_time) AS gap_s
FROM seg_departures d ASOF LEFT JOIN seg_arrivals a
  ON d.route = a.route AND d.depart_id = a.depart_id AND d.dest_id = a.dest_id AND d.plate = a.plate
 AND a.arrival_time >= d.departure_time
"""
STAGES["curve"] = """
SELECT s.route, s.depart_id, s.dest_id, h.hours::INTEGER AS hours,
       count(m.departure_time) FILTER (WHERE m.gap_s <= 3600 * h.hours) AS n_matched,
       count(m.departure_time) AS n_departures
FROM route_segments s CROSS JOIN (SELECT unnest(range(1, 13)) AS hours) h
LEFT JOIN matches m ON m.route = s.route AND m.depart_id = s.depart_id AND m.dest_id = s.dest_id
GROUP BY s.route, s.depart_id, s.dest_id, h.hours
"""
STAGES["tolerances"] = """
SELECT c.route, c.depart_id, c.dest_id, t.tolerance_h, c.n_matched AS n_rows FROM (
  SELECT route, depart_id, dest_id,
         coalesce(min(hours) FILTER (WHERE hours <= 11 AND n_matched > 0 AND 100 * n_next < 103 * n_matched), 12)::INTEGER AS tolerance_h
  FROM (SELECT *, lead(n_matched) OVER (PARTITION BY route, depart_id, dest_id ORDER BY hours) AS n_next FROM curve)
  GROUP BY route, depart_id, dest_id) t
JOIN curve c ON c.route = t.route AND c.depart_id = t.depart_id AND c.dest_id = t.dest_id AND c.hours = t.tolerance_h
"""
STAGES["trip_samples"] = """
SELECT m.route, m.depart_id, m.dest_id, m.plate, m.departure_time, m.arrival_time, m.gap_s / 60.0 AS travel_minutes,
       m.gap_s AS travel_s,
       (hour(m.departure_time) * 60 + minute(m.departure_time))::INTEGER AS minutes_from_midnight,
       strftime(m.departure_time, '%a') AS day_of_week,
       CASE WHEN CAST(m.departure_time AS DATE) <= DATE '2025-12-31' THEN 'train' ELSE 'test' END AS split
FROM matches m JOIN tolerances t ON m.route = t.route AND m.depart_id = t.depart_id AND m.dest_id = t.dest_id
WHERE m.gap_s <= 3600 * t.tolerance_h
"""
STAGES["banded"] = """
SELECT *, CASE WHEN CAST(departure_time AS TIME) BETWEEN TIME '07:30:00' AND TIME '09:30:00' THEN 'morning_rush'
               WHEN CAST(departure_time AS TIME) BETWEEN TIME '16:30:00' AND TIME '20:00:00' THEN 'evening_rush'
               ELSE 'not_rush' END AS band
FROM trip_samples
"""
STAGES["segment_means"] = """
SELECT route, depart_id, dest_id, sum(travel_s) / (count(*) * 60.0) AS mean_minutes, count(*) AS n_trips,
       stddev_samp(travel_minutes) AS sd_minutes
FROM trip_samples WHERE split = 'train' GROUP BY route, depart_id, dest_id
"""
STAGES["baseline"] = """
SELECT t.route, t.depart_id, t.dest_id, t.departure_time, t.travel_minutes AS actual, m.mean_minutes AS predicted, t.travel_s
FROM trip_samples t LEFT JOIN segment_means m ON m.route = t.route AND m.depart_id = t.depart_id AND m.dest_id = t.dest_id
WHERE t.split = 'test'
"""

_CLEAN = ["accepted_events", "clean_events"]
_NETWORK = _CLEAN + [
    "stop_catalogue", "route_vocabulary", "supported_routes", "stop_traffic", "seq_counts", "stop_sequences",
    "thin_candidates", "thin_walk", "thinned_stops", "selected_stops", "route_segments",
]
_MATCHES = _NETWORK + ["seg_departures", "seg_arrivals", "matches"]
_TOLERANCES = _MATCHES + ["curve", "tolerances"]
_TRIPS = _TOLERANCES + ["trip_samples"]
_BASELINE = _TRIPS + ["segment_means", "baseline"]

STOP_EVENT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM stop_events" for c in RAW_COLUMNS
)
STOP_EVENT_DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") + CASE WHEN count(*) > count(\"{c}\") THEN 1 ELSE 0 END AS n_distinct FROM stop_events"
    for c in RAW_COLUMNS
)
AUDIT_FEED_FILES_SQL = """
WITH bad AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE """ + " OR ".join(
    f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?[0-9]+') OR TRY_CAST({c} AS INTEGER) IS NULL))"
    for c in ["OperatorID", "OperatorNo", "RouteID", "StopID", "StopSequence"]
) + """) AS bad_rows
  FROM stop_events GROUP BY source_file)
SELECT f.file_name, coalesce(b.rows, 0) AS rows, coalesce(b.bad_rows, 0) AS bad_rows,
       (CASE WHEN starts_with(f.header_line, chr(65279)) THEN substr(f.header_line, 2) ELSE f.header_line END) = '""" + ",".join(FEED_COLUMNS) + """' AS header_ok,
       coalesce(b.bad_rows, 0) > 0 OR NOT ((CASE WHEN starts_with(f.header_line, chr(65279)) THEN substr(f.header_line, 2) ELSE f.header_line END) = '""" + ",".join(FEED_COLUMNS) + """') AS rejected
FROM feed_files f LEFT JOIN bad b ON b.source_file = f.file_name
"""
INGEST_STOP_EVENTS_SQL = _chain(["accepted_events"], "SELECT * FROM accepted_events")
CLEAN_STOP_EVENTS_SQL = _chain(_CLEAN, "SELECT * FROM clean_events")
STOP_EVENT_COUNTS_SQL = _chain(_CLEAN, "SELECT route, stop_id, event, count(*) AS n FROM clean_events GROUP BY route, stop_id, event")
FEED_TIME_COVERAGE_SQL = _chain(_CLEAN, """
SELECT route, min(time) AS first_time, max(time) AS last_time, count(*) AS n_events,
       count(DISTINCT CAST(time AS DATE)) AS n_days, count(DISTINCT plate) AS n_plates
FROM clean_events GROUP BY route""")
WEEKLY_SAMPLE_DAYS_SQL = _chain(_CLEAN, """
SELECT CAST(time AS DATE) AS event_date, count(*) AS n_events, count(DISTINCT route) AS n_routes, count(DISTINCT plate) AS n_plates
FROM clean_events
WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2026-02-28'
  AND date_diff('day', DATE '2025-03-03', CAST(time AS DATE)) % 7 = 0
GROUP BY 1""")
LINE_OF_SUBROUTE_SQL = _chain(["accepted_events"], """
SELECT SubRouteID AS route, substr(SubRouteID, 1, length(SubRouteID) - 1) AS line,
       substr(SubRouteID, 1, greatest(length(SubRouteID) - 2, 0)) AS base_line,
       CASE WHEN length(SubRouteID) >= 2 THEN substr(SubRouteID, length(SubRouteID) - 1, 1) END AS variant,
       CASE WHEN length(SubRouteID) >= 1 THEN substr(SubRouteID, length(SubRouteID), 1) END AS direction,
       count(*) AS n_events
FROM accepted_events WHERE SubRouteID IS NOT NULL GROUP BY SubRouteID""")
ROUTE_DISCREPANCIES_SQL = _chain(["accepted_events"], """
SELECT route, 'catalogue_only' AS source FROM (SELECT DISTINCT SubRouteID AS route FROM route_stops
  EXCEPT SELECT DISTINCT SubRouteID FROM accepted_events WHERE SubRouteID IS NOT NULL)
UNION ALL
SELECT route, 'feed_only' FROM (SELECT DISTINCT SubRouteID AS route FROM accepted_events WHERE SubRouteID IS NOT NULL
  EXCEPT SELECT DISTINCT SubRouteID FROM route_stops)""")
STOP_CATALOGUE_CHECK_SQL = STOP_CATALOGUE_SQL
DEDUP_ROUTE_STOPS_CHECK_SQL = DEDUP_ROUTE_STOPS_SQL
FLATTEN_ROUTE_FEED_SQL = """
SELECT RouteUID, RouteID, RouteName.Zh_tw AS RouteName_Zh_tw, RouteName.En AS RouteName_En, OperatorIDs, SubRouteIDs, City, UpdateTime
FROM route_feed"""
ROUTE_VOCABULARY_SQL = _chain(["accepted_events", "route_vocabulary"], "SELECT * FROM route_vocabulary")
CATEGORY_CODES_SQL = _chain(["accepted_events", "route_vocabulary"], """
SELECT 'route' AS kind, route AS label, route_code AS code FROM route_vocabulary
UNION ALL SELECT 'weekday', d, (i - 1)::INTEGER FROM (SELECT unnest(['Mon','Tue','Wed','Thu','Fri','Sat','Sun']) AS d,
                                                    unnest(range(1, 8)) AS i)""")
STOP_TRAFFIC_SQL = _chain(_CLEAN + ["stop_traffic"], "SELECT * FROM stop_traffic")
STOP_TRAFFIC_RANK_SQL = _chain(_CLEAN + ["stop_traffic"], """
SELECT route, stop_id, trips_recorded,
       (row_number() OVER (PARTITION BY route ORDER BY trips_recorded DESC, stop_id))::INTEGER AS rank,
       count(*) OVER (PARTITION BY route) AS n_stops
FROM stop_traffic""")
TOP_STOPS_BY_TRAFFIC_SQL = _chain(_CLEAN + ["stop_traffic"], """
SELECT (row_number() OVER (ORDER BY trips_recorded DESC, route, stop_id))::INTEGER AS rank, route, stop_id, trips_recorded
FROM stop_traffic ORDER BY trips_recorded DESC, route, stop_id LIMIT 20""")
STOP_SEQUENCES_SQL = _chain(_CLEAN + ["seq_counts", "stop_sequences"], "SELECT * FROM stop_sequences")
SELECT_ROUTE_STOPS_SQL = _chain(_NETWORK, "SELECT route, position, stop_id, stop_seq, trips_recorded FROM selected_stops")
ROUTE_SEGMENTS_SQL = _chain(_NETWORK, "SELECT * FROM route_segments")
ROUTE_STOP_COUNTS_SQL = _chain(_NETWORK, """
SELECT o.route, o.observed, coalesce(k.selected, 0) AS selected, o.observed < 10 AS under_ten, coalesce(k.selected, 0) = 1 AS single_stop
FROM (SELECT route, count(DISTINCT stop_id) AS observed FROM clean_events GROUP BY route) o
LEFT JOIN (SELECT route, count(*) AS selected FROM thinned_stops GROUP BY route) k ON k.route = o.route""")
DROP_EXCLUDED_ROUTES_SQL = _chain(_NETWORK, """
SELECT v.route,
       CASE WHEN s.route IS NULL THEN 'excluded' WHEN coalesce(k.n, 0) < 2 THEN 'too_few_stops' ELSE 'kept' END AS status,
       CASE WHEN s.route IS NULL THEN 0 ELSE coalesce(k.n, 0) END AS n_selected
FROM route_vocabulary v LEFT JOIN supported_routes s ON s.route = v.route
LEFT JOIN (SELECT route, count(*) AS n FROM thinned_stops GROUP BY route) k ON k.route = v.route""")
ROUTES_WITHOUT_STOPS_SQL = _chain(_NETWORK, """
SELECT route FROM supported_routes WHERE route NOT IN (SELECT route FROM selected_stops)""")
SELECTED_STOPS_WITH_DETAILS_SQL = _chain(_NETWORK, """
SELECT s.route, s.position, s.stop_id, coalesce(c.name_zh, '?') AS name_zh, c.name_en, c.lat, c.lon
FROM selected_stops s LEFT JOIN stop_catalogue c ON c.stop_id = s.stop_id""")
SEGMENT_DISTANCES_SQL = _chain(_NETWORK, f"""
SELECT s.route, s.depart_id, s.dest_id, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_m
FROM route_segments s LEFT JOIN stop_catalogue a ON a.stop_id = s.depart_id LEFT JOIN stop_catalogue b ON b.stop_id = s.dest_id""")
JOURNEY_CATALOGUE_SQL = _chain(_NETWORK, """
SELECT a.route, substr(a.route, 1, length(a.route) - 1) AS line, substr(a.route, length(a.route), 1) AS direction,
       a.stop_id AS origin_id, b.stop_id AS dest_id, a.position AS origin_pos, b.position AS dest_pos,
       (b.position - a.position)::INTEGER AS n_legs
FROM selected_stops a JOIN selected_stops b ON a.route = b.route AND a.position < b.position""")
EVENTS_AT_STOPS_SQL = _chain(_NETWORK, """
SELECT e.route, e.plate, e.stop_id, e.event, e.time FROM clean_events e
WHERE EXISTS (SELECT 1 FROM selected_stops s WHERE s.route = e.route AND s.stop_id = e.stop_id)""")
NEXT_ARRIVAL_ASOF_SQL = _chain(_MATCHES, """
SELECT route, depart_id, dest_id, plate, departure_time,
       CASE WHEN gap_s <= 7200 THEN arrival_time END AS arrival_time,
       CASE WHEN gap_s <= 7200 THEN gap_s END AS gap_seconds
FROM matches""")
TOLERANCE_CURVE_SQL = _chain(_TOLERANCES, "SELECT * FROM curve")
IDEAL_TOLERANCES_SQL = _chain(_TOLERANCES, "SELECT * FROM tolerances")
TOLERANCE_AUDIT_SQL = _chain(_TOLERANCES, """
SELECT tolerance_h, count(*) AS n_segments, sum(n_rows) AS total_rows, count(*) FILTER (WHERE n_rows = 0) AS zero_match_segments
FROM tolerances GROUP BY tolerance_h""")
EXPORT_TOLERANCES_CSV_SQL = _chain(_TOLERANCES, """
SELECT route, depart_id, dest_id, tolerance_h || 'h' AS tolerance, n_rows FROM tolerances""")
DAILY_IMBALANCE_SQL = _chain(_MATCHES, """
SELECT route, depart_id, dest_id, event_date, departures, arrivals FROM (
  SELECT route, depart_id, dest_id, event_date, count(*) FILTER (WHERE d) AS departures, count(*) FILTER (WHERE NOT d) AS arrivals
  FROM (SELECT route, depart_id, dest_id, CAST(departure_time AS DATE) AS event_date, true AS d FROM seg_departures
        UNION ALL
        SELECT s.route, s.depart_id, s.dest_id, CAST(e.time AS DATE), false FROM clean_events e
        JOIN route_segments s ON e.route = s.route AND e.stop_id = s.dest_id WHERE e.event = '進站')
  GROUP BY route, depart_id, dest_id, event_date)
WHERE departures < arrivals""")
SEGMENT_TRIP_SAMPLES_SQL = _chain(_TRIPS, "SELECT * EXCLUDE (travel_s) FROM trip_samples")
PLAUSIBLE_TRIPS_SQL = _chain(_TRIPS, """
SELECT route, depart_id, dest_id, plate, departure_time, travel_minutes, split FROM trip_samples
WHERE travel_minutes BETWEEN 20 AND 120""")
TRAIN_TEST_SPLIT_SQL = _chain(_TRIPS, "SELECT route, depart_id, dest_id, departure_time, travel_minutes, split FROM trip_samples")
TRIP_RUSH_BANDS_SQL = _chain(_TRIPS, """
SELECT route, depart_id, dest_id, departure_time, travel_minutes,
       CASE WHEN CAST(departure_time AS TIME) BETWEEN TIME '07:30:00' AND TIME '09:30:00' THEN 'morning_rush'
            WHEN CAST(departure_time AS TIME) BETWEEN TIME '16:30:00' AND TIME '20:00:00' THEN 'evening_rush'
            ELSE 'not_rush' END AS band
FROM trip_samples""")
TRIP_HOLIDAY_FLAGS_SQL = _chain(_TRIPS, """
SELECT t.route, t.depart_id, t.dest_id, t.departure_time, t.travel_minutes,
       coalesce(c.is_holiday, false) AS is_holiday, coalesce(c.is_long_holiday, false) AS is_long_holiday
FROM trip_samples t LEFT JOIN holiday_calendar c ON c.cal_date = CAST(t.departure_time AS DATE)""")
WEEKEND_WEIGHTS_SQL = _chain(_TRIPS, """
SELECT route, depart_id, dest_id, departure_time,
       CASE WHEN day_of_week IN ('Sat', 'Sun') THEN 2.0 ELSE 1.0 END AS weight,
       CASE WHEN day_of_week IN ('Sat', 'Sun') THEN 'weekend' ELSE 'weekday' END AS subset
FROM trip_samples""")
SEGMENT_TRAVEL_MEANS_SQL = _chain(_TRIPS + ["segment_means"], "SELECT * FROM segment_means")
ENCODED_TRIP_SAMPLES_SQL = _chain(_TRIPS + ["segment_means"], """
SELECT t.split, t.route, v.route_code, t.depart_id, t.dest_id, m.mean_minutes, t.minutes_from_midnight,
       (isodow(t.departure_time) - 1)::INTEGER AS weekday,
       CASE WHEN t.day_of_week IN ('Sat', 'Sun') THEN 2.0 ELSE 1.0 END AS weight,
       CASE WHEN t.day_of_week IN ('Sat', 'Sun') THEN 'weekend' ELSE 'weekday' END AS subset,
       t.travel_minutes AS label
FROM trip_samples t JOIN route_vocabulary v ON v.route = t.route
LEFT JOIN segment_means m ON m.route = t.route AND m.depart_id = t.depart_id AND m.dest_id = t.dest_id""")
BUILD_TRAINING_DATA_SQL = ENCODED_TRIP_SAMPLES_SQL
TRIP_DURATION_HISTOGRAM_SQL = _chain(_TRIPS, """
SELECT split, floor(travel_minutes / 5) * 5.0 AS bin_start, count(*) AS n FROM trip_samples GROUP BY split, floor(travel_minutes / 5)""")
DAILY_TRIP_PROFILE_SQL = _chain(_TRIPS, """
SELECT route, depart_id, dest_id, CAST(departure_time AS DATE) AS trip_date, departure_time, travel_minutes,
       count(*) OVER (PARTITION BY route, depart_id, dest_id, CAST(departure_time AS DATE)) AS trips_that_day
FROM trip_samples WHERE CAST(arrival_time AS DATE) = CAST(departure_time AS DATE)""")
EXTREME_SEGMENTS_SQL = _chain(_TRIPS, """
SELECT route, depart_id, dest_id,
       CASE WHEN max(travel_minutes) > 300 THEN 'over_300' ELSE '250_300' END AS band,
       max(travel_minutes) AS max_minutes,
       arg_min(departure_time, (-travel_minutes, departure_time)) AS max_departure,
       count(*) FILTER (WHERE travel_minutes > 250) AS n_over_250
FROM trip_samples GROUP BY route, depart_id, dest_id
HAVING max(travel_minutes) > 300 OR count(*) FILTER (WHERE travel_minutes > 250 AND travel_minutes < 300) > 0""")
SEGMENT_DURATION_SUMMARY_SQL = _chain(_TRIPS + ["banded"], """
SELECT q.*, (SELECT count(*) FROM banded b WHERE b.route = q.route AND b.depart_id = q.depart_id AND b.dest_id = q.dest_id
              AND b.day_of_week = q.day_of_week AND b.band = q.band
              AND (b.travel_minutes < q.lower_fence OR b.travel_minutes > q.upper_fence)) AS n_outliers
FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (
        SELECT route, depart_id, dest_id, day_of_week, band, count(*) AS n,
               quantile_cont(travel_minutes, 0.25) AS q1, quantile_cont(travel_minutes, 0.5) AS median,
               quantile_cont(travel_minutes, 0.75) AS q3
        FROM banded GROUP BY route, depart_id, dest_id, day_of_week, band)) q""")
BASELINE_PREDICTIONS_SQL = _chain(_BASELINE, "SELECT * EXCLUDE (travel_s) FROM baseline")
BASELINE_REGRESSION_METRICS_SQL = _chain(_BASELINE, """
SELECT route, depart_id, dest_id, n, sqrt(sse / n) AS rmse, sae / n AS mae,
       CASE WHEN n < 2 THEN NULL WHEN vp = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - (sse / n) / vp END AS r2
FROM (SELECT route, depart_id, dest_id, count(*) AS n, sum(pow(predicted - actual, 2)) AS sse, sum(abs(predicted - actual)) AS sae,
             var_pop(actual) AS vp
      FROM baseline WHERE predicted IS NOT NULL GROUP BY GROUPING SETS ((route, depart_id, dest_id), ()))""")
BASELINE_PASSENGER_METRICS_SQL = _chain(_BASELINE, """
SELECT route, depart_id, dest_id, count(*) AS n, any_value(predicted) AS basis,
       100.0 * avg(CASE WHEN abs(predicted - actual) < 0.10 * predicted THEN 1 ELSE 0 END) AS loose_pct,
       100.0 * avg(CASE WHEN abs(predicted - actual) < 0.05 * predicted THEN 1 ELSE 0 END) AS strict_pct,
       list_sort(list(abs(predicted - actual)))[CAST(round_even((count(*) - 1) * 0.9, 0) AS BIGINT) + 1] AS p90_abs_error
FROM baseline WHERE predicted IS NOT NULL GROUP BY route, depart_id, dest_id""")
BASELINE_SCORECARD_SQL = _chain(_BASELINE, f"""
SELECT b.route, b.depart_id, b.dest_id, coalesce(da.name_zh, '?') AS depart_name, coalesce(db.name_zh, '?') AS dest_name,
       {_r2('b.mean_minutes')} AS mean_minutes, {_r2('b.loose_pct')} AS loose_pct, {_r2('b.strict_pct')} AS strict_pct,
       {_r2('b.p90_abs_error')} AS p90_abs_error, {_r2('b.r2')} AS r2, {_r2('b.rmse')} AS rmse, {_r2('b.mae')} AS mae
FROM (SELECT route, depart_id, dest_id, any_value(seg_mean) AS mean_minutes,
             100.0 * avg(CASE WHEN abs(predicted - actual) < 0.10 * seg_mean THEN 1 ELSE 0 END) AS loose_pct,
             100.0 * avg(CASE WHEN abs(predicted - actual) < 0.05 * seg_mean THEN 1 ELSE 0 END) AS strict_pct,
             list_sort(list(abs(predicted - actual)))[CAST(round_even((count(*) - 1) * 0.9, 0) AS BIGINT) + 1] AS p90_abs_error,
             sqrt(avg(pow(predicted - actual, 2))) AS rmse, avg(abs(predicted - actual)) AS mae,
             CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(actual) = 0 THEN CASE WHEN sum(pow(predicted - actual, 2)) = 0 THEN 1.0 ELSE 0.0 END
                  ELSE 1 - avg(pow(predicted - actual, 2)) / var_pop(actual) END AS r2
      FROM (SELECT *, sum(travel_s) OVER (PARTITION BY route, depart_id, dest_id)
                      / (count(*) OVER (PARTITION BY route, depart_id, dest_id) * 60.0) AS seg_mean
            FROM baseline WHERE predicted IS NOT NULL)
      GROUP BY route, depart_id, dest_id) b
LEFT JOIN (SELECT s.route, s.stop_id, c.name_zh FROM selected_stops s LEFT JOIN stop_catalogue c ON c.stop_id = s.stop_id) da
  ON da.route = b.route AND da.stop_id = b.depart_id
LEFT JOIN (SELECT s.route, s.stop_id, c.name_zh FROM selected_stops s LEFT JOIN stop_catalogue c ON c.stop_id = s.stop_id) db
  ON db.route = b.route AND db.stop_id = b.dest_id""")

NEAREST_STOP_TO_PINGS_SQL = f"""
WITH stops AS (SELECT stop_id, stop_uid, name_zh, lat, lon FROM ({STOP_CATALOGUE_SQL}) WHERE has_coords),
p AS (SELECT row_number() OVER () AS pid, * FROM gps_pings),
best AS (
  SELECT p.pid, arg_min(s.stop_id, ({_hav('p.PositionLat', 'p.PositionLon', 's.lat', 's.lon')}, s.stop_id)) AS stop_id,
         min({_hav('p.PositionLat', 'p.PositionLon', 's.lat', 's.lon')}) AS d
  FROM p, stops s WHERE p.PositionLat IS NOT NULL AND p.PositionLon IS NOT NULL GROUP BY p.pid)
SELECT p.PlateNumb, p.RouteID, p.SubRouteID, p.GPSTime, p.PositionLat, p.PositionLon,
       s.name_zh AS nearest_stop_name, s.stop_uid AS nearest_stop_uid, round(b.d, 2) AS distance_m
FROM p LEFT JOIN best b ON b.pid = p.pid LEFT JOIN stops s ON s.stop_id = b.stop_id
"""
NEAREST_ROUTE_STOP_TO_PINGS_SQL = f"""
WITH rs AS (SELECT * FROM ({DEDUP_ROUTE_STOPS_SQL}) WHERE PositionLat IS NOT NULL AND PositionLon IS NOT NULL),
p AS (SELECT row_number() OVER () AS pid, * FROM gps_pings),
best AS (
  SELECT p.pid, arg_min(struct_pack(uid := rs.StopUID, name := rs.StopNameZh_tw),
                        ({_hav('p.PositionLat', 'p.PositionLon', 'rs.PositionLat', 'rs.PositionLon')}, rs.StopUID)) AS s,
         min({_hav('p.PositionLat', 'p.PositionLon', 'rs.PositionLat', 'rs.PositionLon')}) AS d
  FROM p JOIN rs ON rs.SubRouteID = p.SubRouteID
  WHERE p.PositionLat IS NOT NULL AND p.PositionLon IS NOT NULL GROUP BY p.pid)
SELECT p.PlateNumb, p.SubRouteID, p.GPSTime, p.PositionLat, p.PositionLon,
       b.s.name AS nearest_stop_name, b.s.uid AS nearest_stop_uid, round(b.d, 2) AS distance_m
FROM p LEFT JOIN best b ON b.pid = p.pid
"""

# Statement per query name.
BY_QUERY = {
    "stop_event_null_profile": STOP_EVENT_NULL_PROFILE_SQL,
    "stop_event_distinct_profile": STOP_EVENT_DISTINCT_PROFILE_SQL,
    "audit_feed_files": AUDIT_FEED_FILES_SQL,
    "ingest_stop_events": INGEST_STOP_EVENTS_SQL,
    "clean_stop_events": CLEAN_STOP_EVENTS_SQL,
    "stop_event_counts": STOP_EVENT_COUNTS_SQL,
    "feed_time_coverage": FEED_TIME_COVERAGE_SQL,
    "weekly_sample_days": WEEKLY_SAMPLE_DAYS_SQL,
    "line_of_subroute": LINE_OF_SUBROUTE_SQL,
    "route_discrepancies": ROUTE_DISCREPANCIES_SQL,
    "stop_catalogue": STOP_CATALOGUE_CHECK_SQL,
    "dedup_route_stops": DEDUP_ROUTE_STOPS_CHECK_SQL,
    "route_vocabulary": ROUTE_VOCABULARY_SQL,
    "category_codes": CATEGORY_CODES_SQL,
    "stop_traffic": STOP_TRAFFIC_SQL,
    "stop_traffic_rank": STOP_TRAFFIC_RANK_SQL,
    "top_stops_by_traffic": TOP_STOPS_BY_TRAFFIC_SQL,
    "stop_sequences": STOP_SEQUENCES_SQL,
    "select_route_stops": SELECT_ROUTE_STOPS_SQL,
    "route_segments": ROUTE_SEGMENTS_SQL,
    "route_stop_counts": ROUTE_STOP_COUNTS_SQL,
    "drop_excluded_routes": DROP_EXCLUDED_ROUTES_SQL,
    "routes_without_stops": ROUTES_WITHOUT_STOPS_SQL,
    "selected_stops_with_details": SELECTED_STOPS_WITH_DETAILS_SQL,
    "segment_distances": SEGMENT_DISTANCES_SQL,
    "journey_catalogue": JOURNEY_CATALOGUE_SQL,
    "events_at_stops": EVENTS_AT_STOPS_SQL,
    "next_arrival_asof": NEXT_ARRIVAL_ASOF_SQL,
    "tolerance_curve": TOLERANCE_CURVE_SQL,
    "ideal_tolerances": IDEAL_TOLERANCES_SQL,
    "tolerance_audit": TOLERANCE_AUDIT_SQL,
    "daily_imbalance": DAILY_IMBALANCE_SQL,
    "segment_trip_samples": SEGMENT_TRIP_SAMPLES_SQL,
    "plausible_trips": PLAUSIBLE_TRIPS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "trip_rush_bands": TRIP_RUSH_BANDS_SQL,
    "trip_holiday_flags": TRIP_HOLIDAY_FLAGS_SQL,
    "weekend_weights": WEEKEND_WEIGHTS_SQL,
    "segment_travel_means": SEGMENT_TRAVEL_MEANS_SQL,
    "encoded_trip_samples": ENCODED_TRIP_SAMPLES_SQL,
    "build_training_data": BUILD_TRAINING_DATA_SQL,
    "trip_duration_histogram": TRIP_DURATION_HISTOGRAM_SQL,
    "daily_trip_profile": DAILY_TRIP_PROFILE_SQL,
    "extreme_segments": EXTREME_SEGMENTS_SQL,
    "segment_duration_summary": SEGMENT_DURATION_SUMMARY_SQL,
    "nearest_stop_to_pings": NEAREST_STOP_TO_PINGS_SQL,
    "nearest_route_stop_to_pings": NEAREST_ROUTE_STOP_TO_PINGS_SQL,
}


def _int_text(x: str) -> str:
    """Integer from text: optional surrounding white space, optional sign, digits (full-width count)."""
    norm = f"translate(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '０１２３４５６７８９', '0123456789')"
    return f"(CASE WHEN regexp_full_match({norm}, '[+-]?[0-9]+') THEN TRY_CAST({norm} AS INTEGER) END)"


STAGES["validated"] = f"""
SELECT request_id, reason, reason IS NULL AS valid, route, origin_pos, dest_pos,
       CASE WHEN reason IS NULL THEN
         CASE WHEN form = 'a' THEN a_ts
              ELSE TIMESTAMP '2024-01-01 00:00:00' + to_days(weekday) + to_hours(h) + to_minutes(m) END END AS depart_at
FROM (
  SELECT *,
    CASE WHEN n IS NULL THEN 'unknown_route'
         WHEN origin_pos IS NULL OR origin_pos >= n OR dest_pos IS NULL OR dest_pos <= origin_pos THEN 'bad_stops'
         WHEN form IS NULL OR (form IN ('b', 'c') AND NOT (h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59)) THEN 'bad_time'
         WHEN form <> 'a' AND weekday IS NULL THEN 'no_weekday' END AS reason
  FROM (
    SELECT *,
      CASE WHEN a_ts IS NOT NULL THEN 'a'
           WHEN n_colon = 1 AND bh IS NOT NULL AND bm IS NOT NULL THEN 'b'
           WHEN n_colon = 0 AND length(time) BETWEEN 3 AND 4 AND ch IS NOT NULL AND cm IS NOT NULL THEN 'c' END AS form,
      CASE WHEN n_colon = 1 THEN bh ELSE ch END AS h,
      CASE WHEN n_colon = 1 THEN bm ELSE cm END AS m
    FROM (
      SELECT q.*, rt.n, o.position AS origin_pos, d.position AS dest_pos,
        CASE WHEN regexp_full_match(q.time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}')
             THEN try_strptime(q.time, '%Y-%m-%d %H:%M') END AS a_ts,
        length(q.time) - length(replace(q.time, ':', '')) AS n_colon,
        {_int_text("split_part(q.time, ':', 1)")} AS bh, {_int_text("split_part(q.time, ':', 2)")} AS bm,
        {_int_text("substr(q.time, 1, length(q.time) - 2)")} AS ch, {_int_text("substr(q.time, length(q.time) - 1, 2)")} AS cm
      FROM journey_requests q
      LEFT JOIN (SELECT route, max(position) AS n FROM selected_stops GROUP BY route) rt ON rt.route = q.route
      LEFT JOIN selected_stops o ON o.route = q.route AND o.stop_id = q.origin
      LEFT JOIN selected_stops d ON d.route = q.route AND d.stop_id = q.destination)))
"""
STAGES["legs"] = """
SELECT v.request_id, l.leg::INTEGER AS leg, v.route, s.depart_id, s.dest_id
FROM validated v, LATERAL (SELECT unnest(range(1, v.dest_pos - v.origin_pos + 1)) AS leg) l
JOIN route_segments s ON s.route = v.route AND s.position = v.origin_pos + l.leg - 1
WHERE v.valid
"""
STAGES["baseline_eta"] = """
SELECT v.request_id, v.depart_at, count(*)::INTEGER AS n_legs, sum(x.minutes) AS total_minutes,
       v.depart_at + to_microseconds(CAST(round(sum(x.minutes) * 60000000) AS BIGINT)) AS arrival_at
FROM validated v JOIN (
  SELECT l.request_id, coalesce(m.mean_minutes, rm.rm, (SELECT avg(travel_minutes) FROM trip_samples WHERE split = 'train')) AS minutes
  FROM legs l
  LEFT JOIN segment_means m ON m.route = l.route AND m.depart_id = l.depart_id AND m.dest_id = l.dest_id
  LEFT JOIN (SELECT route, avg(travel_minutes) AS rm FROM trip_samples WHERE split = 'train' GROUP BY route) rm ON rm.route = l.route
) x ON x.request_id = v.request_id
GROUP BY v.request_id, v.depart_at
"""
_JOURNEYS = _NETWORK + ["validated", "legs"]
_ETA = _TRIPS + ["segment_means", "validated", "legs", "baseline_eta"]

VALIDATE_REQUESTS_SQL = _chain(_JOURNEYS[:-1], "SELECT request_id, valid, reason, depart_at FROM validated")
JOURNEY_LEGS_SQL = _chain(_JOURNEYS, "SELECT * FROM legs")
BASELINE_JOURNEY_ETA_SQL = _chain(_ETA, "SELECT * FROM baseline_eta")
ARRIVAL_BOUND_SQL = _chain(_ETA, """
SELECT request_id, arrival_at AS expected_arrival, arrival_at + INTERVAL 10 MINUTE AS latest_arrival FROM baseline_eta""")
EXPORT_SERVING_LOOKUPS_SQL = _chain(_TRIPS + ["segment_means"], """
SELECT s.route, v.route_code, s.stops, s.names, coalesce(m.means, []::DOUBLE[]) AS means
FROM (SELECT x.route, list(x.stop_id ORDER BY x.position) AS stops, list(coalesce(c.name_zh, '?') ORDER BY x.position) AS names
      FROM selected_stops x LEFT JOIN stop_catalogue c ON c.stop_id = x.stop_id GROUP BY x.route) s
LEFT JOIN route_vocabulary v ON v.route = s.route
LEFT JOIN (SELECT g.route, list(sm.mean_minutes ORDER BY g.position) AS means
           FROM route_segments g LEFT JOIN segment_means sm
             ON sm.route = g.route AND sm.depart_id = g.depart_id AND sm.dest_id = g.dest_id
           GROUP BY g.route) m ON m.route = s.route""")
PARSE_GPS_PINGS_SQL = r"""
SELECT PlateNumb, OperatorID, RouteID, SubRouteID, Direction, DutyStatus, BusStatus, Speed, Azimuth, GPSTime,
       PositionLat, PositionLon,
       CASE WHEN regexp_full_match(GPSTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+08:00')
            THEN try_strptime(substr(GPSTime, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ping_time
FROM gps_pings"""

BY_QUERY.update({
    "parse_gps_pings": PARSE_GPS_PINGS_SQL,
})

STAGES["corrected_stops"] = """
SELECT route, (row_number() OVER (PARTITION BY route ORDER BY position))::INTEGER AS position, stop_id, stop_seq, trips_recorded
FROM selected_stops s
WHERE NOT EXISTS (SELECT 1 FROM network_overrides o
                  WHERE o.action = 'remove_stop' AND o.SubRouteID = s.route AND o.StopID = s.stop_id)
QUALIFY count(*) OVER (PARTITION BY route) >= 2
"""
STAGES["corrected_segments"] = """
SELECT route, position, depart_id, dest_id FROM (
  SELECT route, position, stop_id AS depart_id, lead(stop_id) OVER (PARTITION BY route ORDER BY position) AS dest_id
  FROM corrected_stops) WHERE dest_id IS NOT NULL
"""
STAGES["corrected_matches"] = """
SELECT d.route, d.depart_id, d.dest_id, date_diff('second', d.departure_time, a.arrival_time) AS gap_s
FROM (SELECT s.route, s.depart_id, s.dest_id, e.plate, e.time AS departure_time
      FROM clean_events e JOIN corrected_segments s ON e.route = s.route AND e.stop_id = s.depart_id
      WHERE e.event = '離站') d
ASOF LEFT JOIN (SELECT s.route, s.depart_id, s.dest_id, e.plate, e.time AS arrival_time
                FROM clean_events e JOIN corrected_segments s ON e.route = s.route AND e.stop_id = s.dest_id
                WHERE e.event = '進站' AND e.plate IS NOT NULL) a
  ON d.route = a.route AND d.depart_id = a.depart_id AND d.dest_id = a.dest_id AND d.plate = a.plate
 AND a.arrival_time >= d.departure_time
"""
APPLY_STOP_REMOVALS_SQL = _chain(_TOLERANCES + ["corrected_stops", "corrected_segments", "corrected_matches"], """
SELECT s.route, s.position, s.depart_id, s.dest_id, coalesce(t.tolerance_h, 12) AS tolerance_h,
       (SELECT count(*) FROM corrected_matches m WHERE m.route = s.route AND m.depart_id = s.depart_id
          AND m.dest_id = s.dest_id AND m.gap_s <= 3600 * coalesce(t.tolerance_h, 12)) AS n_rows
FROM corrected_segments s LEFT JOIN tolerances t ON t.route = s.route AND t.dest_id = s.dest_id""")
BY_QUERY["apply_stop_removals"] = APPLY_STOP_REMOVALS_SQL

STAGES["named_pair"] = """
SELECT a.stop AS o, b.stop AS d, a.direction
FROM (SELECT route, depart_id, dest_id FROM trip_samples GROUP BY route, depart_id, dest_id
      ORDER BY count(*) DESC, route, depart_id, dest_id LIMIT 1) t
JOIN (SELECT route, stop_id, stop, direction, count(*) AS n FROM clean_events GROUP BY ALL) a
  ON a.route = t.route AND a.stop_id = t.depart_id
JOIN (SELECT route, stop_id, stop, direction, count(*) AS n FROM clean_events GROUP BY ALL) b
  ON b.route = t.route AND b.stop_id = t.dest_id
ORDER BY a.n DESC, b.n DESC, a.stop, b.stop, a.direction LIMIT 1
"""
STAGES["named_departures"] = """
SELECT e.plate, e.route AS departure_route, e.time AS departure_time, CAST(e.time AS DATE) AS trip_date
FROM clean_events e, named_pair p WHERE e.stop = p.o AND e.event = '離站' AND e.direction = p.direction
"""
STAGES["named_arrivals"] = """
SELECT e.plate, e.route AS arrival_route, e.time AS arrival_time, CAST(e.time AS DATE) AS trip_date
FROM clean_events e, named_pair p WHERE e.stop = p.d AND e.event = '進站' AND e.direction = p.direction AND e.plate IS NOT NULL
"""
_NAMED = _TRIPS + ["named_pair", "named_departures", "named_arrivals"]
NAMED_STOP_TRAVEL_TIMES_SQL = _chain(_NAMED, """
SELECT * FROM (
  SELECT d.plate, d.departure_route, CASE WHEN date_diff('second', d.departure_time, a.arrival_time) <= 7200 THEN a.arrival_route END AS arrival_route,
         d.departure_time, CASE WHEN date_diff('second', d.departure_time, a.arrival_time) <= 7200 THEN a.arrival_time END AS arrival_time,
         CASE WHEN date_diff('second', d.departure_time, a.arrival_time) <= 7200 THEN date_diff('second', d.departure_time, a.arrival_time) / 60.0 END AS duration_min
  FROM named_departures d ASOF LEFT JOIN named_arrivals a ON d.plate = a.plate AND a.arrival_time >= d.departure_time)
WHERE plate IS NOT NULL AND departure_route IS NOT NULL AND arrival_route IS NOT NULL AND departure_time IS NOT NULL
  AND arrival_time IS NOT NULL AND duration_min IS NOT NULL""")
SAME_DAY_TRAVEL_TIMES_SQL = _chain(_NAMED, """
SELECT * FROM (
  SELECT d.plate, d.trip_date, d.departure_time,
         CASE WHEN date_diff('second', d.departure_time, a.arrival_time) <= 7200 THEN a.arrival_time END AS arrival_time,
         CASE WHEN date_diff('second', d.departure_time, a.arrival_time) <= 7200 THEN date_diff('second', d.departure_time, a.arrival_time) / 60.0 END AS duration_min
  FROM named_departures d ASOF LEFT JOIN named_arrivals a
    ON d.plate = a.plate AND d.trip_date = a.trip_date AND a.arrival_time >= d.departure_time)
WHERE plate IS NOT NULL AND trip_date IS NOT NULL AND departure_time IS NOT NULL AND arrival_time IS NOT NULL AND duration_min IS NOT NULL""")
BY_QUERY["named_stop_travel_times"] = NAMED_STOP_TRAVEL_TIMES_SQL
BY_QUERY["same_day_travel_times"] = SAME_DAY_TRAVEL_TIMES_SQL

AUDIT_FEED_HEADERS_SQL = """
SELECT file_name, header_line, has_bom, mismatch_at FROM (
  SELECT file_name, header_line, starts_with(header_line, chr(65279)) AS has_bom, bare,
         coalesce(list_min(list_filter(range(1, least(len(names), """ + str(len(FEED_COLUMNS)) + """) + 1),
                                       lambda i: names[i] <> expected[i])),
                  CASE WHEN len(names) <> """ + str(len(FEED_COLUMNS)) + """ THEN least(len(names), """ + str(len(FEED_COLUMNS)) + """) + 1 END
         )::INTEGER AS mismatch_at
  FROM (SELECT *, string_split(bare, ',') AS names, string_split('""" + ",".join(FEED_COLUMNS) + """', ',') AS expected
        FROM (SELECT *, CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) ELSE header_line END AS bare
              FROM feed_files)))
WHERE bare <> '""" + ",".join(FEED_COLUMNS) + """'
"""
VEHICLE_TRACE_SQL = f"""
WITH v AS (SELECT SubRouteID, Direction, PlateNumb FROM gps_pings WHERE DutyStatus = '開始'
           GROUP BY ALL ORDER BY count(*) DESC, SubRouteID, Direction, PlateNumb LIMIT 1),
rs AS (SELECT * FROM ({DEDUP_ROUTE_STOPS_SQL}) WHERE PositionLat IS NOT NULL AND PositionLon IS NOT NULL),
p AS (SELECT row_number() OVER () AS pid, g.* FROM gps_pings g JOIN v
        ON g.SubRouteID = v.SubRouteID AND g.Direction = v.Direction AND g.PlateNumb = v.PlateNumb
      WHERE g.DutyStatus = '開始'),
best AS (
  SELECT p.pid, arg_min(rs.StopNameZh_tw, ({_hav('p.PositionLat', 'p.PositionLon', 'rs.PositionLat', 'rs.PositionLon')}, rs.StopUID)) AS name,
         round(min({_hav('p.PositionLat', 'p.PositionLon', 'rs.PositionLat', 'rs.PositionLon')}), 2) AS d
  FROM p JOIN rs ON rs.SubRouteID = p.SubRouteID
  WHERE p.PositionLat IS NOT NULL AND p.PositionLon IS NOT NULL GROUP BY p.pid)
SELECT (row_number() OVER (ORDER BY CASE WHEN regexp_full_match(p.GPSTime, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\+08:00')
                                    THEN try_strptime(substr(p.GPSTime, 1, 19), '%Y-%m-%dT%H:%M:%S') END NULLS LAST,
                                p.GPSTime, p.PositionLat, p.PositionLon))::INTEGER AS seq,
       p.GPSTime, p.PositionLat, p.PositionLon, b.name AS nearest_stop_name, b.d AS distance_m
FROM p JOIN best b ON b.pid = p.pid WHERE b.d < 100
"""
BY_QUERY["audit_feed_headers"] = AUDIT_FEED_HEADERS_SQL
BY_QUERY["vehicle_trace"] = VEHICLE_TRACE_SQL

PING_DWELL_TIMES_SQL = f"""
WITH stops AS (
  SELECT SubRouteID, StopNameZh_tw, StopUID, PositionLat, PositionLon FROM (
    SELECT *, row_number() OVER (PARTITION BY SubRouteID, StopNameZh_tw ORDER BY StopSequence, StopUID, StopID, PositionLat, PositionLon) AS rn
    FROM route_stops WHERE NOT isnan(PositionLat) AND NOT isnan(PositionLon)) WHERE rn = 1
),
pings AS (
  SELECT *, row_number() OVER w AS n, epoch(time) - epoch(lag(time) OVER w) AS gap FROM (
    SELECT PlateNumb, SubRouteID, ping_time AS time, min((PositionLat, PositionLon)) AS at
    FROM ({PARSE_GPS_PINGS_SQL.replace("FROM gps_pings", "FROM (SELECT *, NULL AS OperatorID, NULL AS RouteID, NULL AS DutyStatus, NULL AS BusStatus, NULL AS Azimuth FROM track_pings)")})
    WHERE ping_time IS NOT NULL AND NOT isnan(PositionLat) AND NOT isnan(PositionLon)
    GROUP BY ALL)
  WINDOW w AS (PARTITION BY PlateNumb, SubRouteID ORDER BY time)
),
near AS (
  SELECT p.*, s.StopUID, s.StopNameZh_tw FROM pings p JOIN stops s ON s.SubRouteID = p.SubRouteID
  WHERE {_hav("p.at[1]", "p.at[2]", "s.PositionLat", "s.PositionLon")} < 100
),
begun AS (
  SELECT *, CASE WHEN n = lag(n) OVER w + 1 AND gap <= 300 THEN 0 ELSE 1 END AS begins FROM near
  WINDOW w AS (PARTITION BY PlateNumb, SubRouteID, StopUID, StopNameZh_tw ORDER BY n)
),
visits AS (
  SELECT *, sum(begins) OVER (PARTITION BY PlateNumb, SubRouteID, StopUID, StopNameZh_tw ORDER BY n) AS visit FROM begun
)
SELECT PlateNumb, SubRouteID, StopUID, StopNameZh_tw, min(time) AS arrived_at, max(time) AS left_at, count(*) AS n_pings,
       CAST(epoch(max(time)) - epoch(min(time)) AS BIGINT) AS dwell_seconds
FROM visits GROUP BY PlateNumb, SubRouteID, StopUID, StopNameZh_tw, visit
"""
BY_QUERY["ping_dwell_times"] = PING_DWELL_TIMES_SQL
