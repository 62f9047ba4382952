"""Nearest-stop assignment for GPS pings.

Points are placed on the unit sphere; the shortest chord is the shortest
great-circle arc, reported as 2R·asin(chord / 2).

*Whole catalogue* (``nearest_stop``): the area of the stops is cut into cells
that split in sixteen where many stops could be the nearest, and stay large where few
can. A cell with centre ``c`` and radius ``r`` lists every stop that can be the
nearest of a point in it: those within ``2 r`` more than the distance from ``c``
to its nearest stop. So one lookup settles a ping, exactly. A ping asks for its cell at
each depth, and only one of them exists; the cells are broadcast, so pings are
never shuffled. Pings outside the area are compared with all stops.

*Own route* (``nearest_route_stop``): each route has few stops, so one
candidate array per route is broadcast and joined on the route id.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from math import radians, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.geo import chord_to_arc_m, unit_xyz
from ridetime.functions.timeparse import feed_wall_clock
from ridetime.sources.tables import checkpoint_root, write_table

# Largest lookup sent whole to every executor, and what a candidate takes in it.
MAX_BROADCAST_BYTES = 64_000_000
CANDIDATE_BYTES = 48
# Cells with more candidates split, down to this depth.
MOST_CANDIDATES = 40
DEEPEST = 6
# Degrees around the outermost stops that still belong to the area.
MARGIN = 0.1


def _with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_xyz(lat, lon)
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _area(stops: DataFrame) -> tuple[float, float, float] | None:
    """South-western corner and side, in degrees, of a square around all stops; None without stops."""
    lat0, lat1, lon0, lon1 = stops.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    return None if lat0 is None else (lat0 - MARGIN, lon0 - MARGIN, max(lat1 - lat0, lon1 - lon0) + 2 * MARGIN)


def _once(df: DataFrame, value, name: str) -> DataFrame:
    """Adds a column that is computed once a row; a plain one would be computed again for each element of a later array function."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def stop_cells(stops: DataFrame, area: tuple[float, float, float]) -> DataFrame:
    """``(cell, cands)``: the cells of ``area`` with their candidates, and a cell of depth -1 with all ``stops(stop_id, lat, lon)``."""
    south, west, side = area
    every = _with_xyz(stops, "lat", "lon").select(F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"), F.col("_z").alias("z"), "stop_id").alias("s"))
    root = every.agg(F.collect_list("s").alias("cands"))
    cells = root.withColumn("cell", F.struct(F.lit(0).alias("depth"), F.lit(0).alias("i"), F.lit(0).alias("j")))
    for depth in range(1, DEEPEST + 1):
        i, j = F.col("cell.i") * 4, F.col("cell.j") * 4
        parts = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.struct(
            F.lit(depth).alias("depth"), (i + F.shiftright(k, 2)).alias("i"), (j + k.bitwiseAND(3)).alias("j")))
        split = (F.col("cell.depth") == depth - 1) & (F.size("cands") > MOST_CANDIDATES)
        cells = cells.select("cands", F.explode(F.when(split, parts).otherwise(F.array("cell"))).alias("cell"))
        if depth < 3:  # The first levels have few rows, and each has many candidates.
            cells = cells.repartition("cell")
        width = side / 4**depth
        x, y, z = unit_xyz(F.lit(south) + (F.col("cell.i") + 0.5) * width, F.lit(west) + (F.col("cell.j") + 0.5) * width)
        # Half the diagonal bounds the arc, hence the chord, from the centre to any point of the cell.
        reach = 2 * radians(width) * sqrt(0.5) + 1e-9
        cells = _once(cells, F.struct(x.alias("_x"), y.alias("_y"), z.alias("_z")), "centre").select("cell", "cands", "centre.*")
        measured = _once(cells, F.transform("cands", lambda s: F.struct(_chord(s).alias("chord"), s.alias("s"))), "far")
        near = F.filter("far", lambda f: f.chord <= F.col("_least") + reach).getField("s")
        cells = _once(measured, F.array_min("far.chord"), "_least").select("cell", F.when(F.col("cell.depth") == depth, near).otherwise(F.col("cands")).alias("cands"))
    outside = root.select(F.struct(F.lit(-1).alias("depth"), F.lit(0).alias("i"), F.lit(0).alias("j")).alias("cell"), "cands")
    return cells.union(outside)


def _own_cells(area: tuple[float, float, float]):
    """The cell of a ping at each depth; outside the area the one with all stops."""
    south, west, side = area
    up, right = (F.col("PositionLat") - south) / side, (F.col("PositionLon") - west) / side
    inside = (up >= 0) & (up < 1) & (right >= 0) & (right < 1)

    def cell(depth: int, i, j):
        return F.struct(F.lit(depth).alias("depth"), i.cast("int").alias("i"), j.cast("int").alias("j"))

    own = F.array(*(cell(d, F.floor(up * 4**d), F.floor(right * 4**d)) for d in range(DEEPEST + 1)))
    return F.when(inside, own).otherwise(F.array(cell(-1, F.lit(0), F.lit(0))))


def _chord(s):
    x, y, z = s["x"] - F.col("_x"), s["y"] - F.col("_y"), s["z"] - F.col("_z")
    return F.sqrt(x * x + y * y + z * z)


def _best(cands: str):
    """array_min over (chord, stop_id): nearest candidate, ties to the lowest stop id."""
    return F.array_min(
        F.transform(
            F.col(cands),
            lambda s: F.struct(
                _chord(s).alias("chord"),
                s["stop_id"].alias("stop_id"),
            ),
        )
    )


def _located():
    """True for rows with both coordinates; a NaN is as good as none."""
    lat, lon = F.col("PositionLat"), F.col("PositionLon")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


@dataclass(frozen=True)
class StopLookup:
    """The stops of a catalogue, ready to be asked for the nearest one: build it once for any number of ``nearest_stop`` calls."""

    area: tuple[float, float, float] | None
    names: DataFrame
    cells: DataFrame | None = None


def stop_lookup(catalogue: DataFrame) -> StopLookup:
    """Stores the cells of all stops with coordinates. Cells and names are broadcast below ``MAX_BROADCAST_BYTES``, else joined by a shuffle."""
    spark = catalogue.sparkSession
    stops = catalogue.filter("has_coords").select("stop_id", "lat", "lon")
    names = catalogue.select(F.col("stop_id").alias("_sid"), F.col("name_zh").alias("nearest_stop_name"), F.col("stop_uid").alias("nearest_stop_uid"))
    area = _area(stops)
    if area is None:
        return StopLookup(None, names)
    path = f"{checkpoint_root(spark)}/stop-cells-{uuid.uuid4().hex}"
    write_table(stop_cells(stops, area), path)
    cells = spark.read.parquet(path)
    broadcast = cells.agg(F.sum(F.size("cands"))).first()[0] * CANDIDATE_BYTES <= MAX_BROADCAST_BYTES
    cells, names = (F.broadcast(t) if broadcast else t for t in (cells, names))
    return StopLookup(area, names, cells)


def nearest_stop(pings: DataFrame, stops: DataFrame | StopLookup) -> DataFrame:
    """Every ping with its exact nearest stop (name, uid, metres to 2 decimals) of a catalogue or its lookup.

    Pings without both coordinates (null or NaN) keep nulls, as do all if no stop
    has coordinates. Repeated pings are kept.
    """
    lookup = stops if isinstance(stops, StopLookup) else stop_lookup(stops)
    if lookup.area is None:
        return pings.join(lookup.names.limit(0).drop("_sid"), F.lit(False), "left").withColumn("distance_m", F.lit(None).cast("double"))
    own = F.when(_located(), _own_cells(lookup.area))
    # A ping without coordinates asks for no cell; every other one finds exactly one.
    asked = _with_xyz(pings, "PositionLat", "PositionLon").withColumn("_own", own)
    found = asked.filter("_own IS NOT NULL").withColumn("cell", F.explode("_own")).join(lookup.cells, "cell").withColumn("_hit", _best("cands"))
    found = found.join(lookup.names, F.col("_hit.stop_id") == F.col("_sid"))
    found = found.select(*pings.columns, "nearest_stop_name", "nearest_stop_uid", F.round(chord_to_arc_m(F.col("_hit.chord")), 2).alias("distance_m"))
    nowhere = pings.filter(~_located())
    return found.unionByName(nowhere, allowMissingColumns=True)


def route_candidates(route_stops_dedup: DataFrame) -> DataFrame:
    """One candidate array per sub-route from the deduplicated route-stop catalogue (with coordinates)."""
    rs = route_stops_dedup.filter(F.col("PositionLat").isNotNull() & F.col("PositionLon").isNotNull())
    rs = _with_xyz(rs, "PositionLat", "PositionLon")
    return rs.groupBy(F.col("SubRouteID").alias("_route")).agg(
        F.collect_list(F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"), F.col("_z").alias("z"),
                                F.col("StopUID").alias("uid"), F.col("StopNameZh_tw").alias("name"))).alias("_cands")
    )


def nearest_route_stop(pings: DataFrame, route_stops_dedup: DataFrame) -> DataFrame:
    """Every ping with the nearest stop on its own sub-route (ties to the lowest StopUID); nulls when none.

    The per-route candidate arrays are broadcast when the route-stop catalogue
    takes under ``MAX_BROADCAST_BYTES``, else joined by a shuffle on the route.
    """
    cands = route_candidates(route_stops_dedup)
    if 2 * CANDIDATE_BYTES * route_stops_dedup.count() <= MAX_BROADCAST_BYTES:
        cands = F.broadcast(cands)
    p = _with_xyz(pings, "PositionLat", "PositionLon")
    p = p.join(cands, F.col("SubRouteID") == F.col("_route"), "left")
    best = F.array_min(
        F.transform(
            F.col("_cands"),
            lambda s: F.struct(
                F.sqrt(F.pow(s["x"] - F.col("_x"), 2) + F.pow(s["y"] - F.col("_y"), 2) + F.pow(s["z"] - F.col("_z"), 2)).alias("chord"),
                s["uid"].alias("uid"), s["name"].alias("name"),
            ),
        )
    )
    p = p.withColumn("_b", F.when(_located(), best))
    return p.withColumn("nearest_stop_name", F.col("_b.name")).withColumn("nearest_stop_uid", F.col("_b.uid")).withColumn(
        "distance_m", F.round(chord_to_arc_m(F.col("_b.chord")), 2)
    ).drop("_x", "_y", "_z", "_route", "_cands", "_b")


def vehicle_trace(pings: DataFrame, route_stops_dedup: DataFrame, route: str, direction: str, plate: str,
                  duty_status: str = "開始", max_m: float | None = 100.0) -> DataFrame:
    """One vehicle's duty pings on a route and direction near its stops, numbered in time order.

    The filters are applied before matching, so the numbered set is one
    vehicle's trace.
    """
    p = pings.filter(
        (F.col("SubRouteID") == route) & (F.col("Direction") == direction) & (F.col("PlateNumb") == plate)
        & (F.col("DutyStatus") == duty_status)
    )
    m = nearest_route_stop(p, route_stops_dedup)
    if max_m is not None:
        m = m.filter(F.col("distance_m") < F.lit(max_m))
    m = m.withColumn("_pt", feed_wall_clock("GPSTime"))
    w = Window.orderBy(F.col("_pt").asc_nulls_last(), "GPSTime", "PositionLat", "PositionLon")
    return m.select(F.row_number().over(w).cast("int").alias("seq"), "GPSTime", "PositionLat", "PositionLon",
                    "nearest_stop_name", "distance_m")
