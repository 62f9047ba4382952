"""Great-circle geometry as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.schemas import EARTH_RADIUS_M


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two WGS84 points (degrees)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() skips nulls, so guard them: a missing coordinate gives a null distance.
    return F.when(a.isNotNull(), F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude/longitude in degrees."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_to_arc_m(chord: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Arc length in metres of a chord measured on the unit sphere."""
    return F.when(chord.isNotNull(), F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), chord / 2)))
