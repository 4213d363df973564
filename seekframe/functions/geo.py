"""Great-circle radius filters on (lon, lat) points in degrees.

Distances are measured on a sphere of radius ``EARTH_RADIUS_M``.  The filter
first keeps a latitude band (and, away from the poles, a longitude band) that
is a superset of the circle; those bare-column range predicates reach the
Parquet scan and prune row groups.  The exact haversine test runs only on the
rows that survive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres.
EARTH_RADIUS_M = 6_371_008.8
# Metres per distance unit.
UNITS = {"m": 1.0, "km": 1000.0, "mi": 1609.344, "ft": 0.3048}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon: Column | str, lat: Column | str, lon0: float, lat0: float) -> Column:
    """Great-circle distance in metres from ``(lon0, lat0)``."""
    phi1 = F.radians(_col(lat))
    phi0 = math.radians(lat0)
    dphi = phi1 - F.lit(phi0)
    dlmb = F.radians(_col(lon)) - F.lit(math.radians(lon0))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.lit(math.cos(phi0)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def within_radius(lon: Column | str, lat: Column | str, lon0: float, lat0: float, radius: float, unit: str = "m") -> Column:
    """Point lies within ``radius`` (inclusive); NULL coordinates never match."""
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {sorted(UNITS)}")
    r_m = float(radius) * UNITS[unit]
    dlat = math.degrees(r_m / EARTH_RADIUS_M) * 1.000001 + 1e-9
    band = _col(lat).between(lat0 - dlat, lat0 + dlat) & _col(lon).isNotNull()
    cos_edge = math.cos(math.radians(min(89.0, abs(lat0) + dlat)))
    if abs(lat0) + dlat < 89.0 and r_m / EARTH_RADIUS_M < math.pi / 4:
        dlon = math.degrees(math.asin(min(1.0, math.sin(r_m / EARTH_RADIUS_M) / max(cos_edge, 1e-12)))) * 1.000001 + 1e-9
        if lon0 - dlon >= -180 and lon0 + dlon <= 180:
            band = band & _col(lon).between(lon0 - dlon, lon0 + dlon)
    return band & (haversine_m(lon, lat, lon0, lat0) <= F.lit(r_m))


def distance_m(lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str) -> Column:
    """Great-circle distance in metres between two points given as columns."""
    phi_a, phi_b = F.radians(_col(lat_a)), F.radians(_col(lat_b))
    dlmb = F.radians(_col(lon_a)) - F.radians(_col(lon_b))
    a = F.pow(F.sin((phi_a - phi_b) / 2), 2) + F.cos(phi_a) * F.cos(phi_b) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def straight_m(ground_m: Column) -> Column:
    """The straight line between two points that are so far apart over the ground."""
    # least() skips a NULL
    angle = F.when(ground_m.isNotNull(), F.least(ground_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2)))
    return F.lit(2 * EARTH_RADIUS_M) * F.sin(angle)


def position(lon: Column | str, lat: Column | str) -> list[Column]:
    """The point's x, y and z in metres from the Earth's centre.

    The straight line between two points is never longer than the way over
    the ground, and has no seam at the date line or the poles."""
    lmb, phi = F.radians(_col(lon)), F.radians(_col(lat))
    r = F.lit(EARTH_RADIUS_M)
    return [r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)]
