"""Spatial helpers: the 0.1-degree grid, region boxes and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyrolake.functions._util import as_col

EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of latitude on the sphere above.
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def valid_coordinates(lat="latitude", lon="longitude") -> Column:
    """True for non-NULL coordinates inside -90..90 and -180..180."""
    la, lo = as_col(lat), as_col(lon)
    return la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)


def grid_cell(coordinate) -> Column:
    """Index of the 0.1-degree cell holding a coordinate.

    The coordinate is first fixed to 1e-5 degree units, so -11.83 lies in cell
    -119 and 0.05 in cell 0 regardless of binary rounding.
    """
    units = F.round(as_col(coordinate) * F.lit(100000.0)).cast("long")
    return F.floor(units / F.lit(10000)).cast("int")


def in_box(lat, lon, min_lat, max_lat, min_lon, max_lon) -> Column:
    """Inclusive bounding-box test.

    A box with ``min_lon > max_lon`` crosses the antimeridian; a box with
    ``min_lat > max_lat`` holds nothing.  NULL coordinates are in no box.
    """
    la, lo = as_col(lat), as_col(lon)
    a, b, c, d = as_col(min_lat), as_col(max_lat), as_col(min_lon), as_col(max_lon)
    lat_ok = (la >= a) & (la <= b)
    lon_ok = F.when(c <= d, (lo >= c) & (lo <= d)).otherwise((lo >= c) | (lo <= d))
    return F.coalesce(lat_ok & lon_ok, F.lit(False))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dp = F.radians(as_col(lat2) - as_col(lat1))
    dl = F.radians(as_col(lon2) - as_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
