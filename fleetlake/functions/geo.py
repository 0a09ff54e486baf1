"""Geographic expressions on latitude / longitude columns (degrees)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

# The service area of the city network: positions outside it are not plausible.
AREA_LAT = (-24.1, -23.2)
AREA_LON = (-47.2, -46.1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def has_position(lat, lon) -> Column:
    """Both coordinates present and not the (0, 0) placeholder the feed sends for no fix."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def in_service_area(lat, lon) -> Column:
    lat, lon = _col(lat), _col(lon)
    return lat.between(*AREA_LAT) & lon.between(*AREA_LON)


def grid_cell(coord, size_deg: float = 0.01) -> Column:
    """Index of the grid cell of `size_deg` degrees holding `coord` (floor division)."""
    return F.floor(_col(coord) / F.lit(size_deg)).cast("bigint")
