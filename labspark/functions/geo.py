"""Great-circle distance for the service-radius check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    The ``asin`` argument is capped at 1 against rounding; any NULL input gives NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    # ``least`` would skip a NULL and answer 1, so cap with ``when`` to keep NULL as NULL.
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(capped)


def to_degrees(c: Column) -> Column:
    """Read a coordinate that may arrive as text; unparseable values become NULL."""
    return c.cast("string").try_cast("double")
