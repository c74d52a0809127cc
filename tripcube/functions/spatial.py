"""Great-circle distance and grid-cell arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcube.config import EARTH_RADIUS_M


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere; the haversine term is capped at 1."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.sin(F.radians(lat2 - lat1) / 2.0)
    half_dlambda = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = half_dphi * half_dphi + F.cos(phi1) * F.cos(phi2) * half_dlambda * half_dlambda
    a = F.least(a, F.lit(1.0))
    return F.lit(EARTH_RADIUS_M) * (F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a)))


def bin_index(x: Column, origin: Column | float, size: Column | float) -> Column:
    """floor((x - origin) / size); 0 on an axis of zero width."""
    origin = origin if isinstance(origin, Column) else F.lit(float(origin))
    size = size if isinstance(size, Column) else F.lit(float(size))
    return F.when(size == 0, F.lit(0).cast("bigint")).otherwise(F.floor((x - origin) / size))


def clamp_bin(b: Column, nbins: Column | int) -> Column:
    """Moves the far-edge index nbins into the last cell."""
    nbins = nbins if isinstance(nbins, Column) else F.lit(int(nbins))
    return F.least(b, nbins - 1).cast("bigint")


def cell_centre(b: Column, origin: Column | float, size: Column | float) -> Column:
    """(origin + size / 2) + size * bin, in that order of operations."""
    origin = origin if isinstance(origin, Column) else F.lit(float(origin))
    size = size if isinstance(size, Column) else F.lit(float(size))
    return (origin + size / 2.0) + size * b
