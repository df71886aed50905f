"""Spherical geometry on longitude/latitude columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere.  The straight-line (chord) distance between
    two such points grows with their great-circle distance, so nearest by
    chord is nearest on the sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def grid_cell(c: Column) -> Column:
    """One-degree map cell index of a coordinate; null beyond the range of an integer."""
    return F.floor(c.cast("double")).try_cast("int")
