"""Row-level predicates and derived values over state-vector columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstate.schema import EARTH_RADIUS_KM

KMH_PER_MS = 3.6


def velocity_kmh(velocity: Column | str = "velocity") -> Column:
    """Ground speed in km/h: m/s times 3.6, rounded half away from zero to 2 places.

    Spark rounds the shortest decimal form of the double, so 1.005 gives 1.01. Null stays null.
    """
    v = F.col(velocity) if isinstance(velocity, str) else velocity
    return F.round(v * F.lit(KMH_PER_MS), 2)


def not_nan(c: Column) -> Column:
    """True when ``c`` is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def callsign_and_position_present() -> Column:
    """First cleaning step: callsign, longitude and latitude are all not null.

    Plain null tests, so they reach the Parquet scan as pushed filters. Blank callsigns and NaN pass.
    """
    return F.col("callsign").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()


def complete_position_and_country() -> Column:
    """Second cleaning step: coordinates neither null nor NaN and a non-null country."""
    return not_nan(F.col("longitude")) & not_nan(F.col("latitude")) & F.col("origin_country").isNotNull()


def cleaned_predicate() -> Column:
    """True for a row that survives both cleaning steps."""
    return callsign_and_position_present() & complete_position_and_country()


def valid_position(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Coordinates present, not NaN and inside the WGS-84 ranges."""
    lo, la = F.col(lon), F.col(lat)
    return not_nan(lo) & not_nan(la) & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() guards asin against a rounding overshoot above 1.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def unit_vector_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in km of a point on the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
