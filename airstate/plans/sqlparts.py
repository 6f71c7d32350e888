"""Fragments of the DuckDB expected-result SQL that tests run against the same tables.

The expected-result SQL states results directly (plain windows, self-joins), as an independent
check of the Spark plans. DuckDB rounds a DOUBLE differently from Spark, so rounding goes
through the shortest decimal text of the value, which is what Spark rounds.
"""

from __future__ import annotations


def round_half_up(expr: str, places: int) -> str:
    """Round the shortest decimal form of a DOUBLE half away from zero (Spark's ``round``)."""
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN ({expr}) "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), {places}) AS DOUBLE) END)"
    )


VELOCITY_KMH = round_half_up("velocity * 3.6", 2)

CLEAN_WHERE = (
    "callsign IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL "
    "AND NOT isnan(longitude) AND NOT isnan(latitude) AND origin_country IS NOT NULL"
)

# Cleaned rows of the whole history as a CTE named ``c``.
CLEANED = f"WITH c AS (SELECT *, {VELOCITY_KMH} AS velocity_kmh FROM state_vectors WHERE {CLEAN_WHERE})"

VALID_POSITION = (
    "longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude) "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

SNAPSHOT_EPOCH = "epoch(strptime(snapshot_id, '%Y%m%d_%H%M%S'))"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 6371.0088 * asin(sqrt(least({a}, 1.0))))"


def rounded_mean(expr: str, places: int) -> str:
    """Mean rounded half away from zero, in exact integer arithmetic on values scaled by 1e8."""
    scale = 10**8
    step = 10 ** (8 - places)
    s = f"sum(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)) * {scale}) AS HUGEINT))"
    n = f"count({expr})"
    q = f"((2 * abs({s}) + {n} * {step}) // (2 * {n} * {step}))"
    return (
        f"(CASE WHEN bool_or(isnan({expr})) THEN 'NaN'::DOUBLE WHEN {n} = 0 THEN NULL "
        f"ELSE sign({s}) * {q} / {10 ** places}.0 END)"
    )
