"""Row-level jobs over the raw table: filters, derived columns, selection and de-duplication.

Each function takes ``(spark, data_dir)``, reads ``state_vectors`` from that folder and
returns a DataFrame; none triggers an action unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import cleaning, snapshots, traffic
from airstate.operators.analytics import mean_altitude_by_snapshot
from airstate.sources.tables import read_state_vectors
from airstate.plans.sqlparts import CLEAN_WHERE, VELOCITY_KMH


def require_position_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have a callsign and both coordinates, unchanged."""
    return cleaning.require_position_callsign(read_state_vectors(spark, data_dir))


def velocity_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``velocity_kmh`` appended."""
    return cleaning.with_velocity_kmh(read_state_vectors(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with usable coordinates and a country, unchanged."""
    return cleaning.drop_incomplete(read_state_vectors(spark, data_dir))


def mean_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean barometric altitude per snapshot, after the callsign/position filter only."""
    return mean_altitude_by_snapshot(cleaning.require_position_callsign(read_state_vectors(spark, data_dir)))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest snapshot; raises when the table is empty."""
    return snapshots.latest_snapshot(read_state_vectors(spark, data_dir))


def snapshot_row_cap(spark: SparkSession, data_dir: str, limit: int | None = 200) -> DataFrame:
    """The first ``limit`` states of every snapshot."""
    return snapshots.snapshot_row_cap(read_state_vectors(spark, data_dir), limit)


def raw_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (snapshot_id, state_pos)."""
    return snapshots.drop_repeated_states(read_state_vectors(spark, data_dir))


def state_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, position and contact instants with the age of each position fix."""
    return traffic.state_time_parse(read_state_vectors(spark, data_dir))


def emergency_squawk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """States squawking 7500, 7600 or 7700."""
    return traffic.emergency_squawk_events(read_state_vectors(spark, data_dir))


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows of the history."""
    return cleaning.clean(read_state_vectors(spark, data_dir))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_state_vectors(spark, data_dir)



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the queries above return.

REQUIRE_POSITION_CALLSIGN_SQL = """
SELECT * FROM state_vectors WHERE callsign IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"""

VELOCITY_KMH_SQL = f"SELECT *, {VELOCITY_KMH} AS velocity_kmh FROM state_vectors"

DROP_INCOMPLETE_SQL = """
SELECT * FROM state_vectors
WHERE longitude IS NOT NULL AND NOT isnan(longitude) AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND origin_country IS NOT NULL"""

MEAN_ALTITUDE_SQL = """
SELECT snapshot_id, avg(CASE WHEN NOT isnan(baro_altitude) THEN baro_altitude END) AS mean_baro_altitude
FROM state_vectors WHERE callsign IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY snapshot_id"""

LATEST_SNAPSHOT_SQL = "SELECT * FROM state_vectors WHERE snapshot_id = (SELECT max(snapshot_id) FROM state_vectors)"

SNAPSHOT_ROW_CAP_SQL = "SELECT * FROM state_vectors WHERE state_pos < 200"

RAW_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM state_vectors"

EMERGENCY_SQUAWK_EVENTS_SQL = """
SELECT DISTINCT snapshot_id, state_pos, icao24, callsign, origin_country, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                   ELSE 'emergency' END AS meaning
FROM state_vectors WHERE squawk IN ('7500', '7600', '7700')"""

FLIGHTS_SQL_VIEW_SQL = f"""
WITH c AS (SELECT *, {VELOCITY_KMH} AS velocity_kmh FROM state_vectors WHERE {CLEAN_WHERE})
SELECT * FROM c WHERE snapshot_id = (SELECT max(snapshot_id) FROM c)"""
