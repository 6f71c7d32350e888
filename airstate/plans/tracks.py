"""Track, proximity and model jobs over the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import models, proximity, tracks
from airstate.plans.rows import cleaned_rows, raw_rows
from airstate.session import run_dir, shared_dir
from airstate.sinks.positions import upsert_latest_positions
from airstate.sinks.versions import read_version
from airstate.plans.sqlparts import SNAPSHOT_EPOCH, VALID_POSITION, haversine

POSITION_COLUMNS = [
    "callsign", "origin_country", "longitude", "latitude", "baro_altitude", "velocity", "true_track", "on_ground",
]


def aircraft_distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.distance_flown(raw_rows(spark, data_dir))


def aircraft_track_segments(spark: SparkSession, data_dir: str, gap: int = 3600) -> DataFrame:
    return tracks.track_segments(raw_rows(spark, data_dir), gap)


def implausible_position_jumps(spark: SparkSession, data_dir: str, max_kmh: float = 1500.0) -> DataFrame:
    return tracks.position_jumps(raw_rows(spark, data_dir), max_kmh)


def callsign_changes(spark: SparkSession, data_dir: str, gap: int = 3600) -> DataFrame:
    """Aircraft whose callsign changes in flight, a sign of shared or misread addresses."""
    return tracks.callsign_changes(raw_rows(spark, data_dir), gap)


def takeoff_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.ground_transitions(raw_rows(spark, data_dir))


def aircraft_latest_position(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the newest valid position of every aircraft into a current-position table."""
    path = table or f"{run_dir(spark, 'aircraft_latest_position')}/current"
    upsert_latest_positions(spark, raw_rows(spark, data_dir), path)
    return read_version(spark, path).select("icao24", "snapshot_id", "state_pos", *POSITION_COLUMNS)


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.close_pairs(raw_rows(spark, data_dir))


def proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return proximity.connected_clusters(proximity.close_pairs(raw_rows(spark, data_dir)))


def ground_state_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return models.ground_state_classifier(raw_rows(spark, data_dir))


def airspace_density_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    return models.airspace_hot_spots(cleaned_rows(spark, data_dir), k)



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): whole-track windows and a brute-force self-join, stating the
# results that the bounded-group Spark plans above compute.

_VALID_TRACK = f"""
WITH d AS (SELECT DISTINCT icao24, snapshot_id, state_pos, longitude, latitude FROM state_vectors
           WHERE {VALID_POSITION}),
l AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
             lag(snapshot_id) OVER w AS psnap
      FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_id, state_pos))"""

AIRCRAFT_DISTANCE_FLOWN_SQL = f"""{_VALID_TRACK}
SELECT icao24, count(*) AS positions,
       sum(CASE WHEN plat IS NULL THEN 0.0 ELSE {haversine('plat', 'plon', 'latitude', 'longitude')} END)
           AS distance_km
FROM l GROUP BY icao24"""

IMPLAUSIBLE_POSITION_JUMPS_SQL = f"""{_VALID_TRACK},
j AS (SELECT icao24, snapshot_id, state_pos, psnap AS prev_snapshot_id,
             {haversine('plat', 'plon', 'latitude', 'longitude')} AS distance_km,
             {SNAPSHOT_EPOCH} - epoch(strptime(psnap, '%Y%m%d_%H%M%S')) AS elapsed
      FROM l WHERE psnap IS NOT NULL)
SELECT icao24, snapshot_id, state_pos, prev_snapshot_id, distance_km, distance_km / (elapsed / 3600.0) AS implied_kmh
FROM j WHERE elapsed > 0 AND distance_km / (elapsed / 3600.0) > 1500"""

TAKEOFF_LANDING_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT icao24, snapshot_id, state_pos, on_ground FROM state_vectors WHERE on_ground IS NOT NULL),
l AS (SELECT *, lag(on_ground) OVER w AS pg, lag(snapshot_id) OVER w AS psnap
      FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_id, state_pos))
SELECT icao24, snapshot_id, state_pos, psnap AS prev_snapshot_id,
       CASE WHEN pg AND NOT on_ground THEN 'takeoff' ELSE 'landing' END AS event
FROM l WHERE pg IS NOT NULL AND pg <> on_ground"""

AIRCRAFT_TRACK_SEGMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT icao24, snapshot_id, state_pos, longitude, latitude,
                  coalesce({VALID_POSITION}, false) AS valid FROM state_vectors),
l AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(valid) OVER w AS pvalid,
             {SNAPSHOT_EPOCH} - epoch(strptime(lag(snapshot_id) OVER w, '%Y%m%d_%H%M%S')) AS elapsed
      FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_id, state_pos)),
s AS (SELECT *, (elapsed IS NULL OR elapsed > 3600) AS start FROM l),
n AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY icao24 ORDER BY snapshot_id, state_pos
                                                  ROWS UNBOUNDED PRECEDING) AS segment_no FROM s)
SELECT icao24, CAST(segment_no AS INTEGER) AS segment_no, min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id, count(*) AS states,
       sum(CASE WHEN NOT start AND valid AND pvalid THEN {haversine('plat', 'plon', 'latitude', 'longitude')}
                ELSE 0.0 END) AS distance_km
FROM n GROUP BY icao24, segment_no"""

CALLSIGN_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT icao24, snapshot_id, state_pos, trim(callsign) AS callsign FROM state_vectors),
l AS (SELECT *, {SNAPSHOT_EPOCH} - epoch(strptime(lag(snapshot_id) OVER w, '%Y%m%d_%H%M%S')) AS elapsed
      FROM d WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_id, state_pos)),
n AS (SELECT *, sum(CAST(elapsed IS NULL OR elapsed > 3600 AS INTEGER))
                OVER (PARTITION BY icao24 ORDER BY snapshot_id, state_pos ROWS UNBOUNDED PRECEDING) AS segment_no FROM l),
c AS (SELECT icao24, snapshot_id, state_pos, callsign, lag(snapshot_id) OVER w AS prev_snapshot_id,
             lag(callsign) OVER w AS prev_callsign
      FROM n WHERE callsign <> '' WINDOW w AS (PARTITION BY icao24, segment_no ORDER BY snapshot_id, state_pos))
SELECT * FROM c WHERE prev_callsign <> callsign"""

AIRCRAFT_LATEST_POSITION_SQL = f"""
SELECT icao24, snapshot_id, state_pos, callsign, origin_country, longitude, latitude, baro_altitude, velocity,
       true_track, on_ground
FROM state_vectors WHERE {VALID_POSITION}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_id DESC, state_pos DESC) = 1"""

PROXIMITY_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT snapshot_id, state_pos, icao24, latitude, longitude, baro_altitude FROM state_vectors
           WHERE on_ground = false AND baro_altitude IS NOT NULL AND {VALID_POSITION}),
p AS (SELECT a.snapshot_id, a.state_pos AS pos_a, b.state_pos AS pos_b, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
             {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
             abs(a.baro_altitude - b.baro_altitude) AS height_diff_m
      FROM e a JOIN e b ON a.snapshot_id = b.snapshot_id AND a.state_pos < b.state_pos
                       AND abs(a.latitude - b.latitude) < 0.1)
SELECT * FROM p WHERE distance_km < 9.26 AND height_diff_m < 304.8"""
