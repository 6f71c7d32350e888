"""Current-position table: the newest valid position of every aircraft, upserted.

An upsert unions the table's rows with the newest valid position of each aircraft in the
incoming rows and keeps, per icao24, the row with the greatest (snapshot_id, state_pos).
That merge is commutative and idempotent: applying snapshots one at a time in any order,
or applying the same rows twice, gives the same table, and an older state never replaces
a newer one. Each upsert writes a new version of the table beside the last, so a run that
stops halfway loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators.tracks import latest_positions
from airstate.sinks.versions import read_version, write_version

CURRENT_COLUMNS = [
    "snapshot_id", "state_pos", "callsign", "origin_country", "longitude", "latitude",
    "baro_altitude", "velocity", "true_track", "on_ground",
]


def merge_positions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Newest row per icao24 over the current table and the incoming candidates."""
    cand = latest_positions(incoming, CURRENT_COLUMNS[2:])
    both = cand if current is None else current.select(*cand.columns).unionByName(cand)
    order = F.struct("snapshot_id", "state_pos")
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS])
    return both.groupBy("icao24").agg(F.max_by(row, order).alias("r")).select("icao24", "r.*")


def upsert_latest_positions(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Upsert the newest valid positions of ``incoming`` into the table at ``path``."""
    write_version(merge_positions(read_version(spark, path), incoming), path)
