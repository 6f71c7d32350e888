"""Streaming traffic counts and current positions over landed payloads.

Both jobs apply each micro-batch with ``foreachBatch`` and idempotent writes, so a
replayed batch after a failure or restart changes nothing:

* hourly counts: each batch writes its own partial counts under ``batch_id=<n>`` (dynamic
  overwrite) and the result is their sum. A payload counts only when it lands at most
  ``lateness`` after the end of its UTC hour, and only the first landing of a given
  ``time`` counts; first landings already counted by earlier batches are kept in a
  ``seen`` table by hour and batch, of which a batch reads only the hours it holds.
* current positions: each batch's newest valid position per aircraft is merged into the
  current-position table by (time, state_pos, payload_id), a commutative, idempotent
  merge, so a late payload never overwrites newer data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.columns import cleaned_predicate
from airstate.operators.ingest import decoded_states
from airstate.session import hadoop_fs
from airstate.sinks.tables import write_batch
from airstate.sinks.versions import delete_folder, read_version, write_version
from airstate.sources import payloads as P

HOUR = 3600
# Declared, since a batch without a countable payload leaves a folder without files.
SEEN = "time_epoch bigint, payload_id bigint, hour bigint, batch_id int"
POSITIONS = """icao24 string, snapshot_id string, state_pos int, payload_id bigint, longitude double, latitude double,
    baro_altitude double, velocity double, on_ground boolean"""
COUNTS = "window_start timestamp, origin_country string, states bigint, batch_id int"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


class HourlyTrafficBatch:
    def __init__(self, counts_path: str, seen_path: str, lateness_s: int = 2 * HOUR):
        self.counts_path = counts_path
        self.seen_path = seen_path
        self.lateness_s = lateness_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        c = P.classify(batch)
        window_start = F.floor(F.col("time_epoch") / HOUR) * HOUR
        on_time = F.unix_micros("landed_at") <= (window_start + HOUR + self.lateness_s) * F.lit(1_000_000)
        cand = c.where((F.col("outcome") == "accepted") & F.col("time_epoch").isNotNull() & on_time)
        # Every body is parsed once, here; all that follows works on these counts. A payload
        # without a clean state keeps its rows, since it can still be the first of its time.
        per_payload = (
            decoded_states(cand)
            .groupBy(window_start.alias("hour"), "time_epoch", "landed_at", "payload_id", "origin_country")
            .agg(F.count_if(cleaned_predicate()).alias("states"))
            .checkpoint()
        )
        first = per_payload.groupBy("hour", "time_epoch").agg(F.min(F.struct("landed_at", "payload_id")).alias("m")).select(
            "hour", "time_epoch", F.col("m.payload_id").alias("payload_id")
        )
        if _exists(spark, self.seen_path):
            seen = spark.read.schema(SEEN).parquet(self.seen_path).where(F.col("batch_id") < F.lit(int(batch_id)))
            since, until = per_payload.agg(F.min("hour"), F.max("hour")).first()
            seen = seen.where(F.col("hour").between(F.lit(since), F.lit(until)))
            first = first.join(seen.select("time_epoch"), "time_epoch", "left_anti")
        first = first.checkpoint()
        write_batch(first, self.seen_path, batch_id, "hour")
        counts = (
            per_payload.where("states > 0").join(first.select("payload_id"), "payload_id", "left_semi")
            .groupBy(F.timestamp_seconds("hour").alias("window_start"), "origin_country")
            .agg(F.sum("states").alias("states"))
        )
        write_batch(counts, self.counts_path, batch_id)


def start_hourly_traffic(spark: SparkSession, source: DataFrame, out: str, lateness_s: int = 2 * HOUR,
                         available_now: bool = True):
    fn = HourlyTrafficBatch(f"{out}/counts", f"{out}/seen", lateness_s)
    writer = source.writeStream.foreachBatch(fn).option("checkpointLocation", f"{out}/progress")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_traffic(spark: SparkSession, out: str) -> DataFrame:
    """Final hourly counts: the sum of every batch's partial counts."""
    if not _exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], "window_start timestamp, origin_country string, states bigint")
    return (
        spark.read.schema(COUNTS).parquet(f"{out}/counts")
        .groupBy("window_start", "origin_country")
        .agg(F.sum("states").cast("long").alias("states"))
    )


STREAM_POSITION_COLUMNS = ["longitude", "latitude", "baro_altitude", "velocity", "on_ground"]


def _newest_valid(rows: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    order = F.struct("t", "state_pos", "payload_id")
    row = F.struct("t", "snapshot_id", "state_pos", "payload_id", *STREAM_POSITION_COLUMNS)
    return rows.where(valid).groupBy("icao24").agg(F.max_by(row, order).alias("r")).select("icao24", "r.*")


class LatestPositionsBatch:
    def __init__(self, table_path: str):
        self.table_path = table_path
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decoded_states(P.classify(batch)).withColumn("t", F.col("snapshot_epoch"))
        fresh = _newest_valid(rows)
        current = read_version(spark, self.table_path)
        if current is not None:
            fresh = _newest_valid(current.unionByName(fresh))
        self.written.append(write_version(fresh, self.table_path))
        # Readers may still hold the version before; older ones of this run can go.
        while len(self.written) > 2:
            delete_folder(spark, self.written.pop(0))


def start_latest_positions(spark: SparkSession, source: DataFrame, out: str, available_now: bool = True):
    fn = LatestPositionsBatch(f"{out}/current")
    writer = source.writeStream.foreachBatch(fn).option("checkpointLocation", f"{out}/progress")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_positions(spark: SparkSession, out: str) -> DataFrame:
    """The current-position table, empty before the first payload."""
    current = read_version(spark, f"{out}/current")
    if current is None:
        return spark.createDataFrame([], POSITIONS)
    return current.select("icao24", "snapshot_id", "state_pos", "payload_id", *STREAM_POSITION_COLUMNS)
