"""Incremental ingest of landed payloads with Structured Streaming.

Landed payload files are read with a file stream source whose progress is checkpointed,
so a restart reads only unseen files and each file is applied once. Every micro-batch is
applied with ``foreachBatch`` through idempotent writes:

* raw rows go to the snapshot-partitioned raw table with dynamic partition overwrite;
  a snapshot is replaced only when the batch holds a later landing of it than the one
  already applied, which is tracked in a small ``landings`` table, of which a batch reads
  only the days it touches;
* rejects are a side output partitioned by batch id, so a replayed batch rewrites its own
  rows instead of adding copies;
* optionally, the quality counters of the snapshots the batch replaced are recomputed
  from the raw table and added to a counters table, where the latest batch counts.

Landings and counters get one file for each day and batch, however many snapshots these
hold. All tables of a stream belong to its checkpoint, which numbers the batches. The end
state after any split into batches equals the batch ingest over all payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import ingest, quality
from airstate.schema import DEFAULT_ROW_CAP, PAYLOAD_SCHEMA
from airstate.sinks.tables import create_table, read_raw, write_batch, write_raw
from airstate.sources import payloads as P

LANDINGS = "snapshot_id string, landed_at timestamp, payload_id bigint, day string, batch_id int"


def payload_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame over landed payload Parquet files in ``folder``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    from airstate.session import hadoop_fs

    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


class RawIngestBatch:
    """The per-batch function of the incremental raw ingest."""

    def __init__(self, raw_path: str, rejects_path: str, landings_path: str,
                 counters_path: str | None = None, cap: int | None = DEFAULT_ROW_CAP):
        self.raw_path = raw_path
        self.rejects_path = rejects_path
        self.landings_path = landings_path
        self.counters_path = counters_path
        self.cap = cap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = P.classify(batch).persist()
        try:
            self._apply(spark, classified, batch_id)
        finally:
            classified.unpersist()

    def _apply(self, spark: SparkSession, classified: DataFrame, batch_id: int) -> None:
        write_batch(ingest.rejects(classified), self.rejects_path, batch_id)
        accepted = classified.where(F.col("outcome") == "accepted")
        mark, day = F.struct("landed_at", "payload_id"), F.substring("snapshot_id", 1, 8).alias("day")
        latest = accepted.groupBy("snapshot_id").agg(F.max(mark).alias("mark"))
        if _exists(spark, self.landings_path):
            since, until = latest.agg(F.min(day), F.max(day)).first()
            seen = spark.read.schema(LANDINGS).parquet(self.landings_path).where(F.col("day").between(F.lit(since), F.lit(until)))
            applied = seen.groupBy("snapshot_id").agg(F.max(mark).alias("applied"))
            newer = F.col("applied").isNull() | (F.col("mark") >= F.col("applied"))
            latest = latest.join(applied, "snapshot_id", "left").where(newer)
        # Checkpointed, since a replay overwrites files that this result is read from.
        winners = latest.select("snapshot_id", "mark.*", day).checkpoint()
        if winners.isEmpty():
            return
        rows = ingest.raw_rows_from_payloads(
            accepted.join(winners.select("payload_id"), "payload_id", "left_semi"), self.cap
        )
        write_raw(rows, self.raw_path)
        write_batch(winners.hint("rebalance", F.col("day")), self.landings_path, batch_id, "day")
        if self.counters_path:
            touched = winners.select("snapshot_id")
            raw = read_raw(spark, self.raw_path).join(touched, "snapshot_id", "left_semi")
            report = quality.quality_report(raw).select(*COUNTER_COLUMNS, day)
            write_batch(report.hint("rebalance", F.col("day")), self.counters_path, batch_id, "day")


def start_raw_ingest(
    spark: SparkSession,
    source: DataFrame,
    raw_path: str,
    rejects_path: str,
    checkpoint: str,
    counters_path: str | None = None,
    available_now: bool = True,
    cap: int | None = DEFAULT_ROW_CAP,
):
    """Start the incremental raw ingest; returns the StreamingQuery.

    ``available_now`` processes everything that has landed and stops, the mode for a
    scheduled run; otherwise the query keeps running with default micro-batches.
    """
    for path in filter(None, (raw_path, counters_path)):
        create_table(spark, path)  # a stream without a good payload then gives an empty table
    fn = RawIngestBatch(raw_path, rejects_path, f"{checkpoint}/landings", counters_path, cap)
    writer = source.writeStream.foreachBatch(fn).option("checkpointLocation", f"{checkpoint}/progress")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COUNTERS = """snapshot_id string, row_count bigint, null_longitude bigint, null_latitude bigint,
    null_origin_country bigint, negative_speed_rows bigint, overspeed_rows bigint, over_altitude_rows bigint,
    status string"""
COUNTER_COLUMNS = [column.split()[0] for column in COUNTERS.split(",")]


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """Every snapshot's counters, as of the last batch that replaced it."""
    written = spark.read.schema(f"{COUNTERS}, day string, batch_id int").parquet(path)
    latest = F.max_by(F.struct(*COUNTER_COLUMNS[1:]), "batch_id").alias("latest")
    return written.groupBy("snapshot_id").agg(latest).select("snapshot_id", "latest.*")
