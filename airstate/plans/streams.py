"""Streaming jobs over the landed payloads of a data folder, run until caught up.

Each job starts a Structured Streaming query over the table ``landed_payloads`` with
``trigger(availableNow=True)``, waits for it to finish and returns its result table read
back. Progress and intermediate tables live in a fresh folder under the session's shared
checkpoint folder; pass ``out`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.session import run_dir, shared_dir
from airstate.sinks.tables import read_raw
from airstate.streaming import ingest as S
from airstate.streaming import sessions
from airstate.streaming import traffic as TS

# A pattern that matches the table alone, since a stream can't start from the plain path of a file.
PAYLOADS = "landed_payloads.{parquet}"


def _source(spark: SparkSession, data_dir: str):
    """The payload table as a stream, be it one file or a folder of files."""
    return S.payload_stream(spark, f"{data_dir.rstrip('/')}/{PAYLOADS}")


def incremental_payload_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    shared_dir(spark)
    out = out or run_dir(spark, "incremental_payload_ingest")
    q = S.start_raw_ingest(spark, _source(spark, data_dir), f"{out}/raw", f"{out}/rejects", f"{out}/checkpoint")
    q.awaitTermination()
    return read_raw(spark, f"{out}/raw")


def streaming_quality_counters(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    shared_dir(spark)
    out = out or run_dir(spark, "streaming_quality_counters")
    q = S.start_raw_ingest(
        spark, _source(spark, data_dir), f"{out}/raw", f"{out}/rejects", f"{out}/checkpoint",
        counters_path=f"{out}/counters",
    )
    q.awaitTermination()
    return S.read_counters(spark, f"{out}/counters")


def hourly_traffic_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    shared_dir(spark)
    out = out or run_dir(spark, "hourly_traffic_stream")
    TS.start_hourly_traffic(spark, _source(spark, data_dir), out).awaitTermination()
    return TS.read_hourly_traffic(spark, out)


def streaming_latest_positions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    shared_dir(spark)
    out = out or run_dir(spark, "streaming_latest_positions")
    TS.start_latest_positions(spark, _source(spark, data_dir), out).awaitTermination()
    return TS.read_latest_positions(spark, out)


def streaming_flight_sessions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each period in which an aircraft was in sight, reported once when no late payload can change it."""
    shared_dir(spark)
    out = out or run_dir(spark, "streaming_flight_sessions")
    sessions.start_sessions(_source(spark, data_dir), f"{out}/sessions", f"{out}/checkpoint").awaitTermination()
    return sessions.read_sessions(spark, f"{out}/sessions")
