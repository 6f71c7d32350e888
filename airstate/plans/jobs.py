"""The scheduled jobs: clean one snapshot, backfill the history, and the end-to-end run.

Every job writes its quality report whatever the status, gates on it before any
processed write, and publishes only what passed. The data-lake location comes from the
``lake`` argument or the ``airstate.lake.uri`` session setting; a job that publishes
fails when neither is set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.columns import callsign_and_position_present
from airstate.operators import ingest, quality
from airstate.operators.cleaning import clean
from airstate.operators.quality import Thresholds
from airstate.operators.snapshots import NoSnapshotError, latest_snapshot_id
from airstate.schema import DEFAULT_ROW_CAP, PROCESSED_COLUMNS
from airstate.session import run_dir, stored
from airstate.sinks import publish
from airstate.sinks.reports import append_json_report
from airstate.sinks.tables import clear_snapshots, read_processed, read_raw, write_processed, write_raw
from airstate.sources import payloads as P
from airstate.sources.tables import read_landed_payloads, read_state_vectors

log = logging.getLogger("airstate")


class PayloadError(RuntimeError):
    """Raised when the payload of a single-snapshot run is rejected or empty."""


def grade_snapshot(raw_snapshot: DataFrame, thresholds: Thresholds) -> tuple[DataFrame, dict]:
    """Report of one snapshot's cleaned rows plus its mean altitude, from one aggregate.

    Returns the (cached, one-row) report DataFrame and its values as a dict. The mean
    barometric altitude is taken after the callsign/position filter and before the
    country filter, as the cleaning job reports it.
    """
    alt = F.col("baro_altitude")
    mean_alt = F.avg(F.when(callsign_and_position_present() & alt.isNotNull() & ~F.isnan(alt), alt))
    graded = quality.quality_report(raw_snapshot, thresholds, extra=[mean_alt.alias("mean_baro_altitude")]).cache()
    row = graded.first()
    if row is None:
        graded.unpersist()
        raise NoSnapshotError("the snapshot has no rows")
    values = row.asDict(recursive=True)
    return graded.drop("mean_baro_altitude"), values


def clean_snapshot(
    spark: SparkSession,
    raw: DataFrame,
    snapshot_id: str,
    processed_path: str,
    reports_path: str,
    thresholds: Thresholds = Thresholds(),
    lake: str | None = None,
    publish_result: bool = True,
) -> DataFrame:
    """Clean, grade, gate, write and publish one snapshot of ``raw``.

    The report is always written. FAIL raises before any processed write; WARN goes ahead.
    Returns the snapshot's processed rows read back.
    """
    snap = raw.where(F.col("snapshot_id") == F.lit(snapshot_id))
    report, values = grade_snapshot(snap, thresholds)
    try:
        append_json_report(report, reports_path)
    finally:
        report.unpersist(blocking=False)
    mean = values["mean_baro_altitude"]
    log.info("snapshot %s: mean barometric altitude %s m", snapshot_id, "n/a" if mean is None else f"{mean:.2f}")
    log.info("snapshot %s: quality status %s", snapshot_id, values["status"])
    if values["status"] == "FAIL":
        raise quality.QualityGateError(f"snapshot {snapshot_id} failed its quality checks: {values}")
    write_processed(clean(snap), processed_path)
    processed = read_processed(spark, processed_path).where(F.col("snapshot_id") == F.lit(snapshot_id))
    if publish_result:
        publish.publish_processed(spark, processed, lake)
    return processed


def clean_states(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str | None = None,
    lake: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """The cleaning job on the latest raw snapshot (or ``snapshot_id``)."""
    publish.lake_uri(spark, lake)
    out = out_root or run_dir(spark, "clean_states")
    raw = read_state_vectors(spark, data_dir)
    sid = snapshot_id or latest_snapshot_id(raw)
    return clean_snapshot(spark, raw, sid, f"{out}/processed", f"{out}/reports", lake=lake)


def backfill_history(
    spark: SparkSession,
    raw: DataFrame,
    processed_path: str,
    reports_path: str,
    thresholds: Thresholds = Thresholds(),
) -> str:
    """Clean and grade every snapshot of ``raw`` in one run.

    One report row per raw snapshot (empty ones FAIL) is appended as JSON; the cleaned rows
    of non-FAIL snapshots replace their partitions of the processed table, and a snapshot that
    fails now loses the rows an earlier run wrote. Returns the run id.
    """
    report = quality.quality_report(raw, thresholds).cache()
    try:
        run_id = append_json_report(report, reports_path)
        write_processed(quality.passing_rows(clean(raw), report), processed_path)
        clear_snapshots(spark, processed_path, report.where("status = 'FAIL'"))
    finally:
        report.unpersist()
    return run_id


def history_clean_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean, grade and write every raw snapshot; returns the processed table read back."""
    out = out_root or run_dir(spark, "history_clean_backfill")
    backfill_history(spark, read_state_vectors(spark, data_dir), f"{out}/processed", f"{out}/reports")
    return read_processed(spark, f"{out}/processed")


def publish_processed(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Publish the cleaned rows of every non-FAIL snapshot; returns the processed area read back."""
    root = publish.lake_uri(spark, lake)
    raw = read_state_vectors(spark, data_dir)
    report = stored(quality.quality_report(raw), "publish-processed")
    dest = publish.publish_processed(spark, quality.passing_rows(clean(raw), report), root)
    clear_snapshots(spark, dest, report.where("status = 'FAIL'"))
    return publish.read_published_processed(spark, dest)


def publish_raw(spark: SparkSession, data_dir: str, lake: str | None = None, container: str | None = None) -> DataFrame:
    """Publish the newest raw snapshot; returns it read back from the destination."""
    root = publish.lake_uri(spark, lake)
    raw = read_state_vectors(spark, data_dir)
    sid = latest_snapshot_id(raw)
    dest = publish.publish_raw(spark, raw.where(F.col("snapshot_id") == F.lit(sid)), root, container)
    return publish.read_published_raw(spark, dest).where(F.col("snapshot_id") == F.lit(sid))


def newest_payload(payloads: DataFrame) -> DataFrame:
    """The payload landed last (greatest landed_at, then payload_id).

    The choice is made on (landed_at, payload_id) alone, then the body of that one payload
    is read with a pushed-down id filter.
    """
    top = payloads.select("landed_at", "payload_id").agg(F.max(F.struct("landed_at", "payload_id")).alias("m"))
    chosen = top.first()["m"]
    if chosen is None:
        raise NoSnapshotError("no payload has landed")
    return payloads.where(F.col("payload_id") == F.lit(chosen["payload_id"]))


def run_etl(
    spark: SparkSession,
    payloads: DataFrame,
    out_root: str,
    lake: str | None = None,
    cap: int | None = DEFAULT_ROW_CAP,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """The scheduled run on the newest landed payload.

    Guard (a rejected or empty payload raises and writes nothing), save its first ``cap``
    states as that raw snapshot, clean, grade (report always written), gate, write the
    processed snapshot and publish both layers. Rerunning replaces the same partitions.
    """
    root = publish.lake_uri(spark, lake)
    classified = P.classify(newest_payload(payloads)).cache()
    try:
        meta = classified.select("payload_id", "outcome", "empty_reason", "snapshot_id").first()
        if meta["outcome"] != "accepted":
            detail = meta["empty_reason"] if meta["outcome"] == "empty" else meta["outcome"]
            raise PayloadError(f"payload {meta['payload_id']} gives no snapshot: {detail}")
        raw_path = f"{out_root}/raw"
        write_raw(ingest.raw_rows_from_payloads(classified, cap), raw_path)
    finally:
        classified.unpersist()
    sid = meta["snapshot_id"]
    raw = read_raw(spark, raw_path).where(F.col("snapshot_id") == F.lit(sid))
    processed = clean_snapshot(
        spark, raw, sid, f"{out_root}/processed", f"{out_root}/reports", thresholds, root, publish_result=True
    )
    publish.publish_raw(spark, raw, root)
    return processed.select(*PROCESSED_COLUMNS)


def etl_end_to_end(spark: SparkSession, data_dir: str, lake: str | None = None, out_root: str | None = None) -> DataFrame:
    """The scheduled run over the landed payloads of ``data_dir``; returns the cleaned rows."""
    out = out_root or run_dir(spark, "etl_end_to_end")
    return run_etl(spark, read_landed_payloads(spark, data_dir), out, lake)
