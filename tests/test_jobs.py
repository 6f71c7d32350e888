"""The cleaning, backfill and end-to-end jobs: gate, reports, idempotent reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airstate.operators.cleaning import clean
from airstate.operators.quality import QualityGateError
from airstate.plans import analysis, jobs
from airstate.schema import PAYLOAD_SCHEMA, RAW_SCHEMA
from airstate.sinks.reports import read_json_reports
from airstate.sinks.tables import read_processed, read_raw, write_raw
from airstate.sources.tables import read_state_vectors
from table_folders import data_dir


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_clean_states_writes_report_and_publishes(spark, scratch):
    folder = data_dir("sf0.001")
    out = jobs.clean_states(spark, folder, lake=f"{scratch}/lake", out_root=f"{scratch}/run")
    raw = read_state_vectors(spark, folder)
    latest = raw.agg(F.max("snapshot_id")).first()[0]
    assert rows(out) == rows(clean(raw.where(F.col("snapshot_id") == latest)))
    assert read_json_reports(spark, f"{scratch}/run/reports").count() == 1
    assert rows(read_processed(spark, f"{scratch}/lake/processed")) == rows(out)


def test_fail_stops_before_processed_write(spark, scratch):
    # Made-up snapshot whose only row has no callsign, so cleaning empties it.
    bad = spark.createDataFrame(
        [("20240101_000000", 0, "abcdef", None, "A", None, 0, 1.0, 1.0, 1.0, False, 1.0, None, None, None, None,
          None, None, None)], RAW_SCHEMA)
    write_raw(bad, f"{scratch}/raw")
    with pytest.raises(QualityGateError):
        jobs.clean_snapshot(spark, read_raw(spark, f"{scratch}/raw"), "20240101_000000", f"{scratch}/processed",
                            f"{scratch}/reports", lake=f"{scratch}/lake")
    assert read_json_reports(spark, f"{scratch}/reports").first()["status"] == "FAIL"
    import os
    assert not os.path.exists(f"{scratch}/processed") and not os.path.exists(f"{scratch}/lake")


def test_history_backfill_rerun_replaces(spark, scratch):
    folder = data_dir("sf0.001")
    a = rows(jobs.history_clean_backfill(spark, folder, f"{scratch}/run"))
    b = rows(jobs.history_clean_backfill(spark, folder, f"{scratch}/run"))
    assert a == b == rows(clean(read_state_vectors(spark, folder)))
    raw_ids = read_state_vectors(spark, folder).select("snapshot_id").distinct().count()
    assert read_json_reports(spark, f"{scratch}/run/reports").count() == 2 * raw_ids


def test_etl_rejects_bad_newest_payload(spark, scratch):
    p = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "primary", "<html>")], PAYLOAD_SCHEMA)
    with pytest.raises(jobs.PayloadError):
        jobs.run_etl(spark, p, f"{scratch}/run", lake=f"{scratch}/lake")
    import os
    assert not os.path.exists(f"{scratch}/run/raw")


def test_etl_end_to_end_is_idempotent(spark, scratch):
    folder = data_dir("odd")
    a = rows(jobs.etl_end_to_end(spark, folder, lake=f"{scratch}/lake", out_root=f"{scratch}/run"))
    b = rows(jobs.etl_end_to_end(spark, folder, lake=f"{scratch}/lake", out_root=f"{scratch}/run"))
    assert a == b and len(a) > 0
    assert rows(read_processed(spark, f"{scratch}/lake/processed")) == a


def test_analysis_report_and_view(spark, scratch):
    folder = data_dir("sf0.01")
    out = analysis.analysis_report(spark, folder, f"{scratch}/csv")
    names = {r[0] for r in out.select("result").distinct().collect()}
    # The latest cleaned snapshot can be small, so fastest_countries may have no rows.
    assert {"top_countries", "speed_distribution", "avg_altitude", "corr"} <= names
    assert spark.read.option("header", True).csv(f"{scratch}/csv/top_countries").columns == [
        "origin_country", "flight_count", "avg_velocity"]
    analysis.flights_sql_view(spark, folder)
    assert spark.sql("SELECT count(*) FROM flights").first()[0] > 0
