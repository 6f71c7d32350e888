"""Repeated and interrupted runs, and bodies and limits at the edge, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airstate.operators import ingest as ingest_steps
from airstate.operators import quality
from airstate.plans import jobs
from airstate.plans.quality import gate
from airstate.schema import RAW_SCHEMA
from airstate.sinks.positions import upsert_latest_positions
from airstate.sinks.tables import read_processed
from airstate.sinks.versions import read_version
from airstate.sources import payloads as P
from airstate.sources.scan import scan_parquet_tree
from airstate.streaming import traffic

SID = "20260201_120000"
LANDED = "payload_id bigint, landed_at timestamp, feed string, body string"


def states(spark, rows):
    """Raw rows from (snapshot_id, state_pos, callsign, velocity, baro_altitude)."""
    fill = {"icao24": "abc123", "origin_country": "Malta", "last_contact": 1, "longitude": 1.0, "latitude": 2.0}
    named = [dict(zip(("snapshot_id", "state_pos", "callsign", "velocity", "baro_altitude"), r)) | fill for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMA) for r in named], RAW_SCHEMA)


def body(time, *rows):
    return json.dumps({"time": time, "states": [[r, "A", "Malta", 1, 1, 1.0, 2.0, 3.0, False, 4.0, 5, 0, None, 1, None, False, 0] for r in rows]})


def landed(spark, *bodies, at=dt.datetime(2026, 2, 1, 12)):
    return spark.createDataFrame([(i, at, "primary", b) for i, b in enumerate(bodies)], LANDED)


def test_hundreds_of_threshold_sets(spark):
    raw = states(spark, [(SID, 0, "A", 100.0, 10.0), (SID, 1, "B", 300.0, 999.0), (SID, 2, "C", -1.0, None), ("20260202_000000", 0, None, 1.0, 1.0)])
    sets = spark.createDataFrame(
        [(f"s{i}", "max_velocity_kmh", float(5 * i)) for i in range(300)], "set_name string, param string, value double"
    )
    got = {(r.set_name, r.snapshot_id): r for r in quality.report_by_threshold_set(raw, quality.merge_threshold_sets(sets)).collect()}
    assert len(got) == 600
    for i in range(300):
        r = got[f"s{i}", SID]
        assert (r.row_count, r.negative_speed_rows, r.overspeed_rows) == (3, 1, (360.0 > 5 * i) + (1080.0 > 5 * i))
        assert r.status == "WARN" and got[f"s{i}", "20260202_000000"].status == "FAIL"


def test_low_limits_keep_counts_not_rows(spark):
    raw = states(spark, [(SID, i, "A", 100.0 + i, 10.0 + i) for i in range(200)])
    got = quality.counts_between_limits(raw, [0.0, 720.0], [5.0]).first()
    assert got.row_count == 200 and sorted((s.speed, s.altitude, s.n) for s in got.steps) == [(0.0, 5.0, 101), (720.0, 5.0, 99)]


def test_snapshot_that_fails_now_loses_its_old_rows(spark, scratch):
    paths = f"{scratch}/processed", f"{scratch}/reports"
    good = [(SID, 0, "A", 1.0, 1.0), (SID, 1, "B", 1.0, 1.0), ("20260202_000000", 0, "A", 1.0, 1.0)]
    jobs.backfill_history(spark, states(spark, good), *paths)
    assert read_processed(spark, paths[0]).count() == 3
    jobs.backfill_history(spark, states(spark, [(SID, 0, None, 1.0, 1.0)]), *paths)
    assert [r.snapshot_id for r in read_processed(spark, paths[0]).collect()] == ["20260202_000000"]


def test_gate_counts_rows_and_raises_for_one_snapshot(spark):
    raw = states(spark, [(SID, 0, "A", 1.0, 1.0), (SID, 1, "B", 1.0, 1.0), ("20260202_000000", 0, "A", 1.0, 1.0)])
    two = quality.Thresholds(min_rows=2)
    assert {r.snapshot_id for r in gate(raw, two).collect()} == {SID}
    assert gate(raw, two, SID).count() == 2
    with pytest.raises(quality.QualityGateError):
        gate(raw, two, "20260202_000000")


def test_only_a_lone_object_is_a_body(spark):
    good = body(1769947200, "a")
    bodies = [good, f" {good}\n", f"{good} <html>", good + good, f"{good}, {good}", "", f"{good}, null", "[1]"]
    got = {r.payload_id: r.outcome for r in P.classify(landed(spark, *bodies)).collect()}
    assert got == {0: "accepted", 1: "accepted", **dict.fromkeys(range(2, 8), "not_json")}


def test_numbers_keep_their_text(spark):
    row = '["a\\"1.50", 1.50, 3e2, 0.00001, -7, null, true, [1, 2], "9.0"]'
    text = '{"time": 1769947200, "states": [' + ", ".join([row] * 4000) + "]}"
    rows = P.slot_text(P.classify(landed(spark, text), keep_body=True)).collect()
    assert len(rows) == 4000
    assert rows[-1].slots == ['a"1.50', "1.50", "3e2", "0.00001", "-7", None, "true", "[1,2]", "9.0"]


def test_payload_half_a_second_too_late_is_listed(spark):
    at = dt.datetime(2026, 2, 1, 13, 0, 0, 500000)
    got = ingest_steps.late_payloads(P.classify(landed(spark, body(1769947200, "a"), at=at))).collect()
    assert [r.delay_s for r in got] == [3600]


def test_nearest_folder_names_the_snapshot(spark, scratch):
    root = f"{scratch}/20300101_111111/in"
    states(spark, [(SID, 0, "A", 1.0, 1.0)]).drop("snapshot_id").write.parquet(f"{root}/snapshot_id={SID}/x")
    assert scan_parquet_tree(spark, root).first().snapshot_id == SID


def test_stream_survives_a_batch_without_countable_payload(spark, scratch):
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    batch = traffic.HourlyTrafficBatch(f"{scratch}/counts", f"{scratch}/seen")
    batch(landed(spark, body(1769947200, "a"), at=dt.datetime(2026, 2, 9)), 0)
    assert traffic.read_hourly_traffic(spark, scratch).count() == 0
    batch(landed(spark, body(1769947200, "a", "b")), 1)
    batch(landed(spark, body(1769947200, "a", "b", "c")), 2)
    assert [(r.origin_country, r.states) for r in traffic.read_hourly_traffic(spark, scratch).collect()] == [("Malta", 2)]


def test_unfinished_version_is_ignored(spark, scratch):
    path = f"{scratch}/current"
    upsert_latest_positions(spark, states(spark, [(SID, 0, "A", 1.0, 1.0)]), path)
    # What a run leaves that stops while it writes: a folder without the success marker.
    spark.range(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v1")
    assert read_version(spark, path).first().snapshot_id == SID
    upsert_latest_positions(spark, states(spark, [("20260203_000000", 0, "A", 1.0, 1.0)]), path)
    assert read_version(spark, path).select(F.max("snapshot_id")).first()[0] == "20260203_000000"
