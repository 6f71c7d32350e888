"""How the flight jobs spread their work, so that no task grows with the volume of data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airstate import session
from airstate.operators import airfields, flights, proximity, tracks, traffic
from airstate.schema import RAW_SCHEMA
from airstate.sinks import tables


@pytest.fixture(scope="module")
def raw(spark):
    """1000 states of 50 aircraft in 20 snapshots, one a day; every other snapshot is on the ground."""
    day = F.floor(F.col("id") / 50)
    made = {
        "snapshot_id": F.concat(F.date_format(F.date_add(F.lit("2026-02-01").cast("date"), day.cast("int")), "yyyyMMdd"), F.lit("_120000")),
        "state_pos": (F.col("id") % 50).cast("int"), "icao24": F.format_string("%06x", F.col("id") % 50 + 1),
        "longitude": F.lit(8.5), "latitude": F.lit(50.0), "on_ground": day % 2 == 0,
    }
    null = lambda f: F.lit(None).cast(f.dataType)
    rows = spark.range(1000).select(*(made.get(f.name, null(f)).alias(f.name) for f in RAW_SCHEMA))
    return session.stored(rows, "test-volume")


@pytest.mark.parametrize("job", [tracks.track_segments, tracks.distance_flown, traffic.duplicate_address_conflicts])
def test_tasks_hold_a_bounded_number_of_rows(raw, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert job(raw).rdd.getNumPartitions() == 10


def test_legs_are_searched_in_bounded_tasks(raw, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    legs = flights.flight_legs(raw, 3 * flights.LEG_GAP_S)
    assert legs.count() == 9 * 50
    assert len(legs.inputFiles()) > 10


def test_routes_come_from_bounded_tasks(raw, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    legs = flights.flight_legs(raw, 3 * flights.LEG_GAP_S)
    volume = flights.route_volume(legs)
    assert len(volume.inputFiles()) > 10
    assert volume.agg(F.sum("flights")).first()[0] == 9 * 50


def test_predecessors_need_no_join(raw):
    linked = tracks.with_previous(tracks.distinct_states(raw, ["on_ground"], 2), ["on_ground"])
    assert "Join" not in linked._jdf.queryExecution().optimizedPlan().toString()
    assert linked.where("prev is null").count() == 50
    assert linked.where("prev.on_ground <> on_ground").count() == 950
    traffic_by_day = airfields.airfield_traffic(raw).agg(F.sum("departures"), F.sum("arrivals")).first()
    assert tuple(traffic_by_day) == (500, 450)


def test_pairs_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(position):
        found.add(1)
        return position

    pairs = spark.range(5).select(
        F.lit("20260201_120000").alias("snapshot_id"), F.col("id").cast("int").alias("pos_a"), seen(F.col("id").cast("int") + 1).alias("pos_b")
    )
    assert {tuple(r)[2:] for r in proximity.connected_clusters(pairs).collect()} == {(0, 6)}
    assert found.value == 5


def test_small_snapshots_are_written_by_many_tasks(raw, scratch):
    tables.write_raw(raw, f"{scratch}/raw")
    writers = {name.split("-")[1] for _, _, names in os.walk(f"{scratch}/raw") for name in names if name.startswith("part-")}
    assert len(writers) > 1


def test_clearing_reads_only_the_named_snapshots(spark, raw, scratch):
    path = f"{scratch}/raw"
    tables.write_raw(raw, path)
    # Made up for the test: a file that no reader can open, in a snapshot that stays.
    broken = f"{path}/snapshot_id=20260301_120000"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "wb") as out:
        out.write(b"not a table")
    tables.clear_snapshots(spark, path, spark.createDataFrame([("20260201_120000",), ("20270101_120000",)], "snapshot_id string"))
    kept = [f"{path}/snapshot_id=202602{day:02}_120000" for day in (1, 2)]
    assert [spark.read.schema("state_pos int").parquet(folder).count() for folder in kept] == [0, 50]


def test_a_table_is_listed_by_a_bounded_number_of_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "LISTING_TASKS", 5)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    rows = spark.range(40).select(F.format_string("20260201_1200%02d", "id").alias("snapshot_id"), F.col("id").cast("int").alias("state_pos"))
    tables.write_snapshots(rows, f"{scratch}/raw")
    spark.sparkContext.setJobGroup("listing", "open the table")
    try:
        raw = tables.read_raw(spark, f"{scratch}/raw")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert [status.getStageInfo(s).numTasks for s in stages] == [5]
    assert raw.count() == 40
    assert spark.conf.get(setting) == before
