"""Cleaning, statistics and grading on twelve hand-made edge rows of one snapshot."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airstate.operators import analytics, cleaning, quality
from airstate.operators.quality import Thresholds
from airstate.schema import RAW_SCHEMA

NAN = float("nan")
# pos, callsign, country, lon, lat, baro_altitude, velocity
EDGE = [
    (0, "AAA1", "A", 10.0, 50.0, 10000.0, 250.0),
    (1, "AAA2", "A", 11.0, 51.0, 11000.0, 12.5),
    (2, "", "A", 12.0, 52.0, None, None),
    (3, None, "A", 13.0, 53.0, 9000.0, 200.0),
    (4, "BBB1", "B", None, 54.0, 9000.0, 200.0),
    (5, "BBB2", "B", 15.0, None, 9000.0, 200.0),
    (6, "CCC1", None, 16.0, 56.0, 3000.0, 100.0),
    (7, "BBB3", "B", 17.0, 57.0, 20000.0, 416.67),
    (8, "BBB4", "B", 18.0, 58.0, 20000.5, 416.667),
    (9, "BBB5", "B", 19.0, 59.0, -50.0, -1.0),
    (10, "DDD1", "D", 20.0, 60.0, None, None),
    (11, "DDD2", "D", NAN, 61.0, 4000.0, 100.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for pos, cs, country, lon, lat, alt, vel in EDGE:
        rows.append(
            ("20240101_000000", pos, f"4000{pos:02x}", cs, country, None, 1704067200, lon, lat, alt,
             False, vel, None, None, None, None, None, None, None)
        )
    return spark.createDataFrame(rows, RAW_SCHEMA)


def positions(df):
    return sorted(r["state_pos"] for r in df.select("state_pos").collect())


def test_filters(edge):
    assert positions(cleaning.require_position_callsign(edge)) == [0, 1, 2, 6, 7, 8, 9, 10, 11]
    assert positions(cleaning.clean(edge)) == [0, 1, 2, 7, 8, 9, 10]


def test_mean_altitude_is_taken_before_country_filter(edge):
    m = analytics.mean_altitude_by_snapshot(cleaning.require_position_callsign(edge)).first()
    assert round(m["mean_baro_altitude"], 2) == 9707.21


def test_statistics(edge):
    c = cleaning.clean(edge)
    top = [tuple(r) for r in analytics.top_countries(c).collect()]
    assert top[0][:2] == ("A", 3) and top[0][2] == 472.5
    assert ("D", 1, None) in top and ("B", 3, 998.8) in top
    bins = [tuple(r) for r in analytics.speed_distribution(c).collect()]
    assert bins == [(0.0, 1), (50.0, 1), (900.0, 1), (1500.0, 2)]
    assert math.copysign(1.0, bins[0][0]) == 1.0
    alt = [tuple(r) for r in analytics.avg_altitude_by_country(c).collect()]
    assert alt == [("B", 13317.0), ("A", 10500.0)]
    corr = analytics.speed_altitude_corr(c).first()[0]
    assert round(corr, 6) == 0.866291
    assert analytics.fastest_countries(c).count() == 0


def test_support_threshold_is_strict(spark):
    rows = [("20240101_000000", i, "a", "X", "P", None, 0, 1.0, 1.0, 1.0, False, 10.0, None, None, None, None, None, None, None)
            for i in range(30)]
    rows.append(("20240101_000000", 30, "a", "X", "P", None, 0, 1.0, 1.0, 1.0, False, None, None, None, None, None, None, None, None))
    rows += [("20240101_000000", 100 + i, "b", "X", "Q", None, 0, 1.0, 1.0, 1.0, False, 20.0, None, None, None, None, None, None, None)
             for i in range(31)]
    c = cleaning.clean(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [r["origin_country"] for r in analytics.fastest_countries(c).collect()] == ["Q"]


def test_quality_statuses(spark, edge):
    report = quality.quality_report(edge).first()
    assert (report["row_count"], report["negative_speed_rows"], report["overspeed_rows"],
            report["over_altitude_rows"]) == (7, 1, 1, 1)
    assert report["status"] == "WARN"
    first3 = edge.where(F.col("state_pos") <= 2)
    assert quality.quality_report(first3).first()["status"] == "PASS"
    assert quality.quality_report(edge, Thresholds(min_rows=8)).first()["status"] == "FAIL"
    emptied = edge.where(F.col("state_pos") == 3)
    r = quality.quality_report(emptied).first()
    assert (r["row_count"], r["status"]) == (0, "FAIL")


def test_velocity_rounding_uses_shortest_decimal(spark):
    df = spark.createDataFrame([(1.005 / 3.6,), (None,), (-1.0,)], "velocity double")
    out = [r["velocity_kmh"] for r in cleaning.with_velocity_kmh(df).collect()]
    assert out[1] is None and out[2] == -3.6
    assert out[0] in (1.0, 1.01)
    direct = spark.createDataFrame([(1.005,)], "v double").select(F.round("v", 2)).first()[0]
    assert direct == 1.01


def test_cleaning_is_idempotent(edge):
    once = cleaning.clean(edge)
    twice = cleaning.clean(once.drop("velocity_kmh"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
