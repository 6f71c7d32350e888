"""Audits of landings, country spellings and old snapshot files, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from airstate.operators import ingest, traffic
from airstate.schema import PAYLOAD_SCHEMA
from airstate.sources import payloads as P

NOON = dt.datetime(2026, 2, 1, 12)
NOON_EPOCH = 1769947200
DAY = dt.date(2026, 2, 1)
STATE = ["abc123", "A", "Malta", 1, 1, 1.0, 2.0, 3.0, False, 4.0, 5.0, 0.0, None, 1.0, None, False, 0]


def landings(spark):
    """Two equal bodies, a later one, an error page and a body without states."""
    body = lambda time, n: json.dumps({"time": time, "states": [STATE] * n})
    rows = [
        (1, 10, "primary", body(NOON_EPOCH, 2)),
        (2, 40, "primary", body(NOON_EPOCH, 2)),
        (3, 610, "primary", body(NOON_EPOCH + 600, 1)),
        (4, 20, "replay", "<html>busy</html>"),
        (5, 20, "replay", body(NOON_EPOCH, 0)),
    ]
    rows = [(i, NOON + dt.timedelta(seconds=s), feed, text) for i, s, feed, text in rows]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_equal_bodies_are_reported_once(spark):
    got = [tuple(r) for r in ingest.duplicate_landings(landings(spark)).collect()]
    assert got == [(1, 2, NOON + dt.timedelta(seconds=40))]


def test_landings_are_counted_by_outcome(spark):
    got = {tuple(r) for r in ingest.reject_summary(P.classify(landings(spark))).collect()}
    assert got == {(DAY, "primary", "accepted", 3), (DAY, "replay", "not_json", 1), (DAY, "replay", "empty", 1)}


def test_feed_coverage_counts_snapshots_once(spark):
    got = [tuple(r) for r in ingest.feed_coverage(P.classify(landings(spark))).collect()]
    assert got == [("primary", DAY, 3, 2, 5, 20.0)]


def test_country_spellings_that_differ_by_case_or_blanks(spark):
    rows = [("Malta",), ("Malta",), ("MALTA",), ("Malta ",), ("Chad",), (None,)]
    got = traffic.country_name_variants(spark.createDataFrame(rows, "origin_country string")).collect()
    assert [(r.spellings, r.states) for r in got] == [(3, 4)]
