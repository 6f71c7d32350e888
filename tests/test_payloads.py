"""Decoding of landed bodies: good, empty, malformed, wrong-width and oddly typed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airstate.operators import ingest
from airstate.schema import PAYLOAD_SCHEMA
from airstate.sources import payloads as P

LANDED = dt.datetime(2024, 1, 1, 0, 0, 30, 500000)

# Invented feed payloads for the tests.
GOOD = (
    '{"time": 1704067200, "states": ['
    '["40002e", "FL46    ", "A", 1704067199, 1704067200, 10.5, 50.25, 10000.0, false, 250.0, 13.1, -9.5, [1, 2],'
    ' 10050.0, "0123", false, 0],'
    '["40002f", null, "B", null, 1704067190, null, null, null, true, 0, null, null, null, null, null, false, 2]]}'
)
SLOT17 = '["a", "b", "C", 1, 2, 1.0, 2.0, 3.0, false, 4.0, 5.0, 6.0, null, 7.0, "7700", false, 0]'


def frame(spark, bodies):
    rows = [(i + 1, LANDED + dt.timedelta(seconds=i), "primary", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def outcomes(spark, bodies):
    return [tuple(r) for r in P.classify(frame(spark, bodies)).orderBy("payload_id").select("outcome", "empty_reason").collect()]


def test_good_payload_decodes_two_typed_rows(spark):
    rows = ingest.decoded_states(P.classify(frame(spark, [GOOD]))).orderBy("state_pos").collect()
    assert len(rows) == 2
    a, b = rows
    assert a["callsign"] == "FL46    " and a["squawk"] == "0123" and a["sensors"] == [1, 2]
    assert a["time_position"] == 1704067199 and a["longitude"] == 10.5 and a["on_ground"] is False
    assert a["snapshot_id"] == "20240101_000000" and a["position_source"] == 0
    assert b["callsign"] is None and b["velocity"] == 0.0 and b["on_ground"] is True


def test_classification(spark):
    bodies = [
        '{"time": 1704067200}',
        '{"time": 1704067200, "states": null}',
        '{"time": 1704067200, "states": []}',
        "<html><body>Gateway Timeout</body></html>",
        "",
        '{"time": 1704067200, "states": [[1, 2',
        '{"time": 1704067200, "states": "x"}',
        '{"time": 1704067200, "states": [1, 2]}',
        '[' + SLOT17 + ']',
        '{"time": 1704067200, "states": [' + SLOT17[:-1] + ', 9]]}',
        '{"time": 1704067200, "states": [' + SLOT17 + ', ["short", "row"]]}',
    ]
    assert outcomes(spark, bodies) == [
        ("empty", "missing"), ("empty", "null"), ("empty", "empty"),
        ("not_json", None), ("not_json", None), ("not_json", None), ("not_json", None), ("not_json", None),
        ("not_json", None), ("bad_width", None), ("accepted", None),
    ]


def test_short_state_is_padded_and_wrong_kinds_are_null(spark):
    body = '{"time": 1704067200, "states": [' + SLOT17 + ', ["x", 5, "C", "12", 3.0, "1.5", 2, true]]}'
    rows = ingest.decoded_states(P.classify(frame(spark, [body]))).orderBy("state_pos").collect()
    short = rows[1]
    assert short["icao24"] == "x" and short["callsign"] is None
    assert short["time_position"] is None and short["last_contact"] == 3
    assert short["longitude"] is None and short["latitude"] == 2.0 and short["baro_altitude"] is None
    assert short["squawk"] is None and short["position_source"] is None


def test_snapshot_id_falls_back_to_landing_time(spark):
    bodies = ['{"states": [' + SLOT17 + ']}', '{"time": 1704067200.5, "states": []}', "oops"]
    got = [tuple(r) for r in P.classify(frame(spark, bodies)).orderBy("payload_id")
           .select("snapshot_id", "time_source").collect()]
    assert got == [("20240101_000030", "landed"), ("20240101_000031", "landed"), ("20240101_000032", "landed")]


def test_row_cap_and_last_landing_wins(spark):
    many = '{"time": 1704067200, "states": [' + ",".join([SLOT17] * 201) + "]}"
    again = '{"time": 1704067200, "states": [' + SLOT17.replace('"a"', '"z"') + "]}"
    classified = P.classify(frame(spark, [many]))
    rows = ingest.raw_rows_from_payloads(classified, 200)
    assert sorted(r[0] for r in rows.select("state_pos").collect()) == list(range(200))
    both = ingest.raw_rows_from_payloads(P.classify(frame(spark, [many, again])), 200).collect()
    assert len(both) == 1 and both[0]["icao24"] == "z"


def test_slot_text_keeps_values_as_text(spark):
    out = P.slot_text(P.classify(frame(spark, [GOOD]), keep_body=True)).orderBy("state_pos").first()["slots"]
    assert out[1] == "FL46    " and out[12] == "[1,2]" and out[14] == "0123" and out[8] == "false"
    assert out[3] == "1704067199"


def test_json_round_trip_of_decoded_rows(spark):
    raw = ingest.decoded_states(P.classify(frame(spark, [GOOD]))).orderBy("state_pos")
    cols = ["icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude", "latitude",
            "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate", "sensors", "geo_altitude",
            "squawk", "spi", "position_source"]
    states = [[r[c] for c in cols] for r in raw.collect()]
    body = json.dumps({"time": 1704067200, "states": states})
    back = ingest.decoded_states(P.classify(frame(spark, [body]))).orderBy("state_pos").select(*cols).collect()
    assert [list(r) for r in back] == states


def test_text_after_the_object_spoils_a_body(spark):
    good = '{"time": 1704067200, "states": [' + SLOT17 + "]}"
    for after in ("] <html>}", "} {}", ", {}", ", 5] }", "]", "x}"):
        assert outcomes(spark, [good + after]) == [("not_json", None)], after
    assert outcomes(spark, [f" \n{good}\t "]) == [("accepted", None)]
