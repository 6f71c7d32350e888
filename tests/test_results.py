"""Results worked out in plain Python from the rows of a table, and compared with the jobs'."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
from collections import Counter, defaultdict

import pytest
from helpers import duck
from table_folders import data_dir

from airstate.operators import ingest
from airstate.plans import analysis, jobs, rows, streams, tracks
from airstate.sources import payloads as P
from airstate.sources.tables import read_landed_payloads, read_state_vectors

UTC = dt.timezone.utc


def is_clean(r):
    there = lambda x: x is not None and not math.isnan(x)
    return r.callsign is not None and there(r.longitude) and there(r.latitude) and r.origin_country is not None


def text(found):
    return sorted(str(tuple(r)) for r in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_csv_files_hold_the_results_in_order(spark, scratch, folder):
    got = {r.name: r for r in analysis.csv_export(spark, data_dir(folder), scratch).collect()}
    for name, sql in {
        "top_countries": analysis.TOP_COUNTRIES_SQL, "speed_distribution": analysis.SPEED_DISTRIBUTION_SQL,
        "avg_altitude": analysis.AVG_ALTITUDE_BY_COUNTRY_SQL, "fastest_countries": analysis.FASTEST_COUNTRIES_SQL,
    }.items():
        columns, expected = duck(data_dir(folder), sql)
        (file,) = glob.glob(f"{scratch}/{name}/part-*.csv")
        with open(file, encoding="utf-8", newline="") as f:
            header, *lines = csv.reader(f, escapechar="\\")
        assert header == columns and (got[name].header, got[name].data_rows) == (",".join(columns), len(expected))
        number = lambda x: float(x) if not isinstance(x, str) or x.replace(".", "").lstrip("-").isdigit() else x
        assert [[number(x) for x in line] for line in lines] == [[number(x) for x in row] for row in expected]


def test_times_of_states(spark):
    raw = read_state_vectors(spark, data_dir("odd")).collect()
    instant = lambda s: None if s is None else dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)
    expected = []
    for r in raw:
        at = dt.datetime.strptime(r.snapshot_id, "%Y%m%d_%H%M%S")
        age = None if r.time_position is None else int(at.replace(tzinfo=UTC).timestamp()) - r.time_position
        expected.append((r.snapshot_id, r.state_pos, at, instant(r.time_position), instant(r.last_contact), age))
    got = rows.state_time_parse(spark, data_dir("odd")).selectExpr(
        "snapshot_id", "state_pos", *(f"cast({c} as timestamp_ntz)" for c in ("snapshot_ts", "position_ts", "contact_ts")), "position_age_s"
    )
    assert text(got.collect()) == text(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_are_chains_of_close_pairs(spark, folder):
    above = {}

    def root(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for sid, a, b, *_ in duck(data_dir(folder), tracks.PROXIMITY_PAIRS_SQL)[1]:
        a, b = sorted((root((sid, a)), root((sid, b))))
        above[b] = a
    size = Counter(root(x) for x in above)
    expected = [(*x, root(x)[1], size[root(x)]) for x in above]
    assert text(tracks.proximity_clusters(spark, data_dir(folder)).collect()) == text(expected)


def test_published_rows(spark, scratch):
    """Twice into one lake: every clean row with its speed, and no copy of a copy."""
    for _ in range(2):
        got = jobs.publish_processed(spark, data_dir("odd"), scratch).drop("sensors").collect()
    clean = [r for r in read_state_vectors(spark, data_dir("odd")).drop("sensors").collect() if is_clean(r)]
    assert text(r[:-1] for r in got) == text(clean) and clean
    assert all(
        r.velocity is None and r.velocity_kmh is None or math.isclose(r.velocity * 3.6, r.velocity_kmh, abs_tol=0.00501) for r in got
    )


def landed_states(spark, folder):
    """Each accepted payload with its landing time and its decoded states."""
    payloads = read_landed_payloads(spark, data_dir(folder))
    good = P.classify(payloads).where("outcome = 'accepted'")
    landed = {r.payload_id: r.landed_at for r in payloads.collect()}
    states = defaultdict(list)
    for r in ingest.decoded_states(good).collect():
        states[r.payload_id].append(r)
    return [(landed[r.payload_id], r.payload_id, r.time_epoch, states[r.payload_id]) for r in good.collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hourly_traffic(spark, folder):
    seen, counts = set(), Counter()
    for landed, _, time, states in sorted(landed_states(spark, folder), key=lambda x: x[:2]):
        if time is None or landed.timestamp() > (time // 3600 + 3) * 3600 or time in seen:
            continue
        seen.add(time)
        counts.update((time // 3600 * 3600, r.origin_country) for r in states if is_clean(r))
    got = streams.hourly_traffic_stream(spark, data_dir(folder)).collect()
    assert {(int(r.window_start.timestamp()), r.origin_country): r.states for r in got} == counts and len(got) == len(counts)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_positions_of_the_stream(spark, folder):
    best = {}
    for landed, payload_id, time, states in landed_states(spark, folder):
        t = int(landed.timestamp()) if time is None else time
        for r in states:
            if r.longitude is not None and r.latitude is not None and abs(r.longitude) <= 180 and abs(r.latitude) <= 90:
                row = ((t, r.state_pos, payload_id), r)
                best[r.icao24] = max(best.get(r.icao24, row), row, key=lambda x: x[0])
    expected = [
        (icao24, dt.datetime.fromtimestamp(t, UTC).strftime("%Y%m%d_%H%M%S"), pos, payload_id, r.longitude, r.latitude,
         r.baro_altitude, r.velocity, r.on_ground)
        for icao24, ((t, pos, payload_id), r) in best.items()
    ]
    assert text(streams.streaming_latest_positions(spark, data_dir(folder)).collect()) == text(expected)
