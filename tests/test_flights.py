"""Flight jobs against plain SQL and brute force, and their rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstate.operators import airfields, areas, instants, reception
from airstate.operators import flights as legs
from airstate.schema import RAW_SCHEMA


def states(spark, rows):
    """Raw rows from dictionaries; columns not given are null but for the address."""
    full = [tuple({"icao24": "abc123", "state_pos": 0, "last_contact": 0, **r}.get(c) for c in RAW_SCHEMA.names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def at(day, hour, **more):
    return {"snapshot_id": f"202603{day:02d}_{hour:02d}0000", **more}


def test_legs_across_groups_and_gaps(spark):
    up = lambda day, hour, **more: at(day, hour, on_ground=False, **more)
    down = lambda day, hour, **more: at(day, hour, on_ground=True, **more)
    rows = [
        up(1, 0), down(1, 1), up(1, 2, callsign="  "), up(1, 3, callsign=" One "), down(1, 4), up(1, 5, callsign="Two"),
        up(2, 4), down(3, 3), down(3, 4), up(3, 5), down(4, 6),  # 25 hours without a state
        up(4, 7), down(5, 6), up(5, 6, state_pos=1), down(5, 6, state_pos=2), up(5, 7),
    ]
    got = legs.flight_legs(states(spark, rows + rows[:5])).orderBy("departure_snapshot_id", "departure_pos").collect()
    assert [(r.departure_snapshot_id[6:11], r.departure_pos, r.arrival_snapshot_id[6:11], r.duration_s // 3600, r.airborne_states, r.callsign) for r in got] == [
        ("01_01", 0, "01_04", 3, 2, "One"), ("01_04", 0, "03_03", 47, 2, "Two"), ("04_06", 0, "05_06", 24, 1, None),
        ("05_06", 0, "05_06", 0, 1, None),
    ]


def test_airfield_on_the_meridian(spark):
    """Cells on both sides of it belong together, and 180 degrees east lies with 180 west."""
    places = [(10.01, 179.99), (10.2, -179.95), (10.01, 180.0), (50.0, 0.0)]
    rows = [
        at(1, k % 20, icao24=f"a{i}", state_pos=i * 9 + k, latitude=lat, longitude=lon, on_ground=True)
        for i in range(5) for k, (lat, lon) in enumerate(places)
    ]
    rows += [at(2, 1, icao24="a0", latitude=10.2, longitude=-179.95, on_ground=True)]
    got = airfields.airfields(states(spark, rows)).orderBy("latitude").collect()
    assert [tuple(r) for r in got] == [(10.1875, -179.9375, 3, 16, 5), (50.0625, 0.0625, 1, 5, 5)]


def test_sectors(spark):
    cases = [
        ((0, 0, 0, 0), 0), ((0, 180, 0, -180), 0), ((90, 5, 90, 70), 0), ((0, 0, 1, 0), 0), ((0, 180, 1, -180), 0),
        ((10, 0, 10.5, -0.001), 11), ((0, 0, 1, -1e-12), 11), ((0, 0, 0, 1), 3), ((0, 0, -1, 0), 6), ((0, 179.5, 0, -179.5), 3),
        ((0, -179.5, 0, 179.5), 9), ((-10, 20, -11, 21), 4),
    ]
    rows = spark.createDataFrame([(i, *map(float, c)) for i, (c, _) in enumerate(cases)], "i int, a double, b double, c double, d double")
    sector = reception.bearing_sector(*map(F.col, "abcd"))
    assert [r[0] for r in rows.orderBy("i").select(sector).collect()] == [s for _, s in cases]


def plain_positions(rows, step=3600, gap=21600):
    """Positions on chords between neighbouring fixes, all fixes of an aircraft in one list."""
    fixes = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.snapshot_id, r.state_pos)):
        if r.time_position is not None and None not in (r.longitude, r.latitude) and abs(r.longitude) <= 180 and abs(r.latitude) <= 90:
            fixes[r.icao24][r.time_position] = (r.longitude, r.latitude)
    vector = lambda p: [math.cos(math.radians(p[1])) * math.cos(math.radians(p[0])),
                        math.cos(math.radians(p[1])) * math.sin(math.radians(p[0])), math.sin(math.radians(p[1]))]
    out = {}
    for aircraft, found in fixes.items():
        times = sorted(found)
        out.update({(aircraft, t): (vector(found[t]), 0) for t in times if t % step == 0})
        for a, b in zip(times, times[1:]):
            if b - a > gap:
                continue
            p, q = vector(found[a]), vector(found[b])
            angle = 2 * math.asin(min(1, math.dist(p, q) / 2))
            for t in range((a // step + 1) * step, b, step):
                f = (t - a) / (b - a)
                w = (1 - f, f) if angle < 1e-12 else (math.sin((1 - f) * angle) / math.sin(angle), math.sin(f * angle) / math.sin(angle))
                out[aircraft, t] = ([w[0] * x + w[1] * y for x, y in zip(p, q)], b - a)
    return out, vector


def test_positions_across_the_meridian(spark):
    fix = lambda t, lon, **more: at(1, 0, time_position=t, longitude=lon, latitude=0.0, **more)
    rows = [fix(1800, 179.0), fix(5400, -179.0, state_pos=1), fix(5400, -178.0, state_pos=2), fix(40000, 0.0, state_pos=3)]
    got = instants.positions_at_instants(states(spark, rows)).collect()
    assert [(r.instant, round(r.longitude, 9), r.gap_s) for r in got] == [(3600, -179.5, 3600)]


def test_similar_aircraft_at_the_limit(spark):
    """Four of five cells, three of five, and areas too small to compare."""
    flown = {"a": range(5), "b": range(4), "c": range(3), "d": range(2), "e": range(2, 7)}
    rows = [at(1, 0, icao24=a, longitude=5.0 * i, latitude=1.0, state_pos=k * 9 + i) for k, (a, cells) in enumerate(flown.items()) for i in cells]
    got = areas.similar_aircraft(states(spark, rows)).collect()
    assert sorted((r.icao24_a, r.icao24_b, r.shared_cells, r.similarity) for r in got) == [
        ("a", "b", 4, 0.8), ("a", "c", 3, 0.6), ("b", "c", 3, 0.75),
    ]


def test_airfield_along_a_winding_chain(spark):
    """A long chain of busy cells is one airfield, found in few steps."""
    path = [(row, column) for row in range(0, 24, 2) for column in (range(12) if row % 4 == 0 else reversed(range(12)))]
    path += [(row, 11 if row % 4 == 1 else 0) for row in range(1, 23, 2)]
    rows = [
        at(1, 0, icao24=f"a{i}", state_pos=k * 5 + i, latitude=row / 8, longitude=column / 8, on_ground=True)
        for k, (row, column) in enumerate(path) for i in range(5)
    ]
    spark.sparkContext.setJobGroup("winding", "")
    got = airfields.airfields(states(spark, rows)).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("winding"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [(r.cells, r.states, r.aircraft) for r in got] == [(len(path), 5 * len(path), 5)]
    assert jobs < 150


def test_traffic_along_a_winding_chain(spark):
    """Take-offs from both ends of a long chain of busy cells belong to one airfield."""
    path = [(row, column) for row in range(0, 24, 2) for column in (range(12) if row % 4 == 0 else reversed(range(12)))]
    path += [(row, 11 if row % 4 == 1 else 0) for row in range(1, 23, 2)]
    place = lambda k, i: {"icao24": f"a{k}-{i}", "state_pos": k * 5 + i, "latitude": path[k][0] / 8, "longitude": path[k][1] / 8}
    rows = [at(1, 0, on_ground=True, **place(k, i)) for k in range(len(path)) for i in range(5)]
    rows += [at(1, 1, on_ground=False, **place(k, 0)) for k in (0, 143)]
    got = airfields.airfield_traffic(states(spark, rows)).collect()
    assert [(r.departures, r.arrivals, r.aircraft) for r in got] == [(2, 0, 2)]


def test_only_similar_areas_are_compared(spark):
    """Areas that share a few cells hardly ever meet; those at the limit of similarity do."""
    random = np.random.default_rng(1)
    drawn = [random.permutation(300)[:60].tolist() for _ in range(200)]
    # 45 of 75 cells are in both.
    drawn += [cells[:45] + list(range(1000 + 15 * i, 1015 + 15 * i)) for i, cells in enumerate(drawn[:50])]
    rows = [
        at(1, 0, icao24=f"{k:03d}", state_pos=k * 60 + i, latitude=cell // 72 * 5 - 89.0, longitude=cell % 72 * 5 - 179.0)
        for k, cells in enumerate(drawn) for i, cell in enumerate(cells)
    ]
    got = areas.similar_aircraft(states(spark, rows)).collect()
    assert sorted((r.icao24_a, r.icao24_b, r.shared_cells) for r in got) == [(f"{i:03d}", f"{200 + i:03d}", 45) for i in range(50)]
    signed = areas.areas(states(spark, rows).where("icao24 < '200'"), 3).select("icao24", areas.signature(0.6)("cells")["bands"].alias("bands"))
    bands = [set(r.bands) for r in signed.collect()]
    met = sum(not a.isdisjoint(b) for i, a in enumerate(bands) for b in bands[:i])
    assert met < 0.02 * 200 * 199 / 2
