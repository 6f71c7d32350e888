"""Thinned tracks: every dropped fix can be redrawn, and no kept one is needless."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from test_flights import at, states

from airstate.operators import thinning


def pieces(rows, gap=21600):
    """The fixes of every track between two long gaps, all in one list, as (time, row)."""
    tracks = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.snapshot_id, r.state_pos)):
        if r.time_position is not None and None not in (r.longitude, r.latitude) and abs(r.longitude) <= 180 and abs(r.latitude) <= 90:
            tracks[r.icao24][r.time_position] = r
    for track in tracks.values():
        piece = []
        for t in sorted(track):
            if piece and t - piece[-1][0] > gap:
                yield piece
                piece = []
            piece.append((t, track[t]))
        yield piece


def vector(r):
    lon, lat = math.radians(r.longitude), math.radians(r.latitude)
    return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])


def farthest_km(piece, a, b):
    """The greatest distance of the fixes between ``a`` and ``b`` from the flight from ``a`` to ``b``, one by one."""
    (ta, p), (tb, q) = ((t, vector(r)) for t, r in (piece[a], piece[b]))
    angle = math.atan2(np.linalg.norm(np.cross(p, q)), p @ q)
    across = q - (p @ q) * p
    across = across / (np.linalg.norm(across) or 1.0)
    found = 0.0
    for t, r in piece[a + 1 : b]:
        turn, point = angle * (t - ta) / (tb - ta), vector(r)
        place = math.cos(turn) * p + math.sin(turn) * across
        found = max(found, 6371.0088 * math.atan2(np.linalg.norm(np.cross(place, point)), place @ point))
    return found


def check(raw, thinned, limit=1.0):
    """Both laws for every piece; returns the numbers of all and of kept fixes."""
    kept = {(r.icao24, r.time_position): tuple(r) for r in thinned.collect()}
    assert len(kept) == thinned.count()
    total = 0
    for piece in pieces(raw.collect()):
        total += len(piece)
        left = [i for i, (t, r) in enumerate(piece) if (r.icao24, t) in kept]
        assert left[0] == 0 and left[-1] == len(piece) - 1
        for i in left:
            r = piece[i][1]
            assert kept[r.icao24, r.time_position] == (r.icao24, r.time_position, r.longitude, r.latitude, r.snapshot_id, r.state_pos)
        assert all(farthest_km(piece, a, b) <= limit + 1e-5 for a, b in zip(left, left[1:]))
        assert all(farthest_km(piece, a, b) > limit - 1e-5 for a, b in zip(left, left[2:]))
    return total, len(kept)


def test_long_tracks(spark):
    """An aircraft parked for twenty days, one on a steady course over midnight, one that circles, one that strays at random."""
    random = np.random.default_rng(7)

    def track(name, times, place):
        for i, t in enumerate(times):
            lon, lat = place(int(t))
            yield at(1, 0, icao24=name, state_pos=i, time_position=int(t), longitude=float(lon), latitude=float(lat))

    rows = [
        *track("parked", range(0, 20 * 86400, 7200), lambda t: (10 + random.uniform(0, 0.004), 50)),
        *track("steady", range(80000, 100000, 600), lambda t: ((t / 600 + 30) % 360 - 180, 0)),
        *track("circle", range(50000, 250000, 1500), lambda t: (math.cos(t / 9000), math.sin(t / 9000))),
        *track("random", np.cumsum(random.integers(1, 9000, 200)), lambda t: (random.uniform(-0.02, 0.02), 89 + random.uniform(-0.01, 0.01))),
        *track("twice", [5, 5, 86400 * 9], lambda t: (random.uniform(-180, 180), 0)),
    ]
    raw = states(spark, rows + rows[:50])
    thinned = thinning.thinned_tracks(raw)
    total, kept = check(raw, thinned)
    counts = {r.icao24: r["count"] for r in thinned.groupBy("icao24").count().collect()}
    assert counts["parked"] == counts["steady"] == counts["twice"] == 2 and kept < total / 2
    assert check(raw, thinning.thinned_tracks(raw, limit=30.0), 30.0)[1] < kept


def test_no_fixes(spark):
    assert thinning.thinned_tracks(states(spark, [at(1, 1, longitude=1.0, latitude=1.0)])).count() == 0
