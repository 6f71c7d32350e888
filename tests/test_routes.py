"""Usual routes against plain SQL and brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from test_flights import at, states

from airstate.operators import routes


def sequences(cells, longest):
    """All sequences of cells in this order, neighbours in them different."""
    found = {c for n in range(2, longest + 1) for c in combinations(cells, n)}
    return {c for c in found if all(a != b for a, b in zip(c, c[1:]))}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=16), st.integers(2, 5))
def test_shortened_flights_follow_the_same_routes(cells, longest):
    left = routes.shortened(np.array(cells), longest)
    assert sequences(left.tolist(), longest) == sequences(cells, longest)


def test_length_of_shortened_flights():
    """A hundred times as many states leave hardly more cells."""
    flown = np.random.default_rng(1).integers(0, 50, 1_000_000)
    assert len(routes.shortened(flown, 4)) < 2 * len(routes.shortened(flown[:10_000], 4)) < 2000


def test_routes_across_days_gaps_and_the_meridian(spark):
    """Flights over midnight and the month's end are whole; a long gap ends them; 180 counts as -180."""
    fly = lambda aircraft, snapshot, lon, pos=0: {
        "icao24": aircraft, "snapshot_id": snapshot, "state_pos": pos, "longitude": lon, "latitude": 90.0
    }
    rows = []
    for k, aircraft in enumerate("abcde"):
        rows += [fly(aircraft, "20260331_200000", 180.0, k), fly(aircraft, "20260401_010000", -4.9, k)]
        rows += [fly(aircraft, "20260401_060000", -176.0, k), fly(aircraft, "20260401_130000", 50.0, k)]
    got = routes.usual_routes(states(spark, rows + rows[:3])).collect()
    assert {tuple(r) for r in got} == {
        ("90,-180 > 90,-5", 5), ("90,-5 > 90,-180", 5), ("90,-180 > 90,-5 > 90,-180", 5),
    }
    assert routes.usual_routes(states(spark, rows[:16])).count() == 0
    assert routes.usual_routes(states(spark, [at(1, 1)])).count() == 0
