"""Coverage reports against plain SQL, and the reasons for which old files are rejected."""

from __future__ import annotations

import statistics

import pytest

from airstate.operators import coverage as operators


@pytest.mark.parametrize("block", [24, 30, 10_000])
def test_thin_snapshots(spark, monkeypatch, block):
    """Sizes are made up: a snapshot is thin next to the 24 before it, wherever blocks end."""
    monkeypatch.setattr(operators, "BLOCK_SNAPSHOTS", block)
    sizes = [40 + i % 7 for i in range(100)]
    for at in (0, 1, 23, 24, 25, 60, 61, 99):
        sizes[at] = 9
    ids = [f"202603{1 + i // 24:02d}_{i % 24:02d}0000" for i in range(100)]
    rows = [(s, p) for s, n in zip(ids, sizes) for p in [*range(n), 0]]
    got = operators.thin_snapshots(spark.createDataFrame(rows, "snapshot_id string, state_pos int")).collect()
    medians = {i: statistics.median(sizes[max(0, i - 24) : i]) for i in range(1, 100)}
    expected = {(ids[i], sizes[i], float(m)) for i, m in medians.items() if sizes[i] < 0.5 * m}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
