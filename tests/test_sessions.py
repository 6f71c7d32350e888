"""Sessions from the payload stream against plain Python over all payloads, in one batch and in several."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from table_folders import data_dir

from airstate.operators import ingest
from airstate.plans import streams
from airstate.sources import payloads as P
from airstate.sources.tables import read_landed_payloads
from airstate.streaming import ingest as S
from airstate.streaming import sessions

GAP, LATENESS = sessions.GAP_S, sessions.LATENESS_S


def expected(payloads):
    """All sightings of an aircraft in order, cut at long gaps; complete if a payload landed late enough."""
    good = P.classify(payloads).where("outcome = 'accepted' and time_epoch is not null")
    landed = {r.payload_id: r.landed_at.timestamp() for r in payloads.collect()}
    times = {r.payload_id: r.time_epoch for r in good.collect()}
    seen = defaultdict(lambda: defaultdict(list))
    for r in ingest.decoded_states(good).select("payload_id", "icao24", "baro_altitude").collect():
        time = times[r.payload_id]
        if r.icao24 is not None and landed[r.payload_id] <= time + LATENESS:
            seen[r.icao24][time].append(r.baro_altitude)
    out = []
    for icao24, heights in seen.items():
        order = sorted(heights)
        starts = [i for i, t in enumerate(order) if i == 0 or t - order[i - 1] > GAP]
        for a, b in zip(starts, [*starts[1:], len(order)]):
            known = [h for t in order[a:b] for h in heights[t] if h is not None]
            if max(landed.values()) > order[b - 1] + GAP + LATENESS:
                out.append((icao24, order[a], order[b - 1], b - a, max(known, default=None)))
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_batch(spark, folder):
    want = expected(read_landed_payloads(spark, data_dir(folder)))
    assert rows(streams.streaming_flight_sessions(spark, data_dir(folder))) == want and want


def test_batches_and_restarts_change_nothing(spark, scratch):
    payloads = read_landed_payloads(spark, data_dir("odd"))
    want, schema = expected(payloads), payloads.schema
    found = sorted(payloads.collect(), key=lambda r: (r.landed_at, r.payload_id))
    os.makedirs(f"{scratch}/landing")
    size = len(found) // 4 + 1
    counts = []
    for k in range(0, len(found), size):
        spark.createDataFrame(found[k : k + size], schema).coalesce(1).write.parquet(f"{scratch}/landing/b{k:03d}")
        source = S.payload_stream(spark, f"{scratch}/landing/*", max_files=1)
        sessions.start_sessions(source, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        counts.append(sessions.read_sessions(spark, f"{scratch}/out").count())
    assert rows(sessions.read_sessions(spark, f"{scratch}/out")) == want
    assert counts == sorted(counts) and len(set(counts)) > 1
