"""Properties: histogram totals, partitioning independence, order independence of upserts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstate.operators import analytics, quality, traffic
from airstate.operators.cleaning import clean
from airstate.schema import RAW_SCHEMA
from airstate.sinks.positions import merge_positions
from airstate.sources.tables import read_state_vectors
from table_folders import data_dir


def test_histograms_add_up(spark):
    c = clean(read_state_vectors(spark, data_dir("odd")))
    speeds = c.where(F.col("velocity_kmh").isNotNull()).count()
    assert analytics.speed_distribution(c).agg(F.sum("count")).first()[0] == speeds
    alts = c.where(F.col("baro_altitude").isNotNull() & ~F.isnan("baro_altitude")).count()
    assert traffic.altitude_distribution(c).agg(F.sum("count")).first()[0] == alts


def test_results_do_not_depend_on_partitioning(spark):
    raw = read_state_vectors(spark, data_dir("odd"))
    a = quality.quality_report(raw, timestamp="t").collect()
    b = quality.quality_report(raw.repartition(13, "icao24"), timestamp="t").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    x = analytics.top_countries(clean(raw)).collect()
    y = analytics.top_countries(clean(raw.repartition(7))).collect()
    assert list(map(tuple, x)) == list(map(tuple, y))


state = st.tuples(
    st.sampled_from(["000000", "abc123", "def456"]),
    st.sampled_from(["20240101_000000", "20240101_001000", "20240102_000000"]),
    st.integers(min_value=0, max_value=5),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-200, max_value=200)),
    st.floats(min_value=-100, max_value=100),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(state, min_size=1, max_size=12), st.randoms())
def test_position_upsert_is_order_independent(spark, states, rnd):
    # Made-up states; keys repeat so that newer and older versions of one aircraft meet.
    rows = [(s, p, i, "CS", "X", None, 0, lon, lat, 1.0, False, 1.0, 1.0, None, None, None, None, None, None)
            for i, s, p, lon, lat in states]
    seen = {}
    for r in rows:
        seen[(r[0], r[1])] = r
    rows = list(seen.values())
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    whole = merge_positions(None, df)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    half = len(shuffled) // 2
    step = merge_positions(None, spark.createDataFrame(shuffled[:half] or shuffled[:1], RAW_SCHEMA))
    step = merge_positions(step, spark.createDataFrame(shuffled[half:] or shuffled[:1], RAW_SCHEMA))
    again = merge_positions(step, spark.createDataFrame(shuffled, RAW_SCHEMA))
    key = lambda d: sorted(tuple(str(x) for x in r) for r in d.collect())
    assert key(whole) == key(step) == key(again)
