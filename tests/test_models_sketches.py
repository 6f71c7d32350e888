"""Held-out accuracy of the classifier and error bounds of the approximate summaries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from airstate.operators import models, sketches, traffic
from airstate.operators.cleaning import clean
from airstate.plans import analysis, tracks
from airstate.sources.tables import read_state_vectors
from table_folders import data_dir


def test_ground_classifier_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    raw = read_state_vectors(spark, folder)
    pred = tracks.ground_state_classifier(spark, folder)
    truth = raw.dropDuplicates(["snapshot_id", "state_pos"]).select("snapshot_id", "state_pos", "on_ground")
    assert pred.count() == truth.count()
    test = pred.join(truth, ["snapshot_id", "state_pos"]).where(
        (F.col("state_pos") % 5 == 0) & F.col("on_ground").isNotNull()
    )
    stats = test.agg(
        F.avg((F.col("predicted_on_ground") == F.col("on_ground")).cast("double")).alias("acc"),
        F.avg(F.col("on_ground").cast("double")).alias("share"),
    ).first()
    majority = max(stats["share"], 1 - stats["share"])
    assert stats["acc"] >= 0.95 and stats["acc"] > majority
    bad = pred.where((F.col("ground_probability") < 0) | (F.col("ground_probability") > 1)).count()
    assert bad == 0


def test_hot_spots_cover_every_valid_position(spark):
    folder = data_dir("sf0.01")
    out = tracks.airspace_density_clusters(spark, folder, 8).collect()
    assert len(out) == 8
    from airstate.functions.columns import valid_position
    n = clean(read_state_vectors(spark, folder)).where(valid_position()).count()
    assert sum(r["states"] for r in out) == n
    assert all(-90 <= r["centre_latitude"] <= 90 and -180 <= r["centre_longitude"] <= 180 for r in out)


def test_approx_distinct_within_tolerance(spark):
    c = clean(read_state_vectors(spark, data_dir("sf0.01")))
    exact = {r[0]: r[2] for r in traffic.distinct_aircraft_by_country(c).collect()}
    approx = traffic.approx_distinct_aircraft_by_country(c).collect()
    assert {r[0] for r in approx} == set(exact)
    for country, _, est in approx:
        assert abs(est - exact[country]) <= max(0.05 * exact[country], 2)


def test_approx_top_countries_bounds(spark):
    c = clean(read_state_vectors(spark, data_dir("sf0.01")))
    n = c.count()
    exact = {r[0]: r[1] for r in c.groupBy("origin_country").count().collect()}
    got = sketches.approx_top_countries(c, 20).collect()
    assert len(got) <= 20 and len({r[0] for r in got}) == len(got)
    for country, est in got:
        assert abs(est - exact[country]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[19]
    must = {k for k, v in exact.items() if v > kth + 0.002 * n}
    assert must <= {r[0] for r in got}


def test_percentile_ranks(spark):
    c = clean(read_state_vectors(spark, data_dir("sf0.01")))
    vals = {}
    for country, v in c.where(F.col("velocity_kmh").isNotNull()).select("origin_country", "velocity_kmh").collect():
        vals.setdefault(country, []).append(v)
    for row in sketches.speed_percentiles_by_country(c).collect():
        xs = sorted(vals[row["origin_country"]])
        n = len(xs)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            tol = 0.01 * n
            if tol < 1:
                assert target in ranks
            else:
                assert any(abs(r - target) <= tol for r in ranks)
