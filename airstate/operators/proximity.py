"""Close pairs of airborne aircraft within one snapshot, and clusters linked by them.

Candidate pairs come from a spatial hash join, not a cross join: every eligible state is
placed in a cell of a 3-D grid over Earth-centred coordinates whose side is a few times the
distance limit. Two states closer than the limit along the great circle are closer in a
straight line too, so one lies in a cell that the other comes within the limit of. One side of
the join is copied into all such cells, fewer than three on average, and joined on
(snapshot_id, cell); the exact haversine distance and altitude difference then filter the
candidates. Work grows with the number of truly nearby states, not with the square of a
snapshot's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import haversine_km, unit_vector_km, valid_position

# Separation limits: 5 nautical miles horizontally and 1000 feet vertically.
PAIR_DISTANCE_KM = 9.26
PAIR_HEIGHT_M = 304.8

# Side of a grid cell in distance limits. Larger cells need fewer copies but hold more candidates.
CELL_SIDE = 5


def eligible_states(raw: DataFrame) -> DataFrame:
    """Distinct airborne states with an altitude and a valid position."""
    states = (
        raw.where((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull() & valid_position())
        .select("snapshot_id", "state_pos", "icao24", "latitude", "longitude", "baro_altitude")
        .dropDuplicates(["snapshot_id", "state_pos"])
    )
    return states


def close_pairs(raw: DataFrame, distance_km: float = PAIR_DISTANCE_KM, height_m: float = PAIR_HEIGHT_M) -> DataFrame:
    """Pairs (pos_a < pos_b) of eligible states of one snapshot within both limits."""
    side = distance_km * CELL_SIDE
    cell = lambda at: F.floor(at / side).cast("int")
    places = dict(zip(("cx", "cy", "cz"), unit_vector_km(F.col("latitude"), F.col("longitude"))))
    state = F.struct("state_pos", "icao24", "latitude", "longitude", "baro_altitude")
    states = eligible_states(raw)
    own = states.select("snapshot_id", state.alias("a"), *(cell(at).alias(axis) for axis, at in places.items()))
    near = states.select(
        "snapshot_id", state.alias("b"),
        *(F.sequence(cell(at - distance_km), cell(at + distance_km)).alias(axis) for axis, at in places.items()),
    )
    for axis in places:
        near = near.withColumn(axis, F.explode(axis))
    met = own.join(near, ["snapshot_id", *places]).where(F.col("a.state_pos") < F.col("b.state_pos"))
    dist = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    height = F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude"))
    return (
        met.select(
            "snapshot_id", F.col("a.state_pos").alias("pos_a"), F.col("b.state_pos").alias("pos_b"),
            F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"),
            dist.alias("distance_km"), height.alias("height_diff_m"),
        )
        .where((F.col("distance_km") < F.lit(distance_km)) & (F.col("height_diff_m") < F.lit(height_m)))
    )


def connected_clusters(pairs: DataFrame) -> DataFrame:
    """Clusters of states linked by chains of close pairs, within each snapshot.

    Label propagation: every state starts with the least position among itself and its
    neighbours, and repeatedly takes the least label among itself and its neighbours, then
    that label's own label, until no label changes. Labels so travel ever longer steps, and
    long chains take few rounds. Each round's result is written with ``checkpoint()`` to the session's shared checkpoint folder, so
    lineage stays one round long and a lost executor costs one round. Returns one row per
    state in at least one pair with ``cluster_id`` (least state_pos of its cluster) and
    ``cluster_size``.
    """
    link = lambda src, dst: F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
    edges = pairs.select("snapshot_id", F.inline(F.array(link("pos_a", "pos_b"), link("pos_b", "pos_a")))).checkpoint()
    labels = edges.groupBy("snapshot_id", F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.min("src")).alias("label")
    ).checkpoint()
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("node", "src"), ["snapshot_id", "src"])
            .groupBy("snapshot_id", F.col("dst").alias("node"))
            .agg(F.min("label").alias("nbr"))
        )
        updated = labels.join(spread, ["snapshot_id", "node"], "left").select(
            "snapshot_id",
            "node",
            F.least("label", F.coalesce("nbr", "label")).alias("label"),
            F.coalesce(F.col("nbr") < F.col("label"), F.lit(False)).alias("_changed"),
        ).checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
        further = labels.select("snapshot_id", F.col("node").alias("label"), F.col("label").alias("next"))
        labels = labels.join(further, ["snapshot_id", "label"]).select("snapshot_id", "node", F.col("next").alias("label"))
    sizes = labels.groupBy("snapshot_id", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["snapshot_id", "label"]).select(
        "snapshot_id",
        F.col("node").cast("int").alias("state_pos"),
        F.col("label").cast("int").alias("cluster_id"),
        "cluster_size",
    )
