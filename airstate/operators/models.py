"""Learned models over state vectors, trained and applied with Spark MLlib.

* Surface/airborne classifier: a random forest on speed, the two altitudes and the climb
  rate, with explicit missing-value indicators (features may be null or NaN).
* Airspace hot spots: k-means over positions mapped to Earth-centred 3-D coordinates, so
  clusters do not tear at the antimeridian and distances are not distorted near the poles.

Training and scoring are distributed MLlib jobs; nothing is collected to the driver but
the fitted model.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import unit_vector_km, valid_position

GROUND_FEATURES = ("velocity", "baro_altitude", "geo_altitude", "vertical_rate")

# Rows held out for testing: every state whose position in its payload is a multiple of 5.
TEST_MODULUS = 5

# Labelled states to which the classifier is fitted at most; all states are scored.
MAX_FIT_ROWS = 2_000_000


def _feature_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = []
    for c in GROUND_FEATURES:
        v = F.col(c)
        missing = v.isNull() | F.isnan(v)
        df = df.withColumn(f"f_{c}", F.when(missing, F.lit(0.0)).otherwise(v)).withColumn(
            f"m_{c}", missing.cast("double")
        )
        cols += [f"f_{c}", f"m_{c}"]
    return df, cols


def ground_state_classifier(raw: DataFrame, seed: int = 7, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Probability that each distinct state is on the ground, from a random forest.

    Fitted only on labelled rows whose state_pos is not a multiple of 5. If there are more
    than about ``max_fit_rows`` of them, an even share is chosen by a hash of the key, so
    reruns choose alike. Every distinct (snapshot_id, state_pos) is scored.
    """
    states = raw.select("snapshot_id", "state_pos", "on_ground", *GROUND_FEATURES).dropDuplicates(
        ["snapshot_id", "state_pos"]
    ).checkpoint()
    featured, cols = _feature_columns(states)
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(featured)
    train = assembled.where(
        F.col("on_ground").isNotNull() & ((F.col("state_pos") % TEST_MODULUS) != 0)
    ).withColumn("label", F.col("on_ground").cast("double"))
    share = max_fit_rows / max(train.count(), 1)
    if share < 1:
        train = train.where(F.pmod(F.xxhash64("snapshot_id", "state_pos"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=seed, subsamplingRate=0.8
    ).fit(train)
    scored = model.transform(assembled)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "snapshot_id", "state_pos", p.alias("ground_probability"), (p >= 0.5).alias("predicted_on_ground")
    )


def airspace_hot_spots(cleaned: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Fixed number of airspace hot spots: centre, traffic and aircraft per k-means cluster."""
    x, y, z = unit_vector_km(F.col("latitude"), F.col("longitude"))
    pts = cleaned.where(valid_position()).select("icao24", x.alias("x"), y.alias("y"), z.alias("z"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id", maxIter=30).fit(vec)
    assigned = model.transform(vec)
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("states"),
        F.countDistinct("icao24").alias("aircraft"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg("z").alias("mz"),
    )
    # Centre of the cluster projected back to the sphere.
    return stats.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.degrees(F.atan2("mz", F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("my", "mx")).alias("centre_longitude"),
        "states",
        "aircraft",
    )
