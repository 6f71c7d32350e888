"""Where every aircraft was at given instants, although each reports at its own moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.columns import haversine_km, valid_position
from airstate.operators.tracks import KEY
from airstate.schema import EARTH_RADIUS_KM


def point_between(a: Column, b: Column, share: Column) -> tuple[Column, Column]:
    """Longitude and latitude at ``share`` of the way from place ``a`` to ``b`` along their great circle."""
    angle = haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) / EARTH_RADIUS_KM
    weights = F.sin((1 - share) * angle) / F.sin(angle), F.sin(share * angle) / F.sin(angle)

    def mixed(axis):
        return sum(w * axis(F.radians(p["latitude"]), F.radians(p["longitude"])) for w, p in zip(weights, (a, b)))

    x = mixed(lambda lat, lon: F.cos(lat) * F.cos(lon))
    y = mixed(lambda lat, lon: F.cos(lat) * F.sin(lon))
    z = mixed(lambda lat, lon: F.sin(lat))
    still = angle == 0
    return (
        F.when(still, a["longitude"]).otherwise(F.degrees(F.atan2(y, x))),
        F.when(still, a["latitude"]).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))),
    )


def positions_at_instants(raw: DataFrame, step: int = 3600, gap: int = 21600) -> DataFrame:
    """Each aircraft's position at every multiple of ``step`` seconds that its fixes enclose.

    Only the first and the last fix between two instants can matter, so one aggregate
    reduces all states to a row for each aircraft and step before any is put in order. Of
    fixes with one ``time_position`` the latest received counts. Between fixes more than
    ``gap`` seconds apart there is no position. ``gap_s`` is 0 where a fix was made at the
    instant itself.
    """
    t = F.col("time_position")
    fix = lambda time: F.struct(time.alias("t"), "snapshot_id", "state_pos", "longitude", "latitude")
    steps = (
        raw.where(t.isNotNull() & valid_position())
        .groupBy(KEY, F.floor(t / step).alias("turn"))
        .agg(F.max(fix(-t)).alias("first"), F.max(fix(t)).alias("last"))
        .withColumn("first", F.col("first").withField("t", -F.col("first.t")))
        .withColumn("next", F.lead("first").over(Window.partitionBy(KEY).orderBy("turn")))
    )
    exact = steps.where(F.col("first.t") == F.col("turn") * step).select(
        KEY, F.col("first.t").alias("instant"), "first.longitude", "first.latitude", F.lit(0).cast("long").alias("gap_s")
    )
    apart = F.col("next.t") - F.col("last.t")
    begin, end = F.col("turn") + 1, F.floor((F.col("next.t") - 1) / step)
    between = steps.where((apart <= gap) & (begin <= end)).select(
        KEY, "last", "next", apart.alias("gap_s"), F.explode(F.sequence(begin * step, end * step, F.lit(step).cast("long"))).alias("instant")
    )
    share = (F.col("instant") - F.col("last.t")) / F.col("gap_s")
    longitude, latitude = point_between(F.col("last"), F.col("next"), share)
    return exact.unionByName(
        between.select(KEY, "instant", longitude.alias("longitude"), latitude.alias("latitude"), "gap_s")
    )
