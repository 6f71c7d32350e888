"""How far receivers reach, from the positions of the aircraft that each one saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import haversine_km, valid_position

SECTORS = 12
MAX_RANGE_KM = 600.0


def bearing_sector(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The twelfth of the compass in which the great circle leaves the first place for the second.

    Sector 0 begins in the north and they go clockwise; places that coincide are in sector 0.
    """
    turn = lon2 - lon1
    turn = F.when(turn > 180, turn - 360).when(turn <= -180, turn + 360).otherwise(turn)
    coincide = (lat1 == lat2) & ((turn == 0) | (F.abs(lat1) == 90))
    p1, p2, d = F.radians(lat1), F.radians(lat2), F.radians(turn)
    angle = F.degrees(F.atan2(F.sin(d) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(d)))
    # Angles just west of north are negative and must not be rounded up to a full circle.
    sector = F.floor(angle / (360 / SECTORS))
    return F.when(coincide, 0).otherwise(F.when(sector < 0, sector + SECTORS).otherwise(sector)).cast("int")


def coverage_map(raw: DataFrame, receivers: DataFrame, max_range_km: float = MAX_RANGE_KM) -> DataFrame:
    """For each receiver and sector the receptions, those from implausibly far, and the greatest other distance.

    A reception is a state and a registered receiver in its ``sensors``, both with a valid
    position. Repeated states and repeated ids count once. Unknown receivers are left out.
    """
    heard = raw.where(valid_position() & (F.size("sensors") > 0)).select(
        "snapshot_id", "state_pos", "latitude", "longitude", F.array_distinct(F.col("sensors").cast("array<bigint>")).alias("sensors")
    )
    heard = heard.dropDuplicates(["snapshot_id", "state_pos"]).select(
        F.explode("sensors").alias("receiver_id"), "latitude", "longitude"
    )
    sites = receivers.where(valid_position()).select(
        "receiver_id", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon")
    )
    ends = [F.col(c) for c in ("site_lat", "site_lon", "latitude", "longitude")]
    placed = heard.join(sites, "receiver_id").select(
        "receiver_id", bearing_sector(*ends).alias("sector"), haversine_km(*ends).alias("km")
    )
    far = F.col("km") > max_range_km
    return placed.groupBy("receiver_id", "sector").agg(
        F.count("*").alias("receptions"), F.count_if(far).alias("implausible"),
        F.max(F.when(~far, F.col("km"))).alias("max_distance_km"),
    )
