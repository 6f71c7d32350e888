"""Cleaning of raw state vectors into processed rows.

Cleaning keeps rows that have a callsign and both coordinates, appends ``velocity_kmh``,
then drops rows whose coordinates are NaN or whose country is missing. No row is
trimmed, case-folded or range-checked; out-of-range values are graded by the quality
operators instead. Every step is a narrow transformation: cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import (
    callsign_and_position_present,
    complete_position_and_country,
    velocity_kmh,
)

# The address that faulty transponders share.
PLACEHOLDER = "000000"


def require_position_callsign(df: DataFrame) -> DataFrame:
    """Keep rows whose callsign, longitude and latitude are all not null."""
    return df.where(callsign_and_position_present())


def with_velocity_kmh(df: DataFrame) -> DataFrame:
    """Append ``velocity_kmh`` (m/s x 3.6, two places) as the last column."""
    return df.withColumn("velocity_kmh", velocity_kmh("velocity"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a null or NaN coordinate or a null country.

    Written as explicit predicates rather than ``dropna`` so that the null tests are
    pushed into the Parquet scan.
    """
    return df.where(complete_position_and_country())


def clean(df: DataFrame) -> DataFrame:
    """Both cleaning steps with ``velocity_kmh`` appended: the processed rows."""
    return drop_incomplete(with_velocity_kmh(require_position_callsign(df)))


def fill_countries(raw: DataFrame) -> DataFrame:
    """Fill a null country with the one that most states of the same aircraft carry.

    Of equally frequent countries the first in code-point order wins. Blank countries are
    neither counted nor filled, and the placeholder address shared by many aircraft has no
    usual country. ``country_filled`` marks the rows that changed; all others pass without
    a shuffle.
    """
    missing = F.col("origin_country").isNull() & (F.col("icao24") != PLACEHOLDER)
    known = raw.where(F.col("origin_country").rlike(r"\S") & (F.col("icao24") != PLACEHOLDER))
    usual = (
        known.select("icao24", "snapshot_id", "state_pos", "origin_country").distinct()
        .groupBy("icao24", "origin_country").agg((-F.count("*")).alias("rank"))
        .groupBy("icao24").agg(F.min(F.struct("rank", "origin_country")).alias("usual"))
        .select("icao24", F.col("usual.origin_country").alias("usual"))
    )
    filled = raw.where(missing).join(usual, "icao24", "left").withColumn("origin_country", F.col("usual"))
    filled = filled.select(*raw.columns, F.col("usual").isNotNull().alias("country_filled"))
    return raw.where(~missing).withColumn("country_filled", F.lit(False)).unionByName(filled)
