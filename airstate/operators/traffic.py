"""Traffic counts over time, space, carriers and countries.

Distinct counts (aircraft per group) are planned by Spark as a partial aggregate on
(group, value) before the shuffle, so a busy group — one country or the placeholder
address — is combined map-side and never reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.functions.columns import cleaned_predicate, valid_position
from airstate.functions.timefmt import snapshot_day, snapshot_epoch, snapshot_hour, snapshot_month
from airstate.schema import PLACEHOLDER_ICAO24
from airstate.session import tasks_for


def distinct_aircraft_by_country(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("states"), F.countDistinct("icao24").alias("aircraft")
    )


def approx_distinct_aircraft_by_country(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact state counts with a HyperLogLog++ estimate of distinct aircraft per country."""
    return cleaned.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("states"),
        F.approx_count_distinct("icao24", rsd).alias("aircraft_estimate"),
    )


def on_ground_share_by_country(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("origin_country").agg(
        F.count("on_ground").alias("states"),
        F.count_if(F.col("on_ground")).alias("on_ground_states"),
    ).withColumn("ground_share", F.try_divide(F.col("on_ground_states"), F.col("states")))


def daily_traffic_trend(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.groupBy(snapshot_day("snapshot_id").alias("day"))
        .agg(
            F.countDistinct("snapshot_id").alias("snapshots"),
            F.count(F.lit(1)).alias("states"),
            F.countDistinct("icao24").alias("aircraft"),
        )
        .withColumn("avg_states_per_snapshot", F.col("states") / F.col("snapshots"))
    )


def monthly_traffic_trend(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(snapshot_month("snapshot_id").alias("month"), "origin_country").agg(
        F.count(F.lit(1)).alias("states"), F.countDistinct("icao24").alias("aircraft")
    )


def hourly_traffic_profile(raw: DataFrame) -> DataFrame:
    """Mean cleaned rows per snapshot by UTC hour; every snapshot of the hour counts.

    One pass over the raw rows: the cleaning predicate becomes a conditional count.
    """
    return (
        raw.groupBy(snapshot_hour("snapshot_id").alias("hour"))
        .agg(
            F.countDistinct("snapshot_id").alias("snapshots"),
            F.count_if(cleaned_predicate()).alias("states"),
        )
        .withColumn("avg_states", F.col("states") / F.col("snapshots"))
    )


def grid_traffic_density(cleaned: DataFrame) -> DataFrame:
    """States and aircraft per UTC day on a one-degree grid (valid coordinates only)."""
    return (
        cleaned.where(valid_position())
        .groupBy(
            snapshot_day("snapshot_id").alias("day"),
            F.floor("latitude").cast("int").alias("cell_lat"),
            F.floor("longitude").cast("int").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("states"), F.countDistinct("icao24").alias("aircraft"))
    )


def altitude_distribution(cleaned: DataFrame, band: float = 1000.0) -> DataFrame:
    alt = F.col("baro_altitude")
    return (
        cleaned.where(alt.isNotNull() & ~F.isnan(alt))
        .groupBy((F.floor(alt / band) * band).cast("double").alias("band_floor"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


# Carrier code: three letters A-Z then a digit, at the start of the trimmed, upper-cased callsign.
CARRIER_PATTERN = r"^([A-Z]{3})[0-9]"


def carrier_code_traffic(cleaned: DataFrame) -> DataFrame:
    carrier = F.regexp_extract(F.upper(F.trim(F.col("callsign"))), CARRIER_PATTERN, 1)
    return (
        cleaned.withColumn("carrier", carrier)
        .where(F.col("carrier") != "")
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.countDistinct("icao24").alias("aircraft"),
            F.avg("velocity_kmh").alias("avg_velocity_kmh"),
        )
    )


@F.pandas_udf(T.StringType())
def _casefold(names):
    return names.str.strip().str.casefold()


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or surrounding white space.

    Exact spellings are counted first (one row per distinct spelling), and only that small
    aggregate goes through the Unicode case-folding helper.
    """
    spellings = raw.where(F.col("origin_country").isNotNull()).groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("states")
    )
    return (
        spellings.withColumn("norm", _casefold(F.col("origin_country")))
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("states").alias("states"))
        .where(F.col("spellings") >= 2)
    )


def duplicate_address_conflicts(raw: DataFrame) -> DataFrame:
    """Addresses seen at two or more positions of one snapshot (repeated rows count once).

    A group is one address in one snapshot, so its distinct values fit a row.
    """
    distinct = lambda c: F.size(F.collect_set(c)).cast("long")
    return (
        raw.select("snapshot_id", "icao24", "state_pos", "callsign", "origin_country")
        .repartition(tasks_for(raw), "snapshot_id", "icao24")
        .groupBy("snapshot_id", "icao24")
        .agg(
            distinct("state_pos").alias("states"),
            distinct("callsign").alias("callsigns"),
            distinct("origin_country").alias("countries"),
        )
        .where(F.col("states") >= 2)
    )


# Emergency transponder codes and their meanings.
EMERGENCY_SQUAWKS = {"7500": "unlawful_interference", "7600": "radio_failure", "7700": "emergency"}


def emergency_squawk_events(raw: DataFrame) -> DataFrame:
    meaning = F.create_map(*[F.lit(x) for kv in EMERGENCY_SQUAWKS.items() for x in kv])
    return (
        raw.where(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .dropDuplicates(["snapshot_id", "state_pos"])
        .select(
            "snapshot_id", "state_pos", "icao24", "callsign", "origin_country", "squawk",
            meaning[F.col("squawk")].alias("meaning"),
        )
    )


def aircraft_daily_activity(raw: DataFrame) -> DataFrame:
    cs = F.trim(F.col("callsign"))
    return raw.groupBy("icao24", snapshot_day("snapshot_id").alias("day")).agg(
        F.countDistinct("snapshot_id", "state_pos").alias("states"),
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("last_snapshot_id"),
        F.countDistinct(F.when(cs != "", cs)).alias("callsigns"),
    )


def position_source_mix(raw: DataFrame) -> DataFrame:
    """Rows per position source with their share of all rows.

    The share's denominator is a window over the aggregated result, which has one row
    per distinct source code, so the unpartitioned window holds a handful of rows.
    """
    per = raw.groupBy("position_source").agg(F.count(F.lit(1)).alias("states"))
    return per.withColumn("share", F.col("states") / F.sum("states").over(Window.partitionBy()))


def stale_position_counts(raw: DataFrame, max_age: int = 60) -> DataFrame:
    age = snapshot_epoch("snapshot_id") - F.col("time_position")
    return raw.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("time_position").isNull()).alias("no_fix"),
        F.count_if(age > max_age).alias("stale"),
        F.max(age).alias("max_age_s"),
    )


def state_time_parse(raw: DataFrame) -> DataFrame:
    epoch = snapshot_epoch("snapshot_id")
    return raw.select(
        "snapshot_id",
        "state_pos",
        F.timestamp_seconds(epoch).alias("snapshot_ts"),
        F.timestamp_seconds("time_position").alias("position_ts"),
        F.timestamp_seconds("last_contact").alias("contact_ts"),
        (epoch - F.col("time_position")).alias("position_age_s"),
    )


def snapshot_inventory(raw: DataFrame) -> DataFrame:
    return raw.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("state_pos").alias("distinct_states"),
        (F.count(F.lit(1)) - F.countDistinct("state_pos")).alias("repeated_rows"),
        F.max("state_pos").alias("max_state_pos"),
        F.count_if(F.col("icao24") == PLACEHOLDER_ICAO24).alias("placeholder_rows"),
    )
