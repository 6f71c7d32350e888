"""Traffic, speed and altitude statistics over cleaned state vectors.

Every function takes any DataFrame of cleaned rows (one snapshot or the whole history)
and returns a DataFrame. Aggregates are partial/final hash aggregates, so a busy group
is combined map-side before the shuffle. Top-k results keep ``orderBy`` next to
``limit`` so Spark plans a single TakeOrderedAndProject. Ties in ranked values are
broken by ``origin_country`` ascending (byte order of UTF-8, i.e. code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation of the non-null pairs; null for fewer than two pairs or a constant column.

    Built from ``regr_*`` aggregates with ``try_divide`` so that a zero variance gives null
    instead of an ANSI division error.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    sxy = F.regr_sxy(y, x)
    return F.try_divide(sxy, F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def rounded_mean(c: Column | str, places: int) -> Column:
    """Mean rounded half away from zero to ``places``, exact for decimal inputs.

    A floating-point mean of values such as 606.83 and 606.84 can land a hair below the
    true tie (606.835) and round down. The mean is therefore taken over the values as
    DECIMAL(28, 8), where sums are exact, and rounded there. When a group holds NaN the
    mean is NaN, as a floating-point mean is.
    """
    x = F.col(c) if isinstance(c, str) else c
    exact = F.round(F.avg(x.try_cast("decimal(28,8)")), places).cast("double")
    return F.when(F.count_if(F.isnan(x)) > 0, F.lit(float("nan"))).otherwise(exact)


def top_countries(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """Countries with the most cleaned rows, with mean speed in km/h to two places."""
    return (
        cleaned.groupBy("origin_country")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            rounded_mean("velocity_kmh", 2).alias("avg_velocity"),
        )
        .orderBy(F.desc("flight_count"), F.asc("origin_country"))
        .limit(k)
    )


def country_summary(cleaned: DataFrame) -> DataFrame:
    """One row per country with what its rankings need: counts, and mean speed and altitude."""
    return cleaned.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count("velocity_kmh").alias("speeds"), rounded_mean("velocity_kmh", 2).alias("avg_velocity"),
        F.count("baro_altitude").alias("altitudes"), rounded_mean("baro_altitude", 0).alias("avg_altitude"),
    )


def country_rankings(summary: DataFrame) -> dict[str, DataFrame]:
    """The results of ``top_countries``, ``avg_altitude_by_country`` and ``fastest_countries`` from one summary."""
    def best(rows: DataFrame, column: str, k: int) -> DataFrame:
        return rows.orderBy(F.desc(column), F.asc("origin_country")).limit(k)

    return {
        "top_countries": best(summary.select("origin_country", "flight_count", "avg_velocity"), "flight_count", 20),
        "avg_altitude": best(summary.where("altitudes > 0").select("origin_country", "avg_altitude"), "avg_altitude", 15),
        "fastest_countries": best(summary.where("speeds > 30").select("origin_country", "avg_velocity"), "avg_velocity", 10),
    }


def speed_distribution(cleaned: DataFrame) -> DataFrame:
    """Histogram of speeds in 10 km/h bins, each speed going to the nearest bin (45 -> 50)."""
    return (
        cleaned.where(F.col("velocity_kmh").isNotNull())
        .groupBy(F.round("velocity_kmh", -1).alias("speed_bin"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("speed_bin")
    )


def avg_altitude_by_country(cleaned: DataFrame, k: int = 15) -> DataFrame:
    """Countries with the highest mean barometric altitude, rounded to whole metres."""
    return (
        cleaned.where(F.col("baro_altitude").isNotNull())
        .groupBy("origin_country")
        .agg(rounded_mean("baro_altitude", 0).alias("avg_altitude"))
        .orderBy(F.desc("avg_altitude"), F.asc("origin_country"))
        .limit(k)
    )


def speed_altitude_corr(cleaned: DataFrame) -> DataFrame:
    """One row: Pearson correlation of speed (km/h) and barometric altitude."""
    return cleaned.agg(pearson("baro_altitude", "velocity_kmh").alias("corr_speed_altitude"))


def fastest_countries(cleaned: DataFrame, k: int = 10, support: int = 30) -> DataFrame:
    """Countries with the highest mean speed among those with more than ``support`` speeds."""
    return (
        cleaned.where(F.col("velocity_kmh").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("n"), rounded_mean("velocity_kmh", 2).alias("avg_velocity"))
        .where(F.col("n") > support)
        .select("origin_country", "avg_velocity")
        .orderBy(F.desc("avg_velocity"), F.asc("origin_country"))
        .limit(k)
    )


def mean_altitude_by_snapshot(with_position: DataFrame) -> DataFrame:
    """Mean barometric altitude per snapshot over rows that passed the callsign/position filter.

    Null and NaN altitudes are left out of the mean; rows without a country still count.
    """
    alt = F.col("baro_altitude")
    return with_position.groupBy("snapshot_id").agg(
        F.avg(F.when(alt.isNotNull() & ~F.isnan(alt), alt)).alias("mean_baro_altitude")
    )


def top_countries_by_snapshot(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """For every snapshot, its k busiest countries ranked 1..k.

    The window runs over per-(snapshot, country) aggregates, so a window partition holds
    one snapshot's countries, never its raw rows.
    """
    per = cleaned.groupBy("snapshot_id", "origin_country").agg(
        F.count(F.lit(1)).alias("flight_count"),
        rounded_mean("velocity_kmh", 2).alias("avg_velocity"),
    )
    w = Window.partitionBy("snapshot_id").orderBy(F.desc("flight_count"), F.asc("origin_country"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("snapshot_id", "rank", "origin_country", "flight_count", "avg_velocity")
    )


def snapshot_traffic_summary(cleaned: DataFrame) -> DataFrame:
    """One line of traffic figures per snapshot with cleaned rows."""
    return cleaned.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("icao24").alias("aircraft"),
        F.countDistinct("origin_country").alias("countries"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        F.avg("velocity_kmh").alias("mean_velocity_kmh"),
        F.avg("baro_altitude").alias("mean_baro_altitude"),
    )


def speed_altitude_corr_by_country(cleaned: DataFrame) -> DataFrame:
    """Pearson correlation of speed and altitude within each country with at least one pair."""
    pairs = cleaned.where(F.col("velocity_kmh").isNotNull() & F.col("baro_altitude").isNotNull())
    return pairs.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("baro_altitude", "velocity_kmh").alias("corr")
    )


def altitude_speed_fit(cleaned: DataFrame) -> DataFrame:
    """Least-squares line ``baro_altitude = intercept + slope * velocity_kmh`` and its r squared."""
    y, x = F.col("baro_altitude"), F.col("velocity_kmh")
    pairs = cleaned.where(x.isNotNull() & y.isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("avgx"),
        F.regr_avgy(y, x).alias("avgy"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return stats.select(
        "pairs",
        slope.alias("slope"),
        (F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        F.when(
            F.col("sxx") != 0, F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))
        ).alias("r2"),
    )
