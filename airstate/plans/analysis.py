"""Analysis jobs: traffic, speed and altitude statistics over the cleaned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.operators import analytics, sketches, traffic
from airstate.plans.rows import cleaned_rows, raw_rows
from airstate.plans.sqlparts import CLEANED, CLEAN_WHERE, VALID_POSITION, round_half_up, rounded_mean
from airstate.session import stored


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_countries(cleaned_rows(spark, data_dir), 20)


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_distribution(cleaned_rows(spark, data_dir))


def avg_altitude_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_altitude_by_country(cleaned_rows(spark, data_dir), 15)


def speed_altitude_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_altitude_corr(cleaned_rows(spark, data_dir))


def fastest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fastest_countries(cleaned_rows(spark, data_dir), 10, 30)


def top_countries_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_countries_by_snapshot(cleaned_rows(spark, data_dir), 20)


def snapshot_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.snapshot_traffic_summary(cleaned_rows(spark, data_dir))


def speed_altitude_corr_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.speed_altitude_corr_by_country(cleaned_rows(spark, data_dir))


def altitude_speed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.altitude_speed_fit(cleaned_rows(spark, data_dir))


def approx_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_countries(cleaned_rows(spark, data_dir), 20)


def speed_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.speed_percentiles_by_country(cleaned_rows(spark, data_dir))


def distinct_aircraft_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.distinct_aircraft_by_country(cleaned_rows(spark, data_dir))


def approx_distinct_aircraft_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_distinct_aircraft_by_country(cleaned_rows(spark, data_dir))


def on_ground_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.on_ground_share_by_country(cleaned_rows(spark, data_dir))


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_traffic_trend(cleaned_rows(spark, data_dir))


def monthly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_traffic_trend(cleaned_rows(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(raw_rows(spark, data_dir))


def grid_traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.grid_traffic_density(cleaned_rows(spark, data_dir))


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.altitude_distribution(cleaned_rows(spark, data_dir))


def carrier_code_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_code_traffic(cleaned_rows(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.country_name_variants(raw_rows(spark, data_dir))


def duplicate_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.duplicate_address_conflicts(raw_rows(spark, data_dir))


def aircraft_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.aircraft_daily_activity(raw_rows(spark, data_dir))


def position_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.position_source_mix(raw_rows(spark, data_dir))


def stale_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.stale_position_counts(raw_rows(spark, data_dir), 60)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.snapshot_inventory(raw_rows(spark, data_dir))


# ---------------------------------------------------------------------------
# The analysis job over the latest cleaned snapshot.

ANALYSIS_RESULTS = ("top_countries", "speed_distribution", "avg_altitude", "fastest_countries")


RESULTS = ("top_countries", "speed_distribution", "avg_altitude", "fastest_countries")


def analysis_results(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The four tabular analysis results, in result order.

    Three of them rank countries by one stored summary, so the rows are read twice in all.
    """
    ranked = analytics.country_rankings(stored(analytics.country_summary(cleaned), "analysis"))
    distribution = {"speed_distribution": analytics.speed_distribution(cleaned)}
    return {name: (ranked | distribution)[name] for name in RESULTS}


def latest_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the greatest snapshot that has any; raises when none has."""
    from pyspark.sql import functions as F

    from airstate.operators.cleaning import clean
    from airstate.operators.snapshots import latest_cleaned_snapshot_id

    raw = raw_rows(spark, data_dir)
    sid = latest_cleaned_snapshot_id(raw)
    return clean(raw.where(F.col("snapshot_id") == F.lit(sid)))


def flights_sql_view(spark: SparkSession, data_dir: str, view: str = "flights") -> DataFrame:
    """Register the latest cleaned snapshot as the SQL view ``flights`` and select it."""
    latest_cleaned_rows(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def _positioned(result: DataFrame, name: str, order: list, label, count, value) -> DataFrame:
    """Tag a small ordered result with its name and 1-based position.

    The results are bounded (at most k rows, or one row per 10 km/h speed bin), so the
    unpartitioned ranking window holds few rows.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    return result.select(
        F.lit(name).alias("result"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        label.cast("string").alias("label"),
        count.cast("long").alias("count"),
        value.cast("double").alias("value"),
    )


def analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis job: five results over the latest cleaned snapshot.

    The four tables are saved as CSV datasets with a header under ``out_dir`` and the
    correlation is logged to three decimals. The snapshot's cleaned rows are stored
    once and shared by all aggregates. Returns all results as one long table.
    """
    import logging

    from pyspark.sql import functions as F

    from airstate.session import run_dir
    from airstate.sinks.reports import write_csv

    out = out_dir or run_dir(spark, "analysis_report")
    columns = ["origin_country", "velocity_kmh", "baro_altitude"]
    cleaned = stored(latest_cleaned_rows(spark, data_dir).select(*columns), "analysis")
    res = analysis_results(cleaned)
    for name, df in res.items():
        write_csv(df, f"{out}/{name}")
    corr = analytics.speed_altitude_corr(cleaned)
    value = corr.first()["corr_speed_altitude"]
    logging.getLogger("airstate").info(
        "speed/altitude correlation: %s", "n/a" if value is None else f"{value:.3f}"
    )
    c, n = F.col, F.lit(None)
    parts = [
        _positioned(res["top_countries"], "top_countries", [F.desc("flight_count"), F.asc("origin_country")],
                    c("origin_country"), c("flight_count"), c("avg_velocity")),
        _positioned(res["speed_distribution"], "speed_distribution", [F.asc("speed_bin")],
                    n, c("count"), c("speed_bin")),
        _positioned(res["avg_altitude"], "avg_altitude", [F.desc("avg_altitude"), F.asc("origin_country")],
                    c("origin_country"), n, c("avg_altitude")),
        _positioned(res["fastest_countries"], "fastest_countries", [F.desc("avg_velocity"), F.asc("origin_country")],
                    c("origin_country"), n, c("avg_velocity")),
        _positioned(corr, "corr", [F.lit(1)], n, n, c("corr_speed_altitude")),
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the four analysis tables over the cleaned history as CSV and describe them read back."""
    from pyspark.sql import types as T

    from airstate.session import run_dir
    from airstate.sinks.reports import read_csv, write_csv

    out = out_dir or run_dir(spark, "csv_export")
    cleaned = cleaned_rows(spark, data_dir)
    described = []
    for name, df in analysis_results(cleaned).items():
        write_csv(df, f"{out}/{name}")
        back = read_csv(spark, f"{out}/{name}")
        described.append((name, ",".join(back.columns), back.count()))
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("header", T.StringType()),
            T.StructField("data_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(described, schema)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the queries above return.

TOP_COUNTRIES_SQL = f"""{CLEANED}
SELECT origin_country, count(*) AS flight_count, {rounded_mean('velocity_kmh', 2)} AS avg_velocity
FROM c GROUP BY origin_country ORDER BY flight_count DESC, origin_country LIMIT 20"""

SPEED_DISTRIBUTION_SQL = f"""{CLEANED}
SELECT {round_half_up('velocity_kmh', -1)} + 0.0 AS speed_bin, count(*) AS count
FROM c WHERE velocity_kmh IS NOT NULL GROUP BY 1 ORDER BY 1"""

AVG_ALTITUDE_BY_COUNTRY_SQL = f"""{CLEANED}
SELECT origin_country, {rounded_mean('baro_altitude', 0)} AS avg_altitude
FROM c WHERE baro_altitude IS NOT NULL GROUP BY origin_country
ORDER BY avg_altitude DESC, origin_country LIMIT 15"""

SPEED_ALTITUDE_CORR_SQL = f"""{CLEANED}
SELECT CASE WHEN var_pop(velocity_kmh) = 0 OR var_pop(baro_altitude) = 0 THEN NULL
            ELSE corr(baro_altitude, velocity_kmh) END AS corr_speed_altitude
FROM c WHERE velocity_kmh IS NOT NULL AND baro_altitude IS NOT NULL"""

FASTEST_COUNTRIES_SQL = f"""{CLEANED}
SELECT origin_country, {rounded_mean('velocity_kmh', 2)} AS avg_velocity
FROM c WHERE velocity_kmh IS NOT NULL GROUP BY origin_country HAVING count(*) > 30
ORDER BY avg_velocity DESC, origin_country LIMIT 10"""

TOP_COUNTRIES_BY_SNAPSHOT_SQL = f"""{CLEANED},
g AS (SELECT snapshot_id, origin_country, count(*) AS flight_count,
             {rounded_mean('velocity_kmh', 2)} AS avg_velocity
      FROM c GROUP BY snapshot_id, origin_country),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY flight_count DESC, origin_country)
                     AS INTEGER) AS rank FROM g)
SELECT snapshot_id, rank, origin_country, flight_count, avg_velocity FROM r WHERE rank <= 20"""

SNAPSHOT_TRAFFIC_SUMMARY_SQL = f"""{CLEANED}
SELECT snapshot_id, count(*) AS rows, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT origin_country) AS countries, count(*) FILTER (WHERE on_ground = false) AS airborne,
       avg(velocity_kmh) AS mean_velocity_kmh, avg(baro_altitude) AS mean_baro_altitude
FROM c GROUP BY snapshot_id"""

DISTINCT_AIRCRAFT_BY_COUNTRY_SQL = f"""{CLEANED}
SELECT origin_country, count(*) AS states, count(DISTINCT icao24) AS aircraft FROM c GROUP BY origin_country"""

ON_GROUND_SHARE_BY_COUNTRY_SQL = f"""{CLEANED}
SELECT origin_country, count(on_ground) AS states, count(*) FILTER (WHERE on_ground) AS on_ground_states,
       CASE WHEN count(on_ground) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE on_ground)) / count(on_ground) END AS ground_share
FROM c GROUP BY origin_country"""

DAILY_TRAFFIC_TREND_SQL = f"""{CLEANED}
SELECT CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT snapshot_id) AS snapshots, count(*) AS states, count(DISTINCT icao24) AS aircraft,
       count(*) / count(DISTINCT snapshot_id) AS avg_states_per_snapshot
FROM c GROUP BY 1"""

MONTHLY_TRAFFIC_TREND_SQL = f"""{CLEANED}
SELECT CAST(date_trunc('month', strptime(substr(snapshot_id, 1, 8), '%Y%m%d')) AS DATE) AS month,
       origin_country, count(*) AS states, count(DISTINCT icao24) AS aircraft
FROM c GROUP BY 1, 2"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT CAST(substr(snapshot_id, 10, 2) AS INTEGER) AS hour, count(DISTINCT snapshot_id) AS snapshots,
       count(*) FILTER (WHERE {CLEAN_WHERE}) AS states,
       (count(*) FILTER (WHERE {CLEAN_WHERE})) / count(DISTINCT snapshot_id) AS avg_states
FROM state_vectors GROUP BY 1"""

GRID_TRAFFIC_DENSITY_SQL = f"""{CLEANED}
SELECT CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day,
       CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS states, count(DISTINCT icao24) AS aircraft
FROM c WHERE {VALID_POSITION} GROUP BY 1, 2, 3"""

ALTITUDE_DISTRIBUTION_SQL = f"""{CLEANED}
SELECT floor(baro_altitude / 1000) * 1000.0 AS band_floor, count(*) AS count
FROM c WHERE baro_altitude IS NOT NULL AND NOT isnan(baro_altitude) GROUP BY 1"""

CARRIER_CODE_TRAFFIC_SQL = f"""{CLEANED},
k AS (SELECT *, regexp_extract(upper(trim(callsign, ' ')), '^([A-Z]{{3}})[0-9]', 1) AS carrier FROM c)
SELECT carrier, count(*) AS states, count(DISTINCT icao24) AS aircraft, avg(velocity_kmh) AS avg_velocity_kmh
FROM k WHERE carrier <> '' GROUP BY carrier"""

DUPLICATE_ADDRESS_CONFLICTS_SQL = """
SELECT snapshot_id, icao24, count(DISTINCT state_pos) AS states, count(DISTINCT callsign) AS callsigns,
       count(DISTINCT origin_country) AS countries
FROM state_vectors GROUP BY snapshot_id, icao24 HAVING count(DISTINCT state_pos) >= 2"""

AIRCRAFT_DAILY_ACTIVITY_SQL = """
SELECT icao24, CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT (snapshot_id, state_pos)) AS states, min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id,
       count(DISTINCT CASE WHEN trim(callsign, ' ') <> '' THEN trim(callsign, ' ') END) AS callsigns
FROM state_vectors GROUP BY 1, 2"""

POSITION_SOURCE_MIX_SQL = """
SELECT position_source, count(*) AS states, count(*) / sum(count(*)) OVER () AS share
FROM state_vectors GROUP BY position_source"""

STALE_POSITION_COUNTS_SQL = """
WITH a AS (SELECT *, CAST(epoch(strptime(snapshot_id, '%Y%m%d_%H%M%S')) AS BIGINT) - time_position AS age
           FROM state_vectors)
SELECT snapshot_id, count(*) AS rows, count(*) FILTER (WHERE time_position IS NULL) AS no_fix,
       count(*) FILTER (WHERE age > 60) AS stale, max(age) AS max_age_s
FROM a GROUP BY snapshot_id"""

SNAPSHOT_INVENTORY_SQL = """
SELECT snapshot_id, count(*) AS rows, count(DISTINCT state_pos) AS distinct_states,
       count(*) - count(DISTINCT state_pos) AS repeated_rows, max(state_pos) AS max_state_pos,
       count(*) FILTER (WHERE icao24 = '000000') AS placeholder_rows
FROM state_vectors GROUP BY snapshot_id"""

SPEED_ALTITUDE_CORR_BY_COUNTRY_SQL = f"""{CLEANED}
SELECT origin_country, count(*) AS pairs,
       CASE WHEN var_pop(velocity_kmh) = 0 OR var_pop(baro_altitude) = 0 THEN NULL
            ELSE corr(baro_altitude, velocity_kmh) END AS corr
FROM c WHERE velocity_kmh IS NOT NULL AND baro_altitude IS NOT NULL GROUP BY origin_country"""

ALTITUDE_SPEED_FIT_SQL = f"""{CLEANED}
SELECT count(*) AS pairs,
       CASE WHEN var_pop(velocity_kmh) > 0 THEN regr_slope(baro_altitude, velocity_kmh) END AS slope,
       CASE WHEN var_pop(velocity_kmh) > 0 THEN regr_intercept(baro_altitude, velocity_kmh) END AS intercept,
       CASE WHEN var_pop(velocity_kmh) > 0 AND var_pop(baro_altitude) > 0
            THEN pow(corr(baro_altitude, velocity_kmh), 2) END AS r2
FROM c WHERE velocity_kmh IS NOT NULL AND baro_altitude IS NOT NULL"""
