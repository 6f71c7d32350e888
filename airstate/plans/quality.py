"""Quality jobs: per-snapshot counters, reports, threshold sets and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import quality
from airstate.operators.cleaning import clean
from airstate.operators.quality import Thresholds
from airstate.plans.rows import cleaned_rows, raw_rows
from airstate.sources.tables import read_threshold_sets
from airstate.plans.sqlparts import CLEAN_WHERE, VELOCITY_KMH


def quality_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(raw_rows(spark, data_dir))


def quality_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_counts(cleaned_rows(spark, data_dir), Thresholds())


def quality_report(spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """One graded report row per raw snapshot, including those cleaning empties."""
    return quality.quality_report(raw_rows(spark, data_dir), thresholds)


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_profile(raw_rows(spark, data_dir), Thresholds())


def quality_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_trend(quality.quality_report(raw_rows(spark, data_dir), Thresholds()))


def quality_custom_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.merge_threshold_sets(read_threshold_sets(spark, data_dir))


def quality_report_by_threshold_set(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = quality.merge_threshold_sets(read_threshold_sets(spark, data_dir))
    return quality.report_by_threshold_set(raw_rows(spark, data_dir), sets)


def gate(raw: DataFrame, thresholds: Thresholds = Thresholds(), snapshot_id: str | None = None) -> DataFrame:
    """Cleaned rows of every snapshot of ``raw`` whose status is PASS or WARN.

    Asked for one ``snapshot_id``, it returns that snapshot's rows, and raises if the
    snapshot's status is FAIL or ``raw`` doesn't have it.
    """
    if snapshot_id is None:
        return quality.passing_rows(clean(raw), quality.quality_report(raw, thresholds))
    one = raw.where(F.col("snapshot_id") == F.lit(snapshot_id))
    report = quality.quality_report(one, thresholds).first()
    if report is None or report["status"] == "FAIL":
        raise quality.QualityGateError(f"snapshot {snapshot_id} failed its quality checks")
    return clean(one)


def quality_gate(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds(), snapshot_id: str | None = None
) -> DataFrame:
    """The rows that the quality gate lets through, of all snapshots or of one."""
    return gate(raw_rows(spark, data_dir), thresholds, snapshot_id)


def quality_report_json(spark: SparkSession, data_dir: str, reports_root: str | None = None) -> DataFrame:
    """Append this run's report rows as JSON records and read this run's records back.

    Records of earlier runs under ``reports_root`` stay; every run adds its own set.
    """
    from airstate.session import run_dir
    from airstate.sinks.reports import append_json_report, read_json_reports

    root = reports_root or f"{run_dir(spark, 'quality_report_json')}/reports"
    run_id = append_json_report(quality.quality_report(raw_rows(spark, data_dir)), root)
    return read_json_reports(spark, root, run_id).drop("run_id")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the queries above return.

QUALITY_NULL_COUNTS_SQL = """
SELECT snapshot_id, count(*) AS row_count, count(*) FILTER (WHERE longitude IS NULL) AS null_longitude,
       count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
       count(*) FILTER (WHERE origin_country IS NULL) AS null_origin_country
FROM state_vectors GROUP BY snapshot_id"""

_COUNTS = """count(*) FILTER (WHERE {w}velocity_kmh < 0) AS negative_speed_rows,
       count(*) FILTER (WHERE {w}(velocity_kmh > 1500 OR isnan(velocity_kmh))) AS overspeed_rows,
       count(*) FILTER (WHERE {w}(baro_altitude > 20000 OR isnan(baro_altitude))) AS over_altitude_rows"""

QUALITY_RANGE_COUNTS_SQL = f"""
WITH c AS (SELECT *, {VELOCITY_KMH} AS velocity_kmh FROM state_vectors WHERE {CLEAN_WHERE})
SELECT snapshot_id, {_COUNTS.format(w='')} FROM c GROUP BY snapshot_id"""

_STATUS = """CASE WHEN row_count < 1 THEN 'FAIL'
            WHEN negative_speed_rows > 0 OR overspeed_rows > 0 OR over_altitude_rows > 0 THEN 'WARN'
            ELSE 'PASS' END"""

RAW_QUALITY_PROFILE_SQL = f"""
WITH v AS (SELECT *, {VELOCITY_KMH} AS velocity_kmh FROM state_vectors),
g AS (SELECT snapshot_id, count(*) AS row_count, count(*) FILTER (WHERE longitude IS NULL) AS null_longitude,
             count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
             count(*) FILTER (WHERE origin_country IS NULL) AS null_origin_country,
             {_COUNTS.format(w='')}
      FROM v GROUP BY snapshot_id)
SELECT *, {_STATUS} AS status FROM g"""

_GRADED = f"""
WITH v AS (SELECT *, {VELOCITY_KMH} AS velocity_kmh, ({CLEAN_WHERE}) AS k FROM state_vectors),
g AS (SELECT snapshot_id, count(*) FILTER (WHERE k) AS row_count,
             {_COUNTS.format(w='k AND ')}
      FROM v GROUP BY snapshot_id),
s AS (SELECT *, {_STATUS} AS status FROM g)"""

QUALITY_REPORT_SQL = f"""{_GRADED}
SELECT snapshot_id, row_count, 0::BIGINT AS null_longitude, 0::BIGINT AS null_latitude,
       0::BIGINT AS null_origin_country, negative_speed_rows, overspeed_rows, over_altitude_rows,
       {{'max_velocity_kmh': 1500.0::DOUBLE, 'max_baro_altitude': 20000.0::DOUBLE, 'min_rows': 1::BIGINT}}
           AS thresholds, status
FROM s"""

QUALITY_STATUS_TREND_SQL = f"""{_GRADED}
SELECT CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS snapshots,
       count(*) FILTER (WHERE status = 'PASS') AS pass_count, count(*) FILTER (WHERE status = 'WARN') AS warn_count,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_count
FROM s GROUP BY 1"""

QUALITY_GATE_SQL = f"""{_GRADED}
SELECT v.* EXCLUDE (k) FROM v JOIN s USING (snapshot_id) WHERE v.k AND s.status <> 'FAIL'"""

QUALITY_CUSTOM_THRESHOLDS_SQL = """
WITH p AS (SELECT set_name, param, count(*) FILTER (WHERE value IS NULL) AS nulls,
                  count(DISTINCT value) AS vals, max(value) AS value
           FROM threshold_sets GROUP BY set_name, param),
s AS (SELECT set_name,
             bool_or(param NOT IN ('max_velocity_kmh', 'max_baro_altitude', 'min_rows')) AS unknown,
             bool_or(nulls > 0) AS has_null, bool_or(vals > 1) AS conflict,
             max(value) FILTER (WHERE param = 'max_velocity_kmh') AS v1,
             max(value) FILTER (WHERE param = 'max_baro_altitude') AS v2,
             max(value) FILTER (WHERE param = 'min_rows') AS v3
      FROM p GROUP BY set_name),
q AS (SELECT *, NULLIF(concat_ws(',', CASE WHEN conflict THEN 'conflict' END, CASE WHEN has_null THEN 'null_value' END,
                                 CASE WHEN unknown THEN 'unknown_param' END), '') AS problems FROM s)
SELECT set_name,
       CASE WHEN problems IS NULL THEN coalesce(v1, 1500.0) END AS max_velocity_kmh,
       CASE WHEN problems IS NULL THEN coalesce(v2, 20000.0) END AS max_baro_altitude,
       CASE WHEN problems IS NULL THEN CAST(coalesce(v3, 1) AS BIGINT) END AS min_rows,
       problems IS NULL AS valid, problems
FROM q"""
