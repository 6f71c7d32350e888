"""Spark plans against DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from airstate.plans import analysis, quality, rows, tracks
from table_folders import data_dir
from helpers import assert_same_rows, duck

CASES = {
    "callsign_changes": (tracks.callsign_changes, tracks.CALLSIGN_CHANGES_SQL),
    "require_position_callsign": (rows.require_position_callsign, rows.REQUIRE_POSITION_CALLSIGN_SQL),
    "velocity_kmh": (rows.velocity_kmh, rows.VELOCITY_KMH_SQL),
    "drop_incomplete": (rows.drop_incomplete, rows.DROP_INCOMPLETE_SQL),
    "mean_altitude": (rows.mean_altitude, rows.MEAN_ALTITUDE_SQL),
    "latest_snapshot": (rows.latest_snapshot, rows.LATEST_SNAPSHOT_SQL),
    "snapshot_row_cap": (rows.snapshot_row_cap, rows.SNAPSHOT_ROW_CAP_SQL),
    "raw_duplicate_removal": (rows.raw_duplicate_removal, rows.RAW_DUPLICATE_REMOVAL_SQL),
    "emergency_squawk_events": (rows.emergency_squawk_events, rows.EMERGENCY_SQUAWK_EVENTS_SQL),
    "flights_sql_view": (analysis.flights_sql_view, rows.FLIGHTS_SQL_VIEW_SQL),
    "top_countries": (analysis.top_countries, analysis.TOP_COUNTRIES_SQL),
    "speed_distribution": (analysis.speed_distribution, analysis.SPEED_DISTRIBUTION_SQL),
    "avg_altitude_by_country": (analysis.avg_altitude_by_country, analysis.AVG_ALTITUDE_BY_COUNTRY_SQL),
    "speed_altitude_corr": (analysis.speed_altitude_corr, analysis.SPEED_ALTITUDE_CORR_SQL),
    "fastest_countries": (analysis.fastest_countries, analysis.FASTEST_COUNTRIES_SQL),
    "top_countries_by_snapshot": (analysis.top_countries_by_snapshot, analysis.TOP_COUNTRIES_BY_SNAPSHOT_SQL),
    "snapshot_traffic_summary": (analysis.snapshot_traffic_summary, analysis.SNAPSHOT_TRAFFIC_SUMMARY_SQL),
    "distinct_aircraft_by_country": (analysis.distinct_aircraft_by_country, analysis.DISTINCT_AIRCRAFT_BY_COUNTRY_SQL),
    "on_ground_share_by_country": (analysis.on_ground_share_by_country, analysis.ON_GROUND_SHARE_BY_COUNTRY_SQL),
    "daily_traffic_trend": (analysis.daily_traffic_trend, analysis.DAILY_TRAFFIC_TREND_SQL),
    "monthly_traffic_trend": (analysis.monthly_traffic_trend, analysis.MONTHLY_TRAFFIC_TREND_SQL),
    "hourly_traffic_profile": (analysis.hourly_traffic_profile, analysis.HOURLY_TRAFFIC_PROFILE_SQL),
    "grid_traffic_density": (analysis.grid_traffic_density, analysis.GRID_TRAFFIC_DENSITY_SQL),
    "altitude_distribution": (analysis.altitude_distribution, analysis.ALTITUDE_DISTRIBUTION_SQL),
    "carrier_code_traffic": (analysis.carrier_code_traffic, analysis.CARRIER_CODE_TRAFFIC_SQL),
    "duplicate_address_conflicts": (analysis.duplicate_address_conflicts, analysis.DUPLICATE_ADDRESS_CONFLICTS_SQL),
    "aircraft_daily_activity": (analysis.aircraft_daily_activity, analysis.AIRCRAFT_DAILY_ACTIVITY_SQL),
    "position_source_mix": (analysis.position_source_mix, analysis.POSITION_SOURCE_MIX_SQL),
    "stale_position_counts": (analysis.stale_position_counts, analysis.STALE_POSITION_COUNTS_SQL),
    "snapshot_inventory": (analysis.snapshot_inventory, analysis.SNAPSHOT_INVENTORY_SQL),
    "speed_altitude_corr_by_country": (analysis.speed_altitude_corr_by_country, analysis.SPEED_ALTITUDE_CORR_BY_COUNTRY_SQL),
    "altitude_speed_fit": (analysis.altitude_speed_fit, analysis.ALTITUDE_SPEED_FIT_SQL),
    "quality_null_counts": (quality.quality_null_counts, quality.QUALITY_NULL_COUNTS_SQL),
    "quality_range_counts": (quality.quality_range_counts, quality.QUALITY_RANGE_COUNTS_SQL),
    "raw_quality_profile": (quality.raw_quality_profile, quality.RAW_QUALITY_PROFILE_SQL),
    "quality_status_trend": (quality.quality_status_trend, quality.QUALITY_STATUS_TREND_SQL),
    "quality_gate": (quality.quality_gate, quality.QUALITY_GATE_SQL),
    "quality_custom_thresholds": (quality.quality_custom_thresholds, quality.QUALITY_CUSTOM_THRESHOLDS_SQL),
    "aircraft_distance_flown": (tracks.aircraft_distance_flown, tracks.AIRCRAFT_DISTANCE_FLOWN_SQL),
    "implausible_position_jumps": (tracks.implausible_position_jumps, tracks.IMPLAUSIBLE_POSITION_JUMPS_SQL),
    "takeoff_landing_events": (tracks.takeoff_landing_events, tracks.TAKEOFF_LANDING_EVENTS_SQL),
    "aircraft_track_segments": (tracks.aircraft_track_segments, tracks.AIRCRAFT_TRACK_SEGMENTS_SQL),
    "aircraft_latest_position": (tracks.aircraft_latest_position, tracks.AIRCRAFT_LATEST_POSITION_SQL),
    "proximity_pairs": (tracks.proximity_pairs, tracks.PROXIMITY_PAIRS_SQL),
}

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, dataset):
    fn, sql = CASES[name]
    folder = data_dir(dataset)
    df = fn(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_quality_report_matches_expected_sql(spark):
    folder = data_dir("sf0.01")
    df = quality.quality_report(spark, folder).drop("timestamp")
    cols, expected = duck(folder, quality.QUALITY_REPORT_SQL)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
