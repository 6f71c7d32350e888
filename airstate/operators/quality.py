"""Quality grading of snapshots.

A snapshot's report counts its rows, nulls in the position and country columns, and
three range violations: negative speed, overspeed and excessive altitude. Comparisons
are strict, a null never counts and NaN counts as above every number (Spark's ordering).
Status is FAIL when ``row_count < min_rows``, else WARN when any violation count is
above zero, else PASS. Only the row count can fail a snapshot.

All counters of all snapshots come from one aggregate over the raw rows: the cleaning
predicate is folded into conditional counts, so a snapshot that cleaning empties still
gets its row (with ``row_count`` 0 and status FAIL) without a join back to the raw ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import cleaned_predicate, velocity_kmh

# Default quality thresholds: speed limit in km/h, altitude limit in metres, minimum rows.
DEFAULT_MAX_VELOCITY_KMH = 1500.0
DEFAULT_MAX_BARO_ALTITUDE = 20000.0
DEFAULT_MIN_ROWS = 1
KNOWN_PARAMS = ("max_velocity_kmh", "max_baro_altitude", "min_rows")


class QualityGateError(RuntimeError):
    """Raised when a snapshot graded FAIL would otherwise be written or published."""


@dataclass(frozen=True)
class Thresholds:
    max_velocity_kmh: float = DEFAULT_MAX_VELOCITY_KMH
    max_baro_altitude: float = DEFAULT_MAX_BARO_ALTITUDE
    min_rows: int = DEFAULT_MIN_ROWS

    @classmethod
    def merged(cls, overrides: dict | None = None) -> "Thresholds":
        """Merge overrides key by key over the defaults; unknown keys are rejected."""
        overrides = dict(overrides or {})
        unknown = sorted(set(overrides) - set(KNOWN_PARAMS))
        if unknown:
            raise ValueError(f"unknown quality thresholds: {', '.join(unknown)}")
        for k, v in overrides.items():
            if v is None:
                raise ValueError(f"threshold {k} has no value")
        base = cls()
        return cls(
            max_velocity_kmh=float(overrides.get("max_velocity_kmh", base.max_velocity_kmh)),
            max_baro_altitude=float(overrides.get("max_baro_altitude", base.max_baro_altitude)),
            min_rows=int(overrides.get("min_rows", base.min_rows)),
        )

    def as_struct(self) -> Column:
        return F.struct(
            F.lit(float(self.max_velocity_kmh)).alias("max_velocity_kmh"),
            F.lit(float(self.max_baro_altitude)).alias("max_baro_altitude"),
            F.lit(int(self.min_rows)).cast("long").alias("min_rows"),
        )


def _violations(t: Thresholds, where: Column | None, vk: Column) -> list[Column]:
    """The three range counters under thresholds ``t``, restricted to rows where ``where`` holds."""

    def cnt(cond: Column) -> Column:
        return F.count_if(cond if where is None else (where & cond))

    return [
        cnt(vk < F.lit(0.0)),
        cnt(vk > F.lit(float(t.max_velocity_kmh))),
        cnt(F.col("baro_altitude") > F.lit(float(t.max_baro_altitude))),
    ]


def status_expr(row_count: Column, neg: Column, over: Column, alt: Column, min_rows: Column | int) -> Column:
    """PASS / WARN / FAIL from the counters."""
    mr = min_rows if isinstance(min_rows, Column) else F.lit(int(min_rows))
    return (
        F.when(row_count < mr, "FAIL")
        .when((neg > 0) | (over > 0) | (alt > 0), "WARN")
        .otherwise("PASS")
    )


def report_timestamp() -> str:
    """UTC time of the report as ISO text."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def snapshot_counters(
    raw: DataFrame, thresholds: Thresholds = Thresholds(), cleaned_only: bool = True, extra: list[Column] = ()
) -> DataFrame:
    """Per-snapshot counters in one aggregate over raw rows.

    With ``cleaned_only`` the counts are over the rows that cleaning keeps (snapshots it
    empties still appear with zeros); otherwise over all rows.
    """
    keep = cleaned_predicate() if cleaned_only else None
    vk = F.col("velocity_kmh") if "velocity_kmh" in raw.columns else velocity_kmh("velocity")

    def cnt(cond: Column | None) -> Column:
        if cond is None:
            return F.count_if(keep) if keep is not None else F.count(F.lit(1))
        return F.count_if(cond if keep is None else (keep & cond))

    neg, over, alt = _violations(thresholds, keep, vk)
    return raw.groupBy("snapshot_id").agg(
        cnt(None).alias("row_count"),
        cnt(F.col("longitude").isNull()).alias("null_longitude"),
        cnt(F.col("latitude").isNull()).alias("null_latitude"),
        cnt(F.col("origin_country").isNull()).alias("null_origin_country"),
        neg.alias("negative_speed_rows"),
        over.alias("overspeed_rows"),
        alt.alias("over_altitude_rows"),
        *extra,
    )


_COUNTER_COLUMNS = {
    "snapshot_id", "row_count", "null_longitude", "null_latitude", "null_origin_country",
    "negative_speed_rows", "overspeed_rows", "over_altitude_rows",
}


def with_status(counters: DataFrame, thresholds: Thresholds) -> DataFrame:
    return counters.withColumn(
        "status",
        status_expr(
            F.col("row_count"),
            F.col("negative_speed_rows"),
            F.col("overspeed_rows"),
            F.col("over_altitude_rows"),
            thresholds.min_rows,
        ),
    )


def quality_report(
    raw: DataFrame, thresholds: Thresholds = Thresholds(), timestamp: str | None = None, extra: list[Column] = ()
) -> DataFrame:
    """One report row per snapshot of ``raw``, graded on its cleaned rows.

    ``extra`` aggregates are computed in the same pass and appended as trailing columns.
    """
    ts = timestamp or report_timestamp()
    c = snapshot_counters(raw, thresholds, cleaned_only=True, extra=extra)
    extra_names = [x for x in c.columns if x not in _COUNTER_COLUMNS]
    return with_status(c, thresholds).select(
        "snapshot_id",
        F.lit(ts).alias("timestamp"),
        "row_count",
        "null_longitude",
        "null_latitude",
        "null_origin_country",
        "negative_speed_rows",
        "overspeed_rows",
        "over_altitude_rows",
        thresholds.as_struct().alias("thresholds"),
        "status",
        *extra_names,
    )


def dataset_report(rows: DataFrame, thresholds: Thresholds = Thresholds(), timestamp: str | None = None) -> DataFrame:
    """One report row for a whole DataFrame of already-cleaned rows (single-snapshot mode).

    A single global aggregate always yields one row, so an empty input is graded FAIL.
    """
    ts = timestamp or report_timestamp()
    neg, over, alt = _violations(thresholds, None, F.col("velocity_kmh"))
    c = rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("longitude").isNull()).alias("null_longitude"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("origin_country").isNull()).alias("null_origin_country"),
        neg.alias("negative_speed_rows"),
        over.alias("overspeed_rows"),
        alt.alias("over_altitude_rows"),
    )
    return with_status(c, thresholds).select(
        F.lit(ts).alias("timestamp"),
        "row_count",
        "null_longitude",
        "null_latitude",
        "null_origin_country",
        "negative_speed_rows",
        "overspeed_rows",
        "over_altitude_rows",
        thresholds.as_struct().alias("thresholds"),
        "status",
    )


def raw_quality_profile(raw: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Report on uncleaned rows, so missing coordinates and countries are visible."""
    c = snapshot_counters(raw, thresholds, cleaned_only=False)
    return with_status(c, thresholds)


def null_counts(raw: DataFrame) -> DataFrame:
    """Row count and nulls in longitude, latitude and country per raw snapshot."""
    return raw.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("longitude").isNull()).alias("null_longitude"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("origin_country").isNull()).alias("null_origin_country"),
    )


def range_counts(cleaned: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The three violation counters per snapshot with cleaned rows."""
    neg, over, alt = _violations(thresholds, None, F.col("velocity_kmh"))
    return cleaned.groupBy("snapshot_id").agg(
        neg.alias("negative_speed_rows"), over.alias("overspeed_rows"), alt.alias("over_altitude_rows")
    )


def merge_threshold_sets(sets: DataFrame) -> DataFrame:
    """Merge each named set of overrides (set_name, param, value) over the defaults.

    ``problems`` lists, sorted and comma-separated, ``conflict`` (one param with two
    different values), ``null_value`` and ``unknown_param``; a set is valid when it has none.
    Set names are compared exactly.
    """
    per_param = sets.groupBy("set_name", "param").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.countDistinct("value").alias("values"),
        F.max("value").alias("value"),
    )
    known = F.col("param").isin(*KNOWN_PARAMS)
    per_set = per_param.groupBy("set_name").agg(
        F.max(F.when(~known, 1).otherwise(0)).alias("unknown"),
        F.max(F.when(F.col("nulls") > 0, 1).otherwise(0)).alias("has_null"),
        F.max(F.when(F.col("values") > 1, 1).otherwise(0)).alias("conflict"),
        *[F.max(F.when(F.col("param") == p, F.col("value"))).alias(f"v_{p}") for p in KNOWN_PARAMS],
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("conflict") == 1, F.lit("conflict")),
            F.when(F.col("has_null") == 1, F.lit("null_value")),
            F.when(F.col("unknown") == 1, F.lit("unknown_param")),
        )
    )
    valid = F.size(problems) == 0
    return per_set.select(
        "set_name",
        F.when(valid, F.coalesce(F.col("v_max_velocity_kmh"), F.lit(DEFAULT_MAX_VELOCITY_KMH))).alias(
            "max_velocity_kmh"
        ),
        F.when(valid, F.coalesce(F.col("v_max_baro_altitude"), F.lit(DEFAULT_MAX_BARO_ALTITUDE))).alias(
            "max_baro_altitude"
        ),
        F.when(valid, F.coalesce(F.col("v_min_rows"), F.lit(float(DEFAULT_MIN_ROWS))).cast("long")).alias(
            "min_rows"
        ),
        valid.alias("valid"),
        F.when(~valid, F.array_join(problems, ",")).alias("problems"),
    )


def counts_between_limits(raw: DataFrame, speeds: list[float], altitudes: list[float]) -> DataFrame:
    """Each snapshot's counts, and its cleaned rows counted by the highest limits they exceed.

    ``steps`` holds ``speed``, ``altitude`` (null if no limit is exceeded) and ``n``, one entry
    for each pair of limits that occurs, however many rows the snapshot has.
    """
    keep, speed = cleaned_predicate(), velocity_kmh("velocity")

    def highest(limits: list[float], value: Column) -> Column:
        known = F.array(*map(F.lit, limits)).cast("array<double>")
        return F.when(keep, F.array_max(F.filter(known, lambda limit: value > limit)))

    return (
        raw.groupBy(
            "snapshot_id", highest(speeds, speed).alias("speed"),
            highest(altitudes, F.col("baro_altitude")).alias("altitude"),
        )
        .agg(F.count_if(keep).alias("n"), F.count_if(keep & (speed < 0)).alias("negative"))
        .groupBy("snapshot_id")
        .agg(
            F.sum("n").alias("row_count"), F.sum("negative").alias("negative_speed_rows"),
            F.collect_list(F.struct("speed", "altitude", "n")).alias("steps"),
        )
    )


def report_by_threshold_set(raw: DataFrame, sets: DataFrame) -> DataFrame:
    """Grade every snapshot under every valid set of ``sets`` (as ``merge_threshold_sets`` gives them).

    The raw rows are counted once, by snapshot and by the limits they exceed. The sets are then
    compared with these counts, never with raw rows. The result itself has a row for each set
    and snapshot.
    """
    sets = sets.where("valid").select("set_name", "max_velocity_kmh", "max_baro_altitude", "min_rows")
    limits = sets.agg(
        F.collect_set("max_velocity_kmh").alias("speeds"), F.collect_set("max_baro_altitude").alias("altitudes")
    ).first()
    summaries = counts_between_limits(raw, sorted(limits["speeds"]), sorted(limits["altitudes"]))
    above = lambda value, limit: F.aggregate(
        "steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s[value] >= F.col(limit), s["n"]).otherwise(0)
    )
    graded = summaries.crossJoin(sets).select(
        "set_name", "snapshot_id", "row_count", "negative_speed_rows",
        above("speed", "max_velocity_kmh").alias("overspeed_rows"),
        above("altitude", "max_baro_altitude").alias("over_altitude_rows"), "min_rows",
    )
    status = status_expr(
        F.col("row_count"), F.col("negative_speed_rows"), F.col("overspeed_rows"),
        F.col("over_altitude_rows"), F.col("min_rows"),
    )
    return graded.withColumn("status", status).drop("min_rows")


def passing_rows(cleaned: DataFrame, report: DataFrame) -> DataFrame:
    """Cleaned rows of snapshots whose status is not FAIL (the quality gate, batch mode).

    A left-semi join on snapshot_id against the report, which has one row per snapshot;
    Spark's size-checked broadcast threshold and adaptive execution pick the join strategy.
    """
    ok = report.where(F.col("status") != "FAIL").select("snapshot_id")
    return cleaned.join(ok, "snapshot_id", "left_semi")


def status_trend(report: DataFrame) -> DataFrame:
    """PASS / WARN / FAIL snapshot counts per UTC day."""
    from airstate.functions.timefmt import snapshot_day

    return report.groupBy(snapshot_day("snapshot_id").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("status") == "PASS").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
    )
