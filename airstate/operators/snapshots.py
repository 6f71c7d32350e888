"""Snapshot selection, row caps and de-duplication of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import cleaned_predicate


class NoSnapshotError(RuntimeError):
    """Raised when a table holds no snapshot to work on."""


def latest_snapshot_id(df: DataFrame) -> str:
    """Greatest snapshot id (ids sort as time); raises when there is none.

    One global max aggregate: partial maxima per task, a single value to the driver.
    """
    latest = df.agg(F.max("snapshot_id").alias("m")).first()["m"]
    if latest is None:
        raise NoSnapshotError("the table holds no snapshot")
    return latest


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the newest snapshot. On a table partitioned by snapshot_id the literal
    filter prunes every other partition."""
    return df.where(F.col("snapshot_id") == F.lit(latest_snapshot_id(df)))


def latest_cleaned_snapshot_id(raw: DataFrame) -> str:
    """Greatest snapshot id with at least one cleaned row; raises when there is none."""
    latest = raw.where(cleaned_predicate()).agg(F.max("snapshot_id").alias("m")).first()["m"]
    if latest is None:
        raise NoSnapshotError("no snapshot has a cleaned row")
    return latest


def snapshot_row_cap(df: DataFrame, limit: int | None = 200) -> DataFrame:
    """Keep the first ``limit`` states of every snapshot in payload order; ``None`` keeps all.

    A per-snapshot positional filter, not ``DataFrame.limit`` (which is global and unordered).
    """
    if limit is None:
        return df
    return df.where(F.col("state_pos") < F.lit(int(limit)))


def drop_repeated_states(df: DataFrame) -> DataFrame:
    """One row per (snapshot_id, state_pos). Repeats in the raw table are exact copies."""
    return df.dropDuplicates(["snapshot_id", "state_pos"])
