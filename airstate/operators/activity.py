"""Distinct aircraft over any range of days, from one small summary stored for each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.timefmt import snapshot_day
from airstate.operators.tracks import KEY

# Size of a summary as a power of two. The standard error of an estimate is then below 1 %.
SUMMARY_BITS = 14
SUMMARY = "aircraft binary, day date"


def daily_summaries(raw: DataFrame) -> DataFrame:
    """``day`` and ``aircraft``, a sketch of the distinct addresses seen on that UTC day."""
    return raw.groupBy(snapshot_day().alias("day")).agg(F.hll_sketch_agg(KEY, SUMMARY_BITS).alias("aircraft"))


def store_summaries(raw: DataFrame, path: str) -> None:
    """Write the summaries of all days in ``raw``; each replaces the stored one of its day."""
    summaries = daily_summaries(raw).select("aircraft", "day")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def active_between(summaries: DataFrame, start: dt.date, end: dt.date) -> int:
    """The estimated number of distinct aircraft from ``start`` to ``end``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(start), F.lit(end)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("aircraft")), F.lit(0))).first()[0]


def rolling_aircraft(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every day from the first to the last, the estimates for the periods that end with it.

    Days without a snapshot are listed too. Each summary is dealt to the days whose periods
    hold it, and summaries of one day are merged before they move.
    """
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    dealt = summaries.select(
        F.col("aircraft"), F.posexplode(F.sequence("day", F.date_add("day", max(lengths) - 1))).alias("age", "day")
    )
    merged = dealt.groupBy("day").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("aircraft")))).alias(f"aircraft_{n}d")
            for n in lengths
        )
    )
    return days.join(merged, "day", "left").select("day", *(F.coalesce(f"aircraft_{n}d", F.lit(0)).alias(f"aircraft_{n}d") for n in lengths))
