"""How completely the feed was recorded: gaps between snapshots, receivers, and climb rates by height."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.timefmt import snapshot_day, snapshot_epoch

# Snapshots that one task compares with those before them.
BLOCK_SNAPSHOTS = 10_000


def _gap(start, end):
    """A gap that sorts by length, the earlier first among equals."""
    length = snapshot_epoch(end) - snapshot_epoch(start)
    return F.when(start.isNotNull() & end.isNotNull(),
                  F.struct(length.alias("length"), (-snapshot_epoch(start)).alias("early"), start.alias("start"), end.alias("end")))


def snapshot_gaps(raw: DataFrame) -> DataFrame:
    """For each UTC day the longest interval between consecutive snapshots that touches it.

    Gaps are found within each day first. Only one summary per day is then put in a
    single order, to find the gaps that span midnight; these count for every day they touch.
    """
    ids = raw.select("snapshot_id").distinct().withColumn("day", snapshot_day())
    before = F.lag("snapshot_id").over(Window.partitionBy("day").orderBy("snapshot_id"))
    days = ids.withColumn("gap", _gap(before, F.col("snapshot_id"))).groupBy("day").agg(
        F.count("*").alias("snapshots"), F.max("gap").alias("gap"),
        F.min("snapshot_id").alias("first"), F.max("snapshot_id").alias("last"),
    )
    order = Window.orderBy("day")
    days = days.withColumn("next", F.lead("first").over(order))
    over_night = days.where("next is not null").select(
        F.explode(F.sequence("day", snapshot_day("next"))).alias("day"), F.lit(0).cast("long").alias("snapshots"),
        _gap(F.col("last"), F.col("next")).alias("gap"),
    )
    return days.select("day", "snapshots", "gap").unionByName(over_night).groupBy("day").agg(
        F.sum("snapshots").alias("snapshots"), F.max("gap").alias("gap")
    ).select(
        "day", "snapshots", F.col("gap.length").alias("longest_gap_s"),
        F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"),
    )


def thin_snapshots(raw: DataFrame, window: int = 24, ratio: float = 0.5) -> DataFrame:
    """Snapshots with fewer states than ``ratio`` times the median of the ``window`` before them.

    Snapshots are numbered by day and dealt into blocks. Each block borrows the last
    snapshots of the one before, so no task needs them all in order.
    """
    sizes = raw.groupBy("snapshot_id").agg(F.count_distinct("state_pos").alias("states")).withColumn("day", snapshot_day())
    days = sizes.groupBy("day").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    turn = F.row_number().over(Window.partitionBy("day").orderBy("snapshot_id"))
    numbered = sizes.withColumn("turn", turn).join(days, "day").withColumn("n", F.col("earlier") + F.col("turn") - 1)
    length = max(BLOCK_SNAPSHOTS, window)
    block = F.floor(F.col("n") / length)
    lent = F.when(F.col("n") % length >= length - window, block + 1)
    dealt = numbered.withColumn("own", block).withColumn("block", F.explode(F.array_compact(F.array(block, lent))))
    before = Window.partitionBy("block").orderBy("n").rowsBetween(-window, -1)
    dealt = dealt.withColumn("before", F.sort_array(F.collect_list("states").over(before)))
    middle = lambda up: F.get("before", F.floor((F.size("before") - 1 + up) / 2).cast("int"))
    return (
        dealt.where("own = block")
        .select("snapshot_id", "states", ((middle(0) + middle(1)) / 2).alias("expected"))
        .where(F.col("states") < F.col("expected") * ratio)
    )


def sensor_coverage(raw: DataFrame) -> DataFrame:
    """States that each receiver saw, and the share of all states that any receiver saw."""
    states = raw.groupBy("snapshot_id", "state_pos").agg(F.first("sensors", ignorenulls=True).alias("sensors"))
    states = states.select(F.array_distinct(F.array_compact("sensors")).alias("sensors"))
    total = states.agg(F.count("*").alias("all"), F.count_if(F.size("sensors") > 0).alias("seen")).first()
    share = total["seen"] / total["all"] if total["all"] else None
    return states.select(F.explode("sensors").alias("sensor")).groupBy("sensor").agg(
        F.count("*").alias("states")
    ).withColumn("seen_share", F.lit(share).cast("double"))


def vertical_rate_profile(cleaned: DataFrame) -> DataFrame:
    """Cleaned states by 1000 m altitude band and vertical rate, with their share of the band."""
    height, rate = F.col("baro_altitude"), F.col("vertical_rate")
    known = height.isNotNull() & ~F.isnan(height) & rate.isNotNull() & ~F.isnan(rate)
    counts = cleaned.where(known).groupBy(
        (F.floor(height / 1000) * 1000).cast("double").alias("band_floor"), F.round(rate).cast("long").alias("rate_bin")
    ).agg(F.count("*").alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("band_floor")))
