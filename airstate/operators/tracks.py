"""Per-aircraft tracks: the states of one icao24 ordered by (snapshot_id, state_pos).

Track operators need each state's predecessor along the track. A plain window partitioned
by icao24 would put a whole track in one task, and one address (the placeholder ``000000``
of faulty transponders) can hold a large share of all rows. Tracks are therefore put
together in two levels, each with bounded groups:

1. within (icao24, UTC day): a window over the states of one aircraft on one day;
2. across days: a window over what the first level leaves of each (icao24, day).

Every task gets a bounded number of states, whatever the volume, since states compress so
well that partitions of a fixed size in bytes would hold millions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstate.functions.columns import haversine_km, valid_position
from airstate.functions.timefmt import snapshot_epoch
from airstate.session import tasks_for

KEY = "icao24"
DAY = "_track_day"


def distinct_states(df: DataFrame, columns: list[str], tasks: int) -> DataFrame:
    """One row per (snapshot_id, state_pos) with the given columns (repeats are exact copies).

    Dealt out to ``tasks`` by aircraft and day and sorted along the track: the windows of the
    track operators then need no further shuffle or sort.
    """
    cols = list(dict.fromkeys([KEY, "snapshot_id", "state_pos", *columns]))
    states = df.select(*cols, F.substring("snapshot_id", 1, 8).alias(DAY)).repartition(tasks, KEY, DAY)
    before = lambda c: F.lag(c).over(_along(KEY, DAY))
    copy = (before("snapshot_id") == F.col("snapshot_id")) & (before("state_pos") == F.col("state_pos"))
    return states.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")


def _along(*keys: str | Column) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("snapshot_id", "state_pos")


def with_previous(df: DataFrame, payload: list[str], prev: str = "prev") -> DataFrame:
    """Attach ``prev``: a struct of (snapshot_id, state_pos, *payload) of the previous state
    of the same track, null for the first state. ``df`` comes from ``distinct_states``.

    The first state of a day follows the last one of an earlier day, so only the states at both
    ends of each day meet in a window over the whole track.
    """
    row = F.struct("snapshot_id", "state_pos", *payload)
    linked = df.withColumn(prev, F.lag(row).over(_along(KEY, DAY)))
    linked = linked.withColumn("_last", F.lead("state_pos").over(_along(KEY, DAY)).isNull())
    within = F.when(F.col(prev).isNotNull() & ~F.col("_last"), F.col(DAY))
    linked = linked.withColumn("_within", within)
    return linked.withColumn(prev, F.coalesce(prev, F.lag(row).over(_along(KEY, "_within")))).drop("_last", "_within")


def with_latest(df: DataFrame, columns: list[str]) -> DataFrame:
    """Attach ``latest_<column>``: the last value of each column among earlier states of the track.

    Columns hold null, or a struct that begins with the ``snapshot_id`` and ``state_pos`` of
    their state; structs so sort along the track. Nulls are passed over. ``df`` holds one row per state.
    """
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    in_snapshot = [F.max(c).over(earlier([KEY, "snapshot_id"], "state_pos")).alias(f"_snap_{c}") for c in columns]
    in_day = [F.max(c).over(earlier([KEY, DAY], "snapshot_id")).alias(f"_day_{c}") for c in columns]
    in_track = [F.max(c).over(earlier([KEY], DAY)).alias(f"_track_{c}") for c in columns]
    snaps = df.groupBy(KEY, "snapshot_id").agg(*(F.max(c).alias(c) for c in columns))
    snaps = snaps.withColumn(DAY, F.substring("snapshot_id", 1, 8))
    days = snaps.groupBy(KEY, DAY).agg(*(F.max(c).alias(c) for c in columns)).select(KEY, DAY, *in_track)
    before = snaps.select(KEY, DAY, "snapshot_id", *in_day).join(days, [KEY, DAY]).drop(DAY)
    levels = lambda c: F.coalesce(f"_snap_{c}", f"_day_{c}", f"_track_{c}").alias(f"latest_{c}")
    return df.select("*", *in_snapshot).join(before, [KEY, "snapshot_id"]).select(*df.columns, *map(levels, columns))


def _distance_to_prev(prev: str = "prev") -> Column:
    return haversine_km(
        F.col(f"{prev}.latitude"), F.col(f"{prev}.longitude"), F.col("latitude"), F.col("longitude")
    )


def valid_positions(raw: DataFrame, tasks: int) -> DataFrame:
    """Distinct states with a valid position (coordinates present, not NaN, in range)."""
    return distinct_states(raw.where(valid_position()), ["longitude", "latitude"], tasks)


def _single_states(states: DataFrame) -> DataFrame:
    """Every state as a run of its own, the input of ``_joined_runs``."""
    end = F.struct("snapshot_id", "state_pos", "latitude", "longitude", "valid")
    return states.select(
        KEY, DAY, F.lit(1).cast("long").alias("states"), F.lit(0.0).alias("km"), end.alias("first"), end.alias("last"),
    )


def _joined_runs(runs: DataFrame, keys: list[str], gap: int | None) -> DataFrame:
    """Join consecutive runs of states that share ``keys``, except across more than ``gap`` seconds.

    The leg between two runs counts if both of its ends have a valid position.
    """
    order = Window.partitionBy(*keys).orderBy("first.snapshot_id", "first.state_pos")
    runs = runs.withColumn("prev", F.lag("last").over(order))
    if gap is None:
        apart = F.col("prev").isNull()
    else:
        elapsed = snapshot_epoch(F.col("first.snapshot_id")) - snapshot_epoch(F.col("prev.snapshot_id"))
        apart = elapsed.isNull() | (elapsed > F.lit(int(gap)))
    leg = haversine_km(
        F.col("prev.latitude"), F.col("prev.longitude"), F.col("first.latitude"), F.col("first.longitude")
    )
    joins = ~F.col("apart") & F.col("prev.valid") & F.col("first.valid")
    return (
        runs.withColumn("apart", apart)
        .withColumn(
            "segment_no",
            F.sum(F.col("apart").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        )
        .withColumn("km", F.col("km") + F.when(joins, leg).otherwise(F.lit(0.0)))
        .groupBy(*keys, "segment_no")
        .agg(
            F.sum("states").alias("states"), F.sum("km").alias("km"),
            F.min("first").alias("first"), F.max("last").alias("last"),
        )
    )


def _track_runs(states: DataFrame, gap: int | None, tasks: int) -> DataFrame:
    """The runs of each track: states are joined within days, then over days.

    The second level does not go back to the rows of the first, so each state moves once.
    """
    days = _joined_runs(_single_states(states), [KEY, DAY], gap).drop("segment_no")
    return _joined_runs(days.repartition(tasks, KEY), [KEY], gap)


def distance_flown(raw: DataFrame) -> DataFrame:
    """Positions and total great-circle km between consecutive valid positions per aircraft."""
    tasks = tasks_for(raw)
    runs = _track_runs(valid_positions(raw, tasks).withColumn("valid", F.lit(True)), None, tasks)
    return runs.select(KEY, F.col("states").alias("positions"), F.col("km").alias("distance_km"))


def position_jumps(raw: DataFrame, max_kmh: float = 1500.0) -> DataFrame:
    """Consecutive valid positions whose implied ground speed exceeds ``max_kmh``.

    Pairs within one snapshot have no elapsed time and are never flagged.
    """
    linked = with_previous(valid_positions(raw, tasks_for(raw)), ["longitude", "latitude"])
    elapsed = snapshot_epoch("snapshot_id") - snapshot_epoch(F.col("prev.snapshot_id"))
    dist = _distance_to_prev()
    implied = F.when(elapsed > 0, dist / (elapsed / F.lit(3600.0)))
    return (
        linked.where(F.col("prev").isNotNull())
        .select(
            KEY, "snapshot_id", "state_pos",
            F.col("prev.snapshot_id").alias("prev_snapshot_id"),
            dist.alias("distance_km"),
            implied.alias("implied_kmh"),
        )
        .where(F.col("implied_kmh") > F.lit(float(max_kmh)))
    )


def ground_transitions(raw: DataFrame) -> DataFrame:
    """Take-offs (on_ground true -> false) and landings (false -> true) along each track."""
    states = distinct_states(raw.where(F.col("on_ground").isNotNull()), ["on_ground"], tasks_for(raw))
    linked = with_previous(states, ["on_ground"])
    event = (
        F.when(F.col("prev.on_ground") & ~F.col("on_ground"), "takeoff")
        .when(~F.col("prev.on_ground") & F.col("on_ground"), "landing")
    )
    return (
        linked.where(F.col("prev").isNotNull())
        .select(KEY, "snapshot_id", "state_pos", F.col("prev.snapshot_id").alias("prev_snapshot_id"), event.alias("event"))
        .where(F.col("event").isNotNull())
    )


def track_segments(raw: DataFrame, gap: int = 3600) -> DataFrame:
    """Split tracks wherever the aircraft goes unseen for more than ``gap`` seconds.

    Distances sum the legs between consecutive states of a segment that both have a valid
    position.
    """
    valid = F.coalesce(valid_position(), F.lit(False))
    tasks = tasks_for(raw)
    states = distinct_states(raw.withColumn("valid", valid), ["longitude", "latitude", "valid"], tasks)
    return _track_runs(states, gap, tasks).select(
        KEY, "segment_no",
        F.col("first.snapshot_id").alias("first_snapshot_id"), F.col("last.snapshot_id").alias("last_snapshot_id"),
        "states", F.col("km").alias("distance_km"),
    )


def callsign_changes(raw: DataFrame, gap: int = 3600) -> DataFrame:
    """States whose callsign differs from the last one their aircraft sent in the same segment.

    Callsigns lose surrounding blanks. States without one hold a segment together but are
    otherwise passed over. Each state looks back at two places only: the last callsign and the
    last break of its track.
    """
    named = raw.withColumn("callsign", F.nullif(F.trim("callsign"), F.lit("")))
    states = distinct_states(named, ["callsign"], tasks_for(raw))
    place = F.struct("snapshot_id", "state_pos")
    apart = snapshot_epoch("snapshot_id") - snapshot_epoch(F.col("prev.snapshot_id")) > gap
    marked = with_previous(states, []).select(
        KEY, "snapshot_id", "state_pos", "callsign", F.when(apart, place).alias("broken"),
        F.when(F.col("callsign").isNotNull(), F.struct("snapshot_id", "state_pos", "callsign")).alias("named"),
    )
    earlier = F.struct(F.col("latest_named.snapshot_id"), F.col("latest_named.state_pos"))
    unbroken = F.col("broken").isNull() & (F.col("latest_broken").isNull() | (F.col("latest_broken") <= earlier))
    return with_latest(marked, ["broken", "named"]).where(unbroken & (F.col("latest_named.callsign") != F.col("callsign"))).select(
        KEY, "snapshot_id", "state_pos", "callsign",
        F.col("latest_named.snapshot_id").alias("prev_snapshot_id"), F.col("latest_named.callsign").alias("prev_callsign"),
    )


def latest_positions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Newest state with a valid position per aircraft (greatest snapshot_id, then state_pos).

    A ``max_by`` aggregate: partial maxima are combined map-side, so a busy address is
    reduced before the shuffle.
    """
    order = F.struct("snapshot_id", "state_pos")
    row = F.struct(*[F.col(c) for c in ["snapshot_id", "state_pos", *columns]])
    best = raw.where(valid_position()).groupBy(KEY).agg(F.max_by(row, order).alias("r"))
    return best.select(KEY, "r.*")
