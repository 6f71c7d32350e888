"""Flights: what an aircraft does between leaving the ground and reaching it again.

A leg is a pattern along a track: a ground state, airborne states, a ground state. Tracks are
searched in two levels with bounded groups (one day, all days), since the
placeholder address ``000000`` can hold a large share of all states. Each level closes the legs
that lie within its groups. Of what is left it hands up only what a leg beyond the group could
still need: the airborne states before the first ground state, that state, the last ground
state, and the airborne states after it, each run of airborne states summed up in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.columns import valid_position
from airstate.functions.timefmt import snapshot_epoch, snapshot_month
from airstate.operators.tracks import DAY, KEY, distinct_states
from airstate.session import stored, tasks_for

LEG_GAP_S = 86400


def _elapsed(earlier: str, later: str) -> Column:
    return snapshot_epoch(F.col(f"{later}.snapshot_id")) - snapshot_epoch(F.col(f"{earlier}.snapshot_id"))


def _pieces(states: DataFrame) -> DataFrame:
    """Every state as a piece of track: a ground state, or a run of one airborne state."""
    place = F.struct("snapshot_id", "state_pos")
    airborne = ~F.col("on_ground")
    callsign = F.trim("callsign")
    return states.select(
        KEY, DAY, place.alias("first"), place.alias("last"),
        F.when(F.col("on_ground"), F.struct("snapshot_id", "state_pos", "longitude", "latitude")).alias("ground"),
        airborne.cast("long").alias("airborne"), F.lit(False).alias("broken"),
        F.when(airborne & (callsign != ""), F.struct(place.alias("at"), callsign.alias("callsign"))).alias("named"),
    )


def _joined(pieces: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join the pieces of each group: one row per ground state with the airborne run after it.

    The run before the first ground state has a row without ``ground``. ``next`` is the
    ground state that follows within the group, and ``closed`` says that the two make a leg.
    """
    along = Window.partitionBy(*keys).orderBy("first")
    apart = F.coalesce(_elapsed("before", "first") > gap, F.lit(False))
    on_ground = F.col("ground").isNotNull()
    pieces = (
        pieces.withColumn("before", F.lag("last").over(along))
        .withColumn("apart", apart)
        .withColumn("turn", F.count("ground").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # A gap between a ground state and the airborne run after it spoils that run for any leg.
    runs = pieces.groupBy(*keys, "turn").agg(
        F.max("ground").alias("ground"),
        F.max(on_ground & F.col("apart")).alias("late"),
        F.sum("airborne").alias("airborne"),
        F.max(F.col("broken") | (~on_ground & F.col("apart"))).alias("broken"),
        F.min("named").alias("named"),
        F.min(F.when(~on_ground, F.col("first"))).alias("first"),
        F.max(F.when(~on_ground, F.col("last"))).alias("last"),
    )
    following = F.lead(F.struct("ground", "late")).over(Window.partitionBy(*keys).orderBy("turn"))
    flown = F.col("ground").isNotNull() & (F.col("airborne") > 0)
    closed = flown & ~F.col("broken") & ~F.col("next.late")
    return runs.withColumn("next", following).select(
        *keys, "turn", "ground", "airborne", "broken", "named", "first", "last", F.col("next.ground").alias("next"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
    )


def _open_pieces(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The pieces at the edges of each group, which may belong to legs beyond it."""
    place = F.struct(F.col("ground.snapshot_id").alias("snapshot_id"), F.col("ground.state_pos").alias("state_pos"))
    none = lambda c: F.lit(None).cast(runs.schema[c].dataType)
    fields = ["first", "last", "ground", "airborne", "broken", "named"]
    ground = [place, place, F.col("ground"), F.lit(0).cast("long"), F.lit(False), none("named")]
    airborne = [F.col("first"), F.col("last"), none("ground"), F.col("airborne"), F.col("broken"), F.col("named")]
    named = lambda values: F.struct(*(v.alias(f) for v, f in zip(values, fields)))
    last = F.col("next").isNull()
    edges = F.array_compact(
        F.array(
            F.when(F.col("ground").isNotNull() & (last | (F.col("turn") == 1)), named(ground)),
            F.when((F.col("airborne") > 0) & (last | F.col("ground").isNull()), named(airborne)),
        )
    )
    return runs.select(*keys, F.inline(edges))


def flight_legs(raw: DataFrame, gap: int = LEG_GAP_S) -> DataFrame:
    """Each departure from the ground with the landing that ends it.

    A leg needs at least one airborne state between its two ground states, and no step
    between neighbouring states longer than ``gap`` seconds. A ground state can end one leg and start
    the next. States without ``on_ground`` are passed over. ``callsign`` is the first that
    isn't blank among the airborne states.
    """
    tasks = tasks_for(raw)
    states = distinct_states(
        raw.where("on_ground is not null"), ["on_ground", "longitude", "latitude", "callsign"], tasks
    )
    pieces, closed = _pieces(states), []
    for keys in ([KEY, DAY], [KEY]):
        runs = stored(_joined(pieces, keys, gap), "flight-legs")
        closed.append(runs.where("closed").select(KEY, "named", "ground", "next", "airborne"))
        pieces = _open_pieces(runs, keys).repartition(tasks, KEY)
    return reduce(DataFrame.unionByName, closed).select(
        KEY, F.col("named.callsign").alias("callsign"),
        *(F.col(f"ground.{c}").alias(f"departure_{n}") for c, n in _PLACE), *(F.col(f"next.{c}").alias(f"arrival_{n}") for c, n in _PLACE),
        _elapsed("ground", "next").alias("duration_s"), F.col("airborne").alias("airborne_states"),
    )


_PLACE = [("snapshot_id", "snapshot_id"), ("state_pos", "pos"), ("longitude", "longitude"), ("latitude", "latitude")]


def route_volume(legs: DataFrame) -> DataFrame:
    """Flights, aircraft and mean duration by month of departure and pair of one-degree cells.

    Legs count only if both of their ends have a valid position.
    """
    ends = [valid_position(f"{end}_longitude", f"{end}_latitude") for end in ("departure", "arrival")]
    cell = lambda end, axis: F.floor(f"{end}_{axis}").cast("int")
    return (
        legs.where(ends[0] & ends[1])
        .groupBy(
            snapshot_month("departure_snapshot_id").alias("month"),
            cell("departure", "latitude").alias("from_lat"), cell("departure", "longitude").alias("from_lon"),
            cell("arrival", "latitude").alias("to_lat"), cell("arrival", "longitude").alias("to_lon"),
        )
        .agg(
            F.count("*").alias("flights"), F.count_distinct(KEY).alias("aircraft"), F.avg("duration_s").alias("avg_duration_s")
        )
    )
