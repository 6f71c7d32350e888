"""Airfields found from where aircraft stand, on a grid of an eighth of a degree.

The grid has about four million cells whatever the volume of data, so everything after the
first aggregate is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import valid_position
from airstate.functions.timefmt import snapshot_day
from airstate.llm.components import connected_components
from airstate.operators.tracks import KEY, distinct_states, with_previous
from airstate.session import stored, tasks_for

CELLS_PER_DEGREE = 8
COLUMNS = 360 * CELLS_PER_DEGREE
MIN_AIRCRAFT = 5


def cell_of(latitude: Column, longitude: Column) -> Column:
    """The number of a position's cell, counted eastwards from the south-west; 180 degrees east is 180 west.

    Degrees are multiplied before they are shifted, which keeps positions on an edge exact.
    """
    row = F.floor(latitude * CELLS_PER_DEGREE) + 90 * CELLS_PER_DEGREE
    column = (F.floor(longitude * CELLS_PER_DEGREE) + 180 * CELLS_PER_DEGREE) % COLUMNS
    return (row * COLUMNS + column).cast("int")


def _centre(cell: str) -> tuple[Column, Column]:
    """Latitude and longitude of a cell's centre."""
    at = lambda index, edge: (index + 0.5) / CELLS_PER_DEGREE - edge
    return at(F.floor(F.col(cell) / COLUMNS), 90).alias("latitude"), at(F.col(cell) % COLUMNS, 180).alias("longitude")


def _touching(cells: DataFrame) -> DataFrame:
    """Pairs of cells that share a side or corner, also across the 180th meridian."""
    row, column = F.floor(F.col("cell") / COLUMNS), F.col("cell") % COLUMNS
    # Four of the eight neighbours; the others meet the cell from their side.
    near = F.array(
        *((((row + up) * COLUMNS + (column + right + COLUMNS) % COLUMNS).cast("int")) for up, right in ((0, 1), (1, -1), (1, 0), (1, 1)))
    )
    pairs = cells.select(F.col("cell").alias("a"), F.explode(near).alias("b"))
    return pairs.join(cells.select(F.col("cell").alias("b")), "b", "left_semi")


def airfield_cells(raw: DataFrame, min_aircraft: int = MIN_AIRCRAFT) -> tuple[DataFrame, DataFrame]:
    """The busy cells with the airfield each belongs to, and the aircraft seen on the ground per cell.

    A cell is busy if at least ``min_aircraft`` aircraft stood in it. The first table has
    ``cell``, ``airfield`` and ``states``, the second ``cell`` and ``icao24``.
    """
    grounded = distinct_states(raw.where(F.col("on_ground") & valid_position()), ["latitude", "longitude"], tasks_for(raw))
    seen = grounded.groupBy(cell_of(F.col("latitude"), F.col("longitude")).alias("cell"), KEY).agg(F.count("*").alias("n"))
    seen = stored(seen, "airfields")
    busy = seen.groupBy("cell").agg(F.sum("n").alias("states"), F.count("*").alias("aircraft"))
    busy = stored(busy.where(F.col("aircraft") >= min_aircraft).drop("aircraft"), "airfields")
    linked = connected_components(_touching(busy)).toDF("cell", "airfield")
    cells = busy.join(linked, "cell", "left").withColumn("airfield", F.coalesce("airfield", "cell"))
    return stored(cells, "airfields"), seen.drop("n")


def _places(cells: DataFrame) -> DataFrame:
    """Each airfield's place: the centre of its cell with most ground states, the first among equals."""
    best = cells.groupBy("airfield").agg(F.max(F.struct("states", (-F.col("cell")).alias("south_west"))).alias("best"))
    return best.select("airfield", (-F.col("best.south_west")).alias("cell")).select("airfield", *_centre("cell"))


def airfields(raw: DataFrame, min_aircraft: int = MIN_AIRCRAFT) -> DataFrame:
    """One row per airfield with its place, busy cells, ground states and distinct aircraft."""
    cells, seen = airfield_cells(raw, min_aircraft)
    size = cells.groupBy("airfield").agg(F.count("*").alias("cells"), F.sum("states").alias("states"))
    aircraft = seen.join(cells, "cell").select("airfield", KEY).distinct().groupBy("airfield").agg(F.count("*").alias("aircraft"))
    return _places(cells).join(size, "airfield").join(aircraft, "airfield").drop("airfield")


def airfield_traffic(raw: DataFrame, min_aircraft: int = MIN_AIRCRAFT) -> DataFrame:
    """Departures, arrivals and their aircraft at every airfield on every UTC day.

    A ground state right before an airborne one is a departure, one right after it an
    arrival. Those outside all airfields are left out.
    """
    states = distinct_states(raw.where("on_ground is not null"), ["on_ground", "longitude", "latitude"], tasks_for(raw))
    steps = with_previous(states, ["on_ground", "longitude", "latitude"]).where("prev.on_ground <> on_ground")
    # The ground state is the earlier one of a departure and the later one of an arrival.
    end = lambda c: F.when(F.col("on_ground"), F.col(c)).otherwise(F.col(f"prev.{c}")).alias(c)
    events = steps.select(KEY, ~F.col("on_ground"), end("snapshot_id"), end("longitude"), end("latitude"))
    events = events.toDF(KEY, "departs", "snapshot_id", "longitude", "latitude").where(valid_position())
    cells, _ = airfield_cells(raw, min_aircraft)
    placed = events.withColumn("cell", cell_of(F.col("latitude"), F.col("longitude"))).select(
        KEY, "departs", "cell", snapshot_day().alias("day")
    )
    return (
        placed.join(cells.select("cell", "airfield"), "cell")
        .groupBy("airfield", "day")
        .agg(
            F.count_if("departs").alias("departures"), F.count_if(~F.col("departs")).alias("arrivals"),
            F.count_distinct(KEY).alias("aircraft"),
        )
        .join(_places(cells), "airfield")
        .select("latitude", "longitude", "day", "departures", "arrivals", "aircraft")
    )
