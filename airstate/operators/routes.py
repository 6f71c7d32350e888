"""The corridors of the sky: sequences of areas that many flights pass in the same order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.columns import valid_position
from airstate.functions.timefmt import snapshot_epoch
from airstate.operators.areas import CELL_DEGREES, COLUMNS, area_cell
from airstate.operators.tracks import KEY
from airstate.session import stored

# Leading characters of a snapshot id that neighbouring pieces share: its day, its month, none.
SPANS = (8, 6, 0)
# Flights of so few cells are left as they are.
SHORT = 50


def _reached(cells: np.ndarray, depth: int) -> np.ndarray:
    """Marks the places where the earliest match of some sequence of up to ``depth`` cells ends."""
    places = np.arange(len(cells))
    order = np.argsort(cells, kind="stable")
    again = cells[order[1:]] == cells[order[:-1]]
    previous = np.full(len(cells), -1)
    previous[order[1:][again]] = order[:-1][again]
    reached = previous < 0
    for _ in range(depth - 1):
        latest = np.maximum.accumulate(np.where(reached, places, -1))
        reached[1:] |= latest[:-1] >= previous[1:]
    return reached


def shortened(cells: np.ndarray, longest: int) -> np.ndarray:
    """``cells`` without those that no sequence of up to ``longest`` cells needs.

    Whatever sequence can be read from the cells can still be read from what is left: the first
    half of it where it comes earliest, the other half where it comes last.
    """
    cells = cells[np.append(True, cells[1:] != cells[:-1])]
    half = longest // 2
    return cells[_reached(cells, half) | _reached(cells[::-1], longest - half)[::-1]]


def flown_cells(raw: DataFrame, gap: int, longest: int) -> DataFrame:
    """One row per flight with its cells in order, shortened.

    An address shared by many aircraft can make one flight of a large part of all states.
    Flights are therefore put together by day, then month, then whole, and shortened each time:
    what is left depends on the number of cells on the globe, not on that of the states.
    """

    @F.pandas_udf("array<int>")
    def needed(cells: pd.Series) -> pd.Series:
        return cells.map(lambda c: c if len(c) <= SHORT else shortened(c, longest))

    def in_order(place: str, cells: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct(place, cells))), lambda piece: piece[cells])

    states = raw.where(valid_position()).select(KEY, "snapshot_id", "state_pos", area_cell().alias("cell"))
    pieces = states.groupBy(KEY, F.col("snapshot_id").alias("first"), F.col("snapshot_id").alias("last")).agg(
        in_order("state_pos", "cell").alias("cells")
    )
    for length in SPANS:
        pieces = pieces.withColumn("span", F.substring("first", 1, length))
        along = Window.partitionBy(KEY, "span").orderBy("first")
        apart = snapshot_epoch("first") - snapshot_epoch(F.lag("last").over(along)) > gap
        pieces = (
            pieces.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("flight", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(KEY, "span", "flight")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(in_order("first", "cells")).alias("cells"))
            .select(KEY, "first", "last", needed("cells").alias("cells"))
        )
    return pieces


def _corner(cell: Column) -> Column:
    """A cell's south-west corner, as in ``45,-10``."""
    latitude = F.floor(cell / COLUMNS) * CELL_DEGREES - 90
    return F.concat_ws(",", latitude.cast("string"), (cell % COLUMNS * CELL_DEGREES - 180).cast("string"))


def usual_routes(
    raw: DataFrame, gap: int = 21600, min_flights: int = 5, min_share: float = 0.0005, longest: int = 4
) -> DataFrame:
    """Sequences of 2 to ``longest`` cells that enough flights pass in this order.

    A flight ends where its aircraft goes unseen for more than ``gap`` seconds. It may pass other
    cells in between. A route needs ``min_flights`` flights and ``min_share`` of all flights that
    touch several cells.
    """
    flights = stored(flown_cells(raw, gap, longest).where(F.size(F.array_distinct("cells")) > 1).select("cells"), "usual-routes")
    total = flights.count()
    least = max(min_flights, min_share * total)
    # Half a flight less, so that rounding never asks for one more than the least number.
    search = PrefixSpan(minSupport=min(max(least - 0.5, 0) / max(total, 1), 1.0), maxPatternLength=longest)
    found = search.findFrequentSequentialPatterns(flights.select(F.transform("cells", lambda c: F.array(c)).alias("sequence")))
    cells = F.flatten("sequence")
    steps = F.zip_with(F.slice(cells, F.lit(2), F.size(cells)), F.slice(cells, F.lit(1), F.size(cells) - 1), lambda a, b: a != b)
    return found.where((F.size(cells) > 1) & F.forall(steps, lambda s: s) & (F.col("freq") >= least)).select(
        F.array_join(F.transform(cells, _corner), " > ").alias("route"), F.col("freq").alias("flights")
    )
