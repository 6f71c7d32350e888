"""Aircraft that fly in the same areas."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.columns import valid_position
from airstate.operators.tracks import KEY
from airstate.session import stored

CELL_DEGREES = 5
COLUMNS = 360 // CELL_DEGREES
# The North Pole has a row of its own.
CELLS = (180 // CELL_DEGREES + 1) * COLUMNS
WORDS = -(-CELLS // 64)
MISSED = 1e-5
MOST_BANDS = 150


def area_cell() -> Column:
    """The number of a position's five-degree cell; 180 degrees east counts as 180 west."""
    row = F.floor(F.col("latitude") / CELL_DEGREES) + 90 // CELL_DEGREES
    column = (F.floor(F.col("longitude") / CELL_DEGREES) + 180 // CELL_DEGREES) % COLUMNS
    return (row * COLUMNS + column).cast("int")


def areas(raw: DataFrame, min_cells: int) -> DataFrame:
    """The cells of each aircraft that was in at least ``min_cells``, in order.

    There are fewer than 3000 cells, so no aircraft's list outgrows a row.
    """
    visits = raw.where(valid_position()).select(KEY, area_cell().cast("smallint").alias("cell")).distinct()
    return visits.groupBy(KEY).agg(F.sort_array(F.collect_list("cell")).alias("cells")).where(F.size("cells") >= min_cells)


def _bands(min_similarity: float) -> tuple[int, int]:
    """How many bands of how many cells find a pair at the limit but for a chance of ``MISSED``."""
    count = lambda width: ceil(log(MISSED) / log1p(-min(min_similarity, 0.99) ** width))
    width = 1
    while width < 12 and count(width + 1) <= MOST_BANDS:
        width += 1
    return count(width), width


def signature(min_similarity: float):
    """A function that gives an area's ``bands`` and its cells as the set bits of ``words``.

    Each band holds the first of the area's cells in several random orders. Two areas have the same
    first cell in a random order with a chance equal to their similarity.
    """
    bands, width = _bands(min_similarity)

    @F.pandas_udf("bands array<bigint>, words array<bigint>")
    def signature(areas: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(2024)
        ranks = random.permuted(np.tile(np.arange(CELLS, dtype=np.int16), (bands * width, 1)), axis=1).T.copy()
        factors = random.integers(1, 2**62, (bands, width)) * 2 + 1
        number = random.integers(0, 2**62, bands)
        for batch in areas:
            first = batch.map(lambda cells: (ranks[cells].min(axis=0).reshape(bands, width) * factors).sum(axis=1) + number)
            words = batch.map(lambda cells: np.packbits(np.bincount(cells, minlength=WORDS * 64).astype(bool)).view(np.int64))
            yield pd.DataFrame({"bands": first, "words": words})

    return signature


def similar_aircraft(raw: DataFrame, min_similarity: float = 0.6, min_cells: int = 3) -> DataFrame:
    """Pairs of aircraft whose areas share at least ``min_similarity`` of their cells.

    Every area gets bands of cells, drawn by chance but the same in each run, and only areas that
    agree in a band are compared. A pair at the limit agrees in none with a chance of one in a
    hundred thousand, a more similar one with less; pairs far from the limit seldom meet. What is returned is exact.
    Equal areas are compared once, whatever the number of aircraft that share them.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    flown = stored(areas(raw, min_cells), "areas")
    different = stored(flown.groupBy("cells").agg(F.min(KEY).alias("area")), "areas")
    # The bands outgrow the table of areas by far, so they are dealt out and never sent to every executor.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = different.repartition(parts).select("area", F.size("cells").alias("size"), signature(min_similarity)("cells").alias("s"))
    banded = signed.select("area", "size", "s.words", F.explode("s.bands").alias("band"))
    a, b = banded.alias("a"), banded.alias("b").hint("merge")
    # As a loop over the words: written out, the join would be too long for the JVM to compile.
    in_both = F.zip_with("a.words", "b.words", lambda x, y: F.bit_count(x.bitwiseAND(y)))
    shared = F.aggregate(in_both, F.lit(0), lambda total, n: total + n)
    both = F.col("a.size") + F.col("b.size")
    # The margin keeps a pair at the limit from being lost to rounding; the exact test follows.
    near = shared * (1 + min_similarity) >= both * min_similarity - 1e-6
    met = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.area") < F.col("b.area")) & near)
    compared = met.select(
        F.col("a.area").alias("area_a"), F.col("b.area").alias("area_b"), shared.cast("long").alias("shared_cells"), both.alias("both")
    ).distinct()
    similarity = F.col("shared_cells") / (F.col("both") - F.col("shared_cells"))
    alike = compared.withColumn("similarity", similarity).drop("both").where(F.col("similarity") >= min_similarity)
    equal = different.select(
        F.col("area").alias("area_a"), F.col("area").alias("area_b"), F.size("cells").cast("long").alias("shared_cells"),
        F.lit(1.0).alias("similarity"),
    )
    members = flown.join(different, "cells").select("area", KEY)
    pairs = (
        alike.unionByName(equal)
        .join(members.toDF("area_a", "one"), "area_a").join(members.toDF("area_b", "other"), "area_b")
        .where((F.col("area_a") != F.col("area_b")) | (F.col("one") < F.col("other")))
    )
    return pairs.select(
        F.least("one", "other").alias("icao24_a"), F.greatest("one", "other").alias("icao24_b"), "shared_cells", "similarity"
    )
