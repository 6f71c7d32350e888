"""Tracks reduced to the fixes that are needed to redraw them.

A fix can go if a steady flight along the great circle between its kept neighbours passes close
enough to it, and to all that went before it in between. A track has at most one fix a
second, so a day of it is bounded whatever the number of states. Days are thinned one by
one, which leaves the fixes at midnight. These are then tried in rounds over all tracks,
with all that their removal could set free. Rounds after the first read only the tracks that
still change.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.columns import valid_position
from airstate.functions.timefmt import SECONDS_PER_DAY
from airstate.operators.tracks import KEY
from airstate.schema import EARTH_RADIUS_KM
from airstate.session import stored

TIME = "time_position"
PLACE = [TIME, "longitude", "latitude"]
ORIGIN = ["snapshot_id", "state_pos"]


def on_globe(longitudes: np.ndarray, latitudes: np.ndarray) -> np.ndarray:
    """Unit vectors of places, one row each."""
    lon, lat = np.radians(longitudes), np.radians(latitudes)
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def strays_km(share: np.ndarray, start: np.ndarray, end: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How far points lie from where a steady flight from ``start`` to ``end`` is after ``share`` of its time."""
    angle = 2 * np.arcsin(np.minimum(1.0, np.linalg.norm(end - start, axis=1, keepdims=True) / 2))
    still, share = angle == 0, share[:, None]
    flown = (np.sin((1 - share) * angle) * start + np.sin(share * angle) * end) / np.where(still, 1.0, np.sin(angle))
    chord = np.linalg.norm(points - np.where(still, start, flown), axis=1)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, chord / 2))


class Path:
    """Fixes in order of time, with their distances from a steady flight between any two of them."""

    def __init__(self, times: np.ndarray, longitudes: np.ndarray, latitudes: np.ndarray):
        self.times, self.points = times, on_globe(longitudes, latitudes)

    def strays(self, a: int, b: int) -> np.ndarray:
        """How far, in km, the fixes between ``a`` and ``b`` lie from the flight from ``a`` to ``b``."""
        share = (self.times[a + 1 : b] - self.times[a]) / (self.times[b] - self.times[a])
        return strays_km(share, self.points[a : a + 1], self.points[b : b + 1], self.points[a + 1 : b])


def needed_fixes(path: Path, first: int, last: int, limit: float) -> list[int]:
    """The fixes from ``first`` to ``last`` to keep, both of these included.

    The farthest stray is kept until none is beyond ``limit``. Then every fix is dropped that
    the others make needless, until none is.
    """
    kept, spans = {first, last}, [(first, last)]
    while spans:
        a, b = spans.pop()
        if b - a > 1:
            strays = path.strays(a, b)
            worst = int(strays.argmax())
            if strays[worst] > limit:
                middle = a + 1 + worst
                kept.add(middle)
                spans += [(a, middle), (middle, b)]
    order, before = sorted(kept), None
    while before != len(order):
        before, left = len(order), order[:1]
        for fix, following in zip(order[1:], order[2:]):
            if path.strays(left[-1], following).max() > limit:
                left.append(fix)
        order = left + order[len(order) - 1 :] if last > first else order
    return order


def _thinned_days(raw: DataFrame, limit: float, gap: int) -> DataFrame:
    """Every fix, with whether it is ``kept`` within its day, ``fixed`` as an end, and ``open`` to be tried again."""

    @F.pandas_udf("array<boolean>")
    def needed(times: pd.Series, longitudes: pd.Series, latitudes: pd.Series) -> pd.Series:
        def day(t, lon, lat):
            kept = np.ones(len(t), bool)
            if len(t) > 2:
                path, cuts = Path(t, lon, lat), np.flatnonzero(np.diff(t) > gap) + 1
                for first, end in zip([0, *cuts], [*cuts, len(t)]):
                    kept[first:end] = False
                    kept[needed_fixes(path, int(first), int(end) - 1, limit)] = True
            return kept

        return pd.Series([day(*fixes) for fixes in zip(times, longitudes, latitudes)])

    fixes = (
        raw.where(F.col(TIME).isNotNull() & valid_position())
        .groupBy(KEY, TIME)
        .agg(F.max(F.struct(*ORIGIN, "longitude", "latitude")).alias("fix"))
        .select(KEY, F.floor(F.col(TIME) / SECONDS_PER_DAY).alias("day"), F.struct(TIME, "fix.*").alias("fix"))
    )
    along = Window.partitionBy(KEY).orderBy("day")
    days = fixes.groupBy(KEY, "day").agg(F.sort_array(F.collect_list("fix")).alias("fixes"))
    days = days.withColumn("kept", needed(*(F.col("fixes")[c] for c in PLACE))).withColumns({
        "before": F.lag(F.element_at("fixes", -1)[TIME]).over(along), "after": F.lead(F.col("fixes")[0][TIME]).over(along),
    })

    def state(fix: Column, i: Column) -> Column:
        earlier, later = (F.get("fixes", i + step)[TIME] for step in (-1, 1))
        near = (fix[TIME] - F.coalesce(earlier, "before") <= gap) & (F.coalesce(later, "after") - fix[TIME] <= gap)
        fixed = ~F.coalesce(near, F.lit(False))
        at_midnight = earlier.isNull() | later.isNull()
        return F.struct(
            *(fix[c].alias(c) for c in [*PLACE, *ORIGIN]), F.get("kept", i).alias("kept"),
            fixed.alias("fixed"), (at_midnight & ~fixed).alias("open"),
        )

    return days.select(KEY, "day", F.inline(F.transform("fixes", state)))


def _needless(fixes: DataFrame, limit: float) -> DataFrame:
    """The open fixes that could be dropped alone, with the times of their kept neighbours."""

    @F.pandas_udf("boolean")
    def close(fix: pd.DataFrame, start: pd.DataFrame, end: pd.DataFrame) -> pd.Series:
        share = ((fix[TIME] - start[TIME]) / (end[TIME] - start[TIME])).to_numpy()
        points = [on_globe(p["longitude"].to_numpy(), p["latitude"].to_numpy()) for p in (start, end, fix)]
        return pd.Series(strays_km(share, *points) <= limit)

    place = F.struct(*PLACE)
    kept = fixes.where("kept").select(KEY, "day", place.alias("fix"), "open")
    in_day, along = Window.partitionBy(KEY, "day").orderBy("fix"), Window.partitionBy(KEY).orderBy("day")
    days = kept.groupBy(KEY, "day").agg(F.min("fix").alias("first"), F.max("fix").alias("last"))
    days = days.select(KEY, "day", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    tried = (
        kept.withColumns({"previous": F.lag("fix").over(in_day), "next": F.lead("fix").over(in_day)})
        .where("open")
        .join(days, [KEY, "day"])
        .select(KEY, "fix", F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next"))
        .where(close("fix", "previous", "next"))
    )
    day = lambda end: F.floor(F.col(end)[TIME] / SECONDS_PER_DAY)
    gone = fixes.where("not kept").select(KEY, "day", place.alias("gone"))
    astray = (
        tried.withColumn("day", F.explode(F.sequence(day("previous"), day("next"))))
        .join(gone, [KEY, "day"])
        .where(F.col(f"gone.{TIME}").between(F.col(f"previous.{TIME}"), F.col(f"next.{TIME}")) & ~close("gone", "previous", "next"))
        .select(KEY, "fix")
    )
    return tried.join(astray, [KEY, "fix"], "left_anti").select(
        KEY, *(F.col(f"{c}.{TIME}").alias(c) for c in ("fix", "previous", "next"))
    )


def thinned_tracks(raw: DataFrame, limit: float = 1.0, gap: int = 21600) -> DataFrame:
    """The fixes needed to redraw every track to within ``limit`` km.

    Tracks are cut where an aircraft sends no position for more than ``gap`` seconds; the ends
    of every piece stay. Of fixes with one ``time_position`` the latest received counts. No
    kept fix could be dropped alone without a dropped one lying too far off.
    """
    fixes, finished = stored(_thinned_days(raw, limit, gap), "thinned-tracks"), []
    turn = 0
    while True:
        needless = stored(_needless(fixes, limit), "thinned-tracks")
        if needless.isEmpty():
            break
        # Of neighbours that could both go, the one with the higher lot goes; lots are drawn anew each round.
        lot, none = F.xxhash64(KEY, "fix", F.lit(turn)), F.lit(None).cast("long")
        told = [F.struct(F.col("fix").alias(TIME), lot.alias("own"), none.alias("rival"))]
        told += [F.struct(F.col(c).alias(TIME), none.alias("own"), lot.alias("rival")) for c in ("previous", "next")]
        lots = needless.select(KEY, F.inline(F.array(*told))).groupBy(KEY, TIME).agg(F.max("own").alias("own"), F.max("rival").alias("rival"))
        changing = needless.select(KEY).distinct()
        finished.append(fixes.where("kept").join(changing, KEY, "left_anti"))
        goes = F.coalesce(F.col("own") > F.coalesce("rival", F.lit(-(2**63))), F.lit(False))
        told_of = F.col("own").isNotNull() | F.col("rival").isNotNull()
        fixes = stored(
            fixes.join(changing, KEY, "left_semi").join(lots, [KEY, TIME], "left")
            .withColumns({"kept": F.col("kept") & ~goes, "open": told_of & ~goes & ~F.col("fixed")})
            .select(fixes.columns),
            "thinned-tracks",
        )
        turn += 1
    return reduce(DataFrame.unionByName, [*finished, fixes.where("kept")]).select(KEY, *PLACE, *ORIGIN)
