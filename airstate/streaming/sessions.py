"""Follow every aircraft through the payload stream and report each period in sight once.

Each aircraft has a small keyed state: its open sessions, and the times seen so recently that
a late payload could still repeat them. Event time is when payloads land. A session is
complete, reported and forgotten as soon as the watermark shows that no payload can reach it
any more. The result is the same however the payloads fall into batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airstate.sinks.tables import create_table
from airstate.sources import payloads as P

GAP_S, LATENESS_S = 21600, 7200
SESSIONS = "icao24 string, start_time bigint, end_time bigint, sightings bigint, max_altitude double"
STATE = "starts array<bigint>, ends array<bigint>, sightings array<bigint>, altitudes array<double>, recent array<bigint>"


def sightings(payloads: DataFrame, lateness: int = LATENESS_S) -> DataFrame:
    """One row for each aircraft of each good payload that landed in time: ``landed``, ``icao24``, ``time``, ``altitude``.

    All payloads move the watermark, also those that count for nothing. What is left out must
    therefore depend on the landing time, or Spark would filter before it takes the watermark.
    """
    classified = P.classify(payloads)
    # Up to whole milliseconds, the watermark's unit, so that "later than" stays exact.
    landed = F.timestamp_millis(F.ceil(F.unix_micros("landed_at") / 1000))
    marked = classified.withColumn("landed", landed).withWatermark("landed", "1 millisecond")
    in_time = F.unix_micros("landed_at") <= (F.col("time_epoch") + lateness) * 1_000_000
    counted = F.when(F.col("landed").isNotNull() & in_time & (F.col("outcome") == "accepted"), F.col("states"))
    icao24, altitude = P.slot("icao24"), P.slot("baro_altitude")
    seen = F.transform(counted, lambda s: F.struct(icao24(s).alias("icao24"), altitude(s).alias("altitude")))
    # An aircraft's highest state of a payload stands first and is the one that is kept.
    rows = marked.select("landed", F.col("time_epoch").alias("time"), F.sort_array(seen, asc=False).alias("seen"))
    first = F.filter(
        "seen", lambda s, i: s["icao24"].isNotNull() & ((i == 0) | (s["icao24"] != F.get("seen", i - 1)["icao24"]))
    )
    return rows.select("landed", "time", F.explode(first).alias("s")).select("landed", "s.icao24", "time", "s.altitude")


class Follower:
    """Keeps the open sessions of one aircraft and gives out those that are complete."""

    def __init__(self, gap: int, lateness: int):
        self.gap, self.lateness = gap, lateness

    def _last_chance(self, end: int) -> int:
        """The last millisecond at which a payload that lands can still extend a session."""
        return (end + self.gap + self.lateness) * 1000

    def __call__(self, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, recent = state.get if state.exists else ([], [], [], [], [])
        sessions, recent = list(zip(*columns)), set(recent)
        for batch in batches:
            for time, altitude in zip(batch["time"].tolist(), batch["altitude"].tolist()):
                near = [s for s in sessions if s[0] - self.gap <= time <= s[1] + self.gap]
                heights = [h for h in (altitude, *(s[3] for s in near)) if h is not None and h == h]
                joined = (
                    min(time, *(s[0] for s in near), time), max(time, *(s[1] for s in near), time),
                    sum(s[2] for s in near) + (time not in recent), max(heights, default=None),
                )
                sessions = [s for s in sessions if s not in near] + [joined]
                recent.add(time)
        # The watermark is a millisecond behind the latest landing.
        latest = state.getCurrentWatermarkMs() + 1
        done = sorted(s for s in sessions if latest > self._last_chance(s[1]))
        sessions = [s for s in sessions if s not in done]
        if sessions:
            recent = [t for t in recent if (t + self.lateness) * 1000 >= latest - 1]
            state.update((*map(list, zip(*sessions)), recent))
            state.setTimeoutTimestamp(min(self._last_chance(s[1]) for s in sessions) - 1)
        else:
            state.remove()
        yield pd.DataFrame([(key[0], *s) for s in done], columns=[c.split()[0] for c in SESSIONS.split(", ")])


def start_sessions(
    source: DataFrame, path: str, checkpoint: str, gap: int = GAP_S, lateness: int = LATENESS_S, available_now: bool = True
):
    """Start the stream of complete sessions into the Parquet table at ``path``; returns the StreamingQuery.

    Payloads must arrive in the order in which they landed. After a stop, the query resumes from
    ``checkpoint`` and reports no session twice.
    """
    create_table(source.sparkSession, path)
    sessions = sightings(source, lateness).groupBy("icao24").applyInPandasWithState(
        Follower(gap, lateness), SESSIONS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = sessions.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSIONS).parquet(path)
