"""Snapshot ids and Unix seconds, converted without depending on the session time zone.

A snapshot id is ``yyyyMMdd_HHmmss`` in UTC. Conversions go through day numbers and
seconds of the day, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_day(snapshot_id: Column | str = "snapshot_id") -> Column:
    """UTC date written in a snapshot id."""
    return F.to_date(F.substring(_col(snapshot_id), 1, 8), "yyyyMMdd")


def snapshot_month(snapshot_id: Column | str = "snapshot_id") -> Column:
    """First day of the UTC month written in a snapshot id."""
    return F.trunc(snapshot_day(snapshot_id), "month")


def snapshot_hour(snapshot_id: Column | str = "snapshot_id") -> Column:
    """UTC hour of day (0-23) written in a snapshot id."""
    return F.substring(_col(snapshot_id), 10, 2).cast("int")


def snapshot_epoch(snapshot_id: Column | str = "snapshot_id") -> Column:
    """Unix seconds of the UTC instant written in a snapshot id."""
    s = _col(snapshot_id)
    seconds_of_day = (
        F.substring(s, 10, 2).cast("long") * 3600
        + F.substring(s, 12, 2).cast("long") * 60
        + F.substring(s, 14, 2).cast("long")
    )
    return F.unix_date(snapshot_day(s)).cast("long") * SECONDS_PER_DAY + seconds_of_day


def epoch_to_snapshot_id(epoch: Column | str) -> Column:
    """UTC ``yyyyMMdd_HHmmss`` of Unix seconds."""
    e = _col(epoch).cast("long")
    day = F.floor(e / SECONDS_PER_DAY)
    sod = e - day * SECONDS_PER_DAY
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((sod % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((sod % 60).cast("string"), 2, "0")
    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyyMMdd"), F.lit("_"), hh, mm, ss)


def epoch_day(epoch: Column | str) -> Column:
    """UTC date of Unix seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))
