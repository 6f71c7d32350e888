"""From landed payloads to raw snapshot rows, and audits over the landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.timefmt import epoch_day
from airstate.schema import DEFAULT_ROW_CAP, RAW_COLUMNS
from airstate.sources import payloads as P


class EmptyExtractError(RuntimeError):
    """A payload without states where the run must not go on without them."""


def decoded_states(classified: DataFrame, cap: int | None = None) -> DataFrame:
    """Typed state rows of every accepted payload, with payload_id and landed_at."""
    accepted = classified.where(F.col("outcome") == "accepted")
    return P.decode_states(P.explode_states(accepted, cap))


def last_landing_wins(decoded: DataFrame) -> DataFrame:
    """Keep, for each snapshot_id, only the rows of its last landed payload.

    The winner (greatest landed_at, then payload_id) is found with a window partitioned
    by snapshot_id over already-capped rows, so a window partition holds at most
    cap x landings-of-that-snapshot rows. The same shuffle clusters rows by snapshot for
    the partitioned write that follows.
    """
    w = Window.partitionBy("snapshot_id")
    mark = F.struct(F.col("landed_at"), F.col("payload_id"))
    return (
        decoded.withColumn("_winner", F.max(mark).over(w))
        .where(F.col("_winner.payload_id") == F.col("payload_id"))
        .drop("_winner")
    )


def raw_rows_from_payloads(classified: DataFrame, cap: int | None = DEFAULT_ROW_CAP) -> DataFrame:
    """The raw table content built from landed payloads: decode, cap, last landing wins."""
    return last_landing_wins(decoded_states(classified, cap)).select(*RAW_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """Bodies that cannot be decoded, with the reason."""
    return classified.where(F.col("outcome").isin("not_json", "bad_width")).select(
        "payload_id", "landed_at", "feed", F.col("outcome").alias("reason")
    )


def empty_payloads(classified: DataFrame) -> DataFrame:
    """Valid payloads that carry no states: missing, null or empty ``states``."""
    return classified.where(F.col("outcome") == "empty").select(
        "payload_id", "snapshot_id", F.col("empty_reason").alias("reason")
    )


def refuse_empty(empty: DataFrame) -> None:
    """Raise if any payload carries no states."""
    first = empty.first()
    if first is not None:
        raise EmptyExtractError(f"payload {first['payload_id']} carries no states: {first['reason']}")


def snapshot_names(classified: DataFrame) -> DataFrame:
    return classified.select(
        "payload_id", "snapshot_id", F.col("snapshot_epoch").cast("long"), "time_source"
    )


def late_payloads(classified: DataFrame, max_delay: int = 3600) -> DataFrame:
    """Payloads with an integer time that landed more than ``max_delay`` seconds after it."""
    micros = F.unix_micros(F.col("landed_at")) - F.col("time_epoch") * F.lit(1_000_000)
    return (
        classified.where(F.col("time_epoch").isNotNull() & (micros > max_delay * 1_000_000))
        .select("payload_id", "feed", "snapshot_id", F.floor(micros / 1_000_000).cast("long").alias("delay_s"))
    )


def duplicate_landings(payloads: DataFrame) -> DataFrame:
    """Bodies that landed two or more times, byte-for-byte equal.

    Grouped on a fingerprint of the body (SHA-256 digest and byte length) rather than the
    body text, so the shuffle carries fixed-size keys instead of bodies of hundreds of
    kilobytes.
    """
    key = F.struct(F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("n"))
    first = F.min(F.struct("landed_at", "payload_id"))
    return (
        payloads.groupBy(key.alias("k"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("landings"), F.max("landed_at").alias("last_landed_at"))
        .where(F.col("landings") >= 2)
        .select(F.col("first.payload_id").alias("first_payload_id"), "landings", "last_landed_at")
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Landings per UTC landing day, feed and outcome."""
    return classified.groupBy(
        epoch_day(F.unix_seconds("landed_at")).alias("day"), "feed", "outcome"
    ).agg(F.count(F.lit(1)).alias("payloads"))


def feed_coverage(classified: DataFrame) -> DataFrame:
    """Accepted payloads with an integer time, per feed and UTC day of that time."""
    delay = (F.unix_micros("landed_at") - F.col("time_epoch") * 1_000_000) / F.lit(1e6)
    acc = classified.where((F.col("outcome") == "accepted") & F.col("time_epoch").isNotNull())
    return acc.groupBy("feed", epoch_day("time_epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.countDistinct("time_epoch").alias("snapshots"),
        F.sum(F.size("states")).cast("long").alias("states"),
        F.avg(delay).alias("avg_delay_s"),
    )
