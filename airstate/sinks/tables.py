"""Snapshot-partitioned Parquet tables with per-snapshot replacement.

Writes use ``partitionBy("snapshot_id")`` with dynamic partition overwrite: every snapshot
present in the written rows replaces its old partition, every other partition is left as
it is, and writing the same rows twice gives the same table. An empty write changes
nothing. Executors write their part files straight to the destination through the
Hadoop output committer, so the destination can be any Hadoop-compatible URI and a lost
executor's task is simply retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstate.schema import PROCESSED_COLUMNS, PROCESSED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from airstate.session import hadoop_fs, shared_dir

LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 200


def write_snapshots(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write rows into a snapshot-partitioned table, replacing only the snapshots they hold.

    Rows are dealt out by ``snapshot_id`` first, so a snapshot gets one file however its rows
    arrive. Opening files takes most of the time, so snapshots are spread over all shuffle
    partitions even if their rows would fit one task.
    """
    cols = columns or [c for c in df.columns]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.select(*cols)
        .repartition(parts, "snapshot_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(path)
    )


def write_raw(df: DataFrame, path: str) -> None:
    write_snapshots(df, path, RAW_COLUMNS)


def write_processed(df: DataFrame, path: str) -> None:
    write_snapshots(df, path, PROCESSED_COLUMNS)


def _read_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Open a snapshot-partitioned table, its folders listed by a bounded number of tasks.

    Spark would start a task for nearly every snapshot, which takes far longer than the listing.
    """
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(min(int(before), LISTING_TASKS)))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(LISTING_CONF, before)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return _read_snapshots(spark, path, RAW_SCHEMA).select(*RAW_COLUMNS)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return _read_snapshots(spark, path, PROCESSED_SCHEMA).select(*PROCESSED_COLUMNS)


def write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write a micro-batch's rows below their own ``batch_id``, so that a replay replaces them."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def write_rejects(rejects: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write rejects by landing day, in place of all earlier ones of the same ``payloads``.

    Rejects of other payloads on these days are read first and written again with the new
    ones. They are checkpointed, since their own files are replaced.
    """
    spark = rejects.sparkSession
    fs, root = hadoop_fs(spark, path)
    rows = rejects.withColumn("landed_day", F.date_format("landed_at", "yyyyMMdd"))
    if fs.exists(root):
        shared_dir(spark)
        days = rows.select("landed_day").distinct()
        held = spark.read.schema(rows.schema).parquet(path).join(days, "landed_day", "left_semi")
        rows = rows.unionByName(held.join(payloads.select("payload_id"), "payload_id", "left_anti")).checkpoint()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landed_day").parquet(path)


def create_table(spark: SparkSession, path: str) -> None:
    """Make the table at ``path`` an empty one if there is none yet, so that it can be read."""
    fs, root = hadoop_fs(spark, path)
    fs.mkdirs(root)


def clear_snapshots(spark: SparkSession, path: str, snapshots: DataFrame) -> None:
    """Empty those partitions of the table at ``path`` that ``snapshots`` names, if it has them.

    Spark overwrites each with an empty file; snapshots the table lacks are left alone. Only
    the named partitions are looked up, so the rest of the table is neither listed nor read.
    """
    # One partition, since the iterator runs a job for each.
    ids = snapshots.select("snapshot_id").distinct().repartition(1).toLocalIterator()
    named = (f"{path}/snapshot_id={sid}" for (sid,) in ids)
    fs, _ = hadoop_fs(spark, path)
    folders = [folder for folder in named if fs.exists(hadoop_fs(spark, folder)[1])]
    if not folders:
        return
    held = spark.read.schema("snapshot_id string").option("basePath", path).parquet(*folders)
    for (sid,) in held.select("snapshot_id").distinct().toLocalIterator():
        part = spark.read.parquet(f"{path}/snapshot_id={sid}")
        spark.createDataFrame([], part.schema).write.mode("overwrite").parquet(f"{path}/snapshot_id={sid}")
