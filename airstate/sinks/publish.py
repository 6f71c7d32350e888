"""Publishing of raw and processed snapshots to a data-lake location.

The lake is any Hadoop-compatible URI (``abfss://``, ``s3a://``, ``gs://``, ``hdfs://`` or
a local path); credentials belong in the Hadoop configuration. Publishing is the
partitioned writer of ``sinks.tables`` pointed at the lake: executors write in parallel,
a republished snapshot replaces its earlier copy, other published snapshots stay, and
any write error fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.sinks.tables import read_processed, read_raw, write_processed, write_raw

# Session settings naming the lake and the raw container.
LAKE_URI_CONF = "airstate.lake.uri"
RAW_CONTAINER_CONF = "airstate.lake.rawContainer"
DEFAULT_RAW_CONTAINER = "raw"
PROCESSED_AREA = "processed"


class StorageSettingsError(RuntimeError):
    """Raised when the lake location is not configured."""


def lake_uri(spark: SparkSession, uri: str | None = None) -> str:
    """The lake root: the argument, else the session setting; raises when neither is set."""
    root = uri or spark.conf.get(LAKE_URI_CONF, None)
    if not root or not str(root).strip():
        raise StorageSettingsError(f"no data-lake location: pass one or set {LAKE_URI_CONF}")
    return str(root).rstrip("/")


def raw_container(spark: SparkSession, container: str | None = None) -> str:
    """Destination container: the argument, else configuration, else ``raw``."""
    return container or spark.conf.get(RAW_CONTAINER_CONF, None) or DEFAULT_RAW_CONTAINER


def publish_raw(spark: SparkSession, rows: DataFrame, uri: str | None = None, container: str | None = None) -> str:
    """Publish raw snapshot rows; returns the destination table path."""
    dest = f"{lake_uri(spark, uri)}/{raw_container(spark, container)}"
    write_raw(rows, dest)
    return dest


def publish_processed(spark: SparkSession, rows: DataFrame, uri: str | None = None) -> str:
    """Publish processed snapshot rows under the lake's processed area; returns its path."""
    dest = f"{lake_uri(spark, uri)}/{PROCESSED_AREA}"
    write_processed(rows, dest)
    return dest


def read_published_raw(spark: SparkSession, dest: str) -> DataFrame:
    return read_raw(spark, dest)


def read_published_processed(spark: SparkSession, dest: str) -> DataFrame:
    return read_processed(spark, dest)
