"""Recursive discovery of Parquet part files under a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.schema import RAW_COLUMNS, RAW_SCHEMA

# The nearest folder that names a snapshot: "snapshot_id=<id>" or the bare id.
SNAPSHOT_FOLDER = r"^.*/(?:snapshot_id=)?([0-9]{8}_[0-9]{6})/"


class NoParquetFilesError(FileNotFoundError):
    """Raised when a folder tree holds no Parquet file."""


def scan_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every ``*.parquet`` file at any depth under ``root``, other files ignored.

    Recursive lookup turns off partition discovery, so ``snapshot_id`` is recovered from
    the snapshot folder in each file's path (the ``_metadata.file_path`` column). The file
    listing is done once by Spark's file index; raises when it finds no Parquet file.
    """
    schema = RAW_SCHEMA.__class__([f for f in RAW_SCHEMA.fields if f.name != "snapshot_id"])
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    if not df.inputFiles():
        raise NoParquetFilesError(f"no Parquet file under {root}")
    sid = F.regexp_extract(F.col("_metadata.file_path"), SNAPSHOT_FOLDER, 1)
    return df.withColumn("snapshot_id", F.when(sid != "", sid)).select(*RAW_COLUMNS)
