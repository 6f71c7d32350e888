"""Readers for the Parquet tables of a data folder, with declared schemas.

Declaring the schema avoids footer-based inference and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airstate.schema import PAYLOAD_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from airstate.session import table_path

THRESHOLD_SETS_SCHEMA = T.StructType(
    [
        T.StructField("set_name", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def read_state_vectors(spark: SparkSession, data_dir: str, name: str = "state_vectors") -> DataFrame:
    """The raw state-vector table, columns in the declared order."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, name)).select(*RAW_COLUMNS)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """A raw table written by this library (partitioned by snapshot_id), in declared order."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_landed_payloads(spark: SparkSession, data_dir: str, name: str = "landed_payloads") -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(data_dir, name))


def read_threshold_sets(spark: SparkSession, data_dir: str, name: str = "threshold_sets") -> DataFrame:
    return spark.read.schema(THRESHOLD_SETS_SCHEMA).parquet(table_path(data_dir, name))
