"""Quality reports as JSON records and analysis results as CSV datasets."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.schema import THRESHOLDS_TYPE

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_longitude", T.LongType()),
        T.StructField("null_latitude", T.LongType()),
        T.StructField("null_origin_country", T.LongType()),
        T.StructField("negative_speed_rows", T.LongType()),
        T.StructField("overspeed_rows", T.LongType()),
        T.StructField("over_altitude_rows", T.LongType()),
        T.StructField("thresholds", THRESHOLDS_TYPE),
        T.StructField("status", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def new_run_id() -> str:
    """Sortable id of one run: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S") + "_" + uuid.uuid4().hex[:8]


def append_json_report(report: DataFrame, root: str, run_id: str | None = None) -> str:
    """Append one run's report rows as JSON records under ``root/run_id=<id>``.

    Earlier runs' records are never touched; returns the run id.
    """
    rid = run_id or new_run_id()
    report.withColumn("run_id", F.lit(rid)).write.mode("append").partitionBy("run_id").json(root)
    return rid


def read_json_reports(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Report records under ``root``; one run's records when ``run_id`` is given (partition pruned)."""
    df = spark.read.schema(REPORT_SCHEMA).json(root)
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    return df


# CSV options that keep leading and trailing blanks of text values on write and read.
_CSV_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(result: DataFrame, path: str) -> None:
    """Write a small, ordered result as one CSV dataset with a header, rows in result order.

    The analysis results are bounded (top-k lists, a histogram of speed bins), so one
    part file is written; ``coalesce(1)`` concatenates sorted partitions in order.
    """
    (
        result.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .options(**_CSV_KEEP_BLANKS)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("header", "true").options(**_CSV_KEEP_BLANKS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
