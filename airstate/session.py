"""Session-level helpers: shared working folders and table locations.

The library never creates or stops a SparkSession. Jobs that write intermediate or
output tables put them under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``, so that every executor can reach them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/airstate-runs/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Steps that need a result more than once then start from files that outlive any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame) -> int:
    """How many tasks to deal the rows of ``df`` out to, so that each sorts a bounded number.

    Rows of one aircraft or snapshot compress so well that adaptive execution, which merges
    partitions up to a size in bytes, would put millions of them into one task.
    """
    return max(1, -(-df.count() // ROWS_PER_TASK))


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path object, for listings and markers."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath
