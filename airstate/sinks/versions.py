"""Tables that are replaced as a whole, one finished folder after another.

Each write goes to a new numbered folder, which counts once it holds Spark's success
marker. A run that stops halfway therefore leaves the last finished version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.session import hadoop_fs


def _numbers(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """All version numbers below ``path``, and those of finished versions."""
    fs, root = hadoop_fs(spark, path)
    if not fs.exists(root):
        return [], []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    found = sorted(int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit())
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return found, [n for n in found if fs.exists(marker(f"{path}/v{n}/_SUCCESS"))]


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table at ``path``, or None before the first."""
    finished = _numbers(spark, path)[1]
    return spark.read.parquet(f"{path}/v{finished[-1]}") if finished else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder."""
    taken = _numbers(df.sparkSession, path)[0]
    folder = f"{path}/v{taken[-1] + 1 if taken else 0}"
    df.write.parquet(folder)
    return folder


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a version that the caller wrote itself."""
    fs, path = hadoop_fs(spark, folder)
    fs.delete(path, True)
