"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.session import hadoop_fs, run_dir

# ASCII white space, the only characters that separate words.
BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"


def texts_of(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id``, ``text`` with null as the empty text, and the columns named in ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Later steps then start from files that outlive any executor, and an expensive scan
    that feeds several branches runs once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """The tables of a loop in which each round needs only the one before; older ones are deleted."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.written = spark, run_dir(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write this round's table and read it back; the last round's is gone after that."""
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        if self.written:
            fs, last = hadoop_fs(self.spark, f"{self.folder}/{self.written - 1}")
            fs.delete(last, True)
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """A number that tells apart texts which share a ``doc_id``; joins use it beside the id."""
    return F.xxhash64("text")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order: maximal runs without ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK + "+", -1)
    )
