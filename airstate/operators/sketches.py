"""Bounded-memory summaries: frequent items and quantiles.

Both are mergeable aggregates: each task builds a fixed-size sketch of its rows and
only the sketches are shuffled, so memory per task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters tracked by the frequent-items sketch; its count error is a small fraction of
# the number of rows divided by this size.
TOP_K_TRACKED = 10000

# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_top_countries(cleaned: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximate k busiest countries from a frequent-items sketch (``approx_top_k``)."""
    top = cleaned.select(
        F.expr(f"approx_top_k(origin_country, {int(k)}, {int(tracked)})").alias("top")
    )
    return top.select(F.inline("top")).select(
        F.col("item").alias("origin_country"), F.col("count").cast("long").alias("count_estimate")
    )


def speed_percentiles_by_country(cleaned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per country, with exact n."""
    v = F.col("velocity_kmh")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        cleaned.where(v.isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "origin_country", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )
