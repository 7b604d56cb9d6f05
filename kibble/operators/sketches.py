"""Approximate aggregates with bounded memory and bounded shuffle.

* ``distinct_estimate``  HyperLogLog++ distinct counts (Spark's built-in).
* ``quantile_estimate``  Greenwald-Khanna quantiles (Spark's built-in), values
  taken from the data with a rank error of at most 1/accuracy.
* ``heavy_hitters``      keys with a large share of all rows, counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: list[Column], column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``column`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("estimate"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def quantile_estimate(
    df: DataFrame, keys: list[str], column: str, probabilities: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``column`` per group as an array, plus the exact row count."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(column, probabilities, accuracy).alias("quantiles"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def heavy_hitters(df: DataFrame, key: str, support: float = 0.05) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their counts and shares.

    Counts are exact: they are aggregated before the shuffle, which carries at
    most one row per key and task.  A NULL key counts as a row but is not returned.
    """
    counts = df.groupBy(F.col(key).cast("bigint").alias(key)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col(key).isNotNull() & (F.col("n") >= support * F.col("total"))).select(
        key, F.col("n").cast("double").alias("sales_est"), (F.col("n") / F.col("total")).alias("share_est")
    )
