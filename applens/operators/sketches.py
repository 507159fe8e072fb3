"""Cheap estimates at scale: distinct counts, quantiles and most frequent values.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary), which aggregate
partially in every task, so a hot group never gathers its rows in one
place. Frequent values are counted exactly with partial aggregation,
which is within any error allowance and just as distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null `value`s per non-null `key` (relative std. dev. `rsd`)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias(f"approx_{value}s"))
    )


def approx_quantiles_per_group(
    df: DataFrame, key: str, value: str, accuracy: int = 10000
) -> DataFrame:
    """Per non-null key: row count and the approximate 50th and 90th percentiles of `value`.

    The rank error is at most 1/accuracy of the group's rows.
    """
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            key,
            F.col("n_rows").cast("long"),
            F.col("q")[0].cast("long").alias(f"p50_{value}"),
            F.col("q")[1].cast("long").alias(f"p90_{value}"),
        )
    )


def approx_top_values(df: DataFrame, value: str, k: int = 20) -> DataFrame:
    """The k most frequent non-null values with their row counts (ties by value ascending)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc(value)).limit(k)
