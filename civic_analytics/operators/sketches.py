"""Mergeable approximate aggregates: distinct counts, quantiles, frequent items.

All of them combine map-side: each task keeps a small fixed-size summary
per group and only summaries cross the shuffle, so a city or type holding a
third of all rows costs one summary, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps every group well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, keys, col: str, name: str) -> DataFrame:
    """Approximate count of distinct non-NULL ``col`` per group (HyperLogLog++)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("long").alias(name))


def approx_quantiles_by(df: DataFrame, keys, col: str, probs: dict[str, float],
                        count_name: str | None = None) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each is a value of the group."""
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs += [
        F.percentile_approx(col, p, QUANTILE_ACCURACY).cast("double").alias(name) for name, p in probs.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def frequent_items(df: DataFrame, col: str, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts, in one pass.

    Counting per value with a map-side partial aggregate keeps one counter
    per distinct value per task (bounded by the number of values, not rows)
    and gives exact counts, so the estimate error is zero. Ties break on the
    value ascending.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(col).asc()).limit(k)
