"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators import ordered


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return each group's non-null ``count`` and one column per named percentile.

    Percentile p is linearly interpolated at index (count - 1) * p / 100 of the sorted values.
    """
    value_counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = ordered.with_window_aggregates(
        value_counts,
        keys,
        [value],
        below=ordered.sum_preceding(F.col("copies")),
        others=ordered.sum_excluding_current(F.col("copies")),
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("copies").alias("count"),
        *[
            _interpolate_percentile(F.col(value), percentile).alias(name)
            for name, percentile in percentiles.items()
        ],
    )


def _interpolate_percentile(value: Column, percentile: int) -> Column:
    """Interpolate a percentile linearly, scaling positions by 100 to keep them integers."""
    target_position = (F.col("copies") + F.col("others") - 1) * percentile
    start_position = F.col("below") * 100
    lower = F.max(F.when(start_position <= target_position, value))
    upper = F.max(F.when(start_position < target_position + 100, value))
    return (
        lower.cast("double")
        + (upper - lower).cast("double") * F.max(target_position % 100) / 100
    )
