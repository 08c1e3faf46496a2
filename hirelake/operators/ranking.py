"""Row ranking and top-N selection, globally or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.ordered import with_window_aggregates, sum_preceding


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add each row's ``rank`` within its group without shuffling a large group to one task."""
    ranked = with_window_aggregates(df, keys, order_by, rank=sum_preceding(F.lit(1)))
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``rank``; each task emits at most that many."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``rank``.

    Spark also applies the limit before the shuffle (WindowGroupLimit), so a task emits at most
    ``limit`` rows per key regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, limiting before the shuffle as in `top_n_per_key`.

    Unlike ``min_by`` over a struct, this lets Spark prune unused columns.
    """
    return top_n_per_key(df, keys, order_by, 1).drop("rank")
