"""Running totals, lags and leads within groups that may be too large for one task.

A window partitioned by key sorts all rows of that key in one task. `with_window_aggregates`
instead range-partitions the rows into evenly sized slices, runs the window within each slice, and
carries one summary row per slice across the slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirelake.sources.scratch import checkpointed

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowAggregate(NamedTuple):
    """An aggregate computed for each row from the other rows of its group.

    ``over`` evaluates it over an ordered window of either input rows or per-slice ``summary`` rows.
    ``combine`` merges the result from the row's own slice with the carry from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum the preceding rows of the group, defaulting to 0."""
    return _sum_aggregate(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*_PRECEDING_FRAME)),
    )


def sum_excluding_current(value: Column) -> WindowAggregate:
    """Sum all rows of the group except the current one, defaulting to 0."""

    def over(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME)) - F.zeroifnull(
            name
        )

    return _sum_aggregate(value, over)


def previous_non_null(value: Column) -> WindowAggregate:
    """Select the nearest preceding non-null value in the group."""
    return _nearest_non_null(value, "lag", F.max_by)


def next_non_null(value: Column) -> WindowAggregate:
    """Select the nearest following non-null value in the group."""
    return _nearest_non_null(value, "lead", F.min_by)


def _sum_aggregate(
    value: Column, over: Callable[[str, WindowSpec], Column]
) -> WindowAggregate:
    return WindowAggregate(
        value,
        over,
        summary=lambda name, _: F.sum(name),
        combine=lambda local_sum, carry: F.zeroifnull(local_sum) + F.zeroifnull(carry),
    )


def _nearest_non_null(
    value: Column, function_name: str, summary_fn: Callable[[str, Column], Column]
) -> WindowAggregate:
    return WindowAggregate(
        value,
        over=lambda name, window: F.expr(
            f"{function_name}(`{name}`) IGNORE NULLS"
        ).over(window),
        summary=lambda name, sort_key: summary_fn(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per named window aggregate.

    Keys must be non-null and ``order_by`` must have no ties. Without keys, all rows form one group.
    """
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitioning.
    sliced = checkpointed(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    num_slices = sliced.rdd.getNumPartitions()
    with_values = sliced.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    partitioned = (
        with_values.repartitionById(num_slices, _SLICE_COLUMN)
        if num_slices > 1
        else with_values
    )
    windowed = partitioned.withColumns(
        {name: agg.over(name, slice_window) for name, agg in aggregates.items()}
    )
    carry_columns = dict.fromkeys(aggregates, F.lit(None))
    if num_slices > 1:
        carries = _compute_boundary_carries(with_values, keys, order_by, aggregates)
        windowed = windowed.join(F.broadcast(carries), [*keys, _SLICE_COLUMN], "left")
        carry_columns = {name: F.col("_carried")[name] for name in aggregates}
    return windowed.select(
        *rows.columns,
        *[
            agg.combine(F.col(name), carry_columns[name]).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _compute_boundary_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    """Compute the carries for groups that span slices, returning at most two rows per slice."""
    if keys:
        # Only the first group in a slice can continue from the previous slice.
        first_keys = (
            sliced.groupBy(_SLICE_COLUMN)
            .agg(F.min(F.struct(*keys)).alias("key"))
            .select("key.*")
        )
        sliced = sliced.join(F.broadcast(first_keys), list(keys), "left_semi")
    summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *[
            agg.summary(name, F.struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carry_columns = [
        agg.over(name, group_window).alias(name) for name, agg in aggregates.items()
    ]
    return summaries.select(
        *keys, _SLICE_COLUMN, F.struct(*carry_columns).alias("_carried")
    )
