"""Salted group aggregates and lookup joins that spread skewed keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when an aggregate is joined back to its input. These functions salt the key
instead. Only salts present in the data are joined, so rare keys add no overhead. Both the
aggregation and the lookup join read ``df`` twice.
"""

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import shuffle_partitions

SALT_COLUMN = "_salt"

# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 8192

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add `SALT_COLUMN` by hashing the ``salt_by`` columns, which should vary within a key."""
    num_salts = min(
        _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_SALTS
    )
    return df.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), F.lit(num_salts)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, given as ``name=(F.sum, F.min or F.max, column)``."""
    df = with_salt(df, salt_by)
    partial_aggs = df.groupBy(*keys, SALT_COLUMN).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    final_aggs = partial_aggs.groupBy(*keys).agg(
        F.collect_list(SALT_COLUMN).alias(SALT_COLUMN),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()],
    )
    return df.join(
        final_aggs.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size with unique keys.

    A table within the session's broadcast threshold is broadcast, avoiding salting and a shuffle.
    """
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    df = with_salt(df, salt_by)
    salted_lookup = df.select(*keys, SALT_COLUMN).distinct().join(lookup, list(keys))
    return df.join(salted_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within the broadcast threshold.

    The estimate has no public API, so this returns False if it is unavailable.
    """
    try:
        size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return (
            int(str(size_in_bytes))
            <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        )
    except (AttributeError, Py4JError):
        return False
