"""Co-occurrence counts and frequent itemsets for small baskets, such as a posting's skills."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ranking import with_rank
from hirelake.operators.salting import salted_lookup_join
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import discard, written


def _slice_from(array_column: str, start_index: Column) -> Column:
    return F.slice(array_column, start_index + 1, F.array_size(array_column))


def pair_counts(df: DataFrame, items_column: str) -> DataFrame:
    """Count baskets of distinct items containing both ``first`` and ``second``, as ``together``.

    Pairs satisfy ``first <= second``; where they are equal, the row holds that item's own count.
    Identical baskets are aggregated first, so each distinct basket is exploded only once.
    """
    baskets = df.groupBy(F.sort_array(items_column).alias("basket")).count()
    first_items = baskets.select(
        "*", F.posexplode_outer("basket").alias("place", "first")
    )
    return (
        first_items.withColumn(
            "second", F.explode(_slice_from("basket", F.col("place")))
        )
        .groupBy("first", "second")
        .agg(F.sum("count").alias("together"))
    )


def tiled_pair_counts(df: DataFrame, items_column: str) -> DataFrame:
    """Compute `pair_counts` for baskets that may contain much of the vocabulary.

    Baskets are split into chunks, and chunk pairs are spread across tasks with one extra shuffle.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    basket_size = F.array_size("basket")
    chunk_size = F.ceil(basket_size / (2 * math.isqrt(num_partitions))).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(1), basket_size, chunk_size),
        lambda start: F.slice("basket", start, chunk_size),
    )
    baskets = (
        df.groupBy(F.sort_array(items_column).alias("basket"))
        .count()
        .filter(basket_size > 0)
    )
    tiles = (
        baskets.select("count", chunks.alias("pieces"))
        .select("*", F.posexplode_outer("pieces").alias("place", "left"))
        .select(
            "count",
            "left",
            F.explode(_slice_from("pieces", F.col("place"))).alias("right"),
        )
    )
    return (
        tiles.repartition(num_partitions, "left", "right")
        .withColumn("first", F.explode("left"))
        .withColumn("second", F.explode("right"))
        .filter(F.col("first") <= F.col("second"))
        .groupBy("first", "second")
        .agg(F.sum("count").alias("together"))
    )


def pair_matrix(counts: DataFrame) -> DataFrame:
    """Expand `pair_counts` to a zero-filled upper triangle with ``first_count`` and ``second_count``."""
    item_counts = counts.filter(F.col("first") == F.col("second"))
    vocabulary = with_rank(item_counts, [], ["first"]).select(
        "rank", "first", "together"
    )
    first_items = vocabulary.toDF("number", "first", "first_count")
    second_items = (
        vocabulary.toDF("number", "second", "second_count")
        .filter(F.col("number") > 1)
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, "number")
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("number") - 1)))
    )
    return (
        second_items.join(first_items, "number")
        .join(counts, ["first", "second"], "left")
        .withColumn("together", F.zeroifnull("together"))
        .drop("number")
    )


def frequent_itemsets(
    df: DataFrame, items_column: str, min_support: Fraction, measures: Sequence[str]
) -> DataFrame:
    """Return each sorted ``itemset`` meeting ``min_support``, with its ``count`` and measure sums.

    Each pass extends itemsets by one item. ``rest`` holds the basket suffix, pruned to frequent
    extensions. Rows with the same itemset and suffix are aggregated to shrink later passes.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("count", *measures)]
    baskets = df.withColumn("count", F.lit(1)).groupBy(
        F.sort_array(items_column).alias("rest")
    )
    frontier = written(
        baskets.agg(*sum_exprs).withColumn("itemset", F.slice("rest", 1, 0))
    )
    min_count = math.ceil(
        min_support * frontier.agg(F.zeroifnull(F.sum("count"))).first()[0]
    )
    extended_itemset = F.array_append("itemset", F.col("item")).alias("itemset")
    results = []
    while not results or not frontier.isEmpty():
        totals = (
            frontier.withColumn("item", F.explode("rest"))
            .groupBy("itemset", "item")
            .agg(*sum_exprs)
        )
        frequent = written(totals.filter(F.col("count") >= min_count))
        results.append(frequent.select(extended_itemset, "count", *measures))
        extensions = frequent.groupBy("itemset").agg(
            F.collect_list("item").alias("followers")
        )
        next_frontier = written(
            salted_lookup_join(frontier, extensions, ["itemset"], ["rest"], "inner")
            .withColumn("rest", F.array_intersect("rest", "followers"))
            .select("*", F.posexplode("rest").alias("place", "item"))
            .filter(F.col("place") + 1 < F.array_size("rest"))
            .groupBy(
                extended_itemset, _slice_from("rest", F.col("place") + 1).alias("rest")
            )
            .agg(*sum_exprs)
        )
        discard(frontier)
        frontier = next_frontier
    discard(frontier)
    return reduce(DataFrame.union, results)
