"""Compare the generic operators with brute-force results, with a hot key in a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.operators import baskets, ordered, salting
from hirelake.operators.components import connected_components
from hirelake.operators.ids import assign_new_ids
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.neighbours import nearest_by_cosine
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.ranking import with_rank
from tests.support import (
    assert_same_rows,
    create_df_from_rows,
    get_query_plan,
    settings,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed():
    rng = random.Random(3)
    return [
        {
            "key": 20 if number % 3 == 0 else rng.randrange(40),
            "number": number,
            "value": rng.choice([None, None, rng.randrange(-5, 30)]),
        }
        for number in range(900)
    ]


def get_max_task_row_fraction(df) -> float:
    row_counts = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task", *df.columns)
    )
    rows_per_task = Counter(row[0] for row in row_counts.elements())
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_aggregates_span_partition_boundaries(spark, skewed, keys):
    value = F.col("value")
    result_df = ordered.with_window_aggregates(
        create_df_from_rows(spark, skewed),
        keys,
        ["number"],
        earlier=ordered.sum_preceding(value),
        others=ordered.sum_excluding_current(value),
        previous=ordered.previous_non_null(value),
        next=ordered.next_non_null(value),
    )
    expected = []
    for row in skewed:
        group = [
            r
            for r in skewed
            if r["value"] is not None and all(r[k] == row[k] for k in keys)
        ]
        before = [r["value"] for r in group if r["number"] < row["number"]]
        after = [r["value"] for r in group if r["number"] > row["number"]]
        sums = {"earlier": sum(before), "others": sum(before + after)}
        expected.append(
            {**row, **sums, "previous": [None, *before][-1], "next": [*after, None][0]}
        )
    assert_same_rows(result_df, expected)


def test_window_aggregates_distribute_hot_key_across_tasks(spark):
    df = spark.range(5000).withColumn("key", F.lit("hot"))
    result_df = ordered.with_window_aggregates(
        df, ["key"], ["id"], earlier=ordered.sum_preceding(F.lit(1))
    )
    assert get_max_task_row_fraction(result_df) < 0.3


def test_salted_joins_distribute_hot_key_across_tasks(spark):
    df = create_df_from_rows(
        spark, [{"key": "hot", "number": number} for number in range(2000)]
    )
    aggregated_df = salting.with_group_aggregates(
        df, ["key"], ["number"], last=(F.max, "number")
    )
    lookup_df = create_df_from_rows(
        spark, [{"key": "hot", "last": 1999}, {"key": "other", "last": 0}]
    )
    for joined_df in (
        aggregated_df,
        salting.salted_lookup_join(df, lookup_df, ["key"], ["number"]),
    ):
        assert values(joined_df, "number", "last") == [
            (number, 1999) for number in range(2000)
        ]
        assert get_max_task_row_fraction(joined_df) < 0.4


def test_small_table_is_broadcast_instead_of_salted(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    lookup_df = spark.range(2).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = salting.salted_lookup_join(
            df, lookup_df, ["key"], ["id"], "left_anti"
        )
    assert values(joined_df, "id") == list(range(2, 100, 3))
    assert "BroadcastHashJoin" in get_query_plan(
        joined_df
    ) and salting.SALT_COLUMN not in get_query_plan(joined_df)


def test_percentiles_use_linear_interpolation(spark, skewed):
    groups = defaultdict(list)
    for row in skewed:
        if row["value"] is not None:
            groups[row["key"]].append(row["value"])
    percentiles = {"least": 0, "p33": 33, "median": 50, "most": 100}
    expected = [
        {"key": key, "count": len(group)}
        | {
            name: float(np.percentile(group, percentile))
            for name, percentile in percentiles.items()
        }
        for key, group in groups.items()
    ]
    result_df = exact_percentiles(
        create_df_from_rows(spark, skewed), ["key"], "value", **percentiles
    )
    assert_same_rows(result_df, expected)


def test_assigned_ids_are_new_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000).toDF("number")
    existing_df = spark.range(5, 1000)
    assignments = [
        values(
            assign_new_ids(df.repartition(n), existing_df, "id", ["number"]),
            "id",
            "number",
        )
        for n in (2, 7)
    ]
    ids = {row_id for row_id, _ in assignments[0]}
    assert assignments[0] == assignments[1]
    assert len(ids) == 200_000 and min(ids) >= 1000


def test_broadcast_key_filter_applies_only_within_max_keys(spark):
    df = spark.range(100)
    keys_df = spark.range(95, 105)
    assert values(narrowed_to(df, keys_df, ["id"], max_keys=10), "id") == list(
        range(95, 100)
    )
    assert narrowed_to(df, keys_df, ["id"], max_keys=9) is df


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
    ]
    result_df = connected_components(
        create_df_from_rows(spark, [{"a": a, "b": b} for a, b in edges])
    )
    expected_star = [(node, 200) for node in (*range(201, 260), 500)]
    assert (
        values(result_df, "node", "root")
        == [(node, 0) for node in range(1, 100)] + expected_star
    )


def test_frequent_itemsets_of_any_size_are_found(spark):
    rng = random.Random(5)
    transactions = [list("fedcba")] * 20
    transactions += [rng.sample("abcdefghij", rng.randrange(5)) for _ in range(40)]
    subsets = (
        s
        for items in transactions
        for n in range(1, 7)
        for s in combinations(sorted(items), n)
    )
    expected = sorted(
        (list(s), count) for s, count in Counter(subsets).items() if count >= 3
    )
    df = create_df_from_rows(spark, [{"items": items} for items in transactions])
    result_df = baskets.frequent_itemsets(
        df, "items", Fraction(3, len(transactions)), []
    )
    assert values(result_df, "itemset", "count") == expected


def test_nearest_neighbours_are_exact_with_small_blocks_and_duplicates(spark):
    rng = random.Random(6)
    vectors = {f"copy{n}": {1: 2 * n, 4: 3 * n} for n in range(1, 60)} | {
        "alone": {99: 1}
    }
    for index in range(120):
        features = sorted(rng.sample(range(7), rng.randrange(1, 4)))
        vectors[f"vector{index}"] = {
            feature: rng.randrange(1, 6) for feature in features
        }

    def cosine_similarity(a, b):
        dot = sum(weight * b.get(feature, 0) for feature, weight in a.items())
        return round(dot / math.hypot(*a.values()) / math.hypot(*b.values()), 6)

    expected = []
    for name, vector in vectors.items():
        candidates = sorted(
            (-cosine_similarity(vector, v), n) for n, v in vectors.items() if n != name
        )
        expected += [
            (name, rank, other, -c)
            for rank, (c, other) in enumerate(candidates[:3], 1)
            if c < 0
        ]
    rows = [
        {"name": n, "features": list(v), "weights": [*v.values()]}
        for n, v in vectors.items()
    ]
    result_df = nearest_by_cosine(
        create_df_from_rows(spark, rows), 3, block_rows=16, probe_rows=70
    )
    assert values(result_df, "name", "rank", "neighbour", "similarity") == sorted(
        expected
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranks_are_consecutive_across_partitions(spark, skewed, keys):
    group_counts, expected = Counter(), []
    for row in sorted(skewed, key=lambda row: row["number"]):
        group = tuple(row[key] for key in keys)
        group_counts[group] += 1
        expected.append((row["number"], group_counts[group]))
    assert (
        values(
            with_rank(create_df_from_rows(spark, skewed), keys, ["number"]),
            "number",
            "rank",
        )
        == expected
    )


def test_tiled_pair_counts_count_each_pair_once_per_basket(spark):
    rng = random.Random(8)
    transactions = [
        rng.sample(range(101), size) for size in (101, 0, 1, 1, 2, 3, 4, 5, 30)
    ] * 2
    expected = Counter(
        p
        for items in transactions
        for p in combinations_with_replacement(sorted(items), 2)
    )
    df = create_df_from_rows(
        spark, [{"items": items} for items in [*transactions, None]]
    )
    counts = values(
        baskets.tiled_pair_counts(df, "items"), "first", "second", "together"
    )
    assert sorted(counts) == sorted((*pair, count) for pair, count in expected.items())
