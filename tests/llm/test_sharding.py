import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.sharding import assign_kd_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows, collect_rows


def group_by_shard(rows: list[dict]) -> dict[int, list[dict]]:
    """Group rows by shard, asserting that each shard's slots are contiguous."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def get_shard_sizes(rows: list[dict]) -> list[int]:
    return [
        sum(row["size"] for row in shard)
        for _, shard in sorted(group_by_shard(rows).items())
    ]


def brute_force_sharding(points: list[tuple], n_shards: int) -> list[tuple]:
    """Assign each ``(x, y, size, doc_id)`` point to a shard with a recursive k-d tree."""
    shard_bytes = sum(point[2] for point in points) / n_shards

    def get_extent(node, axis):
        return max(point[axis] for point in node) - min(point[axis] for point in node)

    def split(node, start, end, start_offset):
        if end - start == 1:
            return [(point[3], start) for point in node]
        axis = max(
            (0, 1), key=lambda axis: get_extent(node, axis) / get_extent(points, axis)
        )
        node, mid, split_idx, offset = (
            sorted(node, key=lambda p: p[axis]),
            (start + end) // 2,
            0,
            start_offset,
        )
        while offset + node[split_idx][2] / 2 < mid * shard_bytes:
            offset = offset + node[split_idx][2]
            split_idx = split_idx + 1
        return split(node[:split_idx], start, mid, start_offset) + split(
            node[split_idx:], mid, end, offset
        )

    return sort_rows(split(points, 0, n_shards, 0))


def test_shards_match_reference_kd_tree(spark, like_a_cluster):
    rng = random.Random(3)
    rows = [(n, str(n) + "x" * rng.randrange(90)) for n in range(200)]
    points = [(n * 37 % 211, n * n, len(text) + 1, n) for n, text in rows]
    target_bytes = -(-sum(point[2] for point in points) // 5)
    dimensions = [F.col("doc_id") * 37 % 211, F.col("doc_id") ** 2]
    sharded_df = assign_kd_shards(
        make_documents(spark, rows), dimensions, target_bytes=target_bytes
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == brute_force_sharding(
        points, 5
    )


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.kd_tree_sharding(spark, sample_dir))
    assert sort_rows(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(group_by_shard(rows)) == list(range(8))
    assert max(get_shard_sizes(rows)) - min(get_shard_sizes(rows)) <= max(
        row["size"] for row in rows
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_oversized_group_and_writes_shards_in_order(spark, tmp_path):
    docs_df = make_documents(spark, [(n, "copy") for n in range(40)])
    sharded_df = assign_kd_shards(docs_df, ["lang"], shards=2, text=F.col("text"))
    assert get_shard_sizes(collect_rows(sharded_df)) == [100, 100]
    write_shards(sharded_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1")).select(
        "doc_id", "text"
    )
    assert second_shard_df.collect() == [(n, "copy") for n in range(20, 40)]


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    non_finite_col = F.when(F.col("doc_id") == 1, float("nan")).when(
        F.col("doc_id") == 2, float("inf")
    )
    rows = collect_rows(
        assign_kd_shards(odd_docs, ["doc_id", "lang", non_finite_col], shards=3)
    )
    assert set(group_by_shard(rows)) <= {0, 1, 2}
    assert sort_rows((row["doc_id"], row["size"]) for row in rows) == sort_rows(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in edge_case_rows()
    )


def test_handles_empty_input_and_rejects_invalid_arguments(no_docs):
    assert assign_kd_shards(no_docs, ["lang"], shards=2).collect() == []
    for dimensions, n_shards in ([], 2), (["lang"], 0):
        with pytest.raises(ValueError):
            assign_kd_shards(no_docs, dimensions, n_shards)
