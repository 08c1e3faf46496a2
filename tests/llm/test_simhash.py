import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import pigeonring, queries
from hirelake.llm.pigeonring import find_hamming_edges, generate_probes
from hirelake.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    assert_columns_untouched,
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def cluster_by_hamming_distance(values, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(values), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(values, edges)


def brute_force_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance([value for _, value in fingerprints], 4)
    by_id_desc = sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in by_id_desc}
    return sort_rows(
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_simhash_dedup(rows)
    ]
    result_df = queries.simhash_dedup(spark, sample_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_edge_case_rows_match_brute_force(odd_docs):
    actual = collect_sorted_tuples(
        find_near_duplicates(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    unsigned = sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    )
    assert unsigned == brute_force_simhash_dedup(edge_case_rows())


@pytest.mark.parametrize("distance, max_bucket", [(4, 1024), (4, 3), (0, 3), (7, 20)])
def test_hamming_edge_components_match_brute_force(
    spark, like_a_cluster, distance, max_bucket
):
    rng, values = random.Random(distance), []
    for _ in range(12):
        variants = [rng.getrandbits(64)]
        for _ in range(40):
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in flipped_bits)
            )
        values += np.array(variants, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = find_hamming_edges(fingerprints_df, distance, max_bucket).collect()
    assert find_connected_components(values, edges) == cluster_by_hamming_distance(
        values, distance
    )


def test_unsplittable_bucket_is_searched_in_small_tiles(
    spark, like_a_cluster, monkeypatch
):
    # At distance 1, one of the longest probe keys omits exactly the top 16 bits, where these vary.
    values = [bits << 48 for bits in random.Random(1).sample(range(1 << 12), 600)]
    original_linked = pigeonring._linked
    max_bucket_sizes = []

    def linked_spy(members, level, distance, *group_cols):
        sizes_df = members.groupBy("probe", "bits", *group_cols).count()
        max_bucket_sizes.append(sizes_df.groupBy().max("count").first()[0] or 0)
        return original_linked(members, level, distance, *group_cols)

    monkeypatch.setattr(pigeonring, "_linked", linked_spy)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = find_hamming_edges(fingerprints_df, max_distance=1, max_bucket=4).collect()
    assert edges and find_connected_components(
        values, edges
    ) == cluster_by_hamming_distance(values, 1)
    assert max(max_bucket_sizes) < 100


@pytest.mark.parametrize("length, count", [(1, 5), (2, 10), (3, 25), (4, 70), (5, 210)])
def test_any_four_differing_bits_are_excluded_by_some_probe(length, count):
    masks = [probe.mask for probe in generate_probes(5, length)]
    half_block_bits = [1 << 64 * half_block // 10 for half_block in range(10)]
    assert len(masks) == count
    for diff_mask in map(sum, combinations(half_block_bits, 4)):
        assert any(not mask & diff_mask for mask in masks)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    text = generate_text("original", 3000)
    docs_df = make_documents(
        spark,
        [(5, text), (3, text + " ps"), (3, text + " ps"), (None, generate_text(1, 9))],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(3,), (None,)]
    assert_columns_untouched(deduped_df, docs_df)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
