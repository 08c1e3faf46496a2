"""Hamming distance similarity search over 64-bit fingerprints using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
The bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d``
bits, there is a starting segment from which every *chain* of ``n`` consecutive segments differs in
at most ``n * d / (d + 1)`` bits, which is fewer than ``n``.

The starting segment must therefore match exactly, so fingerprints are bucketed by each segment.
Within a bucket, progressively longer chains prune candidates before the full distance is computed.

The same bounds are used to split oversized buckets. A chain of ``n`` segments can differ in at most
``n - 1`` half segments; a *probe* is one choice of those, and uses the chain's remaining bits as
the bucket key. Keys thus get longer as the corpus grows or a near-duplicate cluster gets denser,
while every close pair still shares a bucket. A bucket that is too large for one task even with the
longest keys is searched in overlapping *tiles*.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal
from hirelake.llm.batches import slice_by_size
from hirelake.operators.salting import salted_lookup_join
from hirelake.sources.scratch import written

MAX_BUCKET_SIZE = 1024

# Cap the key length, since the number of probes roughly triples with each additional segment.
_MAX_KEYED_CHAIN_LENGTH = 5
# Tiling distributes comparisons without reducing them, so tiles are as large as a task can handle.
_BUCKETS_PER_TILE = 16
_MEMBERS_PER_SLICE = 1 << 18
_BUCKET_KEY = ("probe", "bits")


class Probe(NamedTuple):
    """A mask of the bits that must match in the chain beginning at segment ``start``."""

    start: int
    mask: int


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that transitively connect ``fingerprint`` values within ``max_distance`` bits.

    Each task reduces its close pairs to a spanning forest. This preserves the connected components
    and bounds the edge count by the number of bucket and tile members. ``max_bucket`` affects
    performance, not the resulting components.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    num_segments = max_distance + 1
    levels = [
        generate_probes(num_segments, n + 1)
        for n in range(min(num_segments, _MAX_KEYED_CHAIN_LENGTH))
    ]
    distinct_df = written(fingerprints.select("fingerprint").distinct())
    members = _assign_child_buckets(
        distinct_df.withColumn("probe", F.lit(0)), [range(num_segments)], levels[0]
    )
    edge_dfs = []
    for level, next_level in pairwise(levels):
        oversized_df = _find_oversized_buckets(members, max_bucket)
        if oversized_df.isEmpty():
            edge_dfs.append(_linked(members, level, max_distance))
            break
        flagged_df = written(
            salted_lookup_join(members, oversized_df, _BUCKET_KEY, ["fingerprint"])
        )
        edge_dfs.append(
            _linked(flagged_df.filter(F.isnull("crowd")), level, max_distance)
        )
        members = _assign_child_buckets(
            flagged_df.filter(F.isnotnull("crowd")),
            _assign_child_probes(level, next_level),
            next_level,
        )
    else:
        tiles_df = _assign_tiles(members, _BUCKETS_PER_TILE * max_bucket)
        edge_dfs.append(_linked(tiles_df, levels[-1], max_distance, "tile"))
    return reduce(DataFrame.union, edge_dfs)


def generate_probes(num_segments: int, length: int) -> list[Probe]:
    """Return all probes for chains of ``length`` segments that meet every prefix distance bound."""
    probes = []
    for start in range(num_segments):
        half_masks = _half_segment_masks(num_segments, start)[: 2 * length]
        for differing in combinations(range(2 * length), length - 1):
            if all(
                half // 2 > num_preceding
                for num_preceding, half in enumerate(differing)
            ):
                probes.append(
                    Probe(
                        start,
                        sum(half_masks) - sum(half_masks[half] for half in differing),
                    )
                )
    return probes


def _half_segment_masks(num_segments: int, start: int) -> list[int]:
    """Return the bit masks of all half segments in ring order, beginning at segment ``start``."""
    boundaries = [
        64 * half // (2 * num_segments) for half in range(2 * num_segments + 1)
    ]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return masks[2 * start :] + masks[: 2 * start]


def _assign_child_probes(
    level: list[Probe], next_level: list[Probe]
) -> list[list[int]]:
    """Assign each probe in ``next_level`` to one parent probe whose buckets it subdivides."""
    children = [[] for _ in level]
    for child_id, child in enumerate(next_level):
        is_parent = [
            probe.start == child.start and not probe.mask & ~child.mask
            for probe in level
        ]
        children[is_parent.index(True)].append(child_id)
    return children


def _assign_child_buckets(
    members: DataFrame, children: list, level: list[Probe]
) -> DataFrame:
    """Rebucket each member, emitting one row for each child of its current ``probe``."""
    masks = np.array([probe.mask for probe in level], np.uint64).view(np.int64).tolist()
    lookup = [
        [{"probe": n, "mask": masks[n]} for n in child_ids] for child_ids in children
    ]
    child_probes = collection_literal(
        lookup, "array<array<struct<probe:int,mask:long>>>"
    )[F.col("probe")]
    bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    return members.select("fingerprint", F.inline(child_probes)).select(
        "fingerprint", "probe", bits
    )


def _find_oversized_buckets(members: DataFrame, limit: int) -> DataFrame:
    """Return the buckets with more than ``limit`` members, with the member count in ``crowd``."""
    sizes_df = members.groupBy(*_BUCKET_KEY).agg(F.count("*").alias("crowd"))
    return written(sizes_df.filter(F.col("crowd") > limit))


def _assign_tiles(members: DataFrame, size: int) -> DataFrame:
    """Hash-partition each bucket so each pair of parts forms a ``tile`` of up to about ``size`` rows.

    Every pair of members then shares a tile. A bucket within the size limit has two parts, so it
    forms a single tile.
    """
    flagged_df = salted_lookup_join(
        members, _find_oversized_buckets(members, size), _BUCKET_KEY, ["fingerprint"]
    )
    num_parts = F.coalesce(F.ceil(2 * F.col("crowd") / size), F.lit(2))
    part_id = F.pmod(F.xxhash64("fingerprint"), num_parts)
    other_part_id = F.explode(
        F.array_remove(F.sequence(F.lit(0), num_parts - 1), part_id)
    )
    tile_id = F.least(part_id, "other") * num_parts + F.greatest(part_id, "other")
    return flagged_df.withColumn("other", other_part_id).select(
        "fingerprint", *_BUCKET_KEY, tile_id.alias("tile")
    )


def _linked(
    members: DataFrame, level: list[Probe], max_distance: int, *within: str
) -> DataFrame:
    buckets_df = members.groupBy(*_BUCKET_KEY, *within).agg(
        F.collect_list("fingerprint").alias("members")
    )
    buckets_df = buckets_df.filter(F.size("members") > 1).select("probe", "members")
    ring_masks = np.array(
        [_half_segment_masks(max_distance + 1, probe.start) for probe in level],
        np.uint64,
    )
    chains = np.cumsum(ring_masks, axis=1)[:, 1::2]
    return buckets_df.mapInArrow(
        partial(_build_spanning_forests, chains), "node long, root long"
    )


def _build_spanning_forests(
    chains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in slice_by_size(sizes, _MEMBERS_PER_SLICE):
            members = batch["members"][row_slice].flatten().to_numpy()
            bucket_ids = np.repeat(np.arange(len(sizes[row_slice])), sizes[row_slice])
            # Sort within each bucket so that the edges are deterministic across task retries.
            members = members[np.lexsort((members, bucket_ids))]
            probe_ids = batch["probe"][row_slice].to_numpy()[bucket_ids]
            parents = np.arange(len(members))
            for pairs in _find_close_pairs(
                members.view(np.uint64), bucket_ids, probe_ids, chains
            ):
                _union_trees(parents, *pairs)
            roots = members[_find_roots(parents, np.arange(len(members)))]
            is_non_root = roots != members
            yield pa.record_batch(
                {"node": members[is_non_root], "root": roots[is_non_root]}
            )


def _find_close_pairs(
    members: np.ndarray,
    bucket_ids: np.ndarray,
    probe_ids: np.ndarray,
    chains: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within each bucket, in order of increasing index offset.

    ``chains[probe, n]`` masks ``n + 1`` segments, which may differ in up to ``n`` bits. The last
    mask covers the whole ring, so it performs the full Hamming distance check.
    """
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    active = np.arange(len(members))
    for offset in count(1):
        left = active = active[active + offset < bucket_ends[active]]
        if not len(left):
            return
        diff_bits = members[left] ^ members[left + offset]
        for threshold in range(1, chains.shape[1]):
            is_candidate = (
                np.bitwise_count(diff_bits & chains[probe_ids[left], threshold])
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        yield left, left + offset


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, using the smallest node as the root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
