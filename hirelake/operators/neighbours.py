"""Exact k-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Each
vector is assigned to the Voronoi cell of its nearest pivot. Neighbours in that cell bound its search
radius, and the triangle inequality on angles prunes cells outside the radius. The remaining cells
are searched in blocks of bounded size, each emitting only its top matches. Cell size grows with the
square root of the vector count, and vectors with the same direction share one search.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal
from hirelake.operators.ranking import top_n_per_key
from hirelake.operators.salting import salted_lookup_join
from hirelake.sources.scratch import checkpointed

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILARITY_DECIMALS = 6

_VECTOR_SCHEMA = "name string, features array<bigint>, weights array<bigint>"
_MATRIX_CHUNK_ROWS = 1024


def nearest_by_cosine(
    vectors: DataFrame, k: int, block_rows: int = 4096, probe_rows: int = 65536
) -> DataFrame:
    """Return the ``k`` most similar other vectors for each ``name``, as ``neighbour`` and ``rank``.

    Vectors are sparse: sorted ``features`` with positive ``weights``. ``similarity`` is rounded to
    `SIMILARITY_DECIMALS` places and must be positive; ties are broken by name. ``vectors`` is read
    three times.
    """
    vectors = vectors.select("name", "features", "weights")
    num_vectors = vectors.count()
    pivot_rows = vectors.orderBy(F.xxhash64("name")).take(
        math.isqrt(num_vectors // 4) + 1
    )
    pivots = pd.DataFrame(pivot_rows, columns=vectors.columns)
    assigned_vectors = vectors.mapInPandas(
        lambda batches: _assign_cells(batches, pivots),
        f"{_VECTOR_SCHEMA}, cell int, angle double",
    )
    direction = F.transform("weights", lambda weight: weight / F.col("weights")[0])
    assigned_vectors = checkpointed(
        assigned_vectors.withColumn("direction", F.struct("features", direction))
    )
    # Vectors with the same direction always tie, so only the first k + 1 by name are candidates.
    candidates = checkpointed(
        top_n_per_key(assigned_vectors, ["direction"], ["name"], k + 1)
    )
    queries = candidates.where(F.col("rank") == 1)

    radii, member_counts, direction_counts = _compute_cell_stats(
        candidates, len(pivots)
    )
    num_query_blocks = _cell_block_count(direction_counts, block_rows)
    num_candidate_blocks = _cell_block_count(member_counts, block_rows)
    num_shards = max(1, math.ceil(direction_counts.sum() / probe_rows))
    probes = (
        queries.select(
            *vectors.columns,
            "cell",
            F.pmod(F.hash("name"), num_query_blocks).alias("block"),
        )
        .groupBy("cell", "block")
        .applyInPandas(
            lambda block: _route_to_candidate_cells(block, pivots, radii, k),
            f"{_VECTOR_SCHEMA}, cell int",
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_candidate_blocks - 1)))
        .withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(num_shards)).cast("int"))
    )
    replicated_candidates = candidates.select(
        *vectors.columns,
        "cell",
        F.pmod(F.hash("name"), num_candidate_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
    )
    matches = (
        probes.groupBy("cell", "block", "shard")
        .cogroup(replicated_candidates.groupBy("cell", "block", "shard"))
        .applyInPandas(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            "name string, neighbour string, similarity double",
        )
    )
    # Keep k + 1 matches, since each vector's self-match is removed from its direction's list below.
    top_matches = top_n_per_key(
        matches, ["name"], [F.desc("similarity"), "neighbour"], k + 1
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("rank", "neighbour", "similarity"))
    )
    neighbour_lists = (
        top_matches.groupBy("name")
        .agg(sorted_matches.alias("nearest"))
        .join(queries, "name")
    )
    with_neighbours = salted_lookup_join(
        assigned_vectors,
        neighbour_lists.select("direction", "nearest"),
        ["direction"],
        ["name"],
        "inner",
    )
    non_self_matches = F.filter(
        "nearest", lambda match: match["neighbour"] != F.col("name")
    )
    return with_neighbours.select(
        "name", F.posexplode(F.slice(non_self_matches, 1, k))
    ).select(
        "name", "col.neighbour", "col.similarity", (F.col("pos") + 1).alias("rank")
    )


def _compute_cell_stats(candidates: DataFrame, num_cells: int) -> np.ndarray:
    """Return each cell's radius, size and distinct direction count. Empty cells get radius -inf."""
    stats = np.tile([-np.inf, 0, 0], (num_cells, 1))
    direction_count = F.count_if(F.col("rank") == 1)
    cells = candidates.groupBy("cell").agg(
        F.max("angle"), F.count("*"), direction_count
    )
    for cell, *cell_stats in cells.collect():
        stats[cell] = cell_stats
    return stats.T


def _cell_block_count(cell_sizes: np.ndarray, block_rows: int) -> Column:
    block_counts = [max(1, math.ceil(size / block_rows)) for size in cell_sizes]
    return collection_literal(block_counts, "array<int>")[F.col("cell")]


def _assign_cells(
    batches: Iterator[pd.DataFrame], pivots: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk in _iter_chunks(batch):
            angles = np.arccos(_cosine_similarities(chunk, pivots))
            yield chunk.assign(cell=angles.argmin(axis=1), angle=angles.min(axis=1))


def _route_to_candidate_cells(
    block: pd.DataFrame, pivots: pd.DataFrame, radii: np.ndarray, k: int
) -> pd.DataFrame:
    """Route each vector to the cells within the search radius set by its k-th in-block neighbour."""
    routed_chunks = []
    for chunk in _iter_chunks(block):
        # Each vector also matches itself, so its k-th neighbour is at index k.
        sorted_similarities = -np.sort(-_cosine_similarities(chunk, block), axis=1)
        kth_similarity = (
            sorted_similarities[:, k] if len(block) > k else np.zeros(len(chunk))
        )
        search_radius = np.arccos(kth_similarity - 2 * 10**-SIMILARITY_DECIMALS)
        angles = np.arccos(_cosine_similarities(chunk, pivots))
        hyperplane_bound = (angles - angles.min(axis=1, keepdims=True)) / 2
        row_indices, cells = np.nonzero(
            np.maximum(angles - radii, hyperplane_bound) <= search_radius[:, None]
        )
        routed_chunks.append(
            chunk[["name", "features", "weights"]].iloc[row_indices].assign(cell=cells)
        )
    return pd.concat(routed_chunks)


def _search_block(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("name")
    candidate_names = candidates["name"].to_numpy()
    chunk_matches = []
    for chunk in _iter_chunks(queries):
        query_names = chunk["name"].to_numpy()
        # Round half up. The epsilon corrects exact halves that floating-point error left too low.
        similarity = (
            np.floor(
                _cosine_similarities(chunk, candidates) * 10**SIMILARITY_DECIMALS
                + 0.5
                + 1e-9
            )
            / 10**SIMILARITY_DECIMALS
        )
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : k + 1]
        chunk_matches.append(
            pd.DataFrame(
                {
                    "name": query_names.repeat(top_indices.shape[1]),
                    "neighbour": candidate_names[top_indices.ravel()],
                    "similarity": np.take_along_axis(
                        similarity, top_indices, axis=1
                    ).ravel(),
                }
            )
        )
    matches = pd.concat(chunk_matches)
    return matches[matches["similarity"] > 0]


def _iter_chunks(df: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (
        df.iloc[start : start + _MATRIX_CHUNK_ROWS]
        for start in range(0, len(df), _MATRIX_CHUNK_ROWS)
    )


def _cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    features = [*left["features"], *right["features"]]
    distinct_features, column_indices = np.unique(
        np.concatenate(features), return_inverse=True
    )
    row_indices = np.arange(len(features)).repeat(
        [len(row_features) for row_features in features]
    )
    dense = np.zeros((len(features), len(distinct_features)))
    dense[row_indices, column_indices] = np.concatenate(
        [*left["weights"], *right["weights"]]
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    return np.minimum(dense[: len(left)] @ dense[len(left) :].T, 1.0)
