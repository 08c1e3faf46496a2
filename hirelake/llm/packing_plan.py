"""Plan sequence packing by fitting length pattern repeat counts with non-negative least squares.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan
uses only the length histogram, so its cost and size depend on the sequence length rather than the
corpus size: a 2,048-token sequence has about 350,000 patterns.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Each entry holds a pattern of piece lengths and the number of sequences that use it.
PackingPlan = list[tuple[tuple[int, ...], int]]

# The number of three-piece patterns grows quadratically with capacity: 5.6 million at this limit.
MAX_CAPACITY_FOR_TRIPLES = 8192

_ITERATIONS = 150


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Plan exactly ``histogram[n]`` slots of each length ``n``. The last index is the capacity."""
    patterns = enumerate_exact_patterns(histogram)
    remaining = histogram.tolist()
    plan = _round_repeats(patterns, fit_repeats(patterns, histogram), remaining)
    return plan + _best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all combinations of up to three observed lengths that fill a sequence exactly.

    Each column is a pattern, longest piece first and zero-padded. Capacities above
    `MAX_CAPACITY_FOR_TRIPLES` use at most two pieces, leaving more for residual packing.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    max_third = capacity // 3 if capacity <= MAX_CAPACITY_FOR_TRIPLES else 0
    patterns = []
    for third in lengths[lengths <= max_third]:
        second = lengths[(lengths >= third) & (2 * lengths <= capacity - third)]
        second = second[is_present[capacity - third - second]]
        patterns.append(
            [capacity - third - second, second, np.full_like(second, third)]
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeats ``x >= 0`` to minimise the weighted squares of ``slot_counts(x) - histogram``.

    Each length is weighted by ``length ** 2 / count``. Dividing by the count fits rare lengths as
    well as common ones. The square favours long pieces: an unpaired long piece wastes a sequence,
    while a short one fits anywhere. The solver uses the multiplicative update of Daube-Witherspoon
    and Muehllehner (1986), which preserves non-negativity and is matrix-free.
    """
    weights = np.arange(len(histogram)) ** 2 / np.maximum(histogram, 1)
    target = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.maximum(histogram, 1).astype(float)[patterns].prod(axis=0)
    for _ in range(_ITERATIONS):
        slot_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= target / (weights * slot_counts)[patterns].sum(axis=0)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> PackingPlan:
    """Round repeats to integers, capped by the ``remaining`` counts, which are decremented in place.

    Rounding error carries over to the next pattern; otherwise the many repeats below 0.5 are lost.
    """
    order = np.lexsort((patterns[1], -patterns[0]))
    rounded = np.diff(np.rint(np.cumsum(repeats[order])), prepend=0).astype(np.int64)
    plan = []
    for pattern, count in zip(
        patterns.T[order][rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        lengths = tuple(filter(None, pattern))
        count = min(
            count,
            *(remaining[n] // required for n, required in Counter(lengths).items())
        )
        if count:
            plan.append((lengths, count))
            for length in lengths:
                remaining[length] -= count
    return plan


def _best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Run best-fit decreasing bin packing, batching equal-length pieces and identical sequences."""
    capacity = len(histogram) - 1
    bin_groups = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, lengths, count = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // per_bin)
            remaining -= per_bin * bins_used
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    lengths + (length,) * per_bin,
                    bins_used,
                ),
            )
            if bins_used < count:
                insort(bin_groups, (free_space, lengths, count - bins_used))
    return [(lengths, count) for _, lengths, count in bin_groups if lengths]
