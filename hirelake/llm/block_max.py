"""Exact top-k cosine similarity search over a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors
are reordered so that similar ones are adjacent, then split into blocks. The index stores the
maximum weight per term and block, which gives an upper bound on every score in that block. A search
scans blocks by descending upper bound and terminates early once none can improve the top k.

Only blocks that contain a term are stored for it, so index size is bounded by the posting count.
"""

from typing import NamedTuple

import numpy as np

from hirelake.llm.batches import expand_ranges

BLOCK_SIZE = 128

# Compare scores at this precision so that floating-point summation order cannot break a tie.
_ROUNDING_DIGITS = 9


class BlockMaxIndex(NamedTuple):
    # Vector position and weight of each posting, sorted by term and then by position.
    places: np.ndarray
    weights: np.ndarray
    # Block id, maximum weight and posting offset of each cell (one term's postings in one block).
    blocks: np.ndarray
    maxima: np.ndarray
    first_postings: np.ndarray
    # Offset of each term's first cell. As in first_postings, the last entry is the total count.
    first_cells: np.ndarray
    # Vector id at each position.
    vectors: np.ndarray

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ):
        """Build an index from sparse unit vectors in COO format: vector id, term and weight."""
        # Order vectors by their most distinctive term: high weight and low document frequency.
        term_scores = weights / np.bincount(terms)[terms] ** 0.25
        by_score = np.lexsort((terms, -term_scores, vector_ids))
        unique_ids, first_indices = np.unique(vector_ids[by_score], return_index=True)
        top_entries = by_score[first_indices]
        vector_order = np.lexsort((-weights[top_entries], terms[top_entries]))
        positions = np.argsort(vector_order)[np.searchsorted(unique_ids, vector_ids)]

        posting_order = np.lexsort((positions, terms))
        terms = terms[posting_order]
        positions = positions[posting_order]
        weights = weights[posting_order]
        blocks = positions // BLOCK_SIZE
        cell_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            places=positions.astype(np.int32),
            weights=weights,
            blocks=blocks[cell_starts].astype(np.int32),
            maxima=np.maximum.reduceat(weights, cell_starts),
            first_postings=np.append(cell_starts, len(positions)).astype(np.int32),
            first_cells=np.searchsorted(terms[cell_starts], np.arange(n_terms + 1)),
            vectors=unique_ids[vector_order],
        )

    @property
    def n_blocks(self) -> int:
        return -(-len(self.vectors) // BLOCK_SIZE)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of a unit vector's nearest neighbors.

        Only positive scores are returned, in descending order, with ties broken by lowest id.
        """
        cells, term_indices = expand_ranges(
            self.first_cells[terms], self.first_cells[terms + 1]
        )
        weights = weights[term_indices]
        upper_bounds = np.bincount(self.blocks[cells], weights * self.maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = self.vectors[:0]
        scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            batch_ids, batch_scores = self._read(pending[:batch_size], cells, weights)
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:limit]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == limit:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_ROUNDING_DIGITS
                ]
        return ids, scores

    def _read(
        self, blocks: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the vectors in ``blocks``, given all query term cells and their query weights."""
        block_ranks = np.full(self.n_blocks, -1)
        block_ranks[blocks] = np.arange(len(blocks))
        block_ranks = block_ranks[self.blocks[cells]]
        mask = block_ranks >= 0
        cells = cells[mask]
        block_ranks = block_ranks[mask]
        weights = weights[mask]
        postings, cell_indices = expand_ranges(
            self.first_postings[cells], self.first_postings[cells + 1]
        )
        slots = (
            block_ranks[cell_indices] * BLOCK_SIZE + self.places[postings] % BLOCK_SIZE
        )
        scores = np.bincount(slots, self.weights[postings] * weights[cell_indices])
        hits = np.flatnonzero(scores)
        positions = blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
        return self.vectors[positions], scores[hits].round(_ROUNDING_DIGITS)
