"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

# Round similarities to this many decimal places, so that ties do not depend on summation order.
_PLACES = 12


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, with the maximum weight of each term in each block.

    The maxima give an upper bound on the score of any row in a block. A search scores blocks in descending order
    of bound, and prunes those whose bound is below its k-th best score. All weights must be positive. A cell holds
    one term's postings in one block; empty cells are not stored, so the index grows only with its postings.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = 32,
    ) -> None:
        self.n_blocks = int(rows.max(initial=0)) // block_rows + 1
        order = np.lexsort((rows, terms))
        self.rows = rows[order]
        self.weights = weights[order]
        posting_cells = (
            terms[order].astype(np.int64) * self.n_blocks + self.rows // block_rows
        )
        cells, starts = np.unique(posting_cells, return_index=True)
        self.first_cell = np.searchsorted(cells, np.arange(n_terms + 1) * self.n_blocks)
        self.first_posting = np.append(starts, len(order))
        self.blocks, self.maxima = cells % self.n_blocks, np.maximum.reduceat(
            self.weights, starts
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product, and their scores. Ties go to the lower row index."""
        cells, term_indices = _expand_ranges(self.first_cell, terms)
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(
            self.blocks[cells], self.maxima[cells] * query_weights
        )
        pending_blocks = np.flatnonzero(upper_bounds)
        pending_blocks = pending_blocks[np.argsort(-upper_bounds[pending_blocks])]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        step = 8
        while len(pending_blocks):
            candidate_rows, candidate_scores = self._open(
                pending_blocks[:step], cells, query_weights
            )
            rows = np.append(rows, candidate_rows)
            scores = np.append(scores, candidate_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = 2 * step
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10**-_PLACES >= scores[-1]
                ]
        return rows, scores

    def _open(
        self, blocks: np.ndarray, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``blocks`` that appear in any of the query's cells, with their exact scores."""
        block_mask = np.zeros(self.n_blocks, bool)
        block_mask[blocks] = True
        cell_mask = block_mask[self.blocks[cells]]
        postings, cell_indices = _expand_ranges(self.first_posting, cells[cell_mask])
        rows, inverse = np.unique(self.rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, self.weights[postings] * query_weights[cell_mask][cell_indices]
        ).round(_PLACES)


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the selected ranges of ``offsets``, and each position's index into ``range_ids``."""
    sizes = offsets[range_ids + 1] - offsets[range_ids]
    range_indices = np.repeat(np.arange(len(range_ids)), sizes)
    return (
        np.arange(len(range_indices))
        + (offsets[range_ids] - (np.cumsum(sizes) - sizes))[range_indices],
        range_indices,
    )
