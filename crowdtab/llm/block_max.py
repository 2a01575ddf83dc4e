"""Exact top-k cosine search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from crowdtab.llm.words import lengths_to_offsets

_BLOCK_SIZE = 64


def concatenate_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the given ranges, along with the range index of each position."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and entry. A *run* is a term's postings in one block of entries, with their max weight."""

    entries: np.ndarray
    weights: np.ndarray
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def build(
        cls, entries: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> BlockMaxIndex:
        order = np.lexsort((entries, terms))
        entries = entries[order]
        terms = terms[order]
        weights = weights[order]
        blocks = entries // _BLOCK_SIZE
        starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
        )
        return cls(
            entries,
            weights,
            np.append(starts, len(entries)),
            blocks[starts],
            np.maximum.reduceat(weights, starts),
            np.searchsorted(terms[starts], np.arange(n_terms + 1)),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries by positive inner product and their scores, breaking ties by lowest entry ID.

        Blocks are scored in descending order of upper bound, in batches that double in size, until no remaining bound
        reaches the k-th score. The postings of pruned blocks are never read.
        """
        runs, term_indices = concatenate_ranges(
            self.term_offsets[terms], self.term_offsets[terms + 1]
        )
        blocks = self.run_blocks[runs]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_entries = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[blocks]
            postings, run_indices = concatenate_ranges(
                self.run_offsets[runs[run_mask]], self.run_offsets[runs[run_mask] + 1]
            )
            candidates, inverse = np.unique(self.entries[postings], return_inverse=True)
            top_entries = np.append(top_entries, candidates)
            scores = np.append(
                scores,
                np.bincount(
                    inverse,
                    query_weights[run_mask][run_indices] * self.weights[postings],
                ),
            )
            top_k = np.lexsort((top_entries, -scores))[:k]
            top_entries = top_entries[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_entries) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_entries, scores
