"""The in-memory part of a posting-list index: balanced centroids and a proximity graph over them for beam search."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_NEAR_LINKS, _SPLIT_ITERATIONS = 16, 8
_MAX_BATCH_CELLS = 2**22


class CentroidGraph(NamedTuple):
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> CentroidGraph:
        """Fit centroids and link each to its nearest neighbours and, for connectivity, to those at offsets 1, 4, 16..."""
        centroids = np.array(_fit_balanced_centroids(sample, min(n_lists, len(sample))))
        n_centroids = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        degree = min(_NEAR_LINKS, n_centroids - 1)
        batches = np.array_split(centroids, -(-(n_centroids**2) // _MAX_BATCH_CELLS))
        near_links = [
            np.argpartition(squared_norms - 2 * batch @ centroids.T, degree)[
                :, : degree + 1
            ].copy()
            for batch in batches
        ]
        skip_links = (
            np.arange(n_centroids)[:, None]
            + 4 ** np.arange(int(math.log(n_centroids, 4)) + 1)
        ) % n_centroids
        return cls(
            centroids, np.hstack([np.vstack(near_links), skip_links]).astype(np.int32)
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` approximate nearest centroids, nearest first, and their squared distances."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_point = (
            len(self.centroids)
            + max(beam_width, self.links.shape[1] * (1 + beam_width // 8))
            * points.shape[1]
        )
        batches = np.array_split(
            points,
            min(len(points), -(-len(points) * cells_per_point // _MAX_BATCH_CELLS)),
        )
        centroid_ids, distances = zip(
            *(self._walk(batch, beam_width) for batch in batches)
        )
        return np.vstack(centroid_ids), np.vstack(distances)

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search for all points at once. Each step expands the nearest unexpanded centroids in each beam."""
        n_centroids = len(self.centroids)
        rows = np.arange(len(points))[:, None]
        visited = np.zeros((len(points), n_centroids), bool)
        beam, distances = np.zeros((len(points), beam_width), np.int32), np.full(
            (len(points), beam_width), np.inf, np.float32
        )
        is_pending = np.zeros(beam.shape, bool)
        candidates = np.tile(
            np.arange(0, n_centroids, math.isqrt(n_centroids), dtype=np.int32),
            (len(points), 1),
        )
        while True:
            is_new = ~visited[rows, candidates] & (np.diff(candidates, prepend=-1) != 0)
            visited[rows, candidates] = True
            diffs = points[is_new.nonzero()[0]] - self.centroids[candidates[is_new]]
            candidate_distances = np.full(candidates.shape, np.inf, np.float32)
            candidate_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)

            merged = [
                np.hstack(pair)
                for pair in (
                    (distances, candidate_distances),
                    (beam, candidates),
                    (is_pending, is_new),
                )
            ]
            nearest = np.argsort(merged[0], kind="stable")[:, :beam_width]
            distances, beam, is_pending = (values[rows, nearest] for values in merged)
            if not is_pending.any():
                return beam, distances
            to_expand = np.argsort(~is_pending, kind="stable")[:, : 1 + beam_width // 8]
            is_pending[rows, to_expand] = False
            candidates = np.sort(
                self.links[beam[rows, to_expand]].reshape(len(points), -1)
            )


def _fit_balanced_centroids(points: np.ndarray, n_lists: int) -> list[np.ndarray]:
    """Run hierarchical 2-means, splitting the points in proportion to the number of posting lists on each side."""
    if n_lists == 1:
        return [points.mean(axis=0)]
    n_left_lists = n_lists // 2
    split_index = len(points) * (n_lists // 2) // n_lists
    direction = points[((points - points[0]) ** 2).sum(axis=1).argmax()] - points[0]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(left, n_left_lists) + _fit_balanced_centroids(
        right, n_lists - n_left_lists
    )
