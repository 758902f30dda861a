"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit-length vectors.

Each half of a vector has its own codebook, and a cell is a pair of centroids, so two codebooks of ``k`` centroids
form a grid of ``k * k`` cells. The distance to a cell is the sum of the distances for the two halves.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-3
_DISTANCES_PER_BATCH = 2**21


class MultiIndex(NamedTuple):
    """Centroid codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train the codebooks by running k-means independently on each half of the sample vectors."""
        return cls(
            *(
                _k_means(subvectors, num_centroids, rng)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return each vector's ``depth`` nearest cells, closest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and the next cell
        is the nearest one on the frontier. This avoids materializing all cells or their distances.
        """
        cells = []
        for row_dists, col_dists in self._half_distances(vectors):
            row_order, col_order = (
                np.argsort(dists, axis=1, kind="stable")[:, :depth]
                for dists in (row_dists, col_dists)
            )
            row_dists, col_dists = np.take_along_axis(
                row_dists, row_order, 1
            ), np.take_along_axis(col_dists, col_order, 1)
            col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
            vector_idx = np.arange(len(row_dists))
            next_col = np.zeros(row_dists.shape, np.intp)
            frontier = row_dists + col_dists[:, :1]
            visited = np.empty((len(row_dists), depth), np.int32)
            for rank in range(depth):
                row = frontier.argmin(axis=1)
                col = next_col[vector_idx, row]
                visited[:, rank] = (
                    row_order[vector_idx, row] * len(self.second)
                    + col_order[vector_idx, col]
                )
                next_col[vector_idx, row] += 1
                frontier[vector_idx, row] = (
                    row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
                )
            cells.append(visited)
        return np.concatenate(cells)

    def depths_to(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of cells each vector must probe to reach its target cell."""
        half_dists = (
            pair
            for row_dists, col_dists in self._half_distances(vectors)
            for pair in zip(row_dists, col_dists)
        )
        depths = []
        for (row_dists, col_dists), row, col in zip(
            half_dists, *np.divmod(cells, len(self.second))
        ):
            max_dist = row_dists[row] + col_dists[col] + 1e-12
            depths.append(
                np.searchsorted(np.sort(col_dists), max_dist - row_dists, "right").sum()
            )
        return np.array(depths, np.int64)

    def _half_distances(self, vectors: np.ndarray):
        split = self.first.shape[1]
        for batch in _split_into_batches(
            vectors, max(len(self.first), len(self.second))
        ):
            yield _distances(batch[:, :split], self.first), _distances(
                batch[:, split:], self.second
            )


def _split_into_batches(vectors: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, len(vectors) * num_centroids // _DISTANCES_PER_BATCH + 1
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus each point's squared norm, which does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from distinct random points, until the error converges."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        rng.choice(
            len(unique_points), min(num_centroids, len(unique_points)), replace=False
        )
    ]
    prev_error = np.inf
    while True:
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, num_centroids)
            ]
        )
        error = ((points - centroids[labels]) ** 2).sum()
        if error >= prev_error * (1 - _TOLERANCE):
            return centroids
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids, prev_error = (
            np.where(cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids),
            error,
        )
