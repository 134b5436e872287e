"""The cells of an inverted multi-index: pairs of centroids, one for each half of a vector."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per half. Centroids i and j define cell ``i * size + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each vector half, using the first sample rows as initial centroids."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending summed distance (negative inner product) to the query.

        The heap holds only the frontier of the two sorted lists, so stopping early is cheap.
        """
        halves = np.array_split(query, 2)
        distances = [
            -codebook @ half
            for codebook, half in zip((self.first, self.second), halves)
        ]
        rows, columns = (np.argsort(dists).tolist() for dists in distances)
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        size = len(columns)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * size + columns[j]
            if j == 0 and i + 1 < size:
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))
            if j + 1 < size:
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(half_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
