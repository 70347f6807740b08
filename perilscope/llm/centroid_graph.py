"""The part of a vector index that every task holds in memory: the centroids and their neighbour graph."""

import math
from dataclasses import dataclass

import numpy as np

_NUM_NEAREST_EDGES = 16
_NUM_ENTRY_POINTS = 8
_SPLIT_ITERATIONS = 8
_REFINE_ITERATIONS = 3
_BLOCK_ROWS = 512


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Uses a matrix product, so results have some rounding error."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def fit_balanced_centroids(sample: np.ndarray, max_cluster_size: float) -> np.ndarray:
    """Return the centroids of clusters that hold between 25% and 100% of `max_cluster_size` vectors.

    Uses recursive bisecting k-means, constrained so that each side gets at least a quarter of the vectors.
    Dense regions therefore get many centroids, where plain k-means would give them one.
    """
    mean = sample.mean(axis=0, keepdims=True)
    if len(sample) <= max(max_cluster_size, 1):
        return mean
    centers = np.stack([mean[0], sample[squared_distances(sample, mean).argmax()]])
    min_size = math.ceil(len(sample) / 4)
    for _ in range(_SPLIT_ITERATIONS):
        distance_diffs = np.diff(squared_distances(sample, centers))[:, 0]
        split_index = np.clip(
            (distance_diffs < 0).sum(), min_size, len(sample) - min_size
        )
        clusters = np.split(
            sample[distance_diffs.argsort(kind="stable")], [split_index]
        )
        centers = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return np.concatenate(
        [fit_balanced_centroids(cluster, max_cluster_size) for cluster in clusters]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with adjacency lists (`links`) of their nearest neighbours and relative neighbours."""

    centroids: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "CentroidGraph":
        """Fit about `num_lists` centroids. Each is nearest to some sample vector, so no posting list is empty."""
        centroids = fit_balanced_centroids(sample, 1.4 * len(sample) / num_lists)
        for _ in range(_REFINE_ITERATIONS):
            centroids = _refine_centroids(sample, centroids)
        centroids = centroids[
            np.unique(_find_nearest_centroids(sample, centroids, 1)[0])
        ]
        knn_ids = _find_nearest_centroids(centroids, centroids, _NUM_NEAREST_EDGES + 1)[
            0
        ]
        return cls(
            centroids,
            [
                np.union1d(ids, _find_relative_neighbours(centroids, i))
                for i, ids in enumerate(knn_ids)
            ],
        )

    def assign(
        self, vectors: np.ndarray, max_replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

        Each vector is assigned to its nearest centroid. A vector near a cluster boundary is also replicated to
        the next-nearest centroids within `closure` times that distance, up to `max_replicas` lists in total.
        """
        list_ids, distances = _find_nearest_centroids(
            vectors, self.centroids, max_replicas
        )
        row_indices, ranks = np.nonzero(distances <= closure**2 * distances[:, :1])
        return row_indices, list_ids[row_indices, ranks]

    def select(
        self, query: np.ndarray, distance_ratio: float, min_lists: int
    ) -> np.ndarray:
        """Return the lists whose centroids are within `distance_ratio` times the nearest distance, at least `min_lists`.

        Each step of the graph search expands every centroid that currently qualifies for selection.
        """
        distances, expanded = np.full(len(self.centroids), np.inf), np.zeros(
            len(self.centroids), bool
        )
        kth = min(min_lists, len(distances)) - 1
        frontier = np.arange(
            0, len(distances), max(1, len(distances) // _NUM_ENTRY_POINTS)
        )
        while len(frontier):
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            radius = max(
                distance_ratio * distances.min(), np.partition(distances, kth)[kth]
            )
            selected = (distances <= radius) & (distances < np.inf)
            candidates = np.unique(
                np.concatenate(
                    [
                        frontier,
                        *(self.links[i] for i in np.flatnonzero(selected & ~expanded)),
                    ]
                )
            )
            frontier, expanded = (
                candidates[distances[candidates] == np.inf],
                expanded | selected,
            )
        return np.flatnonzero(selected)


def _find_relative_neighbours(centroids: np.ndarray, source_id: int) -> list[int]:
    """Return `source_id` and its relative neighbours.

    For any other centroid, some neighbour is closer to it than the source is, so a search cannot get stuck in a cluster.
    """
    distances = ((centroids - centroids[source_id]) ** 2).sum(axis=1)
    neighbours = []
    candidates = np.argsort(distances)[1:]
    while len(candidates):
        neighbours.append(candidates[0])
        remaining = candidates[1:]
        candidates = remaining[
            ((centroids[remaining] - centroids[neighbours[-1]]) ** 2).sum(axis=1)
            >= distances[remaining]
        ]
    return [source_id, *neighbours]


def _refine_centroids(sample: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, since bisection may have put a centroid's nearest vectors in other clusters."""
    nearest_ids = _find_nearest_centroids(sample, centroids, 1)[0][:, 0]
    _, labels, cluster_sizes = np.unique(
        nearest_ids, return_inverse=True, return_counts=True
    )
    return np.stack(
        [np.bincount(labels, component) / cluster_sizes for component in sample.T],
        axis=1,
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and squared distances of each vector's `k` nearest centroids, nearest first."""
    nearest_ids, distances = [], []
    for start in range(0, len(vectors), _BLOCK_ROWS):
        block_distances = squared_distances(
            vectors[start : start + _BLOCK_ROWS], centroids
        )
        top_k = np.argpartition(block_distances, min(k, len(centroids)) - 1, axis=1)[
            :, :k
        ]
        nearest_ids.append(
            np.take_along_axis(
                top_k, np.take_along_axis(block_distances, top_k, 1).argsort(axis=1), 1
            )
        )
        distances.append(np.take_along_axis(block_distances, nearest_ids[-1], 1))
    return np.concatenate(nearest_ids), np.concatenate(distances)
