"""A hierarchical k-means tree for best-bin-first maximum inner product search (based on Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from emberline.llm.arrays import iter_group_indices

_LLOYD_ITERATIONS = 12


class KMeansTree:
    """Recursively split ``sample`` into up to ``branching`` clusters until each has at most ``leaf_size`` rows.

    Nodes are numbered breadth-first, so a node's children form a contiguous range. Leaves have a separate numbering in
    which siblings are adjacent.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        node_rows = [np.arange(len(sample))]
        centroids = [sample.mean(axis=0)]
        self._children = []
        margins = []
        for rows, centroid in zip(node_rows, centroids):
            points = sample[rows]
            # Estimate the expected maximum offset of this many points from their centroid along any one direction.
            margins.append(
                math.sqrt(
                    2 * math.log(len(rows) + 1) * np.mean((points - centroid) ** 2)
                )
            )
            clusters = _k_means(
                points, min(branching, math.ceil(len(rows) / leaf_size)), rng
            )
            self._children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            node_rows += [rows[indices] for _, indices in clusters]
            centroids += [mean for mean, _ in clusters]
        self._centres = np.array(centroids)
        self._optimism = np.array(margins)
        is_leaf = np.array([not children for children in self._children])
        self._leaf_numbers = (np.cumsum(is_leaf) - 1).tolist()
        self.leaves = int(is_leaf.sum())
        self.width = sample.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at each level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                nearest = _nearest_centroid(
                    vectors[rows], self._centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[indices])
                    for child, indices in iter_group_indices(nearest)
                ]
            else:
                leaf_ids[rows] = self._leaf_numbers[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, lazily expanding unexplored branches from a priority queue."""
        norm, queue = math.sqrt(query @ query), [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if children := self._children[node]:
                child_slice = slice(children.start, children.stop)
                scores = (
                    self._centres[child_slice] @ query
                    + norm * self._optimism[child_slice]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield self._leaf_numbers[node]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means with k-means++ initialization and return each cluster's centroid and row indices.

    Returns an empty list if the points cannot be split.
    """
    seeds = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while len(seeds) < k:
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS if len(seeds) > 1 else 0):
        centroids = np.array(
            [
                points[rows].mean(axis=0)
                for _, rows in iter_group_indices(_nearest_centroid(points, centroids))
            ]
        )
    clusters = [
        (centroids[cluster], rows)
        for cluster, rows in iter_group_indices(_nearest_centroid(points, centroids))
    ]
    return clusters if len(clusters) > 1 else []
