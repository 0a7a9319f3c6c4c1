"""Hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np

_LLOYD_STEPS = 10


@dataclass(eq=False)
class Node:
    """A leaf with its id in ``leaf``, or an internal node with a unit-length centroid for each child."""

    leaf: int | None = None
    centres: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose leaves are numbered depth-first, so leaves with nearby ids hold similar vectors."""

    root: Node
    leaves: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively cluster unit vectors until a node has at most ``leaf_size`` of them or they are all identical."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(points: np.ndarray, max_depth: int) -> Node:
            if (
                len(points) <= leaf_size
                or not max_depth
                or len(centroids := _fit_centroids(points, branching, rng)) < 2
            ):
                return Node(leaf=next(leaf_ids))
            nearest = _find_nearest_centroids(points, centroids)
            return Node(
                None,
                centroids,
                [
                    build_subtree(points[nearest == i], max_depth - 1)
                    for i in range(len(centroids))
                ],
            )

        root = build_subtree(unit_vectors, max_depth=len(unit_vectors).bit_length())
        return cls(root, next(leaf_ids))

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(unit_vectors), np.int32)
        stack = [(self.root, np.arange(len(unit_vectors)))]
        while stack:
            node, indices = stack.pop()
            if node.leaf is not None:
                leaf_ids[indices] = node.leaf
            elif len(indices):
                nearest = _find_nearest_centroids(unit_vectors[indices], node.centres)
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, the query's own first. Each later descent starts from the nearest unexplored branch."""
        tie_breaker = count()
        queue = [(0.0, next(tie_breaker), self.root)]
        while queue:
            node = heapq.heappop(queue)[-1]
            while node.leaf is None:
                best, *others = sorted(
                    zip(
                        (-node.centres @ query).tolist(),
                        tie_breaker,
                        node.children,
                        strict=False,
                    )
                )
                for branch in others:
                    heapq.heappush(queue, branch)
                node = best[-1]
            yield node.leaf


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T).argmax(axis=1)


def _fit_centroids(
    points: np.ndarray, branching: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means, initialized from distinct random points. Empty clusters are dropped."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[rng.permutation(len(unique_points))[:branching]]
    for _ in range(_LLOYD_STEPS):
        if len(centroids) < 2:
            break
        sums = (
            _find_nearest_centroids(points, centroids)
            == np.arange(len(centroids))[:, None]
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
    return centroids
