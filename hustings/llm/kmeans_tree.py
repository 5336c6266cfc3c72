"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _run_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from randomly chosen vectors and return the non-empty clusters."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes stored in breadth-first order; node 0 is the root.

    `reach` is the expected maximum offset of a node's members from its centroid along any one
    direction. It makes large and small nodes comparable in a single priority queue.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Build a tree by splitting the distinct sample vectors until no leaf exceeds `leaf_size`."""
        rng = np.random.default_rng(0)
        centroids, radii, children = [], [], []
        queue = deque([np.unique(sample, axis=0)])
        while queue:
            vectors = queue.popleft()
            centroids.append(vectors.mean(axis=0))
            radii.append(np.sqrt(vectors.var(axis=0).mean() * 2 * np.log(len(vectors))))
            k = min(branching, -(-len(vectors) // leaf_size))
            clusters = _run_kmeans(vectors, k, rng) if k > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            first_child = len(centroids) + len(queue)
            children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(radii), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                nearest = children.start + _nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack.extend(
                    (child, indices[nearest == child]) for child in np.unique(nearest)
                )
            else:
                leaves[indices] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, expanding the node with the highest estimated dot product first."""
        # The tree is small, so scoring all nodes at once is cheaper than scoring on each expansion.
        priority = (
            -self.centres.dot(query) - np.linalg.norm(query) * self.reach
        ).tolist()
        queue = [(priority[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                for child in children:
                    heapq.heappush(queue, (priority[child], child))
            else:
                yield node
