"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_ITERATIONS = 10
_MAX_DEPTH = 24


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as a centroid and a range of child indices per node; node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split ``sample`` with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
        sample = np.unique(sample, axis=0)
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([(sample, 0)])
        while queue:
            vectors, depth = queue.popleft()
            k = min(branching, ceil(len(vectors) / leaf_size))
            clusters = (
                _run_kmeans(vectors, k, rng) if k > 1 and depth < _MAX_DEPTH else []
            )
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += [(cluster, depth + 1) for cluster in clusters]
        return cls(np.array(centroids), children)

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a new tree with each leaf in ``subtrees`` expanded into its subtree."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            reindexed = (
                range(span.start + offset, span.stop + offset)
                for span in subtree.children
            )
            children[leaf], *descendants = reindexed
            centroids.append(subtree.centres[1:])
            children += descendants
        return KMeansTree(np.vstack(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = _assign_clusters(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[nearest == child]) for child in set(nearest)
                ]
        return leaves

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by centroid distance. The next descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while children := self.children[node]:
                centroids = self.centres[children.start : children.stop]
                distances = ((centroids - query) ** 2).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), children, strict=True)
                )
                for branch in siblings:
                    heappush(queue, branch)
            yield node


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Work relative to the first centroid to avoid precision loss for vectors far from the origin.
    shifted = centroids - centroids[0]
    return (
        (shifted**2).sum(axis=1) - 2 * (vectors - centroids[0]) @ shifted.T
    ).argmin(axis=1)


def _run_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from randomly sampled vectors; return ``[]`` if no split is found."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _assign_clusters(vectors, centroids)
        clusters = [vectors[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []
