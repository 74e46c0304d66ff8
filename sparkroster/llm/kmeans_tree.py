"""A hierarchical k-means tree with best-first leaf traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", 2014.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sparkroster.llm.buffers import group_rows

KMEANS_PASSES = 10
# Branch priority is the centroid's score plus this many standard deviations of its vectors' scores.
EXPLORATION_FACTOR = 3.0


class KMeansTree(NamedTuple):
    """Nodes in breadth-first order. Node n's children are `range(children[n], children[n + 1])`.

    A node's spread is the root mean square of its vectors' per-dimension standard deviations.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: np.ndarray


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Split the sample with k-means until each leaf has at most `leaf_size` distinct vectors."""
    rng = np.random.default_rng(seed)
    centroids, spreads, child_offsets = [], [], [1]
    queue = deque([np.unique(sample, axis=0)])
    while queue:
        vectors = queue.popleft()
        centroids.append(vectors.mean(axis=0))
        spreads.append(math.sqrt(vectors.var(axis=0).mean()))
        clusters = _cluster(
            vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
        )
        branches = clusters if len(clusters) > 1 else []
        queue.extend(branches)
        child_offsets.append(child_offsets[-1] + len(branches))
    return KMeansTree(np.array(centroids), np.array(spreads), np.array(child_offsets))


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    clusters = [vectors]
    centroids = rng.choice(vectors, k, replace=False)
    for _ in range(KMEANS_PASSES if k > 1 else 0):
        clusters = [
            vectors[rows]
            for _, rows in group_rows(_nearest_centroids(vectors, centroids))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def find_leaves(tree: KMeansTree, vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to a leaf by greedily descending to the nearest child."""
    leaves = np.zeros(len(vectors), np.int32)
    stack = [(0, np.arange(len(vectors)))]
    while stack:
        node, rows = stack.pop()
        start, stop = tree.children[node : node + 2]
        if start == stop:
            leaves[rows] = node
        else:
            labels = _nearest_centroids(vectors[rows], tree.centres[start:stop])
            stack += [
                (start + label, rows[indices]) for label, indices in group_rows(labels)
            ]
    return leaves


def iter_leaves_best_first(tree: KMeansTree, query: np.ndarray) -> Iterator[int]:
    """Yield all leaves, always expanding the branch with the highest estimated inner product."""
    exploration_scale = EXPLORATION_FACTOR * np.linalg.norm(query)
    heap = [(0.0, 0)]
    while heap:
        _, node = heapq.heappop(heap)
        start, stop = tree.children[node : node + 2].tolist()
        if start == stop:
            yield node
        else:
            scores = (
                tree.centres[start:stop] @ query
                + exploration_scale * tree.spreads[start:stop]
            )
            for child, score in enumerate(scores.tolist(), start):
                heapq.heappush(heap, (-score, child))
