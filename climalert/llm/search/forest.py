"""Random-projection forest for maximum inner product search.

Each internal node projects its points onto the line through two of them, chosen at random, and
splits at the median. Vectors are augmented with an extra coordinate that equalises their norms,
and queries are padded with 0. This reduces maximum inner product search to nearest-neighbour
search (Bachrach et al., RecSys 2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees rooted at node 1, where ``n`` has children ``2n`` and ``2n + 1``.

    Leaf ids are unique across the forest. ``sample_counts`` holds the number of training vectors
    in each leaf.
    """

    directions: np.ndarray
    medians: np.ndarray
    longest: float
    sample_counts: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
    ) -> Self:
        """Build trees from a sample; ``max_norm`` is the largest norm of any vector to index."""
        rng = np.random.default_rng(seed)
        points = _project_onto_sphere(sample, max_norm)
        directions = np.zeros((trees, 2**depth, points.shape[1]), np.float32)
        medians = np.zeros((trees, 2**depth), np.float32)
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, 2**depth):
                node_points = points_by_node.pop(node)
                directions[tree, node] = _random_direction(node_points, rng)
                projections = node_points @ directions[tree, node]
                medians[tree, node] = np.median(projections) if len(node_points) else 0
                above_median = projections > medians[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~above_median],
                    node_points[above_median],
                )
        forest = cls(directions, medians, max_norm, np.empty(0))
        counts = np.bincount(forest.leaves_of(sample).ravel(), minlength=medians.size)
        return replace(forest, sample_counts=counts)

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors."""
        return self.directions.shape[2] - 1

    @property
    def n_leaves(self) -> int:
        """The total number of leaves across all trees."""
        return self.medians.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        points = _project_onto_sphere(vectors, self.longest)
        n_trees, leaves_per_tree = self.medians.shape
        leaves = np.empty((len(points), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(points), np.int32)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", points, self.directions[tree, nodes]
                )
                nodes = 2 * nodes + (projections > self.medians[tree, nodes])
            leaves[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        point = np.append(query / (math.hypot(*query) or 1), 0).astype(np.float32)
        n_trees, leaves_per_tree = self.medians.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            directions = self.directions[tree]
            medians = self.medians[tree]
            while node < leaves_per_tree:
                margin = float(directions[node].dot(point)) - medians.item(node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def probes(self, query: np.ndarray, min_probes: int, min_vectors: int) -> list[int]:
        """Return the best ``min_probes`` leaves, plus any needed to guarantee ``min_vectors``."""
        n_trees, leaves_per_tree = self.medians.shape
        leaves, counts_by_tree = [], [0] * n_trees
        for leaf in self.search(query):
            leaves.append(leaf)
            counts_by_tree[leaf // leaves_per_tree] += self.sample_counts.item(leaf)
            if len(leaves) >= min_probes and max(counts_by_tree) >= min_vectors:
                break
        return leaves

    def probes_needed(self, query: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to reach each vector, given as a row of leaf ids."""
        leaves_per_tree = self.medians.shape[1]
        probe_counts = np.zeros(len(leaves), np.int64)
        target_leaves = set(leaves.ravel().tolist())
        for n_probes, leaf in enumerate(self.search(query), 1):
            if leaf in target_leaves:
                probe_counts[
                    (probe_counts == 0) & (leaves[:, leaf // leaves_per_tree] == leaf)
                ] = n_probes
                if probe_counts.all():
                    break
        return probe_counts


def _project_onto_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coordinate = np.sqrt((1 - np.einsum("ij,ij->i", scaled, scaled)).clip(0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    direction = 1e-6 * rng.normal(size=points.shape[1])
    if len(points) > 1:
        point_a, point_b = points[rng.choice(len(points), 2, replace=False)]
        direction += point_a - point_b
    return direction / np.linalg.norm(direction)
