"""A two-level kd-tree: cells partition points across tasks, and a local tree indexes each block."""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_LEAF_SIZE = 256


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_box_distances(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return squared distances from points to bounding boxes, given as (min, max) corners."""
    return squared_norms(
        np.minimum(np.maximum(points, boxes[:, 0]), boxes[:, 1]) - points
    )


class KdPartitioner:
    """Partition the whole space into cells using ``depth`` levels of median splits on a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._depth, n_cells = depth, 1 << depth
        self._axes = np.zeros(n_cells, int)
        self._cuts = np.zeros(n_cells)
        self._boxes = np.full((2 * n_cells, 2, sample.shape[1]), [[-np.inf], [np.inf]])
        points_by_node = {1: sample}
        for node in range(1, n_cells):
            points = points_by_node.pop(node)
            if len(points):
                self._axes[node] = np.argmax(np.ptp(points, axis=0))
                self._cuts[node] = np.median(points[:, self._axes[node]])
            axis = self._axes[node]
            split_value = self._cuts[node]
            for side, child in enumerate((2 * node, 2 * node + 1)):
                points_by_node[child] = points[(points[:, axis] > split_value) == side]
                self._boxes[child] = self._boxes[node]
                self._boxes[child, 1 - side, axis] = split_value

    def home(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (point index, cell) pairs for cells within each point's squared radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_range = (
                _squared_box_distances(points[rows], self._boxes[nodes])
                <= sq_radii[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes


class KdTree:
    """A balanced kd-tree. Node ``i`` has children ``2i`` and ``2i + 1``; the root is 1."""

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self._first_leaf = 1 << (len(points) // leaf_size // 2).bit_length()
        self._order = np.arange(len(points))
        self._boxes = np.zeros((2 * self._first_leaf, 2, points.shape[1]))
        self._ranges = {1: (0, len(points))}
        for node in range(1, 2 * self._first_leaf):
            start, end = self._ranges[node]
            indices = self._order[start:end]
            low, high = self._boxes[node] = points[indices].min(axis=0), points[
                indices
            ].max(axis=0)
            if node < self._first_leaf:
                mid = len(indices) // 2
                split_axis = np.argmax(high - low)
                indices[:] = indices[np.argpartition(points[indices, split_axis], mid)]
                child_ranges = pairwise([start, start + mid, end])
                self._ranges[2 * node], self._ranges[2 * node + 1] = child_ranges
        self._points = points[self._order]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points by increasing distance, as batches of indices and squared distances.

        Uses best-first search (Hjaltason and Samet, 1999): nodes are visited in order of bounding
        box distance, and a point is yielded once no unvisited node can contain a closer one. The
        number of leaves visited doubles with each iteration.
        """
        heap, max_leaves = [(0.0, 1)], 1
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        while heap:
            leaf_ranges = []
            while heap and len(leaf_ranges) < max_leaves:
                _, node = heapq.heappop(heap)
                if node >= self._first_leaf:
                    leaf_ranges.append(np.arange(*self._ranges[node]))
                    continue
                box_distances = _squared_box_distances(
                    query, self._boxes[2 * node : 2 * node + 2]
                )
                for child, box_distance in enumerate(box_distances.tolist(), 2 * node):
                    heapq.heappush(heap, (box_distance, child))
            positions = np.concatenate(leaf_ranges)
            pending = np.append(pending, self._order[positions])
            distances = np.append(
                distances, squared_norms(self._points[positions] - query)
            )
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            for start in range(0, len(ready), _LEAF_SIZE):
                batch = ready[start : start + _LEAF_SIZE]
                yield pending[batch], distances[batch]
            pending = pending[~is_ready]
            distances = distances[~is_ready]
            max_leaves = 2 * max_leaves
