"""A kd-tree for low-dimensional points, with incremental nearest-neighbour search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class _Node:
    """A bounding box and the slice of points inside it. Leaves have an id; internal nodes have two children."""

    low: np.ndarray
    high: np.ndarray
    points: slice
    halves: tuple["_Node", ...] = ()
    leaf: int = -1

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        return np.square(
            np.maximum(np.maximum(self.low - points, points - self.high), 0)
        ).sum(axis=-1)


class KdTree:
    """A kd-tree built by splitting each node at the median of its widest axis.

    Splitting stops when a node has at most `leaf_size` points or all its points are identical.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._points = points.copy()
        self._order = np.arange(len(points))
        self._leaf_size = leaf_size
        self.leaf_sizes: list[int] = []
        unbounded = np.full(points.shape[1], np.inf)
        self._root = self._grow(_Node(-unbounded, unbounded, slice(0, len(points))))

    def forget_points(self) -> None:
        """Release the stored points. The bounding boxes are enough to route new points to leaves."""
        self._points = self._order = None

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf within any point's search radius, with the indices of those points."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            indices = indices[
                node.squared_gaps(points[indices]) <= squared_radii[indices]
            ]
            if len(indices):
                stack += [(child, indices) for child in node.halves]
                if not node.halves:
                    yield node.leaf, indices

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(len(points), np.int32)
        for leaf_id, indices in self.leaves_within(points, np.zeros(len(points))):
            leaf_ids[indices] = leaf_id
        return leaf_ids

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points in batches, nearest first.

        Leaves are visited best-first (Hjaltason and Samet, 1999), doubling the number visited each round.
        A point is yielded once no unvisited node is closer, so stopping early avoids scanning distant leaves.
        """
        heap = [(0.0, 0, self._root)]
        indices, distances, step = [], [], 1
        while heap:
            for _ in range(step):
                if leaf := self._pop_leaf(heap, query):
                    indices.append(self._order[leaf.points])
                    distances.append(
                        np.square(self._points[leaf.points] - query).sum(axis=1)
                    )
            indices = np.concatenate(indices)
            distances = np.concatenate(distances)
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            emit_order = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for start in range(0, len(emit_order), self._leaf_size):
                batch = emit_order[start : start + self._leaf_size]
                yield indices[batch], distances[batch]
            indices = [indices[~is_ready]]
            distances = [distances[~is_ready]]
            step = 2 * step

    @staticmethod
    def _pop_leaf(heap: list, query: np.ndarray) -> _Node | None:
        while heap:
            node = heapq.heappop(heap)[2]
            if not node.halves:
                return node
            for child in node.halves:
                heapq.heappush(
                    heap, (child.squared_gaps(query), child.points.start, child)
                )
        return None

    def _grow(self, node: _Node) -> _Node:
        points = self._points[node.points]
        if (
            len(points) <= self._leaf_size
            or not (spreads := np.ptp(points, axis=0)).any()
        ):
            node.leaf = len(self.leaf_sizes)
            self.leaf_sizes.append(len(points))
            return node
        axis = spreads.argmax()
        order = np.argsort(points[:, axis], kind="stable")
        self._points[node.points], self._order[node.points] = (
            points[order],
            self._order[node.points][order],
        )
        values = self._points[node.points, axis]
        split_candidates = np.flatnonzero(np.diff(values)) + 1
        split_idx = int(
            split_candidates[np.abs(split_candidates - len(values) / 2).argmin()]
        )
        left_high = node.high.copy()
        right_low = node.low.copy()
        middle = node.points.start + split_idx
        left_high[axis] = right_low[axis] = (
            values[split_idx - 1] + values[split_idx]
        ) / 2
        node.halves = (
            self._grow(_Node(node.low, left_high, slice(node.points.start, middle))),
            self._grow(_Node(right_low, node.high, slice(middle, node.points.stop))),
        )
        return node
