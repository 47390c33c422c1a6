"""A k-d tree (Bentley, 1975) that partitions feature space into cells with equal point counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF = -1


class KdTree(NamedTuple):
    """An array-backed k-d tree whose cells are identified by their leaf node index.

    Node ``i`` routes a point to ``left[i]`` if its coordinate on ``axis[i]`` is at most
    ``cut[i]``, and to the right child, ``left[i] + 1``, otherwise.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, cell_size: int) -> KdTree:
        """Bisect distinct points along their widest axis until no cell exceeds ``cell_size``."""
        nodes = [(0, 0.0, _LEAF)]
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= cell_size:
                continue
            axis, threshold = _choose_split_plane(node_points)
            is_left = node_points[:, axis] <= threshold
            nodes[node] = (axis, threshold, len(nodes))
            stack += [
                (len(nodes), node_points[is_left]),
                (len(nodes) + 1, node_points[~is_left]),
            ]
            nodes += [(0, 0.0, _LEAF)] * 2
        return cls(*map(np.array, zip(*nodes)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        while len(active_idx := np.flatnonzero(self.left[node_ids] != _LEAF)):
            parents = node_ids[active_idx]
            node_ids[active_idx] = self.left[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return node_ids

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell id with the indices of the points whose search radius overlaps it."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, offsets = stack.pop()
            if self.left[node] == _LEAF:
                yield node, indices
                continue
            axis = self.axis[node]
            signed_distance = points[indices, axis] - self.cut[node]
            for child, offset in enumerate(
                (signed_distance, -signed_distance), start=self.left[node]
            ):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(offsets[:, axis], offset)
                in_radius = np.linalg.norm(child_offsets, axis=1) <= radii[indices]
                if in_radius.any():
                    stack.append((child, indices[in_radius], child_offsets[in_radius]))


def _choose_split_plane(points: np.ndarray) -> tuple[int, float]:
    """Return a split axis and a threshold near its median that leaves both sides non-empty.

    Axes are ranked by interquartile range first, so that outliers do not determine the choice.
    """
    sorted_coords = np.sort(points, axis=0)
    q1_idx = len(points) // 4
    spreads = (
        sorted_coords[-1] - sorted_coords[0],
        sorted_coords[-1 - q1_idx] - sorted_coords[q1_idx],
    )
    axis = int(np.lexsort(spreads)[-1])
    values = sorted_coords[:, axis]
    split_candidates = np.flatnonzero(values[:-1] < values[1:])
    split_idx = split_candidates[
        np.abs(split_candidates - (len(values) - 1) / 2).argmin()
    ]
    midpoint = values[split_idx] / 2 + values[split_idx + 1] / 2
    return axis, midpoint if midpoint < values[split_idx + 1] else values[split_idx]
