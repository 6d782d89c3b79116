"""An R-tree self-join over the count vectors of sets, pruned by an upper bound on set overlap.

Coordinate ``g`` of a set's point is the number of its tokens that hash to group ``g``. Two sets share at most the
smaller count in each group, so the sum of element-wise minima bounds their overlap. The same sum over the upper
corners of two bounding boxes bounds the overlap of any pair of points in them, which prunes whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 8
_COORDINATE_BATCH_SIZE = 1 << 21
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level, storing each node's upper bounding-box corner and the range of set sizes in its subtree.

    The overlap bound does not need lower corners. ``sides`` is a bitmask of the join sides present in the subtree.
    """

    upper: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray
    sides: np.ndarray

    def parents(self) -> _TreeLevel:
        child_offsets = np.arange(0, len(self.upper), FANOUT)
        return _TreeLevel(
            np.maximum.reduceat(self.upper, child_offsets),
            np.minimum.reduceat(self.least_size, child_offsets),
            np.maximum.reduceat(self.greatest_size, child_offsets),
            np.bitwise_or.reduceat(self.sides, child_offsets),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        max_overlap = np.minimum(self.upper[left], self.upper[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.greatest_size[left], self.greatest_size[right])
        )
        return meets_jaccard_threshold(
            max_overlap, self.least_size[left] + self.least_size[right], threshold
        )


class PackedRTree:
    """A packed R-tree: the children of node ``i`` are the ``FANOUT`` nodes starting at ``i * FANOUT`` one level down.

    If the ``is_left`` mask is given, only pairs of one left point and one right point are returned.
    """

    def __init__(self, points: np.ndarray, is_left: np.ndarray | None = None):
        sizes = points.sum(axis=1, dtype=np.int64)
        points = points.astype(np.min_scalar_type(points.max()))
        sides = (
            np.full(len(points), _BOTH)
            if is_left is None
            else np.where(is_left, _LEFT, _RIGHT)
        )
        # Make the join side the widest axis so that it is split first and few subtrees contain both sides.
        axes = np.column_stack([points, sizes, sides * (sizes.max() + 1)])
        self._order = _bulk_load_order(axes, np.argsort(sizes, kind="stable"))
        self._levels = [
            _TreeLevel(
                points[self._order],
                sizes[self._order],
                sizes[self._order],
                sides[self._order],
            )
        ]
        while len(self._levels[-1].upper) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the point pairs that the overlap bound does not prune, emitting each pair once."""
        root = np.zeros(1, np.int64)
        return self._descend(len(self._levels) - 1, root, root, threshold)

    def _descend(
        self,
        height: int,
        left_parents: np.ndarray,
        right_parents: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        level = self._levels[height]
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        batch_size = max(
            1, _COORDINATE_BATCH_SIZE // (FANOUT**2 * level.upper.shape[1])
        )
        for start in range(0, len(left_parents), batch_size):
            left = (
                left_parents[start : start + batch_size, None] * FANOUT + left_child
            ).ravel()
            right = (
                right_parents[start : start + batch_size, None] * FANOUT + right_child
            ).ravel()
            is_valid = (right < len(level.upper)) & (
                left <= right if height else left < right
            )
            left, right = left[is_valid], right[is_valid]
            has_both_sides = level.sides[left] | level.sides[right] == _BOTH
            left = left[has_both_sides]
            right = right[has_both_sides]
            is_candidate = level.may_link(left, right, threshold)
            if height:
                yield from self._descend(
                    height - 1, left[is_candidate], right[is_candidate], threshold
                )
            elif is_candidate.any():
                yield self._order[left[is_candidate]], self._order[right[is_candidate]]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading: sort along the widest axis, split into full subtrees and recurse."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    parts = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_bulk_load_order(points, part) for part in parts])
