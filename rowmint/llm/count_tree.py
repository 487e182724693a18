"""An R-tree over count vectors that finds candidate pairs for set similarity search (Zhang et al., 2017).

Each set's tokens are hashed into a few buckets, and the set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box is the
element-wise maximum of the points below it, so the same sum against that corner bounds the overlap with all of them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8

_PROBE_BATCH_SIZE = 128


class Points(NamedTuple):
    """Sets as count vectors, or bounding boxes holding the optimistic bound of each field over their sets.

    `counts` has one row per set. `size` is the set's token count, including unshared tokens omitted from `counts`.
    `reach` is an additional upper bound on its overlap. A set is only paired with sets of lower `rank`.
    """

    counts: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    rank: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Points":
        """Return the points at the given row indices."""
        return Points(*(field[rows] for field in self))


class PackedRTree:
    """A packed R-tree, bulk-loaded top-down by partitioning along the axis with the largest range."""

    def __init__(self, points: Points) -> None:
        self._rows = _packing_order(
            np.column_stack([points.counts, points.size]), np.arange(len(points.size))
        )
        self._levels = [points.take(self._rows)]
        while len(self._levels[0].size) > FANOUT:
            self._levels.insert(0, _bounding_boxes(self._levels[0]))

    def search(
        self, probes: Points, threshold_percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all candidate pairs whose Jaccard similarity may reach `threshold_percent`.

        Results are bounded-size batches of (probe rows, point rows, similarity upper bounds). All pairs for a given
        probe are in the same batch.
        """
        for start in range(0, len(probes.size), _PROBE_BATCH_SIZE):
            probe_rows = np.arange(
                start, min(start + _PROBE_BATCH_SIZE, len(probes.size))
            )
            nodes = np.zeros_like(probe_rows)
            for level in self._levels:
                children = nodes[:, None] * FANOUT + np.arange(FANOUT)
                parents, slots = np.nonzero(children < len(level.size))
                probe_rows = probe_rows[parents]
                nodes = children[parents, slots]
                has_lower_rank = level.rank[nodes] < probes.rank[probe_rows]
                probe_rows = probe_rows[has_lower_rank]
                nodes = nodes[has_lower_rank]

                overlap = np.minimum(
                    probes.counts[probe_rows], level.counts[nodes]
                ).sum(axis=1)
                overlap = np.minimum(
                    overlap, np.minimum(probes.reach[probe_rows], level.reach[nodes])
                )
                union = probes.size[probe_rows] + np.maximum(
                    level.size[nodes] - overlap, 0
                )
                is_candidate = 100 * overlap >= threshold_percent * union
                probe_rows = probe_rows[is_candidate]
                nodes = nodes[is_candidate]
            yield probe_rows, self._rows[nodes], overlap[is_candidate] / union[
                is_candidate
            ]


def _packing_order(coordinates: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if len(rows) <= FANOUT:
        return rows
    axis = np.ptp(coordinates[rows], axis=0).argmax()
    rows = rows[np.argsort(coordinates[rows, axis], kind="stable")]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(rows):
        subtree_size *= FANOUT
    return np.concatenate(
        [
            _packing_order(coordinates, rows[start : start + subtree_size])
            for start in range(0, len(rows), subtree_size)
        ]
    )


def _bounding_boxes(children: Points) -> Points:
    starts = np.arange(0, len(children.size), FANOUT)
    reducers = Points(
        counts=np.maximum, size=np.minimum, reach=np.maximum, rank=np.minimum
    )
    return Points(
        *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, children))
    )
