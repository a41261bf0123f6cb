"""Reduce the pairs found by one task to a spanning forest with the same connected components."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "source bigint, target bigint"


class UnionFind:
    """Disjoint sets over a fixed-size array of 64-bit ids, addressed by index."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids = ids.view(np.int64)
        self._roots = np.arange(len(ids))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root id to the root (first id) of its set."""
        root_ids = self._ids[self._roots]
        non_root = root_ids != self._ids
        return pa.record_batch(
            {"source": self._ids[non_root], "target": root_ids[non_root]}
        )
