"""Flat array representation of trees for vectorized traversal of Arrow batches.

This is the only part of the model that runs in Python tasks. It imports only ``descent`` from the
package and is shipped with the tasks, so the package need not be installed on executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskgrove.forest import descent

# Approximate number of rows that stay in a core's CPU cache while all trees are traversed.
_BLOCK_ROWS = 10_000
# Above this many distinct splits, precomputing the split results gives no speedup.
MAX_DISTINCT_SPLITS = 4096


@dataclass(frozen=True)
class Trees:
    """Parallel arrays with one entry per node, ordered by tree and depth, with siblings adjacent.

    The right child is at ``left + 1``. A leaf is its own left child and has an infinite threshold,
    so further traversal steps are no-ops. ``questions`` (distinct splits) and ``routes`` (one
    routing table per tree) are used to traverse the upper levels; see ``descent``.
    """

    tree_no: np.ndarray
    node_no: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray
    questions: list[tuple]
    routes: list[tuple[descent.Levels, np.ndarray]]

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Trees:
        """Build the arrays from a node table, which must contain every node of each tree."""
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        is_leaf = columns["feature_index"] < 0

        def iter_node_keys(name: str) -> Iterator[tuple[int, int]]:
            node_ids = np.where(is_leaf, columns["node_no"], columns[name])
            return zip(columns["tree_no"].tolist(), node_ids.tolist())

        row_by_key = {key: row for row, key in enumerate(iter_node_keys("node_no"))}
        children = np.column_stack(
            [
                [row_by_key[key] for key in iter_node_keys(side)]
                for side in ("left_node", "right_node")
            ]
        )

        levels = [np.flatnonzero(columns["node_no"] == 0)]
        while not is_leaf[levels[-1]].all():
            levels.append(children[levels[-1][~is_leaf[levels[-1]]]].ravel())
        by_depth = np.concatenate(levels)
        by_tree = np.argsort(columns["tree_no"][by_depth], kind="stable")
        order = by_depth[by_tree]
        structure = {
            "depth": np.arange(len(levels), dtype=np.int32).repeat([*map(len, levels)])[
                by_tree
            ],
            "feature": np.where(is_leaf, 0, columns["feature_index"]).astype(np.intp)[
                order
            ],
            "threshold": np.where(is_leaf, np.inf, columns["threshold"])[order],
            "left": np.argsort(order)[children[order, 0]],
        }
        splits, routes = _compile_upper_levels(**structure)
        return cls(
            tree_no=columns["tree_no"][order],
            node_no=columns["node_no"][order],
            share=(columns["count_1"] / (columns["count_0"] + columns["count_1"]))[
                order
            ],
            questions=splits,
            routes=routes,
            **structure,
        )

    def leaves(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield one array per tree with the index of the leaf that each row reaches."""
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        values = values.astype(np.float64, copy=False)
        if np.isnan(values).any():
            raise ValueError("a row with a missing feature cannot be scored")
        row_offsets = np.arange(len(values)) * len(columns)
        decisions = descent.evaluate_splits(self.questions, values)
        heights = np.maximum.reduceat(self.depth, np.flatnonzero(self.depth == 0))
        for (levels, end_nodes), height in zip(self.routes, heights):
            node = end_nodes.take(
                descent.compute_path_codes(levels, decisions, len(values)), mode="wrap"
            )
            for _ in range(height - len(levels)):
                node = self._step(node, values, row_offsets)
            yield node

    def _step(
        self, node: np.ndarray, values: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Advance each row one level down from its current node."""
        # The indexes are always in range; "wrap" only avoids NumPy's slower bounds-checked path.
        split_values = values.take(
            self.feature.take(node, mode="wrap") + row_offsets, mode="wrap"
        )
        goes_right = split_values > self.threshold.take(node, mode="wrap")
        node = self.left.take(node, mode="wrap")
        node += goes_right
        return node

    def add_up(
        self, columns: Sequence[pa.Array], node_values: np.ndarray
    ) -> pa.ListArray:
        """Sum the ``node_values`` vectors of each row's leaves across all trees."""
        sums = np.zeros((len(columns[0]), node_values.shape[1]))
        for start in range(0, len(sums), _BLOCK_ROWS):
            block = sums[start : start + _BLOCK_ROWS]
            for leaf in self.leaves(
                [column.slice(start, _BLOCK_ROWS) for column in columns]
            ):
                block += node_values.take(leaf, axis=0, mode="wrap")
        offsets = np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (parents, children) index arrays top-down, left then right for each level."""
        is_internal = self.left != np.arange(len(self.left))
        for depth in range(self.depth.max()):
            parents = np.flatnonzero(is_internal & (self.depth == depth))
            yield parents, self.left[parents]
            yield parents, self.left[parents] + 1


def _compile_upper_levels(
    depth: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray
) -> tuple[list[tuple], list[tuple[descent.Levels, np.ndarray]]]:
    """Build the distinct splits (``Trees.questions``) and routing tables (``Trees.routes``)."""
    splits, split_ids = descent.get_distinct_splits(feature, threshold)
    roots = np.flatnonzero(depth == 0)
    if len(splits) > MAX_DISTINCT_SPLITS:
        return [], [
            descent.build_routing_table(root, 0, left, split_ids) for root in roots
        ]
    # Cap routing tables at eight paths per node so that sparse trees stay cheap to broadcast.
    max_heights = np.log2(8 * np.diff(roots, append=len(depth))).astype(int)
    heights = np.minimum(np.maximum.reduceat(depth, roots), max_heights)
    return splits, [
        descent.build_routing_table(*tree, left, split_ids)
        for tree in zip(roots, heights)
    ]
