"""Executor-side training logic: block serialization, histogram aggregation and split selection.

Each feature value is stored as a one-byte *code*, ``2 * bin + label``. Like ``trees``, this module
imports only ``descent`` from the package and is pickled by value for the executors.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskgrove.forest import descent


def serialize_row(**values: int | np.ndarray) -> pa.RecordBatch:
    """Build a one-row batch, serializing count or code arrays in their smallest dtype."""
    columns = {}
    for name, value in values.items():
        if isinstance(value, np.ndarray):
            buffer = io.BytesIO()
            np.save(
                buffer, value.astype(np.min_scalar_type(int(value.max())), order="C")
            )
            value = buffer.getvalue()
        columns[name] = [value]
    return pa.record_batch(columns)


def deserialize_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield the decoded values of each row written by ``serialize_row``."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield [_read_cell(column, row_index) for column in batch.columns]


def _read_cell(column: pa.Array, row_index: int) -> int | np.ndarray:
    """Read one value. Arrays are zero-copy views because every block is reread at each level."""
    if pa.types.is_integer(column.type):
        return column[row_index].as_py()
    binary_column = column.cast(pa.large_binary())
    _, offsets, data = binary_column.buffers()
    reader = pa.BufferReader(data)
    reader.seek(np.frombuffer(offsets, np.int64)[binary_column.offset + row_index])
    np.lib.format.read_magic(reader)
    shape, _, dtype = np.lib.format.read_array_header_1_0(reader)
    return np.ndarray(shape, dtype, data, reader.tell())


def merge_duplicate_rows(
    codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows by their codes and sum the weights, if that at least halves the block."""
    keys = codes.view(f"V{codes.shape[1]}").ravel()
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
    if 2 * len(group_starts) > len(codes):
        return codes, weights
    return codes[order[group_starts]], np.add.reduceat(
        weights[order], group_starts, dtype=np.uint32
    )


@dataclass(frozen=True)
class OpenNodes:
    """A partial forest and the ``nodes`` to split next, with their tree, depth and feature subset.

    Node ``t`` is the root of tree ``t``. A row is routed to ``left``, or to ``left + 1`` if its
    code exceeds ``cut``. A leaf is its own left child and has the maximum cut value.
    ``bins`` is the maximum number of bins per feature.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    nodes: np.ndarray
    trees: np.ndarray
    depths: np.ndarray
    subsets: np.ndarray
    bins: int

    def count(
        self, blocks: Iterable[Sequence[np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's histogram of row weights by open node, feature, bin and label."""
        splits, split_ids = descent.get_distinct_splits(self.feature, self.cut)
        evaluated_blocks = [
            (codes, weights, descent.evaluate_splits(splits, codes))
            for codes, weights in blocks
        ]
        for tree in np.unique(self.trees).tolist():
            yield tree, self._count_tree(tree, split_ids, evaluated_blocks)

    def _count_tree(
        self, tree: int, split_ids: np.ndarray, blocks: Sequence[tuple]
    ) -> np.ndarray:
        in_tree = self.trees == tree
        num_nodes = in_tree.sum()
        max_depth = self.depths[in_tree].max()
        levels, end_nodes = descent.build_routing_table(
            tree, max_depth, self.left, split_ids
        )
        # Rows that do not reach an open node are counted in an extra slot, which is dropped.
        node_slots = np.full(len(self.left), num_nodes)
        node_slots[self.nodes[in_tree]] = np.arange(num_nodes)
        subsets = np.pad(self.subsets[in_tree], ((0, 1), (0, 0))).T.copy()
        counts = np.zeros((len(subsets), (num_nodes + 1) * 2 * self.bins))
        for codes, weights, split_results in blocks:
            in_bag_rows = np.flatnonzero(weights[tree] > 0)
            row_weights = weights[tree].take(in_bag_rows, mode="wrap").astype(float)
            paths = descent.compute_path_codes(levels, split_results, len(codes)).take(
                in_bag_rows, mode="wrap"
            )
            row_offsets = in_bag_rows * codes.shape[1]
            if max_depth == len(levels):
                row_slots = node_slots[end_nodes].take(paths, mode="wrap")
            else:
                row_slots = node_slots[
                    self._walk(
                        end_nodes[paths], max_depth - len(levels), codes, row_offsets
                    )
                ]
            slot_offsets = row_slots * (2 * self.bins)
            for features, histogram in zip(subsets, counts):
                index = features.take(row_slots, mode="wrap")
                index += row_offsets
                np.add(slot_offsets, codes.take(index, mode="wrap"), out=index)
                histogram += np.bincount(index, row_weights, len(histogram))
        return counts.reshape(len(subsets), num_nodes + 1, self.bins, 2)[
            :, :num_nodes
        ].swapaxes(0, 1)

    def _walk(
        self,
        node: np.ndarray,
        num_levels: int,
        codes: np.ndarray,
        row_offsets: np.ndarray,
    ) -> np.ndarray:
        """Route each row ``num_levels`` levels down from its current node."""
        for _ in range(num_levels):
            feature_codes = codes.take(
                self.feature.take(node, mode="wrap") + row_offsets, mode="wrap"
            )
            goes_right = feature_codes > self.cut.take(node, mode="wrap")
            node = self.left.take(node, mode="wrap")
            node += goes_right
        return node

    def best_splits(self, tree: int, counts: np.ndarray) -> pa.RecordBatch:
        """Return the first split with the highest Gini gain for each open node in the tree."""
        in_tree = self.trees == tree
        left = counts.cumsum(axis=2).reshape(len(counts), -1, 2).transpose(2, 0, 1)
        total = left[:, :, -1:]
        weight = total.sum(axis=0)
        gain = (
            _compute_weighted_impurity(total, weight)
            - _compute_weighted_impurity(left, weight)
            - _compute_weighted_impurity(total - left, weight)
        )
        node_index = np.arange(len(counts))
        best_index = gain.argmax(axis=1)
        return pa.record_batch(
            {
                "place": np.flatnonzero(in_tree),
                "gain": gain[node_index, best_index],
                "feature": self.subsets[in_tree][node_index, best_index // self.bins],
                "bin": best_index % self.bins,
                **{f"count_{c}": total[c, :, 0] for c in (0, 1)},
                **{f"left_{c}": left[c, node_index, best_index] for c in (0, 1)},
            }
        )


def _compute_weighted_impurity(
    counts: np.ndarray, node_weight: np.ndarray
) -> np.ndarray:
    """Return the Gini impurity of ``counts``, scaled by their fraction of the node's weight."""
    weight = counts[0] + counts[1]
    neg_rate, pos_rate = counts / np.maximum(weight, 1)
    return (
        weight
        / np.maximum(node_weight, 1)
        * (1 - neg_rate * neg_rate - pos_rate * pos_rate)
    )
