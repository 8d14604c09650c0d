"""Vectorized traversal of the top levels of many trees, using bitmasks with one bit per row.

The trees of a forest share a small set of split conditions, so each is evaluated once per batch.
A node then partitions its rows with two bitwise operations and no per-row lookups.
This module imports nothing else from the package and is shipped with the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The node count can double at each level. Beyond this depth, per-row traversal is cheaper.
MAX_LEVELS = 10

# For each level: the positions of its internal nodes and their split ids.
Levels = list[tuple[np.ndarray, np.ndarray]]


def get_distinct_splits(
    feature: np.ndarray, threshold: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Return the distinct (feature, threshold) pairs and each node's index into that list."""
    thresholds, rank = np.unique(threshold, return_inverse=True)
    keys, split_ids = np.unique(feature * len(thresholds) + rank, return_inverse=True)
    return (
        list(
            zip(
                (keys // len(thresholds)).tolist(),
                thresholds[keys % len(thresholds)].tolist(),
            )
        ),
        split_ids,
    )


def evaluate_splits(questions: Sequence[tuple], values: np.ndarray) -> np.ndarray:
    """Return a packed bitmask per split, marking rows whose feature exceeds the threshold."""
    columns = np.ascontiguousarray(values.T)
    split_masks = np.empty((len(questions), (len(values) + 7) // 8), np.uint8)
    for mask, (feature, threshold) in zip(split_masks, questions):
        mask[:] = np.packbits(columns[feature] > threshold)
    return split_masks


def build_routing_table(
    root: int, height: int, left: np.ndarray, split_ids: np.ndarray
) -> tuple[Levels, np.ndarray]:
    """Return a tree's top levels (at most ``height``) and the end node for each path code.

    A right child is stored directly after its ``left`` sibling, and a leaf is its own left child.
    """
    levels = []
    nodes = np.array([root])
    end_nodes = np.array([root])
    for _ in range(min(height, MAX_LEVELS)):
        internal_idx = np.flatnonzero(left[nodes] != nodes)
        parents = nodes[internal_idx]
        levels.append((internal_idx, split_ids[parents]))
        nodes = np.concatenate([left[parents], left[parents] + 1])
        left_children = left[end_nodes]
        end_nodes = np.column_stack(
            [left_children, left_children + (left_children != end_nodes)]
        ).ravel()
    return levels, end_nodes


def compute_path_codes(
    levels: Levels, split_masks: np.ndarray, row_count: int
) -> np.ndarray:
    """Encode each row's path in binary, most significant bit first, with 1 for a right branch."""
    path_codes = np.zeros(row_count, np.uint16)
    node_masks = np.full((1, split_masks.shape[1]), 255, np.uint8)
    for internal_idx, split_ids in levels:
        left, right = child_masks = np.empty(
            (2, len(internal_idx), split_masks.shape[1]), np.uint8
        )
        node_masks.take(internal_idx, axis=0, out=left, mode="wrap")
        split_masks.take(split_ids, axis=0, out=right, mode="wrap")
        right &= left
        left ^= right
        node_masks = child_masks.reshape(2 * len(internal_idx), split_masks.shape[1])
        path_codes += path_codes
        path_codes += np.unpackbits(np.bitwise_or.reduce(right), count=row_count)
    return path_codes
