"""Tests for tree traversal over Arrow batches, covering different tree shapes."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskgrove.forest.trees import Trees

NUM_FEATURES = 3
FEW_LIMITS = np.arange(8.0)
MANY_LIMITS = np.arange(0, 8, 0.001)


def generate_nodes(heights, thresholds, split_probability=1.0):
    rng, nodes = np.random.default_rng(1), {}

    def build_subtree(tree_no, node_no, height, is_leftmost):
        is_split = height and (is_leftmost or rng.random() < split_probability)
        nodes[tree_no, node_no] = {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature_index": int(rng.integers(NUM_FEATURES)) if is_split else -1,
            "threshold": float(rng.choice(thresholds)),
            "left_node": 2 * node_no + 1 if is_split else -1,
            "right_node": 2 * node_no + 2 if is_split else -1,
            "count_0": 1,
            "count_1": 1,
        }
        if is_split:
            build_subtree(tree_no, 2 * node_no + 1, height - 1, is_leftmost)
            build_subtree(tree_no, 2 * node_no + 2, height - 1, False)

    for tree_no, height in enumerate(heights):
        build_subtree(tree_no, 0, height, True)
    return nodes


def build_trees(nodes):
    return Trees.from_nodes(pa.Table.from_pylist(list(nodes.values())))


def assert_leaves_match_reference(trees, nodes, row_count=203):
    def find_leaf(tree_no, row):
        node = nodes[tree_no, 0]
        while node["feature_index"] >= 0:
            child_key = (
                "left_node"
                if row[node["feature_index"]] <= node["threshold"]
                else "right_node"
            )
            node = nodes[tree_no, node[child_key]]
        return node["node_no"]

    rows = np.random.default_rng(2).choice(
        [*FEW_LIMITS, -np.inf, np.inf], (row_count, NUM_FEATURES)
    )
    actual = [
        trees.node_no[leaf_indices].tolist()
        for leaf_indices in trees.leaves([*map(pa.array, rows.T)])
    ]
    assert actual == [
        [find_leaf(tree_no, row) for row in rows]
        for tree_no, node_no in nodes
        if node_no == 0
    ]


def test_trees_up_to_depth_ten_skip_per_row_threshold_lookup():
    nodes = generate_nodes([0, 1, 4, 10], FEW_LIMITS)
    assert_leaves_match_reference(replace(build_trees(nodes), threshold=None), nodes)


@pytest.mark.parametrize("row_count", [0, 1, 203])
@pytest.mark.parametrize(
    "heights, limits, split_share",
    [
        ([13, 0, 9], FEW_LIMITS, 0.8),
        ([30, 2], FEW_LIMITS, 0),
        ([13, 0], MANY_LIMITS, 1),
    ],
)
def test_deep_skewed_and_unbinned_trees_match_reference(
    heights, limits, split_share, row_count
):
    nodes = generate_nodes(heights, limits, split_share)
    assert_leaves_match_reference(build_trees(nodes), nodes, row_count)
