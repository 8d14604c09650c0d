"""Tests for aggregating a block of rows into histograms for a tree's open nodes."""

import numpy as np
import pytest

from riskgrove.forest.histograms import OpenNodes, serialize_row, deserialize_rows

ROWS, FEATURES, BINS, SUBSET = 203, 5, 8, 2


class LookupCountingArray(np.ndarray):
    lookups = 0

    def take(self, *args, **kwargs):
        self.lookups += 1
        return np.asarray(self).take(*args, **kwargs)


def generate_full_tree(depth, rng):
    node_ids = np.arange(2 ** (depth + 1) - 1)
    is_open = node_ids >= 2**depth - 1
    open_node_ids = node_ids[is_open]
    return OpenNodes(
        feature=rng.integers(FEATURES, size=len(node_ids)),
        cut=np.where(is_open, 255, 2 * rng.integers(BINS, size=len(node_ids)) + 1),
        left=np.where(is_open, node_ids, 2 * node_ids + 1),
        nodes=open_node_ids,
        trees=np.zeros_like(open_node_ids),
        depths=np.full_like(open_node_ids, depth),
        subsets=rng.integers(FEATURES, size=(len(open_node_ids), SUBSET)),
        bins=BINS,
    )


@pytest.mark.parametrize(
    "depth, single_steps", [(0, 0), (1, 0), (9, 0), (10, 0), (12, 2)]
)
def test_builds_histograms_without_per_level_lookups(depth, single_steps):
    rng = np.random.default_rng(depth)
    tree = generate_full_tree(depth, rng)
    codes = 2 * rng.integers(BINS, size=(ROWS, FEATURES)) + rng.integers(
        2, size=(ROWS, 1)
    )
    weights = rng.poisson(1, (1, ROWS))

    expected = np.zeros((len(tree.nodes), SUBSET, 2 * BINS))
    for row, weight in zip(codes, weights[0]):
        node = 0
        for _ in range(depth):
            node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
        node_index = node - tree.nodes[0]
        expected[node_index, range(SUBSET), row[tree.subsets[node_index]]] += weight

    codes_spy = codes.astype(np.uint8).view(LookupCountingArray)
    ((_, counts),) = tree.count([(codes_spy, weights)])
    assert counts.reshape(expected.shape).tolist() == expected.tolist()
    assert codes_spy.lookups == SUBSET + single_steps


@pytest.mark.parametrize("largest", [5, 300, 2**40])
def test_array_deserialization_is_zero_copy(largest):
    batch = serialize_row(part=7, weights=np.array([[0, 1, 2], [3, 4, largest]]).T)
    ((part, weights),) = deserialize_rows([batch])
    assert (part, weights.tolist()) == (7, [[0, 3], [1, 4], [2, largest]])
    assert np.shares_memory(
        weights, np.frombuffer(batch["weights"].buffers()[-1], np.uint8)
    )
