"""Train all trees of a forest together, with one Spark job per level.

Rows are binned once and cached in blocks, using one byte per feature and one per tree. In each
job, tasks aggregate their blocks into histograms for the open nodes, which are then shuffled by
tree and summed. Only the best split for each node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from riskgrove.forest import descent, draws, histograms
from riskgrove.forest.histograms import (
    OpenNodes,
    serialize_row,
    deserialize_rows,
    merge_duplicate_rows,
)
from riskgrove.sources.scratch import materialize

cloudpickle.register_pickle_by_value(descent)
cloudpickle.register_pickle_by_value(histograms)

BINS = 32
# As in MLlib, bin edges are quantiles of a sample of about this size. Histograms use all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
# A level whose histograms exceed this many bins (256 MB of counts) is split across several jobs.
MAX_BINS_PER_JOB = 1 << 24
# A task keeps its blocks in memory (about 7 MB each for 100 trees) and emits a combined histogram.
MAX_BLOCKS_PER_TASK = 16

_NO_SPLIT_BIN = 255

Batches = Iterator[pa.RecordBatch]


def sample_bootstrap_weights(
    dfs: Sequence[DataFrame], num_trees: int, seed: int
) -> DataFrame:
    """Sample each tree's bootstrap weight for every row position in each partition.

    Weights do not depend on row contents, so one sample can be reused for all input DataFrames.
    """
    counts = (df.groupBy(spark_partition_id().alias("part")).count() for df in dfs)
    sizes_df = reduce(DataFrame.unionByName, counts)
    max_partition_id, max_rows = sizes_df.agg(F.max("part"), F.max("count")).first()

    def pack_weights(batches: Batches) -> Batches:
        chunks = [
            batch["counts"].flatten().cast(pa.uint8()).to_numpy() for batch in batches
        ]
        weights = np.concatenate(chunks)[: max_rows * num_trees]
        yield serialize_row(
            part=TaskContext.get().partitionId(), weights=weights.reshape(max_rows, -1)
        )

    samples_df = draws.bootstrap_samples(
        sizes_df.sparkSession, max_partition_id + 1, max_rows * num_trees, seed
    )
    return materialize(
        samples_df.mapInArrow(pack_weights, "part bigint, weights binary")
    )


def grow_nodes(
    df: DataFrame,
    row_count: int,
    weights: DataFrame,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> DataFrame:
    """Train a forest and return its node table. ``df`` holds the features, then a 0/1 label."""
    spark = df.sparkSession
    thresholds = _compute_thresholds(df, row_count, seed)
    num_bins = np.array([len(edges) + 1 for edges in thresholds])
    subset_size = (
        len(thresholds) if num_trees == 1 else math.ceil(math.sqrt(len(thresholds)))
    )
    builder = _ForestBuilder(num_trees, max_depth)
    pending = np.arange(num_trees)[::-1]
    draw_offset = 0
    num_tasks = _get_task_count(weights)
    blocks = _build_blocks(df, thresholds, weights, num_tasks).persist()
    try:
        while len(pending):
            subsets = draws.sample_feature_subsets(
                seed, draw_offset, len(pending), len(thresholds), subset_size
            )
            fits_in_job = num_bins[subsets].sum(axis=1).cumsum() <= MAX_BINS_PER_JOB
            nodes, pending = np.split(pending, [max(1, fits_in_job.sum())])
            # The first deferred node also consumes a random draw, which is discarded.
            draw_offset += len(nodes) + bool(len(pending))
            open_nodes = builder.open_nodes(
                nodes, subsets[: len(nodes)], num_bins.max()
            )
            children = builder.split(
                nodes, _find_best_splits(blocks, open_nodes, num_tasks)
            )
            tree_order = draws.get_tree_queue_order(
                spark, np.unique(builder.tree[nodes]).tolist()
            )
            pending = np.concatenate(
                [builder.in_turn(children, tree_order)[::-1], pending]
            )
    finally:
        blocks.unpersist()
    return materialize(
        spark.createDataFrame(builder.node_table(thresholds)).coalesce(1)
    )


def _compute_thresholds(df: DataFrame, row_count: int, seed: int) -> list[np.ndarray]:
    fraction = min(1.0, THRESHOLD_SAMPLE_ROWS / row_count)
    *features, _ = draws.sample_for_thresholds(df, fraction, seed).toArrow().columns
    num_bins = min(BINS, row_count)
    return [
        _compute_bin_edges(values.to_numpy(), fraction * row_count, num_bins)
        for values in features
    ]


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoint edges for quantile bins, padding an undersized sample with zeros."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(nonzero, return_counts=True)
    num_zeros = expected_size - len(nonzero)
    if num_zeros > np.finfo(float).eps * len(nonzero) * 100:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = expected_size / num_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _get_task_count(weights: DataFrame) -> int:
    num_blocks = weights.count()
    num_cores = weights.sparkSession.sparkContext.defaultParallelism
    return min(
        num_blocks,
        num_cores * math.ceil(num_blocks / (num_cores * MAX_BLOCKS_PER_TASK)),
    )


def _build_blocks(
    df: DataFrame, thresholds: Sequence[np.ndarray], weights: DataFrame, num_tasks: int
) -> DataFrame:
    """Build one block per partition, with ``codes`` indexed by row and ``weights`` by tree."""

    def encode_partition(batches: Batches) -> Batches:
        codes = []
        for batch in batches:
            *features, label = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            if np.isnan(features).any() or not np.isin(label, (0, 1)).all():
                raise ValueError(
                    "a forest learns only from complete rows with a label of 0 or 1"
                )
            bins = np.column_stack([*map(np.searchsorted, thresholds, features)])
            codes.append((2 * bins + label[:, None]).astype(np.uint8))
        if codes:
            yield serialize_row(
                part=TaskContext.get().partitionId(), codes=np.concatenate(codes)
            )

    def attach_weights(batches: Batches) -> Batches:
        for _, codes, block_weights in deserialize_rows(batches):
            codes, block_weights = merge_duplicate_rows(
                codes, block_weights[: len(codes)]
            )
            yield serialize_row(codes=codes, weights=block_weights.T)

    return (
        df.mapInArrow(encode_partition, "part bigint, codes binary")
        .join(weights.hint("merge"), "part")
        .repartitionById(num_tasks, col("part").cast("int"))
        .mapInArrow(attach_weights, "codes binary, weights binary")
    )


def _find_best_splits(
    blocks: DataFrame, open_nodes: OpenNodes, num_tasks: int
) -> dict[str, np.ndarray]:
    """Compute ``OpenNodes.best_splits`` over all blocks and return its columns in node order."""
    nodes_broadcast = blocks.sparkSession.sparkContext.broadcast(vars(open_nodes))

    def build_histograms(batches: Batches) -> Batches:
        for tree, counts in OpenNodes(**nodes_broadcast.value).count(
            deserialize_rows(batches)
        ):
            yield serialize_row(tree_no=tree, counts=counts)

    def select_splits(batches: Batches) -> Batches:
        nodes = OpenNodes(**nodes_broadcast.value)
        counts_by_tree = {}
        for tree, counts in deserialize_rows(batches):
            counts_by_tree[tree] = counts_by_tree.get(tree, 0) + counts.astype(np.int64)
        for tree, counts in counts_by_tree.items():
            yield nodes.best_splits(tree, counts)

    schema = (
        "place bigint, gain double, feature bigint, bin bigint, "
        "count_0 bigint, count_1 bigint, left_0 bigint, left_1 bigint"
    )
    splits = (
        blocks.mapInArrow(build_histograms, "tree_no bigint, counts binary")
        .repartitionById(num_tasks, col("tree_no").cast("int"))
        .mapInArrow(select_splits, schema)
        .toArrow()
        .sort_by("place")
    )
    nodes_broadcast.destroy()
    return {name: splits[name].to_numpy() for name in splits.column_names}


class _ForestBuilder:
    """Node arrays for a forest in training, in creation order and linked as in ``OpenNodes``."""

    def __init__(self, num_trees: int, max_depth: int):
        self.max_depth = max_depth
        self.tree = np.arange(num_trees)
        self.left = np.arange(num_trees)
        self.depth, self.feature = np.zeros((2, num_trees), np.intp)
        self.cut = np.full(num_trees, _NO_SPLIT_BIN, np.uint8)
        self.counts = np.zeros((num_trees, 2), np.int64)

    def open_nodes(
        self, nodes: np.ndarray, subsets: np.ndarray, max_bins: int
    ) -> OpenNodes:
        trees = self.tree[nodes]
        depths = self.depth[nodes]
        return OpenNodes(
            self.feature, self.cut, self.left, nodes, trees, depths, subsets, max_bins
        )

    def split(self, nodes: np.ndarray, splits: dict[str, np.ndarray]) -> np.ndarray:
        """Split the nodes with positive gain and return the children eligible for splitting."""
        self.counts[nodes] = np.column_stack([splits["count_0"], splits["count_1"]])
        should_split = (splits["gain"] > 0) & (self.depth[nodes] < self.max_depth)
        parents = nodes[should_split]
        children = len(self.tree) + np.arange(2 * len(parents))
        self.feature[parents] = splits["feature"][should_split]
        self.cut[parents] = 2 * splits["bin"][should_split] + 1
        self.left[parents] = children[::2]

        left_counts = np.column_stack([splits["left_0"], splits["left_1"]])[
            should_split
        ]
        child_counts = np.hstack(
            [left_counts, self.counts[parents] - left_counts]
        ).reshape(-1, 2)
        self.counts = np.vstack([self.counts, child_counts])
        self.tree = np.append(self.tree, self.tree[parents].repeat(2))
        self.depth = np.append(self.depth, self.depth[parents].repeat(2) + 1)
        self.feature = np.append(self.feature, np.zeros_like(children))
        self.cut = np.append(self.cut, np.full(len(children), _NO_SPLIT_BIN, np.uint8))
        self.left = np.append(self.left, children)
        return children[
            child_counts.all(axis=1) & (self.depth[children] < self.max_depth)
        ]

    def in_turn(self, nodes: np.ndarray, tree_order: Sequence[int]) -> np.ndarray:
        tree_ids = self.tree[nodes]
        return np.concatenate([nodes[tree_ids == tree] for tree in tree_order])

    def node_table(self, thresholds: Sequence[np.ndarray]) -> pa.Table:
        """Prune sibling leaves that predict the same class and number each tree in preorder."""
        is_split = self.cut < _NO_SPLIT_BIN
        levels = [
            np.flatnonzero(is_split & (self.depth == d)) for d in range(self.max_depth)
        ]
        predicted = self.counts.argmax(axis=1)
        subtree_size = np.ones_like(self.tree)
        for parents in reversed(levels):
            left = self.left[parents]
            num_descendants = subtree_size[left] + subtree_size[left + 1]
            should_prune = (num_descendants == 2) & (
                predicted[left] == predicted[left + 1]
            )
            subtree_size[parents] = np.where(should_prune, 1, num_descendants + 1)

        node_no = np.where(self.depth == 0, 0, -1)
        left_no, right_no = np.full((2, len(node_no)), -1)
        for parents in levels:
            parents = parents[subtree_size[parents] > 1]
            left = self.left[parents]
            node_no[left] = left_no[parents] = node_no[parents] + 1
            node_no[left + 1] = right_no[parents] = node_no[left] + subtree_size[left]

        threshold = np.zeros(len(node_no))
        for feature, edges in enumerate(thresholds):
            uses_feature = (subtree_size > 1) & (self.feature == feature)
            threshold[uses_feature] = edges[self.cut[uses_feature] // 2]
        columns = {
            "tree_no": self.tree,
            "node_no": node_no,
            "feature_index": np.where(subtree_size > 1, self.feature, -1).astype(
                np.int32
            ),
            "threshold": threshold,
            "left_node": left_no,
            "right_node": right_no,
            **{f"count_{c}": self.counts[:, c] for c in (0, 1)},
        }
        reachable_nodes = pa.table(columns).filter(node_no >= 0)
        return reachable_nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
