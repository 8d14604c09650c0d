"""A random forest model stored as a node table, with batch and streaming scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when, zip_with

from riskgrove.forest import descent
from riskgrove.forest import trees as trees_module
from riskgrove.forest.trees import Trees
from riskgrove.functions.risk import risk_class, snap_to_threshold
from riskgrove.sources.scratch import materialize

cloudpickle.register_pickle_by_value(descent)
cloudpickle.register_pickle_by_value(trees_module)

# Maximum number of nodes broadcast at once (160 MB at about 75 bytes per node).
MAX_BROADCAST_NODES = 1 << 21
# Approximate size of a node in doubles, used to budget memory for extra per-node values.
_DOUBLES_PER_NODE = 8

NodeValues = Callable[[Trees], np.ndarray]


@dataclass(frozen=True)
class Forest:
    """A random forest whose ``nodes`` follow the ``forest_nodes`` schema, without ``model_id``.

    A row goes left if its feature value is at most the node's threshold. A node's ``share`` is its
    weighted positive rate in training, and a row's probability is the mean positive rate of the
    leaves it reaches. Rows must have no missing feature values.

    Trees are broadcast to avoid shuffling the rows. A forest that exceeds ``MAX_BROADCAST_NODES``
    is applied in multiple passes, one group of trees at a time. Groups are smaller when
    ``values_per_node`` extra values are broadcast with each node.
    """

    feature_names: Sequence[str]
    num_trees: int
    max_depth: int
    nodes: DataFrame
    model_id: int | None = None
    values_per_node: int = 0

    @property
    def node_count(self) -> int:
        return sum(self._tree_sizes)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, ``predicted`` and summed class probabilities ``raw_0``/``raw_1``."""
        raw_score = col("_sums")[0]
        probability = snap_to_threshold(raw_score / self.num_trees)
        scores = {
            "raw_0": self.num_trees - raw_score,
            "raw_1": raw_score,
            "probability": probability,
            "predicted": risk_class(probability),
        }
        return self.add_up_leaves(rows, "_sums").withColumns(scores).drop("_sums")

    def with_probability(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add only the probability column. Set ``name`` to avoid collisions between models."""
        summed_df = self.add_up_leaves(rows, name)
        return summed_df.withColumn(
            name, snap_to_threshold(col(name)[0] / self.num_trees)
        )

    def add_up_leaves(
        self,
        rows: DataFrame,
        name: str,
        node_values_fn: NodeValues | None = None,
        width: int = 0,
    ) -> DataFrame:
        """Add an array column that sums per-node vectors over the leaves each row reaches.

        ``node_values_fn`` builds the vectors, of length ``width``; defaults to the positive rate.
        """
        if (
            width > self.values_per_node
            and self.node_count > _get_broadcast_node_limit(width)
        ):
            return replace(self, values_per_node=width).add_up_leaves(
                rows, name, node_values_fn
            )
        for pass_index, (trees, trees_broadcast) in enumerate(self._groups()):
            values_broadcast = (
                self._broadcast(node_values_fn(trees)) if node_values_fn else None
            )
            sums = _sum_leaf_values(
                trees_broadcast, values_broadcast, self.feature_names
            )
            rows = rows.withColumn(
                name, zip_with(name, sums, lambda a, b: a + b) if pass_index else sums
            )
            rows = self._end_pass(rows, trees_broadcast, values_broadcast)
        return rows

    def count_leaves(self, rows: DataFrame, label: str) -> DataFrame:
        """Return ``record_count`` and ``positives`` for each leaf reached by at least one row."""
        input_df = rows.select(
            *self.feature_names, (col(label) == 1).alias("_is_positive")
        )
        schema = "tree_no bigint, node_no bigint, record_count bigint, positives bigint"
        partial_counts = [
            self._end_pass(
                input_df.mapInArrow(_make_leaf_counter(broadcast), schema), broadcast
            )
            for _, broadcast in self._groups()
        ]
        return (
            reduce(DataFrame.unionByName, partial_counts)
            .groupBy("tree_no", "node_no")
            .agg(
                F.sum("record_count").alias("record_count"),
                F.sum("positives").alias("positives"),
            )
        )

    def nodes_with_depth(self) -> DataFrame:
        """Return the nodes with their ``depth`` from the root, computed in one task per tree."""

        def add_depth(nodes: pa.Table) -> pa.Table:
            tree = Trees.from_nodes(nodes)
            depth = pa.array(tree.depth[np.argsort(tree.node_no)])
            return nodes.sort_by("node_no").append_column("depth", depth)

        schema = self.nodes.withColumn("depth", lit(None).cast("int")).schema
        return self.nodes.groupBy("tree_no").applyInArrow(add_depth, schema)

    def reduced(self, num_trees: int, max_depth: int) -> Forest:
        """Return a forest of the first ``num_trees`` trees, truncated to ``max_depth``.

        Trees are trained independently and top-down, so this is a valid forest for those settings.
        """
        if num_trees > self.num_trees or max_depth > self.max_depth:
            raise ValueError("a reduced forest cannot be larger than the original")
        depth = col("depth")
        leaf_fields = {
            "feature_index": -1,
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
        }
        nodes = (
            self.nodes_with_depth()
            .filter((col("tree_no") < num_trees) & (depth <= max_depth))
            .withColumns(
                {
                    n: when(depth == max_depth, v).otherwise(col(n))
                    for n, v in leaf_fields.items()
                }
            )
            .drop("depth")
        )
        return replace(
            self, num_trees=num_trees, max_depth=max_depth, nodes=nodes, model_id=None
        )

    def pinned(self) -> Forest:
        """Snapshot the nodes so that overwriting the saved model cannot affect a running job."""
        if len(self._tree_ranges) > 1:
            return replace(self, nodes=materialize(self.nodes))
        next(self._groups())
        return self

    def release(self) -> None:
        """Destroy the tree broadcast. Results that depend on it must be materialized first."""
        if cached_group := vars(self).pop("_only_group", None):
            cached_group[1].destroy()

    @cached_property
    def _tree_sizes(self) -> list[int]:
        sizes = dict(self.nodes.groupBy("tree_no").count().collect())
        if sorted(sizes) != list(range(self.num_trees)):
            raise ValueError(
                f"expected {self.num_trees} trees in the model, found {len(sizes)}"
            )
        if max(sizes.values()) > MAX_BROADCAST_NODES:
            raise ValueError(
                f"a single tree may have at most {MAX_BROADCAST_NODES} nodes"
            )
        return [sizes[tree] for tree in range(self.num_trees)]

    @cached_property
    def _tree_ranges(self) -> list[tuple[int, int]]:
        """Inclusive (first, last) tree ranges that each fit within the broadcast limit."""
        ranges, first, group_size = [], 0, 0
        for tree, size in enumerate(self._tree_sizes):
            if group_size and group_size + size > _get_broadcast_node_limit(
                self.values_per_node
            ):
                ranges.append((first, tree - 1))
                first, group_size = tree, 0
            group_size += size
        return [*ranges, (first, self.num_trees - 1)]

    @cached_property
    def _only_group(self) -> tuple[Trees, Broadcast]:
        return self._ship(*self._tree_ranges[0])

    def _groups(self) -> Iterator[tuple[Trees, Broadcast]]:
        if len(self._tree_ranges) == 1:
            return iter([self._only_group])
        return (self._ship(first, last) for first, last in self._tree_ranges)

    def _ship(self, first: int, last: int) -> tuple[Trees, Broadcast]:
        trees = Trees.from_nodes(
            self.nodes.filter(col("tree_no").between(first, last)).toArrow()
        )
        return trees, self._broadcast(vars(trees))

    def _broadcast(self, value: object) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(value)

    def _end_pass(self, rows: DataFrame, *broadcasts: Broadcast | None) -> DataFrame:
        """If there are multiple passes, materialize this one and destroy its broadcasts."""
        if len(self._tree_ranges) == 1:
            return rows
        materialized_df = materialize(rows)
        for broadcast in filter(None, broadcasts):
            broadcast.destroy()
        return materialized_df


def plan_broadcast_batches(forests: Sequence[Forest]) -> list[list[Forest]]:
    """Group forests, in order, into batches whose nodes can be broadcast at the same time."""
    batches: list[list[Forest]] = []
    for forest in forests:
        if (
            not batches
            or sum(f.node_count for f in (*batches[-1], forest)) > MAX_BROADCAST_NODES
        ):
            batches.append([])
        batches[-1].append(forest)
    return batches


def finalize_broadcast_batch(
    scored_df: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    """Materialize the scored rows and release the forests' broadcasts before the next batch."""
    materialized_df = materialize(scored_df)
    for forest in forests:
        forest.release()
    return materialized_df


def _get_broadcast_node_limit(values_per_node: int) -> int:
    return (
        MAX_BROADCAST_NODES * _DOUBLES_PER_NODE // (_DOUBLES_PER_NODE + values_per_node)
    )


def _sum_leaf_values(
    trees: Broadcast, values: Broadcast | None, features: Sequence[str]
) -> Column:
    @arrow_udf("array<double>")
    def leaf_sums(*columns: pa.Array) -> pa.Array:
        local_trees = Trees(**trees.value)
        return local_trees.add_up(
            columns, values.value if values else local_trees.share[:, None]
        )

    return leaf_sums(*features)


def _make_leaf_counter(trees: Broadcast) -> Callable:
    """Build a map-side leaf counter, which avoids shuffling one record per row and tree."""

    def leaf_tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trees = Trees(**trees.value)
        counts = np.zeros((len(local_trees.share), 2), dtype=np.int64)
        for batch in batches:
            *features, is_positive = batch.columns
            label = is_positive.to_numpy(zero_copy_only=False)
            for leaf in local_trees.leaves(features):
                np.add.at(counts.reshape(-1), 2 * leaf + label, 1)
        has_rows = counts.any(axis=1)
        yield pa.record_batch(
            {
                "tree_no": local_trees.tree_no[has_rows],
                "node_no": local_trees.node_no[has_rows],
                "record_count": counts[has_rows].sum(axis=1),
                "positives": counts[has_rows, 1],
            }
        )

    return leaf_tally
