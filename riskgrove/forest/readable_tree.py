"""Train a single shallow, interpretable decision tree with exact thresholds.

MLlib picks thresholds from a sample discretized into 32 bins. This tree evaluates every distinct
value, so its rules depend only on the data and can be verified by hand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from riskgrove.functions.risk import gini_cost
from riskgrove.operators.ordering import running_totals, range_bucket_count
from riskgrove.operators.profiling import unpivot_numeric
from riskgrove.operators.ranking import class_counts
from riskgrove.sources.scratch import materialize, scratch_scope
from riskgrove.sources.tables import local_table

# Relative tolerance within which two costs are treated as equal.
COST_TOLERANCE = 1e-12

_SCHEMA = (
    "node_no int, node_depth int, feature_name string, threshold double, "
    "negatives bigint, positives bigint"
)


def grow_tree(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int = 4
) -> DataFrame:
    """Train the tree with one pass over the data per level and return its node table.

    The root is node 1. Node k's children are 2k, for values up to the threshold, and 2k + 1.
    Each node uses the split with the lowest Gini cost, breaking ties by feature order and then by
    lowest threshold. A node remains a leaf if no split reduces its cost.
    """
    root_counts = tuple(df.agg(*class_counts(label)).first())
    counts = {1: root_counts} if any(root_counts) else {}
    splits: dict[int, Row] = {}
    for depth in range(max_depth):
        impure_nodes = [
            node
            for node in counts
            if _get_node_depth(node) == depth and all(counts[node])
        ]
        if not impure_nodes:
            break
        routed_df = df.withColumn("node", _route_to_node(splits, features))
        with scratch_scope(df.sparkSession):
            best_splits = _find_best_splits(
                routed_df.filter(col("node").isin(impure_nodes)), features, label
            )
        for split in best_splits:
            splits[split.node] = split
            negatives, positives = counts[split.node]
            counts[2 * split.node] = (split.negatives, split.positives)
            counts[2 * split.node + 1] = (
                negatives - split.negatives,
                positives - split.positives,
            )

    rules = {
        node: (features[split.place], split.value) for node, split in splits.items()
    }
    nodes = [
        (n, _get_node_depth(n), *rules.get(n, (None, None)), *counts[n])
        for n in sorted(counts)
    ]
    return local_table(df.sparkSession, _SCHEMA, nodes)


def _get_node_depth(node: int) -> int:
    return node.bit_length() - 1


def _route_to_node(
    splits: Mapping[int, Row], features: Sequence[str], node: int = 1
) -> Column:
    if node not in splits:
        return lit(node)
    goes_left = col(features[splits[node].place]) <= splits[node].value
    left, right = (_route_to_node(splits, features, 2 * node + side) for side in (0, 1))
    return when(goes_left, left).otherwise(right)


def _find_best_splits(df: DataFrame, features: Sequence[str], label: str) -> list[Row]:
    """Return the best split for each splittable node, with its left child's class counts."""
    unpivoted_df = df.select("node", label, unpivot_numeric(features))
    counts_df = materialize(
        unpivoted_df.groupBy("node", "place", "value").agg(*class_counts(label))
    )
    cumulative_df = running_totals(
        counts_df, ["value"], ["negatives", "positives"], by=["node", "place"]
    )

    total = (col("negatives_all"), col("positives_all"))
    left = (col("negatives_so_far"), col("positives_so_far"))
    # The cost is null at a feature's maximum value, where the right child would be empty.
    cost = gini_cost(*left) + gini_cost(total[0] - left[0], total[1] - left[1])
    candidates_df = cumulative_df.filter(
        cost < gini_cost(*total) * (1 - COST_TOLERANCE)
    ).select(
        "node",
        cost.alias("cost"),
        struct(
            "place", "value", left[0].alias("negatives"), left[1].alias("positives")
        ).alias("split"),
    )

    def filter_min_cost(
        splits_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        cost_limit = F.min("cost").over(Window.partitionBy(*partition_cols)) * (
            1 + COST_TOLERANCE
        )
        return splits_df.withColumn("limit", cost_limit).filter(
            col("cost") <= col("limit")
        )

    # A node can have nearly one candidate per row, so prefilter on a salted key to avoid skew.
    salt = pmod(xxhash64("split"), lit(range_bucket_count(df.sparkSession)))
    tied_df = filter_min_cost(filter_min_cost(candidates_df, "node", salt), "node")
    best_df = tied_df.groupBy("node").agg(F.min("split").alias("split"))
    return best_df.select("node", "split.*").collect()
