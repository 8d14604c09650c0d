"""Model inspection for forests: feature importance, prediction explanations and leaf drift."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    first,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from riskgrove.forest.model import (
    Forest,
    plan_broadcast_batches,
    finalize_broadcast_batch,
)
from riskgrove.forest.trees import Trees
from riskgrove.functions.numbers import safe_divide
from riskgrove.functions.risk import gini_gain, is_high_risk, snap_to_threshold
from riskgrove.operators.ranking import evaluate
from riskgrove.operators.reshaping import lookup_by_index, with_placeholders
from riskgrove.operators.splitting import SEED, seeded_hash

# Feature values are permuted within random groups of about this many rows.
DONOR_GROUP_ROWS = 1000

# Small forests produce many sums that differ only by floating-point error; rounding preserves ties.
SIZE_CURVE_DECIMALS = 9


def compute_impurity_importance(models_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each feature's mean fraction of per-tree Gini gain for every saved model."""
    tree_keys = ["model_id", "tree_no"]
    left_children = nodes.select(
        *tree_keys,
        col("node_no").alias("left_node"),
        col("count_0").alias("left_0"),
        col("count_1").alias("left_1"),
    )
    left = (col("left_0"), col("left_1"))
    right = (col("count_0") - left[0], col("count_1") - left[1])
    gains_df = (
        nodes.filter(col("feature_index") >= 0)
        .join(left_children, [*tree_keys, "left_node"])
        .groupBy(*tree_keys, "feature_index")
        .agg(F.count("*").alias("splits"), F.sum(gini_gain(left, right)).alias("gain"))
        .withColumn(
            "part",
            safe_divide(
                col("gain"), F.sum("gain").over(Window.partitionBy(*tree_keys))
            ),
        )
        .groupBy("model_id", "feature_index")
        .agg(F.sum("splits").alias("split_count"), F.sum("part").alias("parts"))
    )
    features_df = models_df.select(
        "model_id", posexplode("feature_names").alias("feature_index", "feature_name")
    )
    # Normalized gains sum to 1 for each tree with nonzero gain, so this counts those trees.
    num_trees_with_gain = F.sum("parts").over(Window.partitionBy("model_id"))
    return features_df.join(gains_df, ["model_id", "feature_index"], "left").select(
        "model_id",
        "feature_name",
        coalesce("split_count", lit(0)).alias("split_count"),
        coalesce(safe_divide(col("parts"), num_trees_with_gain), lit(0.0)).alias(
            "importance"
        ),
    )


def explain(forest: Forest, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``probability``, decomposed into ``base_rate`` and per-feature ``contributions``.

    Each split attributes the change in positive rate to its feature. Contributions along a
    decision path depend only on its leaf, so they are precomputed once for all rows.
    """
    feature_indices = np.array(
        [list(features).index(name) for name in forest.feature_names]
    )

    def compute_node_contributions(trees: Trees) -> np.ndarray:
        base_rates = trees.share.copy()
        contributions = np.zeros((len(trees.share), len(features)))
        for parents, children in trees.steps():
            base_rates[children] = base_rates[parents]
            contributions[children] = contributions[parents]
            delta = trees.share[children] - trees.share[parents]
            contributions[children, feature_indices[trees.feature[parents]]] += delta
        return np.column_stack([trees.share, base_rates, contributions])

    means = [col("_sums")[i] / forest.num_trees for i in range(2 + len(features))]
    return forest.add_up_leaves(
        rows, "_sums", compute_node_contributions, len(means)
    ).select(
        *rows.columns,
        means[1].alias("base_rate"),
        array(*means[2:]).alias("contributions"),
        snap_to_threshold(means[0]).alias("probability"),
    )


def build_leaf_report(forest: Forest, df: DataFrame, label: str) -> DataFrame:
    """Compare each leaf's saved positive rate with the rate observed in the rows that reach it."""
    leaves_df = forest.nodes_with_depth().filter(col("feature_index") < 0)
    observed_df = forest.count_leaves(df, label)
    return (
        leaves_df.join(observed_df, ["tree_no", "node_no"], "left")
        .fillna(0, ["record_count", "positives"])
        .select(
            "tree_no",
            "node_no",
            col("depth").alias("leaf_depth"),
            (col("count_1") / (col("count_0") + col("count_1"))).alias("saved_share"),
            "record_count",
            "positives",
            safe_divide(col("positives"), col("record_count")).alias("observed_share"),
        )
    )


def with_reduced_probabilities(
    forest: Forest, rows: DataFrame, sizes: Sequence[tuple[int, int | None]]
) -> DataFrame:
    """Add ``probabilities``: the ``forest.reduced`` score for each (num_trees, max_depth) pair.

    All sizes are scored in a single traversal. A depth of None means no depth limit.
    """

    def compute_reduced_rates(trees: Trees) -> np.ndarray:
        rates = np.column_stack(
            [trees.share * (trees.tree_no < num_trees) for num_trees, _ in sizes]
        )
        depth_limits = np.array(
            [math.inf if depth is None else depth for _, depth in sizes]
        )
        for parents, children in trees.steps():
            is_pruned = trees.depth[children, None] > depth_limits
            rates[children] = np.where(is_pruned, rates[parents], rates[children])
        return rates

    sums = col("probabilities")
    means = [
        snap_to_threshold(sums[i] / num_trees) for i, (num_trees, _) in enumerate(sizes)
    ]
    summed_df = forest.add_up_leaves(
        rows, "probabilities", compute_reduced_rates, len(sizes)
    )
    return summed_df.withColumn("probabilities", array(*means))


def compute_size_curve(
    forest: Forest, df: DataFrame, label: str, tree_counts: Sequence[int]
) -> DataFrame:
    """Evaluate the full forest and its first n trees for each smaller n in ``tree_counts``."""
    counts = [
        *sorted({n for n in tree_counts if n < forest.num_trees}),
        forest.num_trees,
    ]
    scale = 10.0**SIZE_CURVE_DECIMALS
    reduced_prob, full_prob = (
        rint(col(name) * scale) / scale for name in ("own", "full")
    )
    scored_df = (
        with_reduced_probabilities(forest, df, [(count, None) for count in counts])
        .select(
            label,
            element_at("probabilities", -1).alias("full"),
            posexplode("probabilities").alias("place", "own"),
        )
        .select(
            lookup_by_index(counts).alias("tree_count"),
            col(label).alias("actual"),
            reduced_prob.alias("probability"),
            (is_high_risk(reduced_prob) != is_high_risk(full_prob))
            .cast("int")
            .alias("class_changes"),
        )
    )
    scored_df = with_placeholders(scored_df, "tree_count", counts)
    metrics_df = evaluate(scored_df, by=["tree_count"], sums=["class_changes"])
    return metrics_df.select("tree_count", "auc", "brier_score", "class_changes")


def compare_forests(forests: Sequence[Forest], df: DataFrame, label: str) -> DataFrame:
    """Evaluate saved forests on the same rows and count class disagreements with the last one."""
    prob_cols = []
    batches = plan_broadcast_batches(forests)
    for batch in batches:
        for forest in batch:
            prob_cols.append(f"_probability_{len(prob_cols)}")
            df = forest.with_probability(df, prob_cols[-1])
        if batch is not batches[-1]:
            df = finalize_broadcast_batch(df, batch)
    predictions = [
        struct(
            lit(forest.model_id).cast("bigint").alias("model_id"),
            col(name).alias("probability"),
            (is_high_risk(name) != is_high_risk(prob_cols[-1]))
            .cast("int")
            .alias("class_changes"),
        )
        for forest, name in zip(forests, prob_cols)
    ]
    scored_df = df.select(col(label).alias("actual"), inline(array(*predictions)))
    scored_df = with_placeholders(
        scored_df, "model_id", [forest.model_id for forest in forests]
    )
    return evaluate(scored_df, by=["model_id"], sums=["class_changes"]).select(
        "model_id",
        (col("model_id") == forests[-1].model_id).alias("is_current"),
        col("row_count").alias("record_count"),
        "auc",
        "accuracy",
        "brier_score",
        "class_changes",
    )


def compute_partial_dependence(
    forest: Forest, complete_df: DataFrame, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean predicted risk with one feature at a time fixed at each grid value."""
    grid_points = [
        (name, float(value)) for name, values in grid.items() for value in values
    ]
    grid_indices = sequence(lit(0), lit(len(grid_points) - 1))
    grid_feature = lookup_by_index(name for name, _ in grid_points)
    grid_value = lookup_by_index(value for _, value in grid_points)
    variants_df = complete_df.withColumn("place", explode(grid_indices)).withColumns(
        {
            name: when(grid_feature == name, grid_value).otherwise(col(name))
            for name in grid
        }
    )
    return (
        with_placeholders(
            forest.with_probability(variants_df), "place", range(len(grid_points))
        )
        .groupBy("place")
        .agg(
            grid_feature.alias("feature_name"),
            grid_value.alias("set_value"),
            F.count("probability").alias("record_count"),
            avg("probability").alias("mean_probability"),
            count_if(is_high_risk()).alias("above_threshold"),
        )
        .drop("place")
    )


def compute_permutation_importance(
    forest: Forest, df: DataFrame, label: str, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compute the drop in AUC when one feature at a time is randomly permuted across rows."""
    feature_names = list(forest.feature_names)
    feature_index = col("place")
    # Index -1 is the unpermuted baseline.
    variants_df = (
        _with_permuted_features(df, feature_names, key_cols, seed)
        .withColumn("place", explode(sequence(lit(-1), lit(len(feature_names) - 1))))
        .select(
            feature_index,
            col(label).alias("actual"),
            *(
                when(feature_index == i, col("donor")[name])
                .otherwise(col(name))
                .alias(name)
                for i, name in enumerate(feature_names)
            ),
        )
    )
    scored_df = with_placeholders(
        forest.with_probability(variants_df), "place", range(len(feature_names))
    )
    metrics_df = evaluate(scored_df, by=["place"])
    # An unpartitioned window is safe here because there is only one row per feature.
    baseline_auc = F.max(when(feature_index < 0, col("auc"))).over(Window.partitionBy())
    return (
        metrics_df.withColumn("baseline_auc", baseline_auc)
        .filter(feature_index >= 0)
        .select(
            lookup_by_index(feature_names).alias("feature_name"),
            col("row_count").alias("record_count"),
            "baseline_auc",
            col("auc").alias("shuffled_auc"),
            (col("baseline_auc") - col("auc")).alias("auc_drop"),
        )
    )


def _with_permuted_features(
    rows: DataFrame, feature_names: Sequence[str], key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``donor``: features cyclically shifted within random groups, using a single exchange."""
    spark = rows.sparkSession
    row_hash = seeded_hash(key_cols, f"donor:{seed}")
    num_groups = max(1, rows.count() // DONOR_GROUP_ROWS)
    window = Window.partitionBy("_ring").orderBy(row_hash, *key_cols)
    features = struct(*feature_names)
    donor = coalesce(lead(features).over(window), first(features).over(window))
    # An explicit partition count stops AQE from coalescing partitions before the expensive scoring.
    num_partitions = min(
        num_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = rows.withColumn(
        "_ring", pmod(row_hash, lit(num_groups))
    ).repartition(num_partitions, "_ring")
    return partitioned_df.withColumn("donor", donor).drop("_ring")
