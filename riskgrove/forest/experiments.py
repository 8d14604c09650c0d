"""Out-of-sample evaluation and model selection for random forests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
    when,
)

from riskgrove.forest.inspection import compute_impurity_importance
from riskgrove.forest.model import Forest, finalize_broadcast_batch
from riskgrove.forest.training import (
    ForestSettings,
    TrainingSet,
    fit_forest,
    fit_forests,
    make_forest_fitter,
)
from riskgrove.forest.trees import Trees
from riskgrove.operators.joins import join_small
from riskgrove.operators.ranking import evaluate
from riskgrove.operators.reshaping import (
    lookup_by_index,
    union_with_tag,
    with_placeholders,
)
from riskgrove.operators.splitting import (
    HOLDOUT,
    HOLDOUT_FRACTION,
    TRAIN,
    nested_samples,
    stratified_folds,
    stratified_split,
)
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import local_table, ensure_parallelism

_SPLIT_METRIC_COLUMNS = ("train_rows", "holdout_rows", "train_auc", "holdout_auc")


def evaluate_holdout(
    data: TrainingSet,
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Split the data, fit a forest on the training split and evaluate it on both splits."""
    df = _split(data, holdout_fraction, settings.seed)
    forest = fit_forest(replace(data, rows=_filter_split(df, TRAIN)), settings)
    scored_df = with_placeholders(
        forest.with_probability(df), "split", [TRAIN, HOLDOUT]
    )
    return evaluate(scored_df, by=["split"])


def cross_validate(
    data: TrainingSet, num_folds: int = 3, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each row's out-of-fold ``probability`` with its ``fold_no`` and ``fold_auc``."""
    df = stratified_folds(
        data.rows, data.label, data.identity, num_folds, settings.seed
    )
    fold_filters = [col("fold_no") == fold for fold in range(1, num_folds + 1)]
    forests = fit_forests(
        [
            (replace(data, rows=df.filter(~in_fold)), settings)
            for in_fold in fold_filters
        ]
    )
    fold_dfs = (
        forest.with_probability(df.filter(in_fold))
        for forest, in_fold in zip(forests, fold_filters)
    )
    columns = [*data.identity, data.label, "fold_no", "probability"]
    scored_df = materialize(reduce(DataFrame.unionByName, fold_dfs).select(*columns))
    metrics_df = evaluate(
        scored_df.withColumnRenamed(data.label, "actual"), by=["fold_no"]
    )
    fold_auc_df = metrics_df.select("fold_no", col("auc").alias("fold_auc"))
    return join_small(scored_df, fold_auc_df, ["fold_no"], "left")


def tune(
    data: TrainingSet,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    seed: int = ForestSettings.seed,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> tuple[DataFrame, Forest]:
    """Grid-search tree count and depth; return the metrics and the best forest by holdout AUC.

    All candidates use the same training split. Ties go to fewer trees, then to lower depth.
    """
    df = _split(data, holdout_fraction, seed)
    train_set = replace(data, rows=_filter_split(df, TRAIN))
    param_grid = list(product(tree_counts, depths))
    forests = fit_forests(
        [(train_set, ForestSettings(*params, seed)) for params in param_grid]
    )
    scored_df = union_with_tag(
        "place", dict(enumerate(forest.with_probability(df) for forest in forests))
    )
    rank_window = Window.orderBy(
        desc_nulls_last("holdout_auc"), "num_trees", "max_depth"
    )
    metrics_df = materialize(
        _evaluate_splits(scored_df, len(param_grid))
        .select(
            lookup_by_index([count for count, _ in param_grid]).alias("num_trees"),
            lookup_by_index([depth for _, depth in param_grid]).alias("max_depth"),
            *_SPLIT_METRIC_COLUMNS,
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
    best_trial = metrics_df.filter("is_best").first()
    return (
        metrics_df,
        forests[param_grid.index((best_trial.num_trees, best_trial.max_depth))],
    )


def compute_learning_curve(
    data: TrainingSet,
    percents: Sequence[int],
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Compute AUC for forests fitted on nested training samples, using a fixed holdout set."""
    df = _split(data, holdout_fraction, settings.seed)
    samples = nested_samples(
        _filter_split(df, TRAIN), data.identity, percents, settings.seed
    )
    forests = fit_forests(
        [(replace(data, rows=sample), settings) for sample in samples.values()]
    )
    scored_dfs = [
        forest.with_probability(sample.unionByName(_filter_split(df, HOLDOUT)))
        for forest, sample in zip(forests, samples.values())
    ]
    metrics_df = _evaluate_splits(
        union_with_tag("place", dict(enumerate(scored_dfs))), len(scored_dfs)
    )
    return metrics_df.select(
        lookup_by_index(samples).alias("train_percent"), *_SPLIT_METRIC_COLUMNS
    )


def compare_features(
    data: TrainingSet,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Fit one forest per named feature set and report holdout AUC, all on the same split."""
    df = _split(data, holdout_fraction, settings.seed)
    train_set = replace(data, rows=_filter_split(df, TRAIN))
    forests = fit_forests(
        [
            (replace(train_set, features=names), settings)
            for names in feature_sets.values()
        ]
    )
    scored_dfs = [forest.with_probability(df) for forest in forests]
    return _evaluate_splits(
        union_with_tag("place", dict(enumerate(scored_dfs))), len(scored_dfs)
    ).select(
        lookup_by_index(feature_sets).alias("list_name"),
        lookup_by_index([len(names) for names in feature_sets.values()]).alias(
            "feature_count"
        ),
        *_SPLIT_METRIC_COLUMNS,
    )


def eliminate_features(
    data: TrainingSet,
    tolerance: float = 0.005,
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Run recursive feature elimination down to a single feature, returning one row per step.

    ``is_selected`` marks the smallest set whose holdout AUC is within ``tolerance`` of the best.
    Importance uses only the training split, so the holdout does not affect the elimination order.
    """
    df = materialize(_split(data, holdout_fraction, settings.seed))
    train_set = replace(data, rows=_filter_split(df, TRAIN))
    fit = make_forest_fitter(train_set, settings)
    is_train_empty = train_set.rows.isEmpty()
    features, steps, scored_dfs = list(data.features), [], []
    while features:
        forest = fit(features)
        weakest_feature = (
            features[-1] if is_train_empty else _get_least_important_feature(forest)
        )
        scored_df = _with_mean_probability(forest, ensure_parallelism(df))
        scored_dfs.append(
            finalize_broadcast_batch(
                scored_df.select("split", "actual", "probability"), [forest]
            )
        )
        steps.append((features, weakest_feature))
        features = [name for name in features if name != weakest_feature]

    auc = col("holdout_auc")
    feature_count = col("feature_count")
    # An unpartitioned window is safe here because there is only one row per step.
    global_window = Window.partitionBy()
    is_within_tolerance = auc >= F.max(auc).over(global_window) - tolerance
    min_feature_count = F.min(when(col("is_good"), feature_count)).over(global_window)
    return (
        _evaluate_splits(
            union_with_tag("place", dict(enumerate(scored_dfs))), len(scored_dfs)
        )
        .select(
            lookup_by_index([len(names) for names, _ in steps]).alias("feature_count"),
            lookup_by_index([names for names, _ in steps]).alias("feature_names"),
            lookup_by_index([weakest_feature for _, weakest_feature in steps]).alias(
                "weakest_feature"
            ),
            *_SPLIT_METRIC_COLUMNS,
            is_within_tolerance.alias("is_good"),
        )
        .withColumn(
            "is_selected",
            feature_count == coalesce(min_feature_count, lit(len(data.features))),
        )
        .drop("is_good")
    )


def _get_least_important_feature(forest: Forest) -> str:
    """Return the feature with the lowest impurity importance, choosing the first on ties."""
    schema = "model_id int, feature_names array<string>"
    metadata_df = local_table(
        forest.nodes.sparkSession, schema, [(0, forest.feature_names)]
    )
    importance_df = compute_impurity_importance(
        metadata_df, forest.nodes.withColumn("model_id", lit(0))
    )
    importance_by_feature = dict(
        importance_df.select("feature_name", "importance").collect()
    )
    return min(forest.feature_names, key=importance_by_feature.get)


def _with_mean_probability(forest: Forest, df: DataFrame) -> DataFrame:
    """Add ``probability``, skipping trees with empty bootstrap samples (possible on tiny data)."""

    def get_leaf_votes(trees: Trees) -> np.ndarray:
        return np.column_stack([np.nan_to_num(trees.share), ~np.isnan(trees.share)])

    sums = col("probability")
    summed_df = forest.add_up_leaves(df, "probability", get_leaf_votes, width=2)
    return summed_df.withColumn("probability", try_divide(sums[0], sums[1]))


def _split(data: TrainingSet, holdout_fraction: float, seed: int) -> DataFrame:
    df = stratified_split(data.rows, data.label, data.identity, holdout_fraction, seed)
    return df.withColumn("actual", col(data.label))


def _filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split") == split_name)


def _evaluate_splits(scored_df: DataFrame, trial_count: int) -> DataFrame:
    """Return one row of ``_SPLIT_METRIC_COLUMNS`` per trial, indexed from 0 by ``place``."""
    agg_exprs = []
    for split_name in (TRAIN, HOLDOUT):
        in_split = col("split") == split_name
        agg_exprs.append(
            F.sum(when(in_split, col("row_count")).otherwise(0)).alias(
                f"{split_name}_rows"
            )
        )
        agg_exprs.append(F.max(when(in_split, col("auc"))).alias(f"{split_name}_auc"))
    metrics_df = evaluate(
        with_placeholders(scored_df, "place", range(trial_count)), ["place", "split"]
    )
    return metrics_df.groupBy("place").agg(*agg_exprs)
