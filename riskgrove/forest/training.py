"""Reproducible random forest training.

``fit_forest`` and ``fit_pipeline`` produce identical trees. ``fit_forest`` trains on packed row
blocks in a fraction of the time and memory; use ``fit_pipeline`` when an MLlib model is required.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, raise_error, rint, when

from riskgrove.forest.growing import sample_bootstrap_weights, grow_nodes
from riskgrove.forest.model import Forest
from riskgrove.functions.risk import class_probability
from riskgrove.operators.splitting import SEED, random_sample
from riskgrove.sources.scratch import scratch_path

log = logging.getLogger(__name__)

# Row capacity per core, given that fitting 100 trees caches about 110 bytes per row.
ROWS_PER_CORE = 2_000_000
# Each partition emits a histogram per active node, so it needs enough rows to amortize that cost.
MAX_ROWS_PER_PARTITION = 50_000
MIN_ROWS_PER_PARTITION = 1_000
PARTITION_STEP = 8
# MLlib's maximum tree depth; deeper trees could not be exported.
MAX_DEPTH = 30

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Others use MLlib defaults: Gini, 32 bins, bagging, no class weights.

    Training uses all rows unless they exceed ``max_rows``. Exactly that many are then sampled by a
    seeded hash, which bounds time and memory on tables too large for the cluster to hold.
    """

    num_trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    max_rows: int | None = None


@dataclass(frozen=True)
class TrainingSet:
    """Valid training rows with the names of their feature, label and key columns."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    identity: Sequence[str]


def fit_pipeline(data: TrainingSet, settings: ForestSettings) -> PipelineModel | None:
    """Fit an MLlib assembler and random forest pipeline. Return None if there are no rows."""
    data, row_count = _partition_training_set(data, settings)
    if not row_count:
        return None
    label = col(data.label).alias("_label", metadata=_BINARY_LABEL_METADATA)
    train_df = _sort_rows(data).select(*data.features, label)
    assembler = VectorAssembler(inputCols=list(data.features), outputCol="_features")
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_probabilities",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        # Cache each row's node id to avoid traversing every tree from the root at each level.
        cacheNodeIds=True,
        # Only very deep forests run enough iterations to need the cache's lineage truncated.
        checkpointInterval=20,
    )
    # Copy to drop the training summary, which would capture the session in every scoring task.
    return Pipeline(stages=[assembler, classifier]).fit(train_df).copy()


def fit_forest(
    data: TrainingSet, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a forest. An empty training set yields a constant probability of 0.5."""
    return make_forest_fitter(data, settings)(data.features)


def make_forest_fitter(
    data: TrainingSet, settings: ForestSettings
) -> Callable[[Sequence[str]], Forest]:
    """Return a function that fits a forest on given features, reusing the bootstrap weights."""
    task = _FitTask(*_partition_training_set(data, settings), settings)
    weights = _sample_bootstraps([task]).get(task.bootstrap_key)
    return lambda features: task.grow(features, weights)


def fit_forests(tasks: Sequence[tuple[TrainingSet, ForestSettings]]) -> list[Forest]:
    """Fit one forest per task, with concurrency limited by the cluster's row capacity.

    Tasks with the same seed and number of trees share their bootstrap weights.
    """
    spark = tasks[0][0].rows.sparkSession
    fit_tasks = [
        _FitTask(*_partition_training_set(data, settings), settings)
        for data, settings in tasks
    ]
    weights = _sample_bootstraps(fit_tasks)
    row_capacity = spark.sparkContext.defaultParallelism * ROWS_PER_CORE
    max_row_count = max(task.row_count for task in fit_tasks)

    def run_task(task: _FitTask) -> Forest:
        return task.grow(task.data.features, weights.get(task.bootstrap_key))

    with ThreadPoolExecutor(
        max(1, min(len(tasks), row_capacity // max(max_row_count, 1)))
    ) as pool:
        futures = [
            pool.submit(_inherit_thread_properties(spark, run_task), task)
            for task in fit_tasks
        ]
        return [future.result() for future in futures]


def with_pipeline_probability(
    pipeline: PipelineModel, rows: DataFrame, name: str
) -> DataFrame:
    """Add a column with the class 1 probability computed by MLlib."""
    probability = class_probability(col(pipeline.stages[-1].getProbabilityCol()))
    return pipeline.transform(rows).select(*rows.columns, probability.alias(name))


def forest_from_pipeline(spark: SparkSession, pipeline: PipelineModel) -> Forest:
    """Convert a fitted assembler and two-class forest to a node table via MLlib's saved files."""
    stage_types = [type(stage) for stage in pipeline.stages]
    if stage_types != [VectorAssembler, RandomForestClassificationModel]:
        raise ValueError(
            "expected a pipeline of a VectorAssembler and a random forest classifier"
        )
    assembler, model = pipeline.stages
    if model.numClasses != 2 or model.numFeatures != len(assembler.getInputCols()):
        raise ValueError("expected two classes and one scalar column for each feature")

    path = scratch_path(spark, "fitted")
    model.write().session(spark).save(path)
    mllib_nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    threshold = (
        when(col("leftChild") < 0, 0.0)
        .when(col("split.numCategories") < 0, get("split.leftCategoriesOrThreshold", 0))
        .otherwise(raise_error("forests with categorical splits are not supported"))
    )
    nodes_df = mllib_nodes_df.select(
        col("treeID").cast("bigint").alias("tree_no"),
        col("id").cast("bigint").alias("node_no"),
        col("split.featureIndex").alias("feature_index"),
        threshold.alias("threshold"),
        col("leftChild").cast("bigint").alias("left_node"),
        col("rightChild").cast("bigint").alias("right_node"),
        *(
            _require_integer_weight(col("impurityStats")[c]).alias(f"count_{c}")
            for c in (0, 1)
        ),
    )
    return Forest(
        assembler.getInputCols(), model.getNumTrees, model.getMaxDepth(), nodes_df
    )


def _require_integer_weight(weight: Column) -> Column:
    error = raise_error("forests fitted with fractional weights are not supported")
    return when(weight == rint(weight), weight.cast("bigint")).otherwise(error)


@dataclass(frozen=True)
class _FitTask:
    """A pending forest fit on rows prepared by ``_partition_training_set``."""

    data: TrainingSet
    row_count: int
    settings: ForestSettings

    def __post_init__(self) -> None:
        if self.settings.num_trees < 1 or not 0 <= self.settings.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a forest needs at least one tree and a depth from 0 to {MAX_DEPTH}"
            )

    @property
    def bootstrap_key(self) -> tuple[int, int]:
        return self.settings.num_trees, self.settings.seed

    def grow(self, features: Sequence[str], weights: DataFrame | None) -> Forest:
        data = self.data
        num_trees = self.settings.num_trees
        max_depth = self.settings.max_depth
        if not self.row_count:
            log.warning("there are no rows to learn from")
            leaves_df = _build_leaf_only_trees(data.rows.sparkSession, num_trees)
            return Forest(features, num_trees, max_depth, leaves_df)
        columns = [
            col(name).cast("double").alias(f"_{index}")
            for index, name in enumerate([*features, data.label])
        ]
        train_df = _sort_rows(replace(data, features=features)).select(columns)
        weights_df = weights.filter(col("part") < _get_partition_count(self.row_count))
        nodes_df = grow_nodes(
            train_df,
            self.row_count,
            weights_df,
            num_trees,
            max_depth,
            self.settings.seed,
        )
        return Forest(list(features), num_trees, max_depth, nodes_df)


def _sample_bootstraps(tasks: Sequence[_FitTask]) -> dict[tuple[int, int], DataFrame]:
    """Sample bootstrap weights once per ``bootstrap_key``, skipping tasks with no rows."""
    dfs_by_key: dict[tuple[int, int], list[DataFrame]] = {}
    for task in tasks:
        if task.row_count:
            dfs_by_key.setdefault(task.bootstrap_key, []).append(task.data.rows)
    return {key: sample_bootstrap_weights(dfs, *key) for key, dfs in dfs_by_key.items()}


def _build_leaf_only_trees(spark: SparkSession, num_trees: int) -> DataFrame:
    return spark.range(0, num_trees, 1, 1).selectExpr(
        "id AS tree_no",
        "0L AS node_no",
        "-1 AS feature_index",
        "0D AS threshold",
        "-1L AS left_node",
        "-1L AS right_node",
        "1L AS count_0",
        "1L AS count_1",
    )


def _partition_training_set(
    data: TrainingSet, settings: ForestSettings
) -> tuple[TrainingSet, int]:
    """Return the training set, downsampled if needed and repartitioned, and its row count.

    Sampling is per partition, so a seed alone does not make training deterministic. Combined with
    ``_sort_rows``, this makes the data layout depend only on the row contents and row count.
    """
    df, row_count = data.rows, data.rows.count()
    if not row_count:
        return data, 0
    if settings.max_rows and row_count > settings.max_rows:
        row_count = settings.max_rows
        df = random_sample(df, data.identity, row_count, settings.seed)
    df = df.repartition(_get_partition_count(row_count), *data.identity)
    return replace(data, rows=df), row_count


def _sort_rows(data: TrainingSet) -> DataFrame:
    """Sort each partition by feature and key columns to reduce cache misses during training."""
    return data.rows.sortWithinPartitions(
        *dict.fromkeys([*data.features, *data.identity])
    )


def _get_partition_count(row_count: int) -> int:
    steps = math.ceil(row_count / (PARTITION_STEP * MAX_ROWS_PER_PARTITION))
    return min(PARTITION_STEP * steps, math.ceil(row_count / MIN_ROWS_PER_PARTITION))


def _inherit_thread_properties(spark: SparkSession, work: Callable) -> Callable:
    """Wrap ``work`` so its thread inherits the caller's job group and scheduler pool."""
    return inheritable_thread_target(spark)(work)
