"""Jobs that train a forest and save it for scoring.

A job that finds no usable rows saves nothing, so a bad input cannot replace a working model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif

from riskgrove.forest.experiments import tune
from riskgrove.forest.model import Forest
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import (
    ForestSettings,
    TrainingSet,
    fit_forest,
    fit_pipeline,
    forest_from_pipeline,
    with_pipeline_probability,
)
from riskgrove.jobs.prepare import count_outcomes, read_export_lines
from riskgrove.operators.messages import POSITION_COLUMNS, TIME_ORDER, decode_inputs
from riskgrove.operators.ranking import evaluate
from riskgrove.operators.records import (
    feature_reject_reason,
    is_complete,
    is_usable,
    label_reject_reason,
)
from riskgrove.operators.splitting import (
    HOLDOUT_FRACTION,
    SEED,
    TRAIN,
    chronological_split,
    number_duplicates,
)
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import ensure_parallelism
from riskgrove.spec import FeatureSpec

log = logging.getLogger(__name__)

SAMPLE_PREDICTIONS = 10


@dataclass(frozen=True)
class TrainingReport:
    """Summary of a training job. ``model_id`` is None if there were no usable training rows."""

    model_id: int | None
    rows_by_outcome: dict[str, int]
    auc_by_split: dict[str, float | None]
    scored: DataFrame


def build_training_set(records: DataFrame, spec: FeatureSpec) -> TrainingSet:
    usable = records.filter(is_usable(spec))
    return TrainingSet(usable, spec.feature_names, spec.label.name, [spec.id_column])


def train_from_exports(
    spark: SparkSession,
    source_path: str,
    store: ModelStore,
    spec: FeatureSpec,
    settings: ForestSettings = ForestSettings(),
    by_name: bool = False,
) -> TrainingReport:
    """Train and evaluate on all usable lines of CSV exports, then replace the saved model."""
    reject_reason = coalesce(feature_reject_reason(spec), label_reject_reason(spec))
    lines = read_export_lines(spark, source_path, spec, by_name, reject_reason)
    counts = count_outcomes(lines)
    usable = lines.filter(isnull("reject_reason")).select(
        *spec.feature_names, spec.label.name
    )
    log.info(
        "training on %d rows of %s",
        counts.get("accepted", 0),
        usable.schema.simpleString(),
    )
    df = materialize(number_duplicates(usable))
    key_cols = df.columns
    forest, scored, aucs = _fit_and_evaluate(
        df.withColumn("split", lit(TRAIN)), key_cols, spec, settings
    )
    model_id = store.replace(forest, spec) if TRAIN in aucs else None
    return TrainingReport(model_id, counts, aucs, scored)


def train_from_messages(
    messages: DataFrame,
    store: ModelStore,
    spec: FeatureSpec,
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> TrainingReport:
    """Train on the older labelled inputs, evaluate on the newest and add the model to the store."""
    outcome = coalesce(
        nullif("status", lit("valid")), label_reject_reason(spec), lit("accepted")
    )
    decoded = decode_inputs(ensure_parallelism(messages), spec)
    decoded = materialize(
        decoded.select(
            *TIME_ORDER, *spec.feature_names, spec.label.name, outcome.alias("status")
        )
    )
    counts = dict(decoded.groupBy("status").count().collect())
    log.info("messages by outcome: %s", counts)
    usable = decoded.filter(col("status") == "accepted").drop("status")
    forest, scored, aucs = _fit_and_evaluate(
        chronological_split(usable, TIME_ORDER, holdout_fraction),
        POSITION_COLUMNS,
        spec,
        settings,
    )
    model_id = store.add(forest, spec) if TRAIN in aucs else None
    return TrainingReport(model_id, counts, aucs, scored)


def train_from_table(
    records: DataFrame,
    store: ModelStore,
    spec: FeatureSpec,
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel | None:
    """Train on all usable records and replace the saved model; return the pipeline, if fitted."""
    pipeline = fit_pipeline(build_training_set(records, spec), settings)
    if pipeline:
        store.replace(forest_from_pipeline(store.spark, pipeline), spec)
    return pipeline


def compare_with_saved(
    pipeline: PipelineModel, store: ModelStore, records: DataFrame
) -> DataFrame:
    """Score complete records with both a fitted pipeline and the model loaded from the store."""
    saved_model = store.current()
    complete = ensure_parallelism(records.filter(is_complete(saved_model.spec)))
    pipeline_scores = with_pipeline_probability(
        pipeline, complete, "fitted_probability"
    )
    comparison = saved_model.forest.with_probability(
        pipeline_scores, "loaded_probability"
    )
    return comparison.withColumn("loaded_trees", lit(saved_model.forest.num_trees))


def tune_and_save(
    records: DataFrame,
    store: ModelStore,
    spec: FeatureSpec,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10),
    seed: int = SEED,
) -> DataFrame:
    """Grid-search tree count and depth on a holdout set and add the best forest to the store."""
    trials, best_forest = tune(
        build_training_set(records, spec), tree_counts, depths, seed
    )
    if trials.first().train_rows:
        store.add(best_forest, spec)
        log.info(
            "saved a forest of %d trees and depth %d",
            best_forest.num_trees,
            best_forest.max_depth,
        )
    return trials


def import_pipeline(model_path: str, store: ModelStore, spec: FeatureSpec) -> int:
    """Add a forest that was saved as an MLlib ``PipelineModel`` to the store; return its id."""
    forest = forest_from_pipeline(store.spark, PipelineModel.load(model_path))
    unknown_features = set(forest.feature_names) - set(spec.feature_names)
    if unknown_features:
        raise ValueError(
            f"the model uses columns that are not features: {sorted(unknown_features)}"
        )
    return store.add(forest, spec)


def _fit_and_evaluate(
    df: DataFrame, key_cols: Sequence[str], spec: FeatureSpec, settings: ForestSettings
) -> tuple[Forest, DataFrame, dict[str, float | None]]:
    """Fit on the train split; return the forest, the scores for all rows and the AUC by split."""
    label_col = spec.label.name
    train_df = df.filter(col("split") == TRAIN)
    forest = fit_forest(
        TrainingSet(train_df, spec.feature_names, label_col, key_cols), settings
    )
    scored = materialize(forest.score(ensure_parallelism(df)).drop("raw_0", "raw_1"))
    metrics = evaluate(scored.withColumn("actual", col(label_col)), by=["split"])
    aucs = dict(metrics.select("split", "auc").collect())
    log.info("AUC by split: %s", aucs)
    for row in scored.select(label_col, "predicted", "probability").take(
        SAMPLE_PREDICTIONS
    ):
        log.info("label %d, predicted %d, probability %.4f", *row)
    return forest, scored, aucs
