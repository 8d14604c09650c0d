"""Queries that train random forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskgrove.forest import experiments
from riskgrove.forest.readable_tree import grow_tree
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import TrainingSet
from riskgrove.jobs.end_to_end import run_end_to_end
from riskgrove.jobs.train import train_from_messages, tune_and_save, build_training_set
from riskgrove.operators.messages import POSITION_COLUMNS
from riskgrove.operators.records import label_column
from riskgrove.plans import data_folder as data
from riskgrove.sources.scratch import scratch_path
from riskgrove.spec import CLINICAL, CLINICAL_FLAGS


def _training_set(spark: SparkSession, folder: str) -> TrainingSet:
    return build_training_set(data.records(spark, folder), CLINICAL)


def train_holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forest on a 70/30 split and report its training and holdout AUC."""
    metrics = experiments.evaluate_holdout(_training_set(spark, folder))
    return metrics.select("split", "row_count", "positives", "auc")


def cross_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold probability and fold AUC for each usable record."""
    scored_df = experiments.cross_validate(_training_set(spark, folder))
    return scored_df.select(
        "record_id", label_column(CLINICAL), "fold_no", "probability", "fold_auc"
    )


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare smaller forests with the default on held-out records and save the best model."""
    store = ModelStore(spark, scratch_path(spark, "model"))
    return tune_and_save(data.records(spark, folder), store, CLINICAL)


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute AUC using 10%, 30% and 100% of the training split to see if more data would help."""
    return experiments.compute_learning_curve(
        _training_set(spark, folder), percents=(10, 30, 100)
    )


def compare_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the AUC gain from lab tests and the inflation caused by leaking follow-up time."""
    feature_sets = {
        "standard": CLINICAL.feature_names,
        "with_follow_up": [*CLINICAL.feature_names, "follow_up_days"],
        "no_tests": ["age", *CLINICAL_FLAGS],
    }
    follow_up_df = data.records(spark, folder).filter(col("follow_up_days").isNotNull())
    metrics = experiments.compare_features(
        build_training_set(follow_up_df, CLINICAL), feature_sets
    )
    return metrics.drop("train_auc")


def select_features_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Run backward feature elimination and flag the smallest set with acceptable holdout AUC."""
    return experiments.eliminate_features(_training_set(spark, folder))


def readable_risk_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an interpretable depth-4 decision tree on all usable records to complement the forest."""
    usable_df = data.usable_records(spark, folder)
    return grow_tree(usable_df, CLINICAL.feature_names, CLINICAL.label.name)


def retrain_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forest on the oldest 70% of labelled inputs, then score every labelled input."""
    store = ModelStore(spark, scratch_path(spark, "model"))
    scored_df = train_from_messages(
        data.input_topic(folder).read(spark), store, CLINICAL
    ).scored
    return scored_df.select(
        *POSITION_COLUMNS, label_column(CLINICAL), "split", "probability", "predicted"
    )


def split_train_publish_score(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline and return split assignments and streamed holdout predictions."""
    return run_end_to_end(
        data.records(spark, folder), scratch_path(spark, "flow"), CLINICAL
    )
