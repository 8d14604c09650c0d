"""Queries that evaluate published predictions against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskgrove.functions.clock import utc_day
from riskgrove.functions.numbers import floor_to_multiple
from riskgrove.operators import calibration, quality, ranking
from riskgrove.operators.messages import POSITION_COLUMNS, displayed_results
from riskgrove.plans import data_folder as data
from riskgrove.spec import CLINICAL, CLINICAL_FLAGS


def exact_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC over all labelled predictions."""
    metrics = ranking.evaluate(data.labelled_results(spark, folder))
    return metrics.select("positives", "negatives", "distinct_scores", "auc")


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.001 without shuffling the predictions."""
    return ranking.sketched_auc(data.labelled_results(spark, folder))


def auc_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live model's AUC with a 95% confidence interval."""
    return ranking.auc_interval(data.labelled_results(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points on the ROC and precision-recall curves."""
    return ranking.roc_points(data.labelled_results(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate alert thresholds from 0% to 100% and flag the one with the best F1 score."""
    return quality.sweep_thresholds(data.labelled_results(spark, folder))


def risk_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lift table of deaths by predicted risk decile."""
    return ranking.decile_lift(data.labelled_results(spark, folder), POSITION_COLUMNS)


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed death rates in ten bins."""
    return calibration.reliability_bins(data.labelled_results(spark, folder))


def calibrate_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic calibration of predicted probabilities to observed outcomes."""
    return calibration.fit_logistic_correction(data.labelled_results(spark, folder))


def daily_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live model's ranking and error metrics per UTC day."""
    labelled_df = data.labelled_results(spark, folder).withColumn(
        "sent_day", utc_day("sent_at")
    )
    return ranking.evaluate(labelled_df, by=["sent_day"]).select(
        "sent_day",
        col("row_count").alias("result_count"),
        "positives",
        "auc",
        "accuracy",
        "precision_score",
        "recall_score",
        "brier_score",
        "log_loss",
    )


def subgroup_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model performance by sex, condition and ten-year age group."""
    factors = {name: col(name) for name in CLINICAL_FLAGS} | {
        "age": floor_to_multiple(col("age"), 10)
    }
    labelled_df = data.labelled_results(spark, folder, factors)
    return quality.evaluate_subgroups(labelled_df, factors).select(
        "factor",
        "factor_value",
        col("row_count").alias("result_count"),
        "positives",
        "flagged",
        "recall_score",
        "auc",
    )


def predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of published results, counting unlabelled ones separately."""
    return quality.confusion_counts(
        displayed_results(data.predictions(spark, folder), CLINICAL)
    )


def fill_missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return scored results with missing outcomes filled in from the labelled table."""
    predictions = data.prediction_topic(folder).read(spark)
    return quality.attach_outcomes(predictions, data.records(spark, folder), CLINICAL)


def approx_daily_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the scored patient count and risk distribution, per day and overall."""
    return quality.daily_risk_sketch(data.scored_results(spark, folder))
