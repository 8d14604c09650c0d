"""Time-series queries over the prediction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgrove.jobs.serve import rescore
from riskgrove.operators import history
from riskgrove.operators.messages import (
    DISPLAY_COLUMNS,
    displayed_results,
    decode_results,
)
from riskgrove.plans import data_folder as data
from riskgrove.spec import CLINICAL


def prediction_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each result as a numbered monitor log line."""
    return history.format_log_lines(
        decode_results(data.predictions(spark, folder), CLINICAL, DISPLAY_COLUMNS)
    )


def recent_results_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 50 results per key as a numbered series for charting."""
    results = displayed_results(data.predictions(spark, folder), CLINICAL)
    return history.recent_series_per_key(results)


def recent_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the range, labels and risk of the latest 50 results per partition."""
    return history.summarise_recent(
        displayed_results(data.predictions(spark, folder), CLINICAL)
    )


def rolling_window_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the monitor's 50-result rolling window over all history to locate quality drops."""
    return history.rolling_quality(data.scored_results(spark, folder, ["actual"]))


def top_risk_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 patients by latest predicted risk."""
    return history.highest_risks(data.scored_results(spark, folder))


def threshold_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each time a patient's predicted risk crossed 0.5, along with the direction."""
    return history.find_threshold_crossings(data.scored_results(spark, folder))


def rescore_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore past predictions with the current model to show which classes would change."""
    return rescore(
        data.predictions(spark, folder), data.current_forest(spark, folder), CLINICAL
    )
