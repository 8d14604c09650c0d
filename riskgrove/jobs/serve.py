"""Batch jobs that score tables and publish to topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from riskgrove.forest.model import Forest
from riskgrove.functions.keys import decode_utf8
from riskgrove.functions.risk import is_high_risk
from riskgrove.operators.delivery import find_unmatched_inputs
from riskgrove.operators.messages import (
    POSITION_COLUMNS,
    encode_predictions,
    encode_records,
    scored_results,
)
from riskgrove.operators.records import is_complete, label_column, unusable_records
from riskgrove.sources.files import check_paths_disjoint, overwrite_table
from riskgrove.sources.scratch import materialize, scratch_scope
from riskgrove.sources.tables import ensure_parallelism
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec

log = logging.getLogger(__name__)


def score_table(
    records: DataFrame,
    forest: Forest,
    output_path: str,
    quarantine_path: str,
    spec: FeatureSpec,
    keep_features: bool = False,
) -> None:
    """Write scores for complete records and quarantine incomplete ones with a reject reason.

    ``keep_features`` includes the feature columns, so rows can be identified even when the ids
    are not meaningful downstream.
    """
    check_paths_disjoint(records.sparkSession, output_path, quarantine_path)
    scored = forest.score(ensure_parallelism(records.filter(is_complete(spec)))).select(
        spec.id_column,
        *(spec.feature_names if keep_features else ()),
        *(field.name for field in spec.passthrough),
        "raw_0",
        "raw_1",
        "probability",
        "predicted",
        label_column(spec, "actual"),
    )
    incomplete = unusable_records(records.filter(~is_complete(spec)), spec)
    overwrite_table(scored, output_path, "score-table")
    overwrite_table(incomplete, quarantine_path, "score-table (incomplete records)")


def preview_scores(
    records: DataFrame, forest: Forest, spec: FeatureSpec, num_rows: int = 10
) -> DataFrame:
    """Return both class probabilities for the ``num_rows`` complete records with the lowest ids."""
    # Materialize first, or Spark pushes the scoring below the limit and sorts the whole table.
    preview = materialize(
        records.filter(is_complete(spec)).orderBy(spec.id_column).limit(num_rows)
    )
    probabilities = array(1 - col("probability"), "probability")
    return forest.score(preview).select(
        spec.id_column,
        label_column(spec),
        "predicted",
        probabilities.alias("probabilities"),
    )


def rescore(predictions: DataFrame, forest: Forest, spec: FeatureSpec) -> DataFrame:
    """Rescore published predictions from their payload features and compare the risk classes."""
    previous = scored_results(predictions, spec, spec.feature_names).filter(
        is_complete(spec)
    )
    was_high = is_high_risk("probability")
    is_high = is_high_risk("new_probability")
    class_change = (
        when(was_high == is_high, "same").when(is_high, "raised").otherwise("lowered")
    )
    return forest.with_probability(previous, "new_probability").select(
        *POSITION_COLUMNS,
        decode_utf8("msg_key"),
        col("probability").alias("old_probability"),
        "new_probability",
        class_change.alias("class_change"),
    )


def publish_table(
    records: DataFrame, topic: Topic, spec: FeatureSpec, delivery: str | None = None
) -> int:
    """Publish records as keyed JSON messages; return the count, or 0 for a duplicate delivery."""
    num_published = topic.append(
        encode_records(ensure_parallelism(records), spec), delivery
    )
    log.info("published %d messages", num_published)
    return num_published


def backfill(
    spark: SparkSession,
    forest: Forest,
    input_topic: Topic,
    prediction_topic: Topic,
    output_topic: Topic,
    spec: FeatureSpec,
) -> int:
    """Score the valid inputs that have no prediction, publish the results and return the count.

    Predictions already in ``output_topic`` count too, so reruns are idempotent.
    """
    existing_predictions = prediction_topic.read(spark)
    if output_topic != prediction_topic:
        existing_predictions = existing_predictions.unionByName(
            output_topic.read(spark)
        )
    with scratch_scope(spark):
        unmatched = materialize(
            find_unmatched_inputs(input_topic.read(spark), existing_predictions, spec)
        )
        new_predictions = encode_predictions(forest.score(unmatched), spec)
        num_published = (
            0 if unmatched.isEmpty() else output_topic.append(new_predictions)
        )
    log.info("published %d missing predictions", num_published)
    return num_published
