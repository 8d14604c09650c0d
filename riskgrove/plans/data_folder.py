"""Loaders for the data folder tables used by the named queries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskgrove.forest.model import Forest
from riskgrove.forest.store import ModelStore
from riskgrove.operators import messages
from riskgrove.operators.records import is_complete, is_usable
from riskgrove.sources.scratch import scratch_path
from riskgrove.sources.tables import read_table, table_path, ensure_parallelism
from riskgrove.sources.topics import FolderTopic
from riskgrove.spec import CLINICAL
from riskgrove.streaming.runner import RunConfig

INPUT_TOPIC = "record_messages"
PREDICTION_TOPIC = "prediction_messages"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clinical_records")


def complete_records(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).filter(is_complete(CLINICAL))


def usable_records(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).filter(is_usable(CLINICAL))


def inputs(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, INPUT_TOPIC))


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, PREDICTION_TOPIC))


def scored_results(
    spark: SparkSession, folder: str, columns: Collection[str] = ()
) -> DataFrame:
    return messages.scored_results(predictions(spark, folder), CLINICAL, columns)


def labelled_results(
    spark: SparkSession, folder: str, columns: Collection[str] = ()
) -> DataFrame:
    return messages.labelled_results(predictions(spark, folder), CLINICAL, columns)


def input_topic(folder: str) -> FolderTopic:
    return FolderTopic(table_path(folder, INPUT_TOPIC))


def prediction_topic(folder: str) -> FolderTopic:
    return FolderTopic(table_path(folder, PREDICTION_TOPIC))


def current_forest(spark: SparkSession, folder: str) -> Forest:
    return ModelStore(spark, folder).current().forest


def new_stream_run(spark: SparkSession) -> RunConfig:
    """Create a run config that reads a topic from its earliest to its current latest offset."""
    return RunConfig(scratch_path(spark, "checkpoint"))
