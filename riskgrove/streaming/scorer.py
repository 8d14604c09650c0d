"""Streaming jobs that score records from a topic or from CSV files."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from riskgrove.forest.model import Forest
from riskgrove.operators.messages import (
    POSITION_COLUMNS,
    decode_inputs,
    encode_predictions,
    rejected_inputs,
)
from riskgrove.operators.records import feature_reject_reason
from riskgrove.sources import files
from riskgrove.sources.csv_files import parse_data_lines, stream_exports
from riskgrove.sources.tables import is_small, local_table
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec, schema_of
from riskgrove.streaming.runner import Batch, RunConfig, cached

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "reason string, bad_features array<string>"
)
PROGRESS_SCHEMA = (
    "batch_no bigint, started_at timestamp, messages_read bigint, messages_scored bigint, "
    "messages_rejected bigint, duration_ms bigint"
)


@dataclass(frozen=True)
class ScorerOutputs:
    """Scorer sinks: the prediction topic, quarantine table and optional batch metrics table."""

    predictions: Topic
    quarantine: str
    progress: str | None = None

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return files.read_parquet_recursive(spark, self.quarantine, QUARANTINE_SCHEMA)

    def read_progress(self, spark: SparkSession) -> DataFrame:
        return files.read_parquet_recursive(spark, self.progress, PROGRESS_SCHEMA)


def start_scorer(
    spark: SparkSession,
    forest: Forest,
    source: Topic,
    outputs: ScorerOutputs,
    run_config: RunConfig,
    spec: FeatureSpec,
) -> StreamingQuery:
    """Publish one prediction for every valid input and quarantine every other message.

    The model is loaded once, before the first batch. Each message is parsed once for both
    sinks, and file writes are idempotent across batch retries.
    """
    forest = forest.pinned()
    messages = source.read_stream(spark, run_config.checkpoint)
    return run_config.each_batch(
        messages, lambda batch: score_batch(batch, forest, outputs, spec)
    )


def score_batch(
    batch: Batch, forest: Forest, outputs: ScorerOutputs, spec: FeatureSpec
) -> None:
    start_time = time.time()
    with cached(decode_for_scoring(batch.rows, spec)) as decoded:
        write_outcomes(decoded, batch.name, forest, outputs, spec)
        if outputs.progress:
            _write_progress_report(decoded, batch, start_time, outputs.progress)


def decode_for_scoring(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply ``decode_inputs``, keeping the raw payload only for messages to be quarantined."""
    raw_if_rejected = when(col("status") != "valid", col("msg_value"))
    return decode_inputs(_rebalance_messages(messages), spec).withColumn(
        "msg_value", raw_if_rejected
    )


def _rebalance_messages(messages: DataFrame) -> DataFrame:
    """Range-partition messages by topic position to balance the tasks, unless the input is small.

    A scan with enough tasks can still be skewed, because a single task reads an entire Parquet
    row group or broker partition.
    """
    if is_small(messages):
        return messages
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartitionByRange(
        max(parallelism, messages.rdd.getNumPartitions()), *POSITION_COLUMNS
    )


def write_outcomes(
    decoded: DataFrame,
    batch_name: str,
    forest: Forest,
    outputs: ScorerOutputs,
    spec: FeatureSpec,
) -> None:
    scored = forest.score(decoded.filter(col("status") == "valid"))
    outputs.predictions.append(encode_predictions(scored, spec), batch_name)
    files.write_once(
        rejected_inputs(decoded, spec), f"{outputs.quarantine}/{batch_name}"
    )


def _write_progress_report(
    decoded: DataFrame, batch: Batch, start_time: float, path: str
) -> None:
    n_read, n_scored = decoded.agg(
        count("*"), count_if(col("status") == "valid")
    ).first()
    duration_ms = int((time.time() - start_time) * 1000)
    log.info(
        "batch %d: scored %d of %d messages in %d ms",
        batch.number,
        n_scored,
        n_read,
        duration_ms,
    )
    started_at = datetime.fromtimestamp(start_time, timezone.utc)
    metrics = (
        batch.number,
        started_at,
        n_read,
        n_scored,
        n_read - n_scored,
        duration_ms,
    )
    report = local_table(decoded.sparkSession, PROGRESS_SCHEMA, [metrics])
    files.write_once(report, f"{path}/{batch.name}")


def start_quarantine(
    spark: SparkSession,
    source: Topic,
    path: str,
    run_config: RunConfig,
    spec: FeatureSpec,
) -> StreamingQuery:
    """Validate inputs and append the invalid ones to a quarantine table. Requires no model."""
    decoded = decode_inputs(source.read_stream(spark, run_config.checkpoint), spec)
    return run_config.append_to_table(rejected_inputs(decoded, spec), path)


def scored_lines_schema(spec: FeatureSpec) -> str:
    return (
        f"file_name string, {schema_of(spec.fields)}, probability double, predicted int"
    )


def start_csv_scorer(
    spark: SparkSession,
    forest: Forest,
    input_dir: str,
    output_dir: str,
    quarantine_dir: str,
    run_config: RunConfig,
    spec: FeatureSpec,
    max_files: int | None = None,
) -> StreamingQuery:
    """Score each CSV file arriving in ``input_dir`` once; quarantine invalid or incomplete lines."""
    forest = forest.pinned()
    reason = col("reject_reason")

    def score_files(batch: Batch) -> None:
        lines = parse_data_lines(batch.rows, spec.fields, feature_reject_reason(spec))
        scored = forest.score(lines.filter(reason.isNull())).select(
            "file_name", *spec.field_names, "probability", "predicted"
        )
        rejected = lines.filter(reason.isNotNull()).select(
            "file_name", "line_text", reason.alias("reason")
        )
        files.write_once(scored, f"{output_dir}/{batch.name}")
        files.write_once(rejected, f"{quarantine_dir}/{batch.name}")

    return run_config.each_batch(
        stream_exports(spark, input_dir, max_files), score_files
    )
