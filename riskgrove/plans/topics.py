"""Queries that publish to or audit the input and prediction topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgrove.functions.keys import decode_utf8
from riskgrove.jobs.serve import backfill, publish_table
from riskgrove.operators import delivery, offsets
from riskgrove.operators.messages import (
    POSITION_COLUMNS,
    decode_inputs,
    decode_records,
    decode_results,
)
from riskgrove.operators.profiling import audit_fields
from riskgrove.operators.reshaping import union_with_tag
from riskgrove.plans import data_folder as data
from riskgrove.sources.scratch import scratch_path
from riskgrove.sources.tables import read_table
from riskgrove.sources.topics import FolderTopic
from riskgrove.spec import CLINICAL


def _read_both_topics(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = (data.INPUT_TOPIC, data.PREDICTION_TOPIC)
    return {name: read_table(spark, folder, name) for name in names}


def _latencies(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.compute_latencies(
        data.inputs(spark, folder), data.predictions(spark, folder), CLINICAL
    )


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each record as a keyed JSON message, then read it back and decode it."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    publish_table(data.records(spark, folder), topic, CLINICAL)
    return decode_records(topic.read(spark), CLINICAL)


def decode_record_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the input topic into typed columns, keeping parsable fields of malformed messages."""
    decoded_df = decode_inputs(data.inputs(spark, folder), CLINICAL)
    return decoded_df.select(
        *POSITION_COLUMNS, decode_utf8("msg_key"), "status", *CLINICAL.field_names
    )


def payload_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report input schema violations by field."""
    return audit_fields(data.inputs(spark, folder), CLINICAL.fields)


def key_reuse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate input keys, distinguishing replays from keys reused for different records."""
    return delivery.find_reused_keys(data.inputs(spark, folder), CLINICAL)


def reconcile_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys whose valid inputs did not receive exactly one prediction each."""
    inputs = data.inputs(spark, folder)
    predictions = data.predictions(spark, folder)
    return delivery.find_unreconciled_keys(inputs, predictions, CLINICAL)


def scoring_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each result's input-to-prediction latency against the five-second target."""
    return _latencies(spark, folder).drop("sent_at")


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate daily latency percentiles and how often the five-second target was met."""
    return delivery.daily_latency(_latencies(spark, folder))


def throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count input and output messages per minute, with running totals, to show peaks and stalls."""
    return offsets.minute_throughput(*_read_both_topics(spark, folder).values())


def lost_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps in both topics, which consumers that tolerate data loss would skip."""
    messages = union_with_tag("topic_name", _read_both_topics(spark, folder))
    return offsets.find_offset_gaps_with_timestamps(
        messages, by=["topic_name", "partition_id"]
    )


def reader_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the scorer's and monitor's consumer lag, and messages that expired unconsumed."""
    topics = dict(zip(("scorer", "monitor"), _read_both_topics(spark, folder).values()))
    return offsets.reader_backlog(topics, read_table(spark, folder, "reader_commits"))


def backfill_unanswered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return predictions for valid inputs that never received one."""
    backfill_topic = FolderTopic(scratch_path(spark, "backfill"))
    forest = data.current_forest(spark, folder)
    backfill(
        spark,
        forest,
        data.input_topic(folder),
        data.prediction_topic(folder),
        backfill_topic,
        CLINICAL,
    )
    score_cols = ["probability", "predicted", "actual"]
    published_df = decode_results(
        backfill_topic.read_by_input(spark), CLINICAL, score_cols
    )
    return published_df.select(*POSITION_COLUMNS, decode_utf8("msg_key"), *score_cols)
