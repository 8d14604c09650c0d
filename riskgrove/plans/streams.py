"""Queries that run a streaming job over an entire topic and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgrove.forest.store import ModelStore
from riskgrove.functions.keys import decode_utf8
from riskgrove.operators.joins import join_small
from riskgrove.operators.messages import POSITION_COLUMNS, decode_results
from riskgrove.plans import data_folder as data
from riskgrove.sources.files import read_parquet_recursive
from riskgrove.sources.scratch import scratch_path
from riskgrove.sources.tables import read_table
from riskgrove.sources.topics import FolderTopic
from riskgrove.spec import CLINICAL
from riskgrove.streaming import feeds, monitor, scorer
from riskgrove.streaming.model_trial import ModelTrial
from riskgrove.streaming.model_updates import ROLLOVER_SCHEMA, start_rollover_scorer
from riskgrove.streaming.overdue import OverdueInputs
from riskgrove.streaming.runner import await_termination


def score_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scorer and return the keyed JSON prediction published for each valid input."""
    topic = FolderTopic(scratch_path(spark, "predictions"))
    outputs = scorer.ScorerOutputs(topic, scratch_path(spark, "quarantine"))
    forest = data.current_forest(spark, folder)
    source = data.input_topic(folder)
    await_termination(
        scorer.start_scorer(
            spark, forest, source, outputs, data.new_stream_run(spark), CLINICAL
        )
    )
    column_mapping = CLINICAL.published_names
    return (
        decode_results(topic.read_by_input(spark), CLINICAL, column_mapping)
        .select(
            *POSITION_COLUMNS,
            decode_utf8("msg_key"),
            decode_utf8("msg_value"),
            *column_mapping,
        )
        .withColumnsRenamed(column_mapping)
    )


def stream_model_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Score each valid input with the model that was active when it was sent."""
    store = ModelStore(spark, folder)
    path = scratch_path(spark, "scores")
    source = data.input_topic(folder)
    run_config = data.new_stream_run(spark)
    await_termination(start_rollover_scorer(store, source, path, run_config, CLINICAL))
    return read_parquet_recursive(spark, path, ROLLOVER_SCHEMA)


def stream_ab_test_models(spark: SparkSession, folder: str) -> DataFrame:
    """A/B test the two latest models and return each valid input's score with its arm's AUC."""
    trial = ModelTrial(ModelStore(spark, folder), scratch_path(spark, "trial"))
    source = data.input_topic(folder)
    quarantine_path = scratch_path(spark, "quarantine")
    await_termination(
        trial.start(source, quarantine_path, data.new_stream_run(spark), CLINICAL)
    )
    aucs = trial.report().select("arm", "arm_auc")
    return join_small(trial.predictions().drop("predicted"), aucs, ["arm"], "left")


def stream_quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine inputs that cannot be scored, with their raw bytes and rejection reason."""
    source = data.input_topic(folder)
    path = scratch_path(spark, "quarantine")
    await_termination(
        scorer.start_quarantine(
            spark, source, path, data.new_stream_run(spark), CLINICAL
        )
    )
    return read_parquet_recursive(spark, path, scorer.QUARANTINE_SCHEMA)


def archive_prediction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the prediction topic to a table partitioned by day and return the typed rows."""
    source = data.prediction_topic(folder)
    path = scratch_path(spark, "archive")
    await_termination(
        feeds.start_archive(spark, source, path, data.new_stream_run(spark), CLINICAL)
    )
    return feeds.read_archive(spark, path, CLINICAL).drop("sent_at", "raw_value")


def stream_high_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each prediction above the 0.5 risk threshold."""
    source = data.prediction_topic(folder)
    path = scratch_path(spark, "alerts")
    await_termination(
        feeds.start_alerts(spark, source, path, data.new_stream_run(spark), CLINICAL)
    )
    return read_parquet_recursive(spark, path, feeds.ALERT_SCHEMA)


def stream_drop_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate predictions redelivered by retries, replays and restarts."""
    source = data.prediction_topic(folder)
    path = scratch_path(spark, "unique")
    await_termination(
        feeds.start_deduplication(
            spark, source, path, data.new_stream_run(spark), CLINICAL
        )
    )
    return (
        FolderTopic(path).read(spark).select("msg_key", "msg_value", *POSITION_COLUMNS)
    )


def resume_prediction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from the monitor's committed offsets and return the unconsumed results."""
    feed = feeds.ResumableFeed(spark, scratch_path(spark, "feed"), reader="monitor")
    commits = read_table(spark, folder, "reader_commits")
    await_termination(
        feed.start(
            data.prediction_topic(folder), commits, data.new_stream_run(spark), CLINICAL
        )
    )
    return feed.delivered()


def monitor_prediction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitor's latest 50 predictions with their outcomes and the running total."""
    view = monitor.RecentResults(spark, scratch_path(spark, "recent"))
    await_termination(
        view.start(data.prediction_topic(folder), data.new_stream_run(spark), CLINICAL)
    )
    return view.read()


def stream_recent_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 50 results per partition in arrival order."""
    view = monitor.RecentPerPartition(spark, scratch_path(spark, "recent"))
    await_termination(
        view.start(data.prediction_topic(folder), data.new_stream_run(spark), CLINICAL)
    )
    return view.read()


def stream_latest_risk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each patient's latest risk and return the resulting table."""
    view = monitor.LatestRisk(spark, scratch_path(spark, "latest"))
    await_termination(
        view.start(data.prediction_topic(folder), data.new_stream_run(spark), CLINICAL)
    )
    return view.read()


def stream_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly confusion matrix counts, including late-arriving results."""
    view = monitor.HourlyQuality(spark, scratch_path(spark, "hours"))
    await_termination(
        view.start(data.prediction_topic(folder), data.new_stream_run(spark), CLINICAL)
    )
    return view.read()


def stream_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running message counts per partition for both topics."""
    topics = {
        data.INPUT_TOPIC: data.input_topic(folder),
        data.PREDICTION_TOPIC: data.prediction_topic(folder),
    }
    view = monitor.MessageCounts(spark, scratch_path(spark, "counts"))
    await_termination(view.start(topics, data.new_stream_run(spark)))
    return view.read()


def stream_overdue_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid inputs that received no prediction within five seconds."""
    view = OverdueInputs(spark, scratch_path(spark, "overdue"))
    inputs = data.input_topic(folder)
    predictions = data.prediction_topic(folder)
    await_termination(
        view.start(inputs, predictions, data.new_stream_run(spark), CLINICAL)
    )
    return view.read()
