"""CLI commands for running streaming jobs and displaying their materialized views."""

from __future__ import annotations

import signal
import threading
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskgrove.cli.arguments import (
    FOREST_ARGS,
    INPUTS_ARG,
    MODEL_ARG,
    OUTPUT_ARG,
    PREDICTIONS_ARG,
    QUARANTINE_ARG,
    SEED_ARG,
    CommandRegistry,
    argument,
    load_current_model,
    build_forest_settings,
)
from riskgrove.forest.store import ModelStore
from riskgrove.functions.clock import SECOND
from riskgrove.functions.risk import THRESHOLD
from riskgrove.operators.delivery import LATENCY_TARGET
from riskgrove.operators.history import RECENT_RESULTS
from riskgrove.sources.tables import COMMIT_SCHEMA, local_table
from riskgrove.sources.topics import Subscription, Topic, open_topic
from riskgrove.streaming import feeds, scorer
from riskgrove.streaming.model_trial import ModelTrial
from riskgrove.streaming.model_updates import (
    RetrainingScorer,
    RetrainPolicy,
    start_rollover_scorer,
)
from riskgrove.streaming.monitor import (
    HourlyQuality,
    LatestRisk,
    MessageCounts,
    RecentPerPartition,
    RecentResults,
)
from riskgrove.streaming.overdue import OverdueInputs
from riskgrove.streaming.prediction_log import PredictionLog
from riskgrove.streaming.runner import RunConfig, await_termination

commands = CommandRegistry()

_RUN_ARGS = (
    argument("--checkpoint", "folder for the stream's progress", required=True),
    argument(
        "--interval",
        "seconds between batches; without it, stop when caught up",
        type=float,
    ),
    argument(
        "--batch-limit", "most messages (Kafka) or files (folders) in a batch", type=int
    ),
)
_STREAM_ARGS = (
    *_RUN_ARGS,
    argument(
        "--from-latest",
        "on the first start, skip what the topic holds",
        action="store_true",
    ),
    argument(
        "--tolerate-loss",
        "carry on past messages that expired unread",
        action="store_true",
    ),
)
_KEEP_ARG = argument(
    "--keep", "number of results to keep", type=int, default=RECENT_RESULTS
)
_QUIET_ARG = argument(
    "--quiet", "only write the lines, without printing them", action="store_true"
)
_VIEWS = {
    "monitor": RecentResults,
    "monitor-partitions": RecentPerPartition,
    "monitor-risk": LatestRisk,
    "monitor-hours": HourlyQuality,
    "monitor-counts": MessageCounts,
    "monitor-overdue": OverdueInputs,
}


def _open_source_topic(address: str, options: Namespace) -> Topic:
    subscription = Subscription(
        options.from_latest, options.tolerate_loss, options.batch_limit
    )
    return open_topic(address, subscription)


def _build_run_config(options: Namespace) -> RunConfig:
    return RunConfig(options.checkpoint, options.interval)


def _await_termination(query: StreamingQuery) -> None:
    """Block until the query ends; SIGINT or SIGTERM stops it with its progress checkpointed."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        await_termination(query, stop_event)
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


@commands.add(
    MODEL_ARG,
    INPUTS_ARG,
    PREDICTIONS_ARG,
    QUARANTINE_ARG,
    argument("--progress", "folder for reports"),
    *_STREAM_ARGS,
)
def score_stream(spark: SparkSession, options: Namespace) -> None:
    """Publish a prediction for every valid input and quarantine invalid messages."""
    forest, spec = load_current_model(spark, options)
    source = _open_source_topic(options.inputs, options)
    sink = open_topic(options.predictions)
    outputs = scorer.ScorerOutputs(sink, options.quarantine, options.progress)
    _await_termination(
        scorer.start_scorer(
            spark, forest, source, outputs, _build_run_config(options), spec
        )
    )


@commands.add(
    MODEL_ARG,
    argument("folder", "folder that exports land in"),
    OUTPUT_ARG,
    QUARANTINE_ARG,
    *_RUN_ARGS,
)
def score_folder(spark: SparkSession, options: Namespace) -> None:
    """Score each CSV export once as it lands in a folder."""
    forest, spec = load_current_model(spark, options)
    paths = (options.folder, options.output, options.quarantine)
    _await_termination(
        scorer.start_csv_scorer(
            spark, forest, *paths, _build_run_config(options), spec, options.batch_limit
        )
    )


@commands.add(MODEL_ARG, INPUTS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def score_by_time(spark: SparkSession, options: Namespace) -> None:
    """Score every input with the model that was current when it was sent."""
    store = ModelStore(spark, options.model)
    source = _open_source_topic(options.inputs, options)
    _, spec = load_current_model(spark, options)
    _await_termination(
        start_rollover_scorer(
            store, source, options.output, _build_run_config(options), spec
        )
    )


@commands.add(
    MODEL_ARG,
    INPUTS_ARG,
    PREDICTIONS_ARG,
    QUARANTINE_ARG,
    argument("history", "folder for the labelled messages and the decisions"),
    argument(
        "--min-auc", "lowest acceptable AUC", type=float, default=RetrainPolicy.min_auc
    ),
    argument(
        "--max-drop",
        "largest acceptable fall",
        type=float,
        default=RetrainPolicy.max_drop,
    ),
    argument(
        "--min-labels", "outcomes per check", type=int, default=RetrainPolicy.min_labels
    ),
    *FOREST_ARGS,
    *_STREAM_ARGS,
)
def score_and_retrain(spark: SparkSession, options: Namespace) -> None:
    """Score the inputs, retraining and replacing the model whenever its AUC degrades."""
    _, spec = load_current_model(spark, options)
    thresholds = (options.min_auc, options.max_drop, options.min_labels)
    policy = RetrainPolicy(*thresholds, settings=build_forest_settings(options))
    outputs = scorer.ScorerOutputs(open_topic(options.predictions), options.quarantine)
    job = RetrainingScorer(
        ModelStore(spark, options.model), outputs, options.history, spec, policy
    )
    _await_termination(
        job.start(
            _open_source_topic(options.inputs, options), _build_run_config(options)
        )
    )


@commands.add(
    MODEL_ARG, INPUTS_ARG, OUTPUT_ARG, QUARANTINE_ARG, SEED_ARG, *_STREAM_ARGS
)
def compare_live(spark: SparkSession, options: Namespace) -> None:
    """A/B test the two latest models, assigning each patient to one, and report AUC per arm."""
    _, spec = load_current_model(spark, options)
    trial = ModelTrial(ModelStore(spark, options.model), options.output, options.seed)
    source = _open_source_topic(options.inputs, options)
    _await_termination(
        trial.start(source, options.quarantine, _build_run_config(options), spec)
    )
    trial.report().show()


@commands.add(INPUTS_ARG, QUARANTINE_ARG, *_STREAM_ARGS)
def check_stream(spark: SparkSession, options: Namespace) -> None:
    """Validate the inputs and quarantine invalid messages, without scoring."""
    source = _open_source_topic(options.inputs, options)
    run_config = _build_run_config(options)
    _await_termination(
        scorer.start_quarantine(
            spark, source, options.quarantine, run_config, options.spec
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, _KEEP_ARG, *_STREAM_ARGS)
def monitor(spark: SparkSession, options: Namespace) -> None:
    """Track the latest predictions, their actual outcomes and the running total."""
    view = RecentResults(spark, options.output, options.keep)
    _await_termination(
        view.start(
            _open_source_topic(options.predictions, options),
            _build_run_config(options),
            options.spec,
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, _KEEP_ARG, *_STREAM_ARGS)
def monitor_partitions(spark: SparkSession, options: Namespace) -> None:
    """Track the latest predictions for each partition."""
    view = RecentPerPartition(spark, options.output, options.keep)
    _await_termination(
        view.start(
            _open_source_topic(options.predictions, options),
            _build_run_config(options),
            options.spec,
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def monitor_risk(spark: SparkSession, options: Namespace) -> None:
    """Track the latest risk score for each patient."""
    view = LatestRisk(spark, options.output)
    _await_termination(
        view.start(
            _open_source_topic(options.predictions, options),
            _build_run_config(options),
            options.spec,
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def monitor_hours(spark: SparkSession, options: Namespace) -> None:
    """Track hourly counts of predicted versus actual outcomes."""
    view = HourlyQuality(spark, options.output)
    _await_termination(
        view.start(
            _open_source_topic(options.predictions, options),
            _build_run_config(options),
            options.spec,
        )
    )


@commands.add(INPUTS_ARG, PREDICTIONS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def monitor_counts(spark: SparkSession, options: Namespace) -> None:
    """Track running message counts for the input and prediction topics."""
    topics = {
        name: _open_source_topic(name, options)
        for name in (options.inputs, options.predictions)
    }
    _await_termination(
        MessageCounts(spark, options.output).start(topics, _build_run_config(options))
    )


@commands.add(
    INPUTS_ARG,
    PREDICTIONS_ARG,
    OUTPUT_ARG,
    argument("--seconds", "time allowed", type=float, default=LATENCY_TARGET / SECOND),
    *_STREAM_ARGS,
)
def monitor_overdue(spark: SparkSession, options: Namespace) -> None:
    """Track inputs that received no prediction within the latency target."""
    view = OverdueInputs(spark, options.output, int(options.seconds * SECOND))
    topics = (
        _open_source_topic(address, options)
        for address in (options.inputs, options.predictions)
    )
    _await_termination(view.start(*topics, _build_run_config(options), options.spec))


@commands.add(
    argument("view", "the command that keeps it", choices=_VIEWS),
    argument("folder", "its output"),
)
def show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a monitor's view, even while the monitor is running."""
    view = _VIEWS[options.view](spark, options.folder)
    view.read().show(120, truncate=80)
    if isinstance(view, RecentResults):
        view.totals().show()


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, _QUIET_ARG, *_STREAM_ARGS)
def log(spark: SparkSession, options: Namespace) -> None:
    """Write and print a numbered log line for each prediction as it arrives."""
    job = PredictionLog(spark, options.output, None if options.quiet else print)
    _await_termination(
        job.start(
            _open_source_topic(options.predictions, options),
            _build_run_config(options),
            options.spec,
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive all predictions as typed rows, partitioned by day."""
    source = _open_source_topic(options.predictions, options)
    _await_termination(
        feeds.start_archive(
            spark, source, options.output, _build_run_config(options), options.spec
        )
    )


@commands.add(
    PREDICTIONS_ARG,
    OUTPUT_ARG,
    argument("--above", "risk limit", type=float, default=THRESHOLD),
    *_STREAM_ARGS,
)
def alerts(spark: SparkSession, options: Namespace) -> None:
    """Write an alert for every high-risk prediction."""
    source = _open_source_topic(options.predictions, options)
    run_config = _build_run_config(options)
    _await_termination(
        feeds.start_alerts(
            spark, source, options.output, run_config, options.spec, options.above
        )
    )


@commands.add(PREDICTIONS_ARG, OUTPUT_ARG, *_STREAM_ARGS)
def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Copy predictions to a message folder, dropping redelivered duplicates."""
    source = _open_source_topic(options.predictions, options)
    run_config = _build_run_config(options)
    _await_termination(
        feeds.start_deduplication(
            spark, source, options.output, run_config, options.spec
        )
    )


@commands.add(
    PREDICTIONS_ARG,
    OUTPUT_ARG,
    argument("--reader", "the reader's name", default="monitor"),
    argument("--commits", "Parquet table of offsets that the reader committed earlier"),
    *_STREAM_ARGS,
)
def feed(spark: SparkSession, options: Namespace) -> None:
    """Deliver a consumer's unread predictions and report lost offsets."""
    commits_df = local_table(spark, COMMIT_SCHEMA)
    if options.commits:
        commits_df = spark.read.schema(COMMIT_SCHEMA).parquet(options.commits)
    job = feeds.ResumableFeed(spark, options.output, options.reader)
    source = _open_source_topic(options.predictions, options)
    _await_termination(
        job.start(source, commits_df, _build_run_config(options), options.spec)
    )
    job.lost_offsets().orderBy("partition_id", "first_lost").show()
