"""Streaming results must match batch results regardless of batching, restarts and crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from riskgrove.forest import model
from riskgrove.forest.store import ModelStore
from riskgrove.functions.clock import SECOND
from riskgrove.operators import joins
from riskgrove.plans import named_queries, sql
from riskgrove.sources.files import read_parquet_recursive
from riskgrove.sources.tables import local_table, read_table
from riskgrove.sources.topics import FolderTopic, Subscription
from riskgrove.spec import CLINICAL
from riskgrove.streaming import feeds, live_table, monitor, overdue
from riskgrove.streaming.live_table import LiveTable
from riskgrove.streaming.model_trial import ModelTrial
from riskgrove.streaming.model_updates import ROLLOVER_SCHEMA, start_rollover_scorer
from riskgrove.streaming.overdue import OverdueInputs
from riskgrove.streaming.prediction_log import PredictionLog
from riskgrove.streaming.runner import RunConfig, await_termination
from riskgrove.streaming.scorer import start_quarantine
from tests import made_up
from tests.comparison import assert_same_rows, assert_same_table, to_tuples, run_sql
from tests.restarts import delete_last_commit


class StreamHarness:
    """Publishes three out-of-order batches to two topics, simulating restarts and crashes."""

    def __init__(self, folder):
        self.folder = folder
        self.inputs = FolderTopic(str(folder / "record_messages"))
        self.predictions = FolderTopic(str(folder / "prediction_messages"))
        self.run = RunConfig(str(folder / "checkpoint"))
        self.output = str(folder / "output")

    def play(self, start_query):
        tables = made_up.generate_edge_case_tables()
        for batch_index in range(3):
            for name in ("record_messages", "prediction_messages"):
                made_up.publish_messages(
                    self.folder / name, tables[name][batch_index::3]
                )
            await_termination(start_query())
            if batch_index:
                delete_last_commit(self.folder / "checkpoint")
        await_termination(start_query())


@pytest.fixture
def stage(tmp_path, tiny_slices):
    return StreamHarness(tmp_path)


@pytest.fixture
def expected(awkward_folder):
    return lambda name: run_sql(awkward_folder, sql.statement(name))


@pytest.mark.parametrize(
    "name, make_view",
    {
        "monitor_prediction_stream": monitor.RecentResults,
        "stream_recent_per_partition": monitor.RecentPerPartition,
        "stream_latest_risk_upsert": lambda *args: monitor.LatestRisk(
            *args, merge_every=2
        ),
        "stream_hourly_quality": monitor.HourlyQuality,
    }.items(),
)
def test_prediction_views_match_batch(spark, stage, expected, name, make_view):
    assert make_view(spark, stage.output).read().count() == 0
    stage.play(
        lambda: make_view(spark, stage.output).start(
            stage.predictions, stage.run, CLINICAL
        )
    )
    assert_same_table(make_view(spark, stage.output).read(), expected(name))


def test_message_counts_match_batch(spark, stage, expected):
    view = monitor.MessageCounts(spark, stage.output)
    topics = {"record_messages": stage.inputs, "prediction_messages": stage.predictions}
    stage.play(lambda: view.start(topics, stage.run))
    assert_same_table(view.read(), expected("stream_message_counts"))


@pytest.mark.parametrize("merge_every, broadcast_limit", [(2, 0), (8, 1000)])
def test_overdue_inputs_match_batch(
    spark, stage, expected, monkeypatch, merge_every, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    view = OverdueInputs(spark, stage.output, merge_every=merge_every)
    stage.play(lambda: view.start(stage.inputs, stage.predictions, stage.run, CLINICAL))
    assert_same_table(view.read(), expected("stream_overdue_inputs"))


def publish_and_get_overdue_offsets(view, harness, inputs=(), results=()):
    """Publish messages given as (offset, key, seconds) and return the overdue offsets."""
    payload = made_up.make_input_payload(made_up.generate_patients(1)[0])
    for name, events in (("record_messages", inputs), ("prediction_messages", results)):
        messages = [
            made_up.make_message(offset, key, payload, seconds=seconds)
            for offset, key, seconds in events
        ]
        made_up.publish_messages(harness.folder / name, messages)
    await_termination(
        view.start(harness.inputs, harness.predictions, harness.run, CLINICAL)
    )
    return sorted(row.msg_offset for row in view.read().collect())


def test_overdue_batch_writes_results_once_without_rereading(spark, stage, monkeypatch):
    original_apply, files_read = LiveTable.apply, []

    def spy_apply(table, changes, batch_name):
        files_read.extend(path for path in changes.inputFiles() if "/answers/" in path)
        original_apply(table, changes, batch_name)

    monkeypatch.setattr(LiveTable, "apply", spy_apply)
    view = OverdueInputs(spark, stage.output)
    inputs = [(0, "a", 4), (1, None, 4), (2, "b", 4), (2, "b", 4)]
    results = [(0, "a", 6), (0, "a", 6), (1, "a", 9), (2, None, 6)]
    assert publish_and_get_overdue_offsets(view, stage, inputs, results) == [2]
    assert files_read == []
    assert (
        read_parquet_recursive(spark, f"{stage.output}/answers", "slot bigint").count()
        == 1
    )
    # These inputs arrive late, and their matching results are stored in the next time slot.
    assert publish_and_get_overdue_offsets(
        view, stage, [(3, "a", 1), (4, "a", 1.5)]
    ) == [2, 3]
    assert publish_and_get_overdue_offsets(view, stage) == [2, 3]


def test_overdue_inputs_match_results_stored_without_first_timestamp(spark, stage):
    start = int(made_up.START_TIME.timestamp()) * SECOND
    slot = start // (5 * SECOND)
    timestamp = start + 6 * SECOND
    schema = "msg_key binary, slot bigint, last_in_slot bigint, first_in_next bigint"
    stored_df = local_table(
        spark,
        schema,
        [(b"a", slot, None, timestamp), (b"a", slot + 1, timestamp, None)],
    )
    LiveTable(spark, f"{stage.output}/answers", schema).apply(stored_df, "earlier")
    view = OverdueInputs(spark, stage.output, merge_every=2)
    assert publish_and_get_overdue_offsets(view, stage, [(0, "a", 1), (1, "a", 2)]) == [
        0
    ]
    assert publish_and_get_overdue_offsets(
        view, stage, [(2, "a", 2), (3, "a", 6), (4, "a", 7)]
    ) == [0, 4]


def test_late_message_does_not_scan_intervening_history(spark, tmp_path):
    def count_scanned_rows(num_slots):
        path = str(tmp_path / str(num_slots))
        history_df = spark.range(num_slots).toDF("slot")
        table = LiveTable(spark, path, "slot bigint", order=["slot"])
        table.apply(history_df.orderBy(F.hash("slot")), "history")
        events_df = spark.range(0, num_slots, num_slots - 1).toDF("slot")
        pruned_df = overdue._build_pruning_filter(events_df)(table.read())
        assert len(pruned_df.collect()) == 3
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        assert count_scanned_rows(1_000_000) <= count_scanned_rows(100_000) < 50_000


@pytest.mark.parametrize("size, periods", [(0, 0), (128, 128), (129, 17), (17_100, 35)])
def test_batch_periods_are_summarised_in_one_pass(spark, size, periods):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def to_slot(row_id):
        rows_read.add(1)
        return 64 * (row_id - 64)

    summaries = overdue._summarise_periods(
        spark.range(0, size, 1, 2).select(to_slot("id").alias("slot"))
    )
    assert len(summaries) == periods
    assert rows_read.value == sum(period.rows for period in summaries) == size
    assert all(
        period.last - period.first == 64 * (period.rows - 1) for period in summaries
    )


def test_trial_arm_assignment_is_stable_across_restarts(spark, stage, awkward_folder):
    trial = ModelTrial(ModelStore(spark, awkward_folder), stage.output)
    quarantine_path = str(stage.folder / "quarantine")
    stage.play(lambda: trial.start(stage.inputs, quarantine_path, stage.run, CLINICAL))
    batch_df = named_queries()["stream_ab_test_models"](spark, awkward_folder)
    assert_same_rows(trial.predictions().drop("predicted"), batch_df.drop("arm_auc"))
    scored_count = sum(row.message_count for row in trial.report().collect())
    rejected_count = read_parquet_recursive(
        spark, quarantine_path, "reason string"
    ).count()
    assert scored_count + rejected_count == stage.inputs.read(spark).count()


def test_log_numbering_survives_crashes_and_follows_offset_order(
    spark, stage, expected
):
    messages = made_up.generate_edge_case_tables()["prediction_messages"]
    messages.sort(key=lambda message: message["msg_offset"])
    source = FolderTopic(stage.predictions.path, Subscription(batch_limit=1))
    emitted_lines = []
    log = PredictionLog(spark, stage.output, emitted_lines.append)
    for batch in (messages[:70], messages[70:]):
        for chunk in (batch[30:], batch[:30]):
            made_up.publish_messages(stage.folder / "prediction_messages", chunk)
        await_termination(log.start(source, stage.run, CLINICAL))
        delete_last_commit(stage.folder / "checkpoint")

    lines = log.read().orderBy("log_no").collect()
    batch_rows = to_tuples(expected("prediction_log_lines"))
    expected_lines = sorted(
        (*position, line.split("] ", 1)[1]) for _, *position, line in batch_rows
    )
    by_partition = sorted(lines, key=lambda line: line.partition_id)
    assert [(*line[:2], line.log_text) for line in by_partition] == expected_lines
    numbered_lines = [
        f"[{line_no}] {line.log_text}" for line_no, line in enumerate(lines, 1)
    ]
    assert list(dict.fromkeys(emitted_lines)) == numbered_lines
    assert to_tuples(log.totals()) == [(len(lines), len(messages) - len(lines))]


def test_quarantine_matches_batch(spark, stage, expected):
    stage.play(
        lambda: start_quarantine(spark, stage.inputs, stage.output, stage.run, CLINICAL)
    )
    assert_same_table(
        spark.read.parquet(stage.output), expected("stream_quarantine_messages")
    )


def test_alerts_match_batch(spark, stage, expected):
    job_args = (spark, stage.predictions, stage.output, stage.run, CLINICAL)
    stage.play(lambda: feeds.start_alerts(*job_args))
    assert_same_table(
        spark.read.parquet(stage.output), expected("stream_high_risk_alerts")
    )


@pytest.mark.parametrize("node_limit", [model.MAX_BROADCAST_NODES, 120])
def test_model_rollover_matches_batch(
    spark, stage, expected, awkward_folder, monkeypatch, node_limit
):
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", node_limit)
    job_args = (
        ModelStore(spark, awkward_folder),
        stage.inputs,
        stage.output,
        stage.run,
        CLINICAL,
    )
    stage.play(lambda: start_rollover_scorer(*job_args))
    scores_df = read_parquet_recursive(spark, stage.output, ROLLOVER_SCHEMA)
    assert_same_table(scores_df, expected("stream_model_rollover"))


def test_archive_matches_batch(spark, stage, expected, awkward_folder):
    job_args = (spark, stage.predictions, stage.output, stage.run, CLINICAL)
    stage.play(lambda: feeds.start_archive(*job_args))
    archive_df = feeds.read_archive(spark, stage.output, CLINICAL)
    assert_same_table(
        archive_df.drop("sent_at", "raw_value"), expected("archive_prediction_stream")
    )
    assert (stage.folder / "output" / "sent_day=2025-03-04").is_dir()
    corrupt_sql = "SELECT msg_value FROM $messages WHERE body IS NULL AND topic_name LIKE 'prediction%'"
    corrupt_df = archive_df.filter("is_corrupt").select("raw_value")
    assert_same_rows(
        corrupt_df, to_tuples(run_sql(awkward_folder, sql.with_views(corrupt_sql)))
    )


def test_deduplication_matches_batch(spark, stage, awkward_folder):
    near_duplicates = [(None, b" {}"), (b"", b" {}"), (b" ", b"{}")]
    messages = [
        made_up.make_message(n, *content, partition=9)
        for n, content in enumerate(near_duplicates * 2)
    ]
    made_up.publish_messages(stage.folder / "prediction_messages", messages)
    job_args = (spark, stage.predictions, stage.output, stage.run, CLINICAL)
    stage.play(lambda: feeds.start_deduplication(*job_args))
    distinct_sql = sql.with_views("SELECT DISTINCT msg_key, msg_value FROM $results")
    deduplicated_df = (
        FolderTopic(stage.output).read(spark).select("msg_key", "msg_value")
    )
    assert_same_rows(
        deduplicated_df,
        to_tuples(run_sql(awkward_folder, distinct_sql)) + near_duplicates,
    )


def test_monitor_is_readable_while_running(spark, stage):
    view = monitor.RecentResults(spark, stage.output, keep=2)
    query = view.start(
        stage.predictions, RunConfig(stage.run.checkpoint, interval=0.1), CLINICAL
    )
    try:
        for offsets, totals in (([1, 5, 3], (3, 1)), ([0, 2], (5, 2))):
            results = [made_up.make_message(offset, "k", "{}") for offset in offsets]
            corrupt_message = made_up.make_message(offsets[0], "k", "{", partition=1)
            made_up.publish_messages(
                stage.folder / "prediction_messages", [*results, corrupt_message]
            )
            query.processAllAvailable()
            assert to_tuples(view.totals()) == [totals]
            assert to_tuples(view.read().select("series_no", "msg_offset")) == [
                (0, 3),
                (1, 5),
            ]
    finally:
        query.stop()


def test_feed_resumes_from_commit_without_duplicates_and_reports_lost_offsets(
    spark, stage
):
    future_time = made_up.START_TIME.replace(year=2999)
    commit = {"reader_name": "monitor", "partition_id": 0, "committed_at": future_time}
    commits_df = made_up.create_df(
        spark, "reader_commits", [commit | {"next_offset": 3}]
    )
    feed = feeds.ResumableFeed(spark, stage.output, "monitor")

    for run_index, payloads in enumerate(
        [{1: "{}", 5: "{}", 6: "{", 9: "{}"}, {200: "{}"}]
    ):
        messages = [
            made_up.make_message(offset, "k", payload)
            for offset, payload in payloads.items()
        ]
        made_up.publish_messages(stage.folder / "prediction_messages", messages)
        run_config = RunConfig(f"{stage.run.checkpoint}-{run_index}")
        await_termination(
            feed.start(stage.predictions, commits_df, run_config, CLINICAL)
        )
    assert sorted(row.msg_offset for row in feed.delivered().collect()) == [5, 9, 200]
    assert_same_rows(
        feed.lost_offsets(), [(0, 3, 4, 2), (0, 7, 8, 2), (0, 10, 199, 190)]
    )
    assert [row.next_offset for row in feed.commits().collect()] == [201]


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_feed_output_is_independent_of_batching(
    spark, stage, expected, awkward_folder, batch_limit
):
    commits_df = read_table(spark, awkward_folder, "reader_commits")
    source = FolderTopic(stage.predictions.path, Subscription(batch_limit=batch_limit))
    feed = feeds.ResumableFeed(spark, stage.output, "monitor")
    messages = made_up.generate_edge_case_tables()["prediction_messages"]
    if batch_limit:
        for batch_index in range(3):
            made_up.publish_messages(
                stage.folder / "prediction_messages", messages[batch_index::3]
            )
        await_termination(feed.start(source, commits_df, stage.run, CLINICAL))
    else:
        stage.play(lambda: feed.start(source, commits_df, stage.run, CLINICAL))
    assert_same_table(feed.delivered(), expected("resume_prediction_feed"))

    positions_sql = (
        "SELECT partition_id, next_offset FROM $positions WHERE reader_name = 'monitor'"
    )
    start_offsets = dict(
        to_tuples(run_sql(awkward_folder, sql.with_views(positions_sql)))
    )
    expected_gaps = []
    for partition in range(4):
        offsets = sorted(
            m["msg_offset"] for m in messages if m["partition_id"] == partition
        )
        start = start_offsets.get(partition, offsets[0])
        consumed = [start - 1, *(offset for offset in offsets if offset >= start)]
        expected_gaps += [
            (partition, a + 1, b - 1, b - a - 1)
            for a, b in zip(consumed, consumed[1:])
            if b > a + 1
        ]
    assert_same_rows(feed.lost_offsets(), expected_gaps)


def test_feed_with_new_checkpoint_delivers_only_missed_messages(spark, stage):
    feed = feeds.ResumableFeed(spark, stage.output, "monitor")
    empty_commits_df = made_up.create_df(spark, "reader_commits", [])
    for run_index, offsets in enumerate([(3, 4, 63), (0, 1)]):
        messages = [made_up.make_message(offset, "k", "{}") for offset in offsets]
        made_up.publish_messages(stage.folder / "prediction_messages", messages)
        await_termination(
            feed.start(
                stage.predictions,
                empty_commits_df,
                RunConfig(f"{stage.output}-{run_index}"),
                CLINICAL,
            )
        )
    assert sorted(row.msg_offset for row in feed.delivered().collect()) == [
        0,
        1,
        3,
        4,
        63,
    ]
    assert [
        feed.commits(skip_lost).first().next_offset for skip_lost in (True, False)
    ] == [64, 2]


def test_live_table_skips_incomplete_folders_and_deletes_only_its_own(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "GRACE_BATCHES", 1)

    def open_table():
        total = F.sum("id").alias("id")
        return LiveTable(spark, str(tmp_path), "id bigint", lambda df: df.agg(total))

    open_table().apply(spark.range(100, 101), "earlier")
    (tmp_path / "0000000001-0000000000-crashed").mkdir()
    table = open_table()
    for batch_id in (1, 2, 2, 3, 4):
        table.apply(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert to_tuples(table.read()) == [(110,)]
    remaining_batches = {path.name.split("-", 2)[2] for path in tmp_path.iterdir()}
    assert remaining_batches == {"earlier", "crashed", "batch-3", "batch-4"}


def test_large_live_table_is_not_rewritten_on_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_table, "GRACE_BATCHES", 0)
    table = LiveTable(spark, str(tmp_path), "id bigint", merge_every=2)
    for batch_id in range(7):
        table.apply(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert sorted(to_tuples(table.read())) == [(batch_id,) for batch_id in range(7)]
    row_counts = [
        spark.read.parquet(str(path)).count() for path in sorted(tmp_path.iterdir())
    ]
    assert row_counts == [4, 2, 1]
