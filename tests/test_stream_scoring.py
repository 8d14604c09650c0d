import json
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import ForestSettings
from riskgrove.jobs.serve import backfill, publish_table
from riskgrove.jobs.train import train_from_table
from riskgrove.operators.messages import decode_results
from riskgrove.sources.deliveries import DeliveryFolder
from riskgrove.sources.files import read_parquet_recursive
from riskgrove.sources.topics import FolderTopic, KafkaTopic, Subscription
from riskgrove.spec import CLINICAL
from riskgrove.streaming.feeds import ResumableFeed
from riskgrove.streaming.model_updates import RetrainingScorer, RetrainPolicy
from riskgrove.streaming.runner import RunConfig, await_termination
from riskgrove.streaming.scorer import (
    ScorerOutputs,
    decode_for_scoring,
    scored_lines_schema,
    start_csv_scorer,
    start_scorer,
)
from tests import made_up
from tests.comparison import assert_same_rows
from tests.fake_broker import FakeBroker
from tests.restarts import delete_last_commit

FORESTS = made_up.generate_forest_tables()
PATIENTS = made_up.generate_patients(8)


@pytest.fixture(scope="module")
def forest(spark, awkward_folder):
    return ModelStore(spark, awkward_folder).current().forest


@pytest.fixture
def outputs(tmp_path):
    topic_path, *table_paths = (
        str(tmp_path / name) for name in ("predictions", "quarantine", "progress")
    )
    return ScorerOutputs(FolderTopic(topic_path), *table_paths)


def make_input_message(offset, values, key="k"):
    return made_up.make_message(offset, key, made_up.make_input_payload(values))


def collect_offsets(df):
    return sorted(row.msg_offset for row in df.collect())


def test_prediction_message_format(spark, forest, outputs, tmp_path):
    patient = {**PATIENTS[0], "age": 60.25}
    float_record = {name: float(value) for name, value in patient.items()}
    partial_record = {**patient, "death_event": None, "follow_up_days": "unknown"}
    made_up.publish_messages(
        tmp_path / "inputs",
        [
            make_input_message(0, float_record, "récord_1"),
            make_input_message(1, partial_record, None),
        ],
    )
    source = FolderTopic(str(tmp_path / "inputs"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    await_termination(
        start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
    )

    probability = made_up.reference_forest_probability(
        FORESTS, forest.model_id, patient
    )
    full_payload = {
        "id": "récord_1",
        **{name: patient[name] for name in CLINICAL.feature_names},
        "time": patient["follow_up_days"],
        "predicted_death_event": int(probability > 0.5),
        "death_probability": probability,
        "actual_death_event": patient["death_event"],
    }
    partial_payload = {
        k: v
        for k, v in full_payload.items()
        if k not in ("id", "time", "actual_death_event")
    }
    published = outputs.predictions.read_by_input(spark).orderBy("msg_offset").collect()
    assert [row.msg_key for row in published] == ["récord_1".encode(), None]
    for row, expected in zip(published, (full_payload, partial_payload)):
        payload = json.loads(row.msg_value)
        assert payload == pytest.approx(expected)
        assert [(k, type(payload[k])) for k in payload] == [
            (k, type(expected[k])) for k in expected
        ]


def test_messages_are_processed_exactly_once_across_restarts_and_crashes(
    spark, forest, outputs, tmp_path
):
    source = FolderTopic(str(tmp_path / "inputs"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    for start_offset in (0, 10):
        corrupt_message = made_up.make_message(start_offset + 2, "k", "{")
        duplicates = [
            make_input_message(start_offset, PATIENTS[0]),
            make_input_message(start_offset + 1, PATIENTS[0]),
        ]
        made_up.publish_messages(tmp_path / "inputs", [*duplicates, corrupt_message])
        await_termination(
            start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
        )

    # Simulate a crash after the predictions are written, partway through the quarantine write.
    delete_last_commit(tmp_path / "checkpoint")
    (max((tmp_path / "quarantine").iterdir()) / "_SUCCESS").unlink()
    for _ in range(2):
        await_termination(
            start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
        )

    assert collect_offsets(outputs.predictions.read_by_input(spark)) == [0, 1, 10, 11]
    assert collect_offsets(outputs.read_quarantine(spark)) == [2, 12]
    progress_df = outputs.read_progress(spark).filter("duration_ms > 0")
    assert_same_rows(
        progress_df.drop("started_at", "duration_ms"), [(0, 3, 2, 1), (1, 3, 2, 1)]
    )


def test_interrupted_delivery_is_scored_once_after_retry(
    spark, forest, outputs, tmp_path, monkeypatch
):
    source = FolderTopic(str(tmp_path / "inputs"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    records_df = made_up.create_df(spark, "clinical_records", PATIENTS)

    def score_and_crash(*_):
        await_termination(
            start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DeliveryFolder, "publish", score_and_crash)
        publish_table(records_df, source, CLINICAL, "ward")
    assert [publish_table(records_df, source, CLINICAL, "ward") for _ in range(2)] == [
        8,
        0,
    ]
    await_termination(
        start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
    )
    assert outputs.predictions.read(spark).count() == 8


def test_running_feed_receives_backfill_of_earlier_offsets(
    spark, forest, outputs, tmp_path
):
    input_path = tmp_path / "inputs"
    source = FolderTopic(str(input_path))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    corrupt_message = made_up.make_message(3, "k", "{")
    made_up.publish_messages(
        input_path,
        [
            make_input_message(2, PATIENTS[2]),
            corrupt_message,
            make_input_message(4, PATIENTS[4]),
        ],
    )
    await_termination(
        start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
    )

    feed = ResumableFeed(spark, str(tmp_path / "feed"), "monitor")
    feed_config = RunConfig(str(tmp_path / "following"), interval=0.1)
    query = feed.start(outputs.predictions, feed.commits(), feed_config, CLINICAL)
    try:
        query.processAllAvailable()
        made_up.publish_messages(
            input_path,
            [make_input_message(0, PATIENTS[0]), make_input_message(1, PATIENTS[1])],
        )
        backfill(
            spark, forest, source, outputs.predictions, outputs.predictions, CLINICAL
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_offsets(feed.delivered()) == [0, 1, 2, 3]
        and feed.lost_offsets().isEmpty()
    )
    assert collect_offsets(outputs.predictions.read_by_input(spark)) == [0, 1, 2, 4]


@pytest.mark.parametrize("tolerate_loss", [False, True])
def test_missing_file_fails_stream_unless_data_loss_is_tolerated(
    spark, tmp_path, tolerate_loss
):
    for name, offset in (("kept", 0), ("lost", 1)):
        made_up.publish_messages(
            tmp_path / "inputs" / name, [make_input_message(offset, PATIENTS[0])]
        )
    source = FolderTopic(
        str(tmp_path / "inputs"), Subscription(tolerate_loss=tolerate_loss)
    )
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    consumed_offsets = []

    def delete_file_then_read(batch):
        next((tmp_path / "inputs" / "lost").iterdir()).unlink()
        consumed_offsets.extend(collect_offsets(batch.rows))

    with nullcontext() if tolerate_loss else pytest.raises(StreamingQueryException):
        await_termination(
            run_config.each_batch(
                source.read_stream(spark, run_config.checkpoint), delete_file_then_read
            )
        )
    assert consumed_offsets == [0] * tolerate_loss


def test_backlog_is_processed_in_bounded_batches(
    spark, forest, outputs, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskgrove.sources.files.BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        made_up.publish_messages(
            tmp_path / "inputs", [make_input_message(offset, PATIENTS[offset])]
        )
    source = FolderTopic(str(tmp_path / "inputs"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    await_termination(
        start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
    )
    assert collect_offsets(outputs.predictions.read_by_input(spark)) == [0, 1, 2]
    assert [row.messages_read for row in outputs.read_progress(spark).collect()] == [
        1,
        1,
        1,
    ]


def test_live_scorer_skips_backlog_only_on_first_start(
    spark, forest, outputs, tmp_path
):
    source = FolderTopic(
        str(tmp_path / "inputs"), Subscription(True, tolerate_loss=True)
    )
    run_config = RunConfig(str(tmp_path / "checkpoint"), interval=0.1)
    for backlog_offset, live_offset in ((0, 1), (2, 50)):
        made_up.publish_messages(
            tmp_path / "inputs", [make_input_message(backlog_offset, PATIENTS[0])]
        )
        query = start_scorer(spark, forest, source, outputs, run_config, CLINICAL)
        try:
            made_up.publish_messages(
                tmp_path / "inputs", [make_input_message(live_offset, PATIENTS[1])]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_offsets(outputs.predictions.read_by_input(spark)) == [1, 2, 50]


def test_publishing_and_scoring_through_connector(spark, forest, tmp_path, monkeypatch):
    spark.dataSource.register(FakeBroker)
    monkeypatch.setattr(KafkaTopic, "connector", FakeBroker.name())
    input_topic, prediction_topic = (
        KafkaTopic(str(tmp_path), name) for name in ("inputs", "predictions")
    )
    publish_table(
        made_up.create_df(spark, "clinical_records", PATIENTS), input_topic, CLINICAL
    )

    outputs = ScorerOutputs(prediction_topic, str(tmp_path / "quarantine"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    await_termination(
        start_scorer(spark, forest, input_topic, outputs, run_config, CLINICAL)
    )
    published_df = decode_results(
        prediction_topic.read(spark), CLINICAL, ["id", "probability"]
    )
    expected = [
        (
            f"record_{p['record_id']}",
            made_up.reference_forest_probability(FORESTS, forest.model_id, p),
        )
        for p in PATIENTS
    ]
    assert_same_rows(published_df.select("id", "probability"), expected)


def test_each_csv_file_is_scored_once(spark, forest, tmp_path):
    input_path, output_path, quarantine_path = (
        str(tmp_path / name) for name in ("in", "out", "quarantine")
    )
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    await_termination(
        start_csv_scorer(
            spark,
            forest,
            input_path,
            output_path,
            quarantine_path,
            run_config,
            CLINICAL,
        )
    )

    incomplete_line = made_up.csv_line({**PATIENTS[0], "sex": None})
    expected_scored, expected_quarantined = [], []
    for name, patients in (("b 1.csv", PATIENTS[:3] * 2), ("a.csv", PATIENTS[3:])):
        lines = [
            made_up.CSV_HEADER,
            *map(made_up.csv_line, patients),
            "",
            incomplete_line,
            "1;2",
        ]
        (tmp_path / "in" / name).write_text("\r\n".join(lines))
        await_termination(
            start_csv_scorer(
                spark,
                forest,
                input_path,
                output_path,
                quarantine_path,
                run_config,
                CLINICAL,
            )
        )
        delete_last_commit(tmp_path / "checkpoint")
        expected_quarantined += [
            (name, incomplete_line, "invalid_features"),
            (name, "1;2", "cell_count"),
        ]
        for patient in patients:
            probability = made_up.reference_forest_probability(
                FORESTS, forest.model_id, patient
            )
            expected_scored.append(
                (
                    name,
                    *map(patient.get, CLINICAL.field_names),
                    probability,
                    int(probability > 0.5),
                )
            )

    assert_same_rows(
        read_parquet_recursive(spark, output_path, scored_lines_schema(CLINICAL)),
        expected_scored,
    )
    quarantine_schema = "file_name string, line_text string, reason string"
    assert_same_rows(
        read_parquet_recursive(spark, quarantine_path, quarantine_schema),
        expected_quarantined,
    )


def test_model_is_replaced_on_concept_drift(spark, outputs, tmp_path):
    settings = ForestSettings(num_trees=8, max_depth=4)
    store = ModelStore(spark, str(tmp_path / "model"))
    records_df = made_up.create_df(
        spark, "clinical_records", made_up.generate_patients(400)
    )
    train_from_table(records_df, store, CLINICAL, settings)

    policy = RetrainPolicy(
        0.7, max_drop=0.15, min_labels=200, history_batches=1, settings=settings
    )
    source = FolderTopic(str(tmp_path / "inputs"))
    run_config = RunConfig(str(tmp_path / "checkpoint"))
    for batch_no, (count, flip_labels) in enumerate(
        [(120, 0), (120, 0), (400, 1), (300, 1)]
    ):
        patients = made_up.generate_patients(count, seed=batch_no + 1)
        messages = [
            make_input_message(
                1000 * batch_no + index,
                {**p, "death_event": p["death_event"] ^ flip_labels},
            )
            for index, p in enumerate(patients)
        ]
        made_up.publish_messages(tmp_path / "inputs", messages)
        scorer = RetrainingScorer(
            store, outputs, str(tmp_path / "watch"), CLINICAL, policy
        )
        await_termination(scorer.start(source, run_config))
        delete_last_commit(tmp_path / "checkpoint")

    decisions = scorer.decisions().orderBy("batch_no").collect()
    old_model_id, new_model_id = (
        saved_model.forest.model_id for saved_model in store.history()
    )
    assert [(row.action, row.model_id, row.labelled_count) for row in decisions] == [
        ("wait", old_model_id, 120),
        ("keep", old_model_id, 240),
        ("swap", old_model_id, 400),
        ("keep", new_model_id, 300),
    ]
    assert decisions[2].auc < 0.3 < 0.7 < decisions[3].auc
    assert outputs.predictions.read(spark).count() == 940


def test_waiting_for_labels_skips_history_and_new_checkpoint_resets_batch_no(
    spark, awkward_folder, outputs, tmp_path
):
    store = ModelStore(spark, awkward_folder)
    monitoring_path = tmp_path / "watch"
    scorer = RetrainingScorer(store, outputs, str(monitoring_path), CLINICAL)
    source = FolderTopic(str(tmp_path / "inputs"))

    def publish_and_score(offset, checkpoint):
        made_up.publish_messages(
            tmp_path / "inputs", [make_input_message(offset, PATIENTS[offset])]
        )
        await_termination(scorer.start(source, RunConfig(str(tmp_path / checkpoint))))

    publish_and_score(0, "first")
    first_batch_files = {
        path: path.read_bytes() for path in monitoring_path.rglob("*.parquet")
    }
    publish_and_score(1, "first")
    for path in first_batch_files:
        path.write_bytes(b"made unreadable for the test")
    publish_and_score(2, "first")
    publish_and_score(3, "second")
    for path, contents in first_batch_files.items():
        path.write_bytes(contents)
    counts_df = scorer.decisions().select("batch_no", "labelled_count")
    assert_same_rows(counts_df, [(0, 1), (1, 2), (2, 3), (0, 4)])


def test_decoding_rebalances_skewed_batch_and_preserves_order(spark):
    num_cores = spark.sparkContext.defaultParallelism
    row_count = 60_000
    skewed_df = spark.range(0, num_cores * row_count, 1, num_cores).filter(
        f"id < {row_count}"
    )
    messages_df = skewed_df.selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(id) AS sent_at",
        "binary('k') AS msg_key",
        "binary('{}') AS msg_value",
    )
    decoded_df = decode_for_scoring(messages_df, CLINICAL)
    offset_partitions = decoded_df.selectExpr(
        "msg_offset", "spark_partition_id()"
    ).collect()
    partition_ids = [partition_id for _, partition_id in sorted(offset_partitions)]
    assert len(partition_ids) == row_count and partition_ids == sorted(partition_ids)
    assert max(Counter(partition_ids).values()) < 1.5 * row_count / num_cores
