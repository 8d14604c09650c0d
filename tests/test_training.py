"""Tests for fitting, saving and comparing forests. Forests are small so that fits take seconds."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, raise_error

from riskgrove.forest import experiments, training
from riskgrove.forest.export import export_pipeline
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import (
    ForestSettings,
    fit_forest,
    with_pipeline_probability,
)
from riskgrove.jobs import train
from riskgrove.operators.splitting import random_sample, stratified_split
from riskgrove.plans.training import train_holdout_auc
from riskgrove.spec import CLINICAL
from tests import made_up
from tests.comparison import assert_same_rows, pairwise_auc, to_tuples

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=12, max_depth=4)
PATIENTS = made_up.generate_patients(600)
INVALID_RECORDS = [
    {**PATIENTS[0], "record_id": -1, "age": math.inf},
    {**PATIENTS[0], "record_id": -2, "sex": None},
    {**PATIENTS[0], "record_id": -3, "death_event": None},
    {**PATIENTS[0], "record_id": -4, "death_event": 2},
]


@pytest.fixture(scope="module")
def records(spark):
    return made_up.create_df(spark, "clinical_records", PATIENTS + INVALID_RECORDS)


@pytest.fixture(scope="module")
def data(records):
    return train.build_training_set(records, CLINICAL)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "model"))


def scores(forest, df):
    return sorted(to_tuples(forest.score(df).select("record_id", "probability")))


def test_default_forest_holdout_auc_is_in_expected_range(spark, data_root):
    splits = {
        row.split: row
        for row in train_holdout_auc(spark, f"{data_root}/sf0.01").collect()
    }
    total_rows = splits["train"].row_count + splits["holdout"].row_count
    assert splits["holdout"].row_count == (3 * total_rows + 9) // 10
    assert 0.83 <= splits["holdout"].auc <= 0.93 < splits["train"].auc


def test_fit_depends_on_seed_but_not_on_row_order_or_partitioning(data, monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_PER_PARTITION", 200)
    repartitioned_data = replace(
        data, rows=data.rows.orderBy(desc("age")).repartition(5)
    )
    expected = scores(fit_forest(data, SMALL_FOREST_SETTINGS), data.rows)
    assert (
        scores(fit_forest(repartitioned_data, SMALL_FOREST_SETTINGS), data.rows)
        == expected
    )
    assert (
        scores(fit_forest(data, replace(SMALL_FOREST_SETTINGS, seed=1)), data.rows)
        != expected
    )


def test_partition_count_scales_with_row_count():
    row_counts = [600, 40_000, 400_000, 4_000_000, 400_000_000]
    assert [training._get_partition_count(row_count) for row_count in row_counts] == [
        1,
        8,
        8,
        80,
        8000,
    ]


def test_max_rows_limits_training_sample(data):
    assert random_sample(data.rows, data.identity, 250, seed=1).count() == 250
    # Root node counts sum to the bootstrap sample size, which on average equals the training size.
    for max_rows, expected_size in ((None, 600), (250, 250)):
        forest = fit_forest(data, ForestSettings(30, 1, max_rows=max_rows))
        (avg_sample_size,) = (
            forest.nodes.filter("node_no = 0")
            .selectExpr("avg(count_0 + count_1)")
            .first()
        )
        assert avg_sample_size == pytest.approx(expected_size, rel=0.04)


@pytest.mark.parametrize("label, probability", [(0, 0.0), (1, 1.0), (5, 0.5)])
def test_single_class_or_empty_data_gives_constant_probability(
    data, label, probability
):
    forest = fit_forest(
        replace(data, rows=data.rows.filter(col("death_event") == label)),
        SMALL_FOREST_SETTINGS,
    )
    assert {score for _, score in scores(forest, data.rows)} == {probability}


def test_retraining_replaces_model_and_scores_match_mllib(records, store):
    train.train_from_table(
        records, store, CLINICAL, ForestSettings(num_trees=30, max_depth=1)
    )
    # A session that has used an Observation cannot be serialised, so models must not reference it.
    records.observe(Observation(), count("*")).collect()
    pipeline_model = train.train_from_table(
        records, store, CLINICAL, SMALL_FOREST_SETTINGS
    )
    (saved,) = ModelStore(store.spark, store.path).history()
    assert (saved.spec, saved.forest.num_trees, saved.forest.max_depth) == (
        CLINICAL,
        12,
        4,
    )
    assert store.nodes().count() == pipeline_model.stages[-1].totalNumNodes
    folders = {path.name for path in Path(store.path).glob("*/*")}
    assert folders == {f"model-{saved.forest.model_id}"}
    comparison_rows = train.compare_with_saved(pipeline_model, store, records).collect()
    assert len(comparison_rows) == len(PATIENTS) + 2
    assert (
        max(
            abs(row.fitted_probability - row.loaded_probability)
            for row in comparison_rows
        )
        < 1e-12
    )


def test_pinned_forest_is_unaffected_by_model_replacement(data, store):
    original_forest = fit_forest(data, SMALL_FOREST_SETTINGS)
    store.replace(original_forest, CLINICAL)
    serving_forest = store.current().forest.pinned()
    store.replace(original_forest.reduced(1, 1), CLINICAL)
    assert scores(serving_forest, data.rows) == scores(original_forest, data.rows)


def test_serving_model_is_replaced_only_on_successful_save(spark, data, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for name, rows in made_up.generate_forest_tables().items():
        made_up.create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    serving_forest = store.current().forest
    expected = scores(serving_forest, data.rows)
    failing_nodes_df = serving_forest.nodes.withColumn(
        "threshold", raise_error("disk full").cast("double")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(replace(serving_forest, nodes=failing_nodes_df), CLINICAL)
    assert scores(store.current().forest, data.rows) == expected

    model_id = store.replace(serving_forest.reduced(1, 0), CLINICAL)
    assert [saved.forest.model_id for saved in store.history()] == [model_id]
    assert store.nodes().count() == 1


def test_export_overwrites_only_previous_export(data, tmp_path):
    forest = fit_forest(data, SMALL_FOREST_SETTINGS)
    path = str(tmp_path / "export")
    export_pipeline(forest.reduced(2, 1), path)
    export_pipeline(forest, path)
    scored_df = with_pipeline_probability(PipelineModel.load(path), data.rows, "p")
    assert_same_rows(scored_df.select("record_id", "p"), scores(forest, data.rows))
    with pytest.raises(FileExistsError):
        export_pipeline(forest, str(tmp_path))


def test_imports_model_saved_by_mllib(data, store, tmp_path):
    assembler = VectorAssembler(
        inputCols=["serum_creatinine", "age"], outputCol="features"
    )
    classifier = RandomForestClassifier(labelCol="death_event", numTrees=5, seed=1)
    pipeline_model = Pipeline(stages=[assembler, classifier]).fit(data.rows)
    pipeline_model.save(str(tmp_path / "saved"))
    train.import_pipeline(str(tmp_path / "saved"), store, CLINICAL)
    expected_df = with_pipeline_probability(pipeline_model, data.rows, "p").select(
        "record_id", "p"
    )
    assert_same_rows(scores(store.current().forest, data.rows), expected_df)


def test_train_from_exports_counts_skipped_rows(spark, store, tmp_path):
    lines = [
        made_up.csv_line(record)
        for record in PATIENTS + PATIENTS[:1] * 40 + INVALID_RECORDS
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([made_up.CSV_HEADER, *lines, "1;2", made_up.CSV_HEADER])
    )
    report = train.train_from_exports(
        spark, str(export_path), store, CLINICAL, SMALL_FOREST_SETTINGS
    )
    skipped_counts = dict.fromkeys(
        ["no_label", "bad_label", "cell_count", "invalid_features"], 1
    )
    assert report.rows_by_outcome == {"accepted": 640, "bad_value": 2, **skipped_counts}
    scores_and_labels = to_tuples(report.scored.select("probability", "death_event"))
    assert len(scores_and_labels) == 640
    assert report.auc_by_split == {
        "train": pytest.approx(pairwise_auc(scores_and_labels))
    }
    assert report.auc_by_split["train"] > 0.85

    export_path.write_text(made_up.CSV_HEADER + "\n1;2")
    assert (
        train.train_from_exports(
            spark, str(export_path), store, CLINICAL, SMALL_FOREST_SETTINGS
        ).model_id
        is None
    )
    assert store.current().forest.model_id == report.model_id


def test_train_from_messages_holds_out_latest_messages(spark, store):
    messages = [
        made_up.make_message(
            offset,
            "record_0",
            made_up.make_input_payload(record),
            seconds=-(offset // 7),
        )
        for offset, record in enumerate(PATIENTS + INVALID_RECORDS)
    ]
    messages_df = made_up.create_df(
        spark, "record_messages", [*messages, made_up.make_message(-1, None, "{")]
    )
    report = train.train_from_messages(
        messages_df, store, CLINICAL, SMALL_FOREST_SETTINGS
    )
    skipped_counts = {
        "invalid_features": 2,
        "no_label": 1,
        "bad_label": 1,
        "corrupt": 1,
    }
    assert report.rows_by_outcome == {"accepted": 600, **skipped_counts}
    latest_offsets = sorted(range(600), key=lambda offset: (-(offset // 7), offset))[
        -180:
    ]
    holdout_rows = report.scored.filter("split = 'holdout'").collect()
    assert {row.msg_offset for row in holdout_rows} == set(latest_offsets)
    auc = pairwise_auc((row.probability, row.death_event) for row in holdout_rows)
    assert 0.8 < auc == pytest.approx(report.auc_by_split["holdout"])
    assert store.current().forest.model_id == report.model_id


def test_cross_validation_has_no_leakage_between_folds(data):
    random_labels_df = data.rows.withColumn(
        "death_event", pmod(F.hash("record_id"), lit(2))
    )
    deep_settings = ForestSettings(num_trees=10, max_depth=10)
    rows = experiments.cross_validate(
        replace(data, rows=random_labels_df), settings=deep_settings
    ).collect()
    assert Counter(row.record_id for row in rows) == Counter(
        p["record_id"] for p in PATIENTS
    )
    for fold in (1, 2, 3):
        fold_rows = [row for row in rows if row.fold_no == fold]
        auc = pairwise_auc((row.probability, row.death_event) for row in fold_rows)
        assert [row.fold_auc for row in fold_rows] == pytest.approx(
            [auc] * len(fold_rows)
        )
        assert 0.35 < auc < 0.65


def test_tuning_saves_best_forest(records, data, store):
    trials = train.tune_and_save(records, store, CLINICAL, (2, 12), (1, 4)).collect()
    assert sorted(row[:4] for row in trials) == [
        (n, d, 420, 180) for n in (2, 12) for d in (1, 4)
    ]
    (best_trial,) = [row for row in trials if row.is_best]
    assert best_trial.holdout_auc == max(row.holdout_auc for row in trials) > 0.8

    saved_forest = store.current().forest
    holdout_df = stratified_split(data.rows, "death_event", ["record_id"]).filter(
        "split = 'holdout'"
    )
    scores_and_labels = to_tuples(
        saved_forest.score(holdout_df).select("probability", "death_event")
    )
    assert (saved_forest.num_trees, saved_forest.max_depth) == best_trial[:2]
    assert pairwise_auc(scores_and_labels) == pytest.approx(best_trial.holdout_auc)


def test_tuning_trials_match_direct_fits(data):
    for trial in experiments.tune(data, (3, 12), (2, 4))[0].collect():
        direct_auc_df = experiments.evaluate_holdout(data, ForestSettings(*trial[:2]))[
            ["split", "auc"]
        ]
        assert_same_rows(
            direct_auc_df, [("train", trial.train_auc), ("holdout", trial.holdout_auc)]
        )


def test_holdout_auc_improves_with_training_size(data):
    small_fit, full_fit = sorted(
        experiments.compute_learning_curve(
            data, (3, 100), SMALL_FOREST_SETTINGS
        ).collect()
    )
    assert (small_fit[:3], full_fit[:3]) == ((3, 13, 180), (100, 420, 180))
    assert small_fit.holdout_auc < 0.8 < full_fit.holdout_auc


def test_feature_lists_are_compared_on_same_rows(data):
    feature_lists = {
        "noise": ["sex"],
        "real": ["ejection_fraction", "age"],
        "leak": ["follow_up_days"],
    }
    rows = (
        experiments.compare_features(data, feature_lists, SMALL_FOREST_SETTINGS)
        .orderBy("holdout_auc")
        .collect()
    )
    assert [row[:4] for row in rows] == [
        (name, len(feature_lists[name]), 420, 180) for name in feature_lists
    ]


def test_feature_elimination_keeps_only_informative_features(data):
    informative_features = ["ejection_fraction", "serum_creatinine"]
    candidate_data = replace(data, features=["sex", *informative_features, "smoking"])
    steps = sorted(
        experiments.eliminate_features(
            candidate_data, 0.03, SMALL_FOREST_SETTINGS
        ).collect(),
        reverse=True,
    )
    assert [step.feature_count for step in steps] == [4, 3, 2, 1]
    assert {step.weakest_feature for step in steps[:2]} == {"sex", "smoking"}
    assert [step.feature_names for step in steps if step.is_selected] == [
        informative_features
    ]


def test_experiments_handle_empty_input(data):
    empty_data = replace(data, rows=data.rows.limit(0))
    splits_df = experiments.evaluate_holdout(empty_data, SMALL_FOREST_SETTINGS).select(
        "split", "row_count", "auc"
    )
    assert_same_rows(splits_df, [("train", 0, None), ("holdout", 0, None)])
    trials_df, _ = experiments.tune(empty_data, (2, 3), (1,))
    assert_same_rows(
        trials_df, [(2, 1, 0, 0, None, None, True), (3, 1, 0, 0, None, None, False)]
    )
