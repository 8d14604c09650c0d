"""Tests that block-based training produces the same forests as MLlib at much lower cost."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, size, spark_partition_id, when

from riskgrove.forest import draws, experiments, growing, training
from riskgrove.forest.histograms import merge_duplicate_rows
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import (
    ForestSettings,
    TrainingSet,
    fit_forest,
    fit_pipeline,
)
from riskgrove.jobs import train
from riskgrove.operators.splitting import nested_samples, stratified_split
from riskgrove.spec import CLINICAL
from tests import made_up
from tests.comparison import pairwise_auc, to_tuples

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=8, max_depth=2)
PATIENTS = made_up.generate_patients(600)


@pytest.fixture(scope="module")
def data(spark):
    return train.build_training_set(
        made_up.create_df(spark, "clinical_records", PATIENTS), CLINICAL
    )


@pytest.fixture
def bootstraps(monkeypatch):
    """Record calls to ``bootstrap_samples`` and disable MLlib's fit, which has per-row overhead."""
    calls, original = [], draws.bootstrap_samples
    monkeypatch.setattr(
        draws, "bootstrap_samples", lambda *args: calls.append(args) or original(*args)
    )
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    return calls


def nodes(forest):
    return sorted(to_tuples(forest.nodes))


def fit_mllib_nodes(data, settings):
    pipeline_model = fit_pipeline(data, settings)
    return nodes(training.forest_from_pipeline(data.rows.sparkSession, pipeline_model))


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(),
        ForestSettings(1, 3, seed=-(2**40)),
        ForestSettings(3, 0),
        ForestSettings(40, 3, max_rows=3),
    ],
)
def test_nodes_match_mllib(data, settings):
    assert nodes(fit_forest(data, settings)) == fit_mllib_nodes(data, settings)


def test_nodes_match_mllib_with_multiple_blocks_and_sampled_thresholds(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_PARTITION", 1500)
    df = spark.range(3 * growing.THRESHOLD_SAMPLE_ROWS).selectExpr(
        "id",
        "hash(id, 1) % 500 / 8 AS signed",
        "pmod(hash(id, 2), 2) AS flag",
        "0 AS blank",
        "7 AS constant",
        "int(signed + 30 * flag > hash(id, 3) % 60) AS label",
    )
    train_set = TrainingSet(
        df, ["signed", "flag", "blank", "constant"], "label", ["id"]
    )
    settings = ForestSettings(20, 4)
    assert nodes(fit_forest(train_set, settings)) == fit_mllib_nodes(
        train_set, settings
    )


def test_merging_duplicate_rows_preserves_total_weight():
    codes = np.array([[2, 4], [3, 5]] * 300, np.uint8)
    merged, weights = merge_duplicate_rows(
        codes, np.array([[1, 0], [2, 3]] * 300, np.uint8)
    )
    assert (merged.tolist(), weights.tolist()) == (
        [[2, 4], [3, 5]],
        [[300, 0], [600, 900]],
    )


@pytest.mark.parametrize(
    "column, value", [("age", None), ("age", math.nan), ("death_event", 2)]
)
def test_rejects_invalid_training_rows(data, column, value):
    invalid_col = when(col("sex") == 1, value).otherwise(col(column))
    with pytest.raises(Exception, match="only from complete rows"):
        fit_forest(
            replace(data, rows=data.rows.withColumn(column, invalid_col)),
            SMALL_FOREST_SETTINGS,
        )


def test_feature_elimination_bootstraps_once_and_matches_mllib(
    data, bootstraps, monkeypatch
):
    candidates = replace(
        data, features=["age", "ejection_fraction", "serum_creatinine"]
    )
    steps = experiments.eliminate_features(
        candidates, settings=SMALL_FOREST_SETTINGS
    ).collect()
    assert (len(steps), len(bootstraps)) == (3, 1)

    monkeypatch.undo()
    df = stratified_split(data.rows, data.label, data.identity)
    for step in steps:
        train_set = replace(
            data, rows=df.filter("split = 'train'"), features=step.feature_names
        )
        pipeline_model = fit_pipeline(train_set, SMALL_FOREST_SETTINGS)
        weakest_index = pipeline_model.stages[-1].featureImportances.toArray().argmin()
        scored = training.with_pipeline_probability(
            pipeline_model, df.filter("split = 'holdout'"), "p"
        )
        assert step.weakest_feature == step.feature_names[weakest_index]
        assert step.holdout_auc == pytest.approx(
            pairwise_auc(to_tuples(scored[["p", data.label]]))
        )


def test_cross_validation_folds_share_one_bootstrap(data, bootstraps):
    assert experiments.cross_validate(
        data, settings=SMALL_FOREST_SETTINGS
    ).count() == len(PATIENTS)
    assert len(bootstraps) == 1


def test_feature_sets_share_one_bootstrap(data, bootstraps):
    feature_sets = {
        "flags": ["sex", "smoking"],
        "tests": ["ejection_fraction", "serum_creatinine"],
    }
    assert (
        experiments.compare_features(data, feature_sets, SMALL_FOREST_SETTINGS).count()
        == 2
    )
    assert len(bootstraps) == 1


def test_training_from_exports_uses_blocks_and_releases_cache(
    spark, bootstraps, tmp_path
):
    csv_path = tmp_path / "export.csv"
    store = ModelStore(spark, str(tmp_path / "model"))
    csv_path.write_text(
        "\n".join([made_up.CSV_HEADER, *map(made_up.csv_line, PATIENTS * 2)])
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    train.train_from_exports(
        spark, str(csv_path), store, CLINICAL, SMALL_FOREST_SETTINGS
    )
    ((_, num_partitions, partition_size, _),) = bootstraps
    assert (
        num_partitions * partition_size
        >= 2 * len(PATIENTS) * SMALL_FOREST_SETTINGS.num_trees
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_nested_samples_share_one_bootstrap_and_match_mllib(
    data, bootstraps, monkeypatch
):
    monkeypatch.setattr(training, "MIN_ROWS_PER_PARTITION", 200)
    samples = nested_samples(data.rows, data.identity, (30, 100))
    tasks = [
        (replace(data, rows=sample), SMALL_FOREST_SETTINGS)
        for sample in samples.values()
    ]
    forests = training.fit_forests(tasks)
    assert len(bootstraps) == 1

    monkeypatch.undo()
    monkeypatch.setattr(training, "MIN_ROWS_PER_PARTITION", 200)
    assert [nodes(forest) for forest in forests] == [
        fit_mllib_nodes(*task) for task in tasks
    ]


def test_bootstrap_returns_counts_in_fixed_size_batches(spark):
    samples_df = draws.bootstrap_samples(spark, 2, draws.DRAWS_PER_RUN + 1, 42)
    batch_sizes = to_tuples(samples_df.select(spark_partition_id(), size("counts")))
    assert sorted(batch_sizes) == [
        (partition, draws.DRAWS_PER_RUN) for partition in (0, 0, 1, 1)
    ]


def test_nodes_match_mllib_when_bootstrap_batches_end_mid_row(data, monkeypatch):
    monkeypatch.setattr(draws, "DRAWS_PER_RUN", 101)
    settings = ForestSettings(num_trees=8, max_depth=14)
    assert nodes(fit_forest(data, settings)) == fit_mllib_nodes(data, settings)
