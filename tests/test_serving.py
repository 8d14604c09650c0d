"""Tests for the batch scoring and publishing jobs."""

import math

import pytest

from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import ForestSettings
from riskgrove.jobs.end_to_end import run_end_to_end
from riskgrove.jobs.prepare import split_table
from riskgrove.jobs.serve import backfill, score_table
from riskgrove.plans import data_folder
from riskgrove.sources.topics import FolderTopic
from riskgrove.spec import CLINICAL
from tests import made_up
from tests.comparison import pairwise_auc, to_tuples

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=12, max_depth=4)


@pytest.fixture(scope="module")
def patients():
    """Return 500 records, of which every tenth is incomplete and one is unlabelled."""
    records = made_up.generate_patients(500)
    for record in records[::10]:
        record["age"] = math.nan
    records[1]["death_event"] = None
    return records


def test_scoring_quarantines_incomplete_records(
    spark, awkward_folder, patients, tmp_path
):
    records_df = made_up.create_df(spark, "clinical_records", patients)
    forest = ModelStore(spark, awkward_folder).current().forest
    output_path = str(tmp_path / "scores")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        score_table(records_df, forest, output_path, quarantine_path, CLINICAL)
    assert spark.read.parquet(output_path).count() == 450
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "record_id", "reason", "missing_features"
    )
    expected = [
        (record["record_id"], "invalid_features", ["age"]) for record in patients[::10]
    ]
    assert sorted(to_tuples(quarantined_df)) == expected


def test_job_overwrites_only_its_own_previous_output(
    spark, awkward_folder, patients, tmp_path
):
    records_df = made_up.create_df(spark, "clinical_records", patients)
    forest = ModelStore(spark, awkward_folder).current().forest
    table_path, splits_path, unlabelled_path, quarantine_path = (
        str(tmp_path / name) for name in ("a", "b c", "d", "e")
    )
    records_df.write.parquet(table_path)
    split_table(records_df, splits_path, unlabelled_path, CLINICAL)
    for output_path in (table_path, splits_path, unlabelled_path):
        with pytest.raises(FileExistsError):
            score_table(records_df, forest, output_path, quarantine_path, CLINICAL)
    with pytest.raises(ValueError, match="is an input"):
        split_table(
            spark.read.parquet(f"{splits_path}/split=train"),
            splits_path,
            quarantine_path,
            CLINICAL,
        )
    with pytest.raises(ValueError, match="overlaps"):
        split_table(records_df, splits_path, f"{splits_path}/rest", CLINICAL)
    row_counts = [
        spark.read.parquet(path).count()
        for path in (table_path, splits_path, unlabelled_path)
    ]
    assert row_counts == [500, 499, 1]


def test_new_split_fully_overwrites_previous_split(spark, patients, tmp_path):
    output_path = str(tmp_path / "splits")
    quarantine_path = str(tmp_path / "unlabelled")
    split_table(
        made_up.create_df(spark, "clinical_records", patients),
        output_path,
        quarantine_path,
        CLINICAL,
    )
    records_df = made_up.create_df(spark, "clinical_records", patients[:2])
    counts = split_table(records_df, output_path, quarantine_path, CLINICAL)
    assert counts == {"train": 0, "holdout": 1, "total": 1}
    assert to_tuples(spark.read.parquet(output_path).select("record_id", "split")) == [
        (0, "holdout")
    ]
    quarantined_df = spark.read.parquet(quarantine_path).select("record_id", "reason")
    assert to_tuples(quarantined_df) == [(3, "no_label")]


def test_backfill_is_idempotent(spark, awkward_folder, tmp_path):
    forest = ModelStore(spark, awkward_folder).current().forest
    topics = data_folder.input_topic(awkward_folder), data_folder.prediction_topic(
        awkward_folder
    )
    backfill_topic = FolderTopic(str(tmp_path / "late"))
    sent_counts = [
        backfill(spark, forest, *topics, backfill_topic, CLINICAL) for _ in range(2)
    ]
    assert sent_counts[0] > 0
    assert sent_counts == [backfill_topic.read(spark).count(), 0]


def test_end_to_end_scores_holdout_once_across_reruns(spark, patients, tmp_path):
    def run_pipeline(records, folder):
        df = made_up.create_df(spark, "clinical_records", records)
        return sorted(
            run_end_to_end(
                df, str(tmp_path / folder), CLINICAL, SMALL_FOREST_SETTINGS
            ).collect()
        )

    rows = run_pipeline(patients, "flow")
    holdout_ids = {row.record_id for row in rows if row.split == "holdout"}
    complete_ids = holdout_ids - {record["record_id"] for record in patients[::10]}
    scored_rows = [row for row in rows if row.probability is not None]
    assert (len(rows), len(holdout_ids)) == (499, 150)
    assert {row.msg_key for row in scored_rows} == {
        f"record_{record_id}" for record_id in complete_ids
    }
    assert pairwise_auc((row.probability, row.label) for row in scored_rows) > 0.8

    written_files = set(tmp_path.rglob("*.parquet"))
    assert run_pipeline(patients, "flow") == rows
    assert set(tmp_path.rglob("*.parquet")) == written_files
    row_counts = [
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{tmp_path}/flow/{name}")
        .count()
        for name in ("inputs", "predictions", "quarantine")
    ]
    assert row_counts == [150, len(complete_ids), 150 - len(complete_ids)]

    # Check for data leakage: changing the other holdout rows must not affect this row's score.
    other_ids = holdout_ids - {scored_rows[0].record_id}
    altered_records = [
        {**p, "ejection_fraction": 1} if p["record_id"] in other_ids else p
        for p in patients
    ]
    assert scored_rows[0] in run_pipeline(altered_records, "altered")


def test_rerun_with_changed_records_or_settings_matches_fresh_run(
    spark, patients, tmp_path
):
    def run_pipeline(records, settings, folder):
        df = made_up.create_df(spark, "clinical_records", records)
        return sorted(
            run_end_to_end(df, str(tmp_path / folder), CLINICAL, settings).collect()
        )

    stump_settings = ForestSettings(num_trees=2, max_depth=1)
    first_result = run_pipeline(patients, stump_settings, "flow")
    records_with_nulls = [
        {**p, "sex": None} if p["record_id"] % 7 == 0 else p for p in patients
    ]
    assert (
        run_pipeline(records_with_nulls, SMALL_FOREST_SETTINGS, "flow")
        == run_pipeline(records_with_nulls, SMALL_FOREST_SETTINGS, "fresh")
        != first_result
    )
    assert run_pipeline(patients, stump_settings, "flow") == first_result
