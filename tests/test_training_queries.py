"""Invariant checks for the named queries that fit full-size forests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskgrove.plans import named_queries, sql
from riskgrove.spec import CLINICAL
from tests.comparison import pairwise_auc, to_tuples, run_sql

QUERY_CASES = [
    ("select_features_backward", "sf0.001"),
    ("train_holdout_auc", "sf0.001"),
    ("cross_validate_forest", "sf0.01"),
    ("tune_forest", "sf0.01"),
    ("learning_curve", "sf0.01"),
    ("compare_feature_lists", "sf0.01"),
    ("retrain_from_messages", "sf0.01"),
    ("split_train_publish_score", "sf0.01"),
]


@pytest.fixture(scope="module")
def rows_from(spark, data_root):
    """Look up a query's rows or re-raise its error. Queries run concurrently to use idle cores."""

    def run_query(name, scale_factor):
        return named_queries()[name](spark, f"{data_root}/{scale_factor}").collect()

    with ThreadPoolExecutor(3) as pool:
        futures = {
            query_case: pool.submit(run_query, *query_case)
            for query_case in QUERY_CASES
        }
    return lambda name, scale_factor="sf0.01": futures[name, scale_factor].result()


def test_feature_selection_starts_from_serving_model(rows_from):
    steps = sorted(rows_from("select_features_backward", "sf0.001"), reverse=True)
    serving_aucs = {
        row.split: row.auc for row in rows_from("train_holdout_auc", "sf0.001")
    }
    assert steps[0].feature_names == CLINICAL.feature_names
    assert steps[0].holdout_auc == pytest.approx(serving_aucs["holdout"], abs=1e-3)
    assert steps[0].train_auc == pytest.approx(serving_aucs["train"], abs=1e-3)
    for step, next_step in zip(steps, steps[1:]):
        assert set(step.feature_names) - set(next_step.feature_names) == {
            step.weakest_feature
        }
    within_tolerance = [
        s for s in steps if s.holdout_auc >= max(t.holdout_auc for t in steps) - 0.005
    ]
    assert (
        len(steps) == 11
        and [step for step in steps if step.is_selected] == within_tolerance[-1:]
    )


def test_cross_validation_scores_each_valid_record_once(rows_from, data_root):
    rows = rows_from("cross_validate_forest")
    valid_ids = run_sql(
        f"{data_root}/sf0.01", sql.with_views("SELECT record_id FROM $usable_records")
    )
    assert sorted(row[:1] for row in rows) == sorted(to_tuples(valid_ids))
    assert all(0.83 <= row.fold_auc <= 0.93 for row in rows)


def test_deeper_forests_have_higher_train_auc(rows_from):
    trials = {row[:2]: row for row in rows_from("tune_forest")}
    assert all(0.82 <= row.holdout_auc <= 0.93 for row in trials.values())
    assert all(
        trials[num_trees, 10].train_auc > trials[num_trees, 5].train_auc
        for num_trees in (20, 100)
    )


def test_learning_curve_uses_increasing_fractions_of_train_split(rows_from):
    rows = sorted(rows_from("learning_curve"))
    train_size = rows[-1].train_rows
    assert [row[:2] for row in rows] == [
        (p, -(-train_size * p // 100)) for p in (10, 30, 100)
    ]
    assert (
        all(0.78 <= row.holdout_auc <= 0.93 for row in rows)
        and rows[-1].holdout_auc >= 0.83
    )


def test_lab_and_follow_up_features_improve_auc(rows_from):
    aucs = {row[0]: row[-1] for row in rows_from("compare_feature_lists")}
    assert aucs["no_tests"] < aucs["standard"] < aucs["with_follow_up"]
    assert aucs["standard"] >= 0.83


@pytest.mark.parametrize("name", ["retrain_from_messages", "split_train_publish_score"])
def test_holdout_has_expected_size_and_auc(rows_from, name):
    rows = rows_from(name)
    holdout_rows = [row for row in rows if row.split == "holdout"]
    assert len(holdout_rows) == (3 * len(rows) + 9) // 10
    scores_and_labels = (
        (row.probability, row.label)
        for row in holdout_rows
        if row.probability is not None
    )
    assert 0.83 <= pairwise_auc(scores_and_labels) <= 0.95
