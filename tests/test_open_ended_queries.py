"""Invariant tests for named queries whose exact output cannot be expressed in SQL."""

import json
import math
from collections import Counter

import pytest

from riskgrove.plans import named_queries, sql
from riskgrove.spec import CLINICAL
from tests.comparison import assert_same_rows, pairwise_auc, to_tuples, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward_folder):
    return f"{data_root}/sf0.001" if request.param == "sample" else awkward_folder


@pytest.fixture
def query(spark, folder):
    return lambda name: named_queries()[name](spark, folder)


@pytest.fixture
def select(folder):
    return lambda sql_text: to_tuples(run_sql(folder, sql.with_views(sql_text)))


def test_decoded_published_records_match_source_table(query, select):
    def nullify_non_finite(row):
        return tuple(
            None if value is None or not math.isfinite(value) else value
            for value in row
        )

    records = select(
        f"SELECT record_id, {', '.join(CLINICAL.field_names)} FROM clinical_records"
    )
    published_df = query("publish_records").drop("msg_key", "msg_value")
    assert_same_rows(published_df, map(nullify_non_finite, records))


def test_stream_scorer_publishes_current_model_scores(query, select):
    expected = select("""
        WITH subjects AS (SELECT *, $current_model_id AS model_id FROM $valid_inputs)
        SELECT partition_id, msg_offset, key_text, features, predicted, probability, death_event
        FROM $scored_subjects
        """)
    actual = [
        (
            *row[:3],
            [float(json.loads(row[3])[name]) for name in CLINICAL.feature_names],
            *row[4:],
        )
        for row in to_tuples(query("score_message_stream"))
    ]
    assert_same_rows(actual, expected)


def test_deduplication_keeps_one_source_message_per_key_and_value(query, select):
    results = select(
        "SELECT msg_key, msg_value, partition_id, msg_offset FROM $results"
    )
    deduplicated = to_tuples(query("stream_drop_redelivered"))
    assert set(deduplicated) <= set(results)
    assert Counter(row[:2] for row in deduplicated) == Counter(
        {row[:2] for row in results}
    )


@pytest.mark.parametrize("name", ["split_records_table", "approx_stable_split"])
def test_split_assigns_each_labelled_record_once(query, select, name):
    labelled = select(
        "SELECT record_id, death_event AS y FROM clinical_records WHERE y IN (0, 1)"
    )
    assert_same_rows(query(name).drop("split"), labelled)


def test_split_counts_match_summary(query):
    counts = Counter(row[1:] for row in to_tuples(query("split_records_table")))
    for summary in (
        query("split_summary").filter("split IN ('train', 'holdout')").collect()
    ):
        assert (counts[0, summary.split], counts[1, summary.split]) == (
            summary.negatives,
            summary.positives,
        )


def test_estimates_are_consistent_with_exact_auc(query, select):
    ((positives, negatives, _, auc),) = select(sql.statement("exact_auc"))
    assert query("approx_auc").first() == (
        positives,
        negatives,
        pytest.approx(auc, abs=0.001),
    )
    interval = query("auc_confidence_interval").first()
    assert interval.lower_bound < auc < interval.upper_bound
    assert interval[:2] == (positives + negatives, pytest.approx(auc))
    calibration = query("calibrate_probabilities").first()
    assert calibration.result_count == positives + negatives
    assert calibration.log_loss_after < calibration.log_loss_before


def test_ab_test_assigns_each_key_to_one_of_two_latest_models(query, select):
    latest_models = select(
        "SELECT model_id FROM saved_models ORDER BY saved_at DESC, model_id DESC"
    )
    scores = select("""
        WITH subjects AS (
            SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
            FROM $valid_inputs
        )
        SELECT partition_id, msg_offset, model_id, msg_key, probability FROM $scored_subjects
        """)
    scores = {score[:3]: score[3:] for score in scores}
    rows = query("stream_ab_test_models").collect()
    arm_by_key = {None: "A"}
    assert sorted(row[:2] for row in rows) == sorted(
        {score_key[:2] for score_key in scores}
    )
    for row in rows:
        key, probability = scores[row.partition_id, row.msg_offset, row.model_id]
        assert row.probability == pytest.approx(probability)
        assert arm_by_key.setdefault(key, row.arm) == row.arm
    assert abs(
        Counter(arm_by_key.values())["B"] - len(arm_by_key) / 2
    ) <= 2 * math.sqrt(len(arm_by_key))
    for arm, (model_id,) in zip("AB", latest_models):
        arm_rows = [row for row in rows if row.arm == arm]
        auc = pairwise_auc((row.probability, row.actual) for row in arm_rows)
        assert_same_rows(
            {(row.model_id, row.arm_auc) for row in arm_rows}, [(model_id, auc)]
        )


def test_permutation_importance_uses_current_model_auc_as_baseline(query, select):
    model_metrics = select(sql.statement("compare_saved_models"))
    ((count, auc),) = [row[2:4] for row in model_metrics if row[1]]
    rows = query("permutation_importance").collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(name, count, auc) for name in CLINICAL.feature_names],
    )
    assert [row.auc_drop for row in rows] == pytest.approx(
        [auc - row.shuffled_auc for row in rows]
    )


def test_readable_tree_node_counts_match_routed_records(query, select):
    records_by_node = {1: select("SELECT features, death_event FROM $usable_records")}
    for node in sorted(query("readable_risk_tree").collect()):
        records = records_by_node.pop(node.node_no)
        label_counts = Counter(label for _, label in records)
        assert (label_counts[0], label_counts[1]) == (node.negatives, node.positives)
        assert node.node_depth == node.node_no.bit_length() - 1 <= 4
        for record in records if node.feature_name else []:
            goes_right = (
                record[0][CLINICAL.feature_names.index(node.feature_name)]
                > node.threshold
            )
            records_by_node.setdefault(2 * node.node_no + goes_right, []).append(record)
    assert not records_by_node
