"""Tests for scoring and inspecting saved forests, checked against a reference tree traversal."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from riskgrove.forest import inspection, model
from riskgrove.forest.readable_tree import grow_tree
from riskgrove.forest.store import ModelStore
from riskgrove.sources.tables import local_table
from riskgrove.spec import CLINICAL
from tests import made_up
from tests.comparison import assert_same_rows, pairwise_auc, to_tuples

FORESTS = made_up.generate_forest_tables()
CURRENT_MODEL_ID = 9
PATIENTS = made_up.generate_patients(400)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(
        spark, made_up.write_data_folder(tmp_path_factory.mktemp("models"), FORESTS)
    )


@pytest.fixture(scope="module")
def table(spark):
    return made_up.create_df(spark, "clinical_records", PATIENTS)


def reference_scores(model_id):
    return [
        (p["record_id"], made_up.reference_forest_probability(FORESTS, model_id, p))
        for p in PATIENTS
    ]


def test_each_model_scores_with_its_own_feature_order(store, table):
    history = store.history()
    assert [saved_model.forest.model_id for saved_model in history] == [
        12,
        5,
        CURRENT_MODEL_ID,
    ]
    for saved_model in history:
        scored_df = saved_model.forest.score(table).select("record_id", "probability")
        assert_same_rows(scored_df, reference_scores(saved_model.forest.model_id))


def test_probability_within_rounding_error_of_half_is_tie(spark, store, table):
    assert (0.1 + 0.8 + 0.7 + 0.3 + 0.9 + 0.2) / 6 > 0.5
    leaves = [
        (tree, 0, -1, 0.0, -1, -1, 10 - n, n)
        for tree, n in enumerate([1, 8, 7, 3, 9, 2])
    ]
    nodes_df = spark.createDataFrame(leaves, store.current().forest.nodes.schema)
    scored_df = model.Forest(["age"], 6, 0, nodes_df).score(table)
    assert set(to_tuples(scored_df.select("probability", "predicted"))) == {(0.5, 0)}


def test_forest_above_broadcast_limit_gives_same_results(store, table, monkeypatch):
    def collect_reports():
        forest = store.current().forest.pinned()
        explained = inspection.explain(forest, table, CLINICAL.feature_names)
        leaves = inspection.build_leaf_report(forest, table, "death_event")
        forests = [saved_model.forest for saved_model in store.history()]
        compared = inspection.compare_forests(forests, table, "death_event").drop("auc")
        return [
            to_tuples(report)
            for report in (forest.score(table), explained, leaves, compared)
        ]

    single_pass_reports = collect_reports()
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", 50)
    assert store.current().forest.nodes.count() > model.MAX_BROADCAST_NODES
    for multi_pass_report, expected in zip(collect_reports(), single_pass_reports):
        assert_same_rows(multi_pass_report, expected)


def test_rejects_model_with_missing_trees(store, table):
    forest = store.current().forest
    invalid_forest = model.Forest(
        forest.feature_names, 7, 4, forest.nodes.filter("tree_no != 3")
    )
    with pytest.raises(ValueError, match="expected 7 trees"):
        invalid_forest.score(table)


def test_scoring_raises_on_missing_feature(store, table):
    incomplete_df = table.withColumn("sex", nullif("sex", lit(1))).coalesce(1)
    with pytest.raises(PythonException, match="missing feature"):
        store.current().forest.score(incomplete_df).collect()


def test_single_traversal_scores_all_reduced_forests(store, table):
    forest = store.current().forest
    sizes = [(3, 2), (7, 1), (7, 4)]
    combined_df = inspection.with_reduced_probabilities(forest, table, sizes)
    for index, (num_trees, depth) in enumerate(sizes):
        reduced = forest.reduced(num_trees, depth)
        assert reduced.nodes_with_depth().agg(F.max("depth")).first()[0] == depth
        scored_df = reduced.score(table).select("record_id", "probability")
        assert_same_rows(
            combined_df.select("record_id", col("probabilities")[index]), scored_df
        )
    assert_same_rows(scored_df, reference_scores(CURRENT_MODEL_ID))


def test_permutation_importance_matches_reference(store, table, monkeypatch):
    monkeypatch.setattr(inspection, "DONOR_GROUP_ROWS", 50)
    forest = store.current().forest
    rng = random.Random(0)

    def compute_importance(df):
        return to_tuples(
            inspection.compute_permutation_importance(
                forest, df, "death_event", ["record_id"]
            )
        )

    def reference_auc(patients):
        scores = (
            made_up.reference_forest_probability(FORESTS, CURRENT_MODEL_ID, patient)
            for patient in patients
        )
        return pairwise_auc(
            zip(scores, (patient["death_event"] for patient in patients))
        )

    actual = compute_importance(table)
    assert sorted(row[0] for row in actual) == sorted(CLINICAL.feature_names)
    assert any(abs(row[-1]) > 0.02 for row in actual)
    for name, count, baseline_auc, permuted_auc, auc_drop in actual:
        expected = reference_auc(
            [{**p, name: rng.choice(PATIENTS)[name]} for p in PATIENTS * 5]
        )
        assert (count, baseline_auc) == (
            len(PATIENTS),
            pytest.approx(reference_auc(PATIENTS)),
        )
        assert permuted_auc == pytest.approx(expected, abs=1 / math.sqrt(count))
        assert auc_drop == pytest.approx(baseline_auc - permuted_auc)
    assert_same_rows(compute_importance(table.repartition(3)), actual)


def reference_grow_tree(rows, features, node_id=1, depth=0):
    """Grow a tree by exhaustive split search in exact arithmetic. The last column is the label."""

    def weighted_gini(group):
        positives = sum(row[-1] for row in group)
        return Fraction(2 * positives * (len(group) - positives), len(group))

    def split_rows(index, threshold):
        return [
            [row for row in rows if (row[index] > threshold) == right]
            for right in (False, True)
        ]

    positives = sum(row[-1] for row in rows)
    candidates = [
        (sum(map(weighted_gini, split_rows(index, threshold))), index, threshold)
        for index in range(len(features))
        for threshold in sorted({row[index] for row in rows})[:-1]
    ]
    if depth == 4 or not candidates or min(candidates)[0] >= weighted_gini(rows):
        return [(node_id, depth, None, None, len(rows) - positives, positives)]
    _, index, threshold = min(candidates)
    nodes = [
        (
            node_id,
            depth,
            features[index],
            float(threshold),
            len(rows) - positives,
            positives,
        )
    ]
    for side, group in enumerate(split_rows(index, threshold)):
        nodes += reference_grow_tree(group, features, 2 * node_id + side, depth + 1)
    return nodes


@pytest.mark.parametrize(
    "rows",
    [
        [
            (p["sex"], p["ejection_fraction"], p["age"], p["death_event"])
            for p in PATIENTS
        ],
        [(n, n, float(-n), int(n in (0, 5))) for n in range(6)],
        [(a, b, 1.0, a ^ b) for a in (0, 1) for b in (0, 1)] * 3,
        [(1, 2, 3.0, 1)],
        [],
    ],
    ids=["patients", "tied splits", "no useful split", "one row", "no rows"],
)
def test_grow_tree_selects_best_exact_splits(spark, tiny_slices, rows):
    df = local_table(spark, "a int, b int, c double, y int", rows)
    expected = reference_grow_tree(rows, "abc") if rows else []
    assert_same_rows(grow_tree(df, ["a", "b", "c"], "y"), expected)
