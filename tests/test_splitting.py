import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from riskgrove.operators import splitting
from riskgrove.sources.tables import local_table
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame of 203 negatives and 96 positives; the positives have the lowest ids."""
    return spark.range(299).withColumn("label", (col("id") < 96).cast("int"))


def held_out(df):
    return {row.id for row in df.filter("split = 'holdout'").collect()}


@pytest.mark.parametrize(
    "sizes, share, quotas",
    [
        ({0: 203, 1: 96}, 0.3, {0: 61, 1: 29}),
        ({0: 100}, 0.07, {0: 7}),
        ({1: 5, 0: 5}, 0.3, {0: 2, 1: 1}),
        ({1: 1}, 0.3, {1: 1}),
        ({0: 0, 1: 0}, 0.3, {0: 0, 1: 0}),
    ],
)
def test_holdout_quotas_match_known_values(sizes, share, quotas):
    assert splitting.holdout_quotas(sizes, share) == quotas


@settings(database=None, deadline=None)
@given(st.integers(1, 10**15), st.integers(0, 10**15))
def test_quotas_sum_to_holdout_size_and_are_proportional_within_one_row(
    negatives, positives
):
    row_count = negatives + positives
    holdout_count = (3 * row_count + 9) // 10
    quotas = splitting.holdout_quotas({0: negatives, 1: positives}, 0.3)
    assert sum(quotas.values()) == holdout_count
    assert 2 * abs(quotas[0] * row_count - negatives * holdout_count) <= row_count


@pytest.mark.parametrize("share", [0, 1, -0.1, 30])
def test_out_of_range_holdout_fraction_is_rejected(share):
    with pytest.raises(ValueError):
        splitting.holdout_size(10, share)


def test_stratified_split_is_exact_and_independent_of_partitioning(table):
    split_df = splitting.stratified_split(table, "label", ["id"])
    expected_counts = {
        ("holdout", 0): 61,
        ("holdout", 1): 29,
        ("train", 0): 142,
        ("train", 1): 67,
    }
    assert Counter(to_tuples(split_df.select("split", "label"))) == expected_counts

    repartitioned_df = table.orderBy(desc("id")).repartition(3)
    assert held_out(
        splitting.stratified_split(repartitioned_df, "label", ["id"])
    ) == held_out(split_df)
    reseeded_df = splitting.stratified_split(table, "label", ["id"], seed=1)
    assert Counter(to_tuples(reseeded_df.select("split", "label"))) == expected_counts
    assert len(held_out(reseeded_df) & held_out(split_df)) < 45


def test_hash_split_is_stable_when_rows_are_added(spark):
    ids_before, ids_after = (
        held_out(splitting.hash_split(spark.range(n), ["id"])) for n in (4000, 8000)
    )
    assert ids_before == {row_id for row_id in ids_after if row_id < 4000}
    for holdout_ids in (ids_before, ids_after - ids_before):
        assert abs(len(holdout_ids) - 0.3 * 4000) < 4 * math.sqrt(0.21 * 4000)


def test_chronological_split_holds_out_latest_rows(table, tiny_slices):
    assert held_out(splitting.chronological_split(table, ["id"])) == set(
        range(209, 299)
    )


def test_folds_are_balanced_within_each_class(table):
    folds_df = splitting.stratified_folds(table, "label", ["id"], 3)
    expected_counts = {
        (0, 1): 68,
        (0, 2): 68,
        (0, 3): 67,
        (1, 1): 32,
        (1, 2): 32,
        (1, 3): 32,
    }
    assert Counter(to_tuples(folds_df.select("label", "fold_no"))) == expected_counts


def test_samples_are_nested_and_have_exact_sizes(table):
    samples = splitting.nested_samples(table, ["id"], [100, 10, 30])
    small, medium, full = (
        set(to_tuples(samples[percent])) for percent in (10, 30, 100)
    )
    assert [len(small), len(medium), len(full)] == [30, 90, 299]
    assert small < medium < full


def test_duplicates_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_BLOCK", 4)
    duplicate_counts = {(1, None): 9, (None, 1): 4, (2, 2): 1, (3, 3): 8}
    df = local_table(spark, "a int, b int", Counter(duplicate_counts).elements())
    expected = [
        (*row, index + 1)
        for row, count in duplicate_counts.items()
        for index in range(count)
    ]
    assert_same_rows(splitting.number_duplicates(df), expected)
