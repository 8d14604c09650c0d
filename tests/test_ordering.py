import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from riskgrove.operators.ordering import (
    RankIndex,
    last_n,
    running_totals,
    rolling_sums,
    with_previous,
    with_row_number,
)
from riskgrove.sources.tables import local_table
from tests.comparison import assert_same_rows
from tests.made_up import START_TIME

ORDER_COLUMNS = ["at", "id"]


@pytest.fixture(scope="module")
def rows():
    """Return sorted (id, key, at, amount) rows.

    The data is skewed: one key and one timestamp each account for over a third of the rows.
    """
    rng = random.Random(3)
    keys = [b"hot"] * 4 + [None, b"", b"\xff", b"a", b"b"]
    micros = (rng.choice([7, rng.randrange(99)]) for _ in range(700))
    timestamps = (START_TIME + timedelta(microseconds=delay) for delay in micros)
    records = [
        (row_id, rng.choice(keys), ts, rng.randrange(9))
        for row_id, ts in enumerate(timestamps)
    ]
    return sorted(records, key=lambda row: (row[2], row[0]))


@pytest.fixture
def table(spark, rows, tiny_slices):
    schema = "id bigint, key binary, at timestamp, amount int"
    return local_table(spark, schema, sorted(rows, key=lambda row: row[0]))


def test_running_totals_within_groups(table, rows):
    group_totals = Counter()
    cumulative_sums = Counter()
    expected = []
    for _, key, _, amount in rows:
        group_totals[key] += amount
    for row_id, key, _, amount in rows:
        cumulative_sums[key] += amount
        expected.append((row_id, cumulative_sums[key], group_totals[key]))
    totals_df = running_totals(table, ORDER_COLUMNS, ["amount"], by=["key"])
    assert_same_rows(totals_df.select("id", "amount_so_far", "amount_all"), expected)


def test_row_numbers_have_no_gaps(table, rows):
    expected = [(row[0], row_number) for row_number, row in enumerate(rows, 1)]
    assert_same_rows(
        with_row_number(table, "n", ORDER_COLUMNS).select("id", "n"), expected
    )


@pytest.mark.parametrize("every", [1, 97])
def test_previous_value_is_forward_filled_across_slices(table, rows, every):
    last_by_key, expected = {}, []
    for row_id, key, _, _ in rows:
        expected.append((row_id, last_by_key.get(key)))
        if row_id % every == 0:
            last_by_key[key] = row_id
    value = when(col("id") % every == 0, col("id"))
    assert_same_rows(
        with_previous(table, "p", value, ORDER_COLUMNS, ["key"]).select("id", "p"),
        expected,
    )


@pytest.mark.parametrize("size", [1, 4])
def test_rolling_sums_span_block_boundaries(table, rows, size):
    expected = [
        (
            row[0],
            sum(
                window_row[3]
                for window_row in rows[max(0, index - size + 1) : index + 1]
            ),
        )
        for index, row in enumerate(rows)
    ]
    sums_df = rolling_sums(table, {"sum": col("amount")}, ORDER_COLUMNS, size)
    assert_same_rows(sums_df.select("id", "sum"), expected)


@pytest.mark.parametrize("n", [5, 2000])
def test_last_n_per_group(table, rows, n):
    expected = [
        (row[0], index)
        for key in {row[1] for row in rows}
        for index, row in enumerate([row for row in rows if row[1] == key][-n:])
    ]
    assert_same_rows(
        last_n(table, n, ORDER_COLUMNS, ["key"]).select("id", "series_no"), expected
    )


def test_rank_index_splits_at_exact_ranks(table, rows):
    boundaries = [0, 1, 233, 233, 699, 700]
    expected = [
        (row[0], sum(rank >= boundary for boundary in boundaries))
        for rank, row in enumerate(rows)
    ]
    assert_same_rows(
        table.select("id", RankIndex(table, ORDER_COLUMNS).part_number(boundaries)),
        expected,
    )


def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark):
    row_count = 60_000
    skewed_df = spark.range(row_count).select(
        "id", lit(b"hot").alias("key"), lit(START_TIME).alias("at")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lagged_df = with_previous(skewed_df, "p", col("id"), ORDER_COLUMNS, ["key"])
        partition_counts = (
            lagged_df.groupBy(spark_partition_id())
            .agg(count("p").alias("rows"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition.rows for partition in partition_counts) == row_count - 1
    assert max(partition.rows for partition in partition_counts) < row_count / 4
