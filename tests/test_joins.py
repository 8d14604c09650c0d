import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from riskgrove.operators import joins
from riskgrove.sources.tables import local_table
from tests.comparison import assert_same_rows

KEYS = ["hot"] * 40 + [None] * 5 + ["a", "b", "unknown", "unknown"]
LOOKUP = {"hot": 1, None: 2, "a": 3, "b": None, "unused": 5}
EXPECTED = {
    "inner": [(n, key, LOOKUP[key]) for n, key in enumerate(KEYS) if key in LOOKUP],
    "left": [(n, key, LOOKUP.get(key)) for n, key in enumerate(KEYS)],
    "left_anti": [(n, key) for n, key in enumerate(KEYS) if key not in LOOKUP],
}


@pytest.fixture
def no_automatic_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", EXPECTED)
@pytest.mark.parametrize("limit, is_broadcast", [(5, True), (4, False)])
def test_broadcasts_lookup_only_within_row_limit(
    spark,
    tiny_slices,
    no_automatic_broadcast,
    monkeypatch,
    capsys,
    how,
    limit,
    is_broadcast,
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = local_table(spark, "n int, key string", enumerate(KEYS))
    lookup_df = local_table(spark, "key string, found int", LOOKUP.items())
    joined_df = joins.join_small(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, EXPECTED[how])
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_skewed_join_distributes_hot_key_across_partitions(
    spark, no_automatic_broadcast
):
    num_rows = 40_000
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(num_rows).withColumn("key", join_key)
    lookup_df = spark.range(num_rows).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    joined_df = joins.join_skewed(df, lookup_df, ["key"], "left")
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("found").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partitions) == num_rows
    assert max(partition.rows for partition in partitions) < num_rows / 3
