"""Skew-tolerant joins from a large table to a lookup table with one row per key.

Join keys use null-safe equality. Only the large side's rows are preserved, so ``how`` is one of
``inner``, ``left``, ``left_semi`` and ``left_anti``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 200_000
KEY_SAMPLE_SHARE = 0.01
MAX_SALTED_KEYS = 200
MIN_SAMPLED_REPEATS = 20


def join_small(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a narrow lookup, falling back to ``join_skewed`` if it has too many rows."""
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return join_skewed(rows, lookup, on, how)
    return _join(
        rows, broadcast(rows.sparkSession.createDataFrame(head, lookup.schema)), on, how
    )


def sample_join_keys(rows: DataFrame) -> DataFrame:
    """Return the sample of rows that ``join_skewed`` uses to detect hot keys."""
    return rows.sample(KEY_SAMPLE_SHARE, seed=0)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across partitions.

    A hot key's lookup row is replicated for every salt value; other keys join as usual. The
    result does not depend on which keys are detected. Pass a ``sample`` of the keys if there is a
    cheaper way to obtain one than computing ``rows``.
    """
    key_hash = xxhash64(*on)
    hot_keys = (
        (sample_join_keys(rows) if sample is None else sample)
        .groupBy(key_hash.alias("hash"))
        .count()
        .filter(col("count") >= MIN_SAMPLED_REPEATS)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = col("_hash").isin([row["hash"] for row in hot_keys])
    salt = when(is_hot_key, pmod(F.hash(*rows.columns), lit(num_partitions))).otherwise(
        0
    )
    salt_range = sequence(lit(0), when(is_hot_key, num_partitions - 1).otherwise(0))
    # Put the hash first in the join key: it sorts much faster than strings or multiple columns.
    salted_rows = rows.withColumn("_hash", key_hash).withColumn("_salt", salt)
    salted_lookup = lookup.withColumn("_hash", key_hash).withColumn(
        "_salt", explode(salt_range)
    )
    return _join(salted_rows, salted_lookup, ["_hash", *on, "_salt"], how).drop(
        "_hash", "_salt"
    )


def _join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
