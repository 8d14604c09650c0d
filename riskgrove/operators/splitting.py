"""Deterministic dataset splitting and sampling.

Randomness comes from a seeded hash of ``key_cols``, the columns that uniquely identify a row.
Results are therefore stable across retries and changes in row order or partitioning.
Exact splits find the hash cutoff for each class's quota and compare every row against it,
which avoids shuffling the full table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from riskgrove.functions.numbers import safe_divide
from riskgrove.operators.ordering import RankIndex, range_bucket_count
from riskgrove.sources.tables import local_table

HOLDOUT_FRACTION = 0.3
SEED = 42
TRAIN, HOLDOUT = "train", "holdout"
COPIES_PER_BLOCK = 100_000


def holdout_size(row_count: int, share: float) -> int:
    """Return the holdout row count, rounded up.

    Uses exact arithmetic because floating-point error would round 7% of 100 rows up to 8.
    """
    return math.ceil(_exact_fraction(share) * row_count)


def holdout_quotas(class_sizes: Mapping[int, int], share: float) -> dict[int, int]:
    """Allocate holdout rows to classes in proportion to class size.

    Uses the largest remainder method, breaking ties in favour of the lower label.
    """
    row_count = sum(class_sizes.values())
    n_holdout = holdout_size(row_count, share)
    exact_quotas = {
        label: Fraction(size * n_holdout, row_count or 1)
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    label: str,
    key_cols: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with exact per-class holdout quotas. Labels must be non-null."""
    return split_with_sizes(rows, label, key_cols, share, seed)[0]


def split_with_sizes(
    rows: DataFrame, label: str, key_cols: Sequence[str], share: float, seed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a stratified split and its sizes, derived from the quotas without an extra count."""
    ranks = _random_ranks(rows, key_cols, f"split:{seed}", col(label))
    quotas = holdout_quotas(ranks.sizes, share)
    part = ranks.part_number({value: [quota] for value, quota in quotas.items()})
    n_holdout = sum(quotas.values())
    return rows.withColumn("split", _split_name(part == 0)), {
        TRAIN: ranks.size - n_holdout,
        HOLDOUT: n_holdout,
    }


def hash_split(
    rows: DataFrame,
    key_cols: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that stays stable as the table grows. Sizes are approximate."""
    cutoff = math.floor(_exact_fraction(share) * 2**64) - 2**63
    return rows.withColumn(
        "split", _split_name(seeded_hash(key_cols, f"split:{seed}") < cutoff)
    )


def chronological_split(
    rows: DataFrame, order: Sequence[str], share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add a ``split`` column, holding out the last rows by ``order``, a unique sort key."""
    ranks = RankIndex(rows, order)
    part = ranks.part_number([ranks.size - holdout_size(ranks.size, share)])
    return rows.withColumn("split", _split_name(part == 1))


def stratified_folds(
    rows: DataFrame, label: str, key_cols: Sequence[str], n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold_no`` column. Within a class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    ranks = _random_ranks(rows, key_cols, f"fold:{seed}", col(label))
    split_points = {
        value: even_split_points(size, n_folds) for value, size in ranks.sizes.items()
    }
    return rows.withColumn("fold_no", ranks.part_number(split_points) + 1)


def random_sample(
    rows: DataFrame, key_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer."""
    ranks = _random_ranks(rows, key_cols, f"bound:{seed}")
    return rows.filter(ranks.part_number([min(size, ranks.size)]) == 0)


def nested_samples(
    rows: DataFrame, key_cols: Sequence[str], percents: Sequence[int], seed: int = SEED
) -> dict[int, DataFrame]:
    """Return one sample per percentage, each containing all smaller ones. Sizes are rounded up."""
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percentages must be from 1 to 100: {percents}")
    sorted_percents = sorted(percents)
    ranks = _random_ranks(rows, key_cols, f"sample:{seed}")
    part = ranks.part_number(
        [math.ceil(Fraction(ranks.size * p, 100)) for p in sorted_percents]
    )
    return {
        percent: rows.filter(part <= index)
        for index, percent in enumerate(sorted_percents)
    }


def even_split_points(size: int, n_parts: int) -> list[int]:
    """Return the boundaries that split ``size`` rows into parts differing by at most one row."""
    return [math.ceil(Fraction(size * part, n_parts)) for part in range(1, n_parts)]


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``copy_no`` so that all columns together form a unique key for rows without an ID.

    Duplicates are counted and then re-expanded, which avoids skewing them into a single task.
    Very frequent rows are expanded in blocks across multiple tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    n_copies = col("_copies")
    block_start = col("_first")
    infrequent = counts.filter(n_copies <= COPIES_PER_BLOCK).withColumn(
        "_first", lit(1)
    )
    frequent = (
        counts.filter(n_copies > COPIES_PER_BLOCK)
        .withColumn(
            "_first", explode(sequence(lit(1), n_copies, lit(COPIES_PER_BLOCK)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    copy_numbers = sequence(
        block_start, least(n_copies, block_start + (COPIES_PER_BLOCK - 1))
    )
    return infrequent.unionByName(frequent).select(
        *rows.columns, explode(copy_numbers).alias("copy_no")
    )


def split_sizes(
    rows: DataFrame, label: str, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Compute a stratified split's class balance in one aggregation, without assigning rows."""
    row_count, negatives, positives = rows.agg(
        count("*"), count_if(col(label) == 0), count_if(col(label) == 1)
    ).first()
    quotas = holdout_quotas({0: negatives, 1: positives}, share)
    n_holdout = sum(quotas.values())
    n_labelled = negatives + positives
    summary = local_table(
        rows.sparkSession,
        "split string, row_count bigint, negatives bigint, positives bigint",
        [
            (
                TRAIN,
                n_labelled - n_holdout,
                negatives - quotas[0],
                positives - quotas[1],
            ),
            (HOLDOUT, n_holdout, quotas[0], quotas[1]),
            ("unlabelled", row_count - n_labelled, 0, 0),
            ("all", row_count, negatives, positives),
        ],
    )
    return summary.withColumn(
        "positive_share",
        safe_divide(col("positives"), col("negatives") + col("positives")),
    )


def seeded_hash(key_cols: Sequence[str], salt: str) -> Column:
    """Hash the key columns to a uniform bigint. Different salts give independent values."""
    return xxhash64(lit(salt), *key_cols)


def _random_ranks(
    rows: DataFrame, key_cols: Sequence[str], salt: str, group: Column | None = None
) -> RankIndex:
    """Rank rows by seeded hash. Hashes are uniform, so their high bits give balanced buckets."""
    row_hash = seeded_hash(key_cols, salt)
    bucket_bits = range_bucket_count(rows.sparkSession).bit_length() - 1
    return RankIndex(
        rows, [row_hash, *key_cols], group, shiftright(row_hash, 64 - bucket_bits)
    )


def _exact_fraction(share: float) -> Fraction:
    if not 0 < share < 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def _split_name(is_holdout: Column) -> Column:
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)
