"""Order-dependent computations that avoid sorting a whole table or key in a single task.

A window over a single partition or a heavily skewed key runs on one core. These operators
split the sort order into similarly sized *range buckets* (slices) using sampled boundaries. The
boundaries use every sort column, so hot keys and frequently repeated timestamps are split too.
Each bucket is then windowed independently, preceded by a summary row for all earlier buckets.
Only the summary rows, at most ``MAX_RANGE_BUCKETS`` per group, are combined in a single task.

Sampling affects load balancing but not results. Sort orders are ascending with nulls first.
The bucketed operators scan their input several times, so materialize it first
(see ``materialize``) if it is expensive to compute.
"""

from __future__ import annotations

import operator
from bisect import bisect_left
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    first,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, TimestampType

MAX_RANGE_BUCKETS = 1 << 14
RANGE_BUCKETS_PER_TASK = 16
SAMPLES_PER_SLICE = 32
MAX_SAMPLE_SHARE = 0.1

_BUCKET_COLUMN = "_slice"
_IS_DATA_ROW_COLUMN = "_own"


def range_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that keeps each bucket small relative to a typical shuffle task."""
    return min(
        MAX_RANGE_BUCKETS,
        RANGE_BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


class _SortKey:
    """Sort columns packed into a comparable struct that round-trips losslessly through JSON."""

    def __init__(self, rows: DataFrame, order: Sequence[Column | str]):
        sort_cols = []
        for sort_col, field in zip(order, rows.select(*order).schema):
            if isinstance(field.dataType, TimestampType):
                sort_col = unix_micros(sort_col)
            elif isinstance(field.dataType, DateType):
                sort_col = unix_date(sort_col)
            sort_cols.append(
                (col(sort_col) if isinstance(sort_col, str) else sort_col).alias(
                    f"k{len(sort_cols)}"
                )
            )
        self.column = struct(*sort_cols)
        self.type = rows.select(self.column).schema[0].dataType


def _assign_range_buckets(rows: DataFrame, key: _SortKey) -> DataFrame:
    """Sample range boundaries and assign each row to a bucket by binary search."""
    sample_size = range_bucket_count(rows.sparkSession) * SAMPLES_PER_SLICE
    sample = rows.sample(
        min(MAX_SAMPLE_SHARE, sample_size / max(rows.count(), 1)), seed=0
    )
    boundary_keys = F.filter(
        sort_array(collect_list(key.column)),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    boundaries = sample.agg(
        transform(boundary_keys, lambda boundary: to_json(boundary))
    ).first()[0]

    # Each search step is a projection that adds one bit to the bucket ID and embeds only the
    # boundaries it can reach. Projections use codegen; a lambda would be interpreted.
    rows = rows.withColumns({"_key": key.column, _BUCKET_COLUMN: lit(0)})
    bucket_id = col(_BUCKET_COLUMN)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints_json = "[" + ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
        midpoint = get(from_json(lit(midpoints_json), ArrayType(key.type)), bucket_id)
        next_bit = when(midpoint <= col("_key"), 1).otherwise(0)
        rows = rows.withColumn(_BUCKET_COLUMN, 2 * bucket_id + next_bit)
    # The explode blocks predicate pushdown, which would inline every step into a bucket filter.
    return rows.drop("_key").withColumn(_BUCKET_COLUMN, explode(array(bucket_id)))


def _union_with_summary_rows(summary_rows: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Union data and summary rows; ordering by ``_IS_DATA_ROW_COLUMN`` puts summary rows first."""
    return bucketed.withColumn(_IS_DATA_ROW_COLUMN, lit(True)).unionByName(
        summary_rows.withColumn(_IS_DATA_ROW_COLUMN, lit(False)),
        allowMissingColumns=True,
    )


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each column's inclusive running total ``<name>_so_far`` and group total ``<name>_all``."""
    bucketed = _assign_range_buckets(rows, _SortKey(rows, [*by, *order]))

    group_window = Window.partitionBy(*by).orderBy(_BUCKET_COLUMN)
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums = bucketed.groupBy(_BUCKET_COLUMN, *by).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    summary_rows = bucket_sums.select(
        _BUCKET_COLUMN,
        *by,
        *(F.sum(name).over(all_buckets).alias(f"{name}_all") for name in value_cols),
        *(F.sum(name).over(preceding_buckets).alias(name) for name in value_cols),
    )

    running_window = (
        Window.partitionBy(_BUCKET_COLUMN, *by)
        .orderBy(_IS_DATA_ROW_COLUMN, *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols}
    totals |= {
        f"{name}_all": first(f"{name}_all").over(running_window) for name in value_cols
    }
    return (
        _union_with_summary_rows(summary_rows, bucketed)
        .withColumns(totals)
        .filter(_IS_DATA_ROW_COLUMN)
        .drop(_BUCKET_COLUMN, _IS_DATA_ROW_COLUMN)
    )


def with_row_number(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based global row number as a bigint."""
    numbered = running_totals(rows.withColumn("_rows", lit(1)), order, ["_rows"])
    return numbered.select(*rows.columns, col("_rows_so_far").alias(name))


def with_previous(
    rows: DataFrame, name: str, value: Column, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same group.

    If ``value`` is never null, this is equivalent to ``lag``. Otherwise it acts as an
    as-of join from the rows without a value to the rows with one.
    """
    # Keys often share a long prefix, so sorting by their hash first is cheaper.
    group_hash = xxhash64(*by)
    key = _SortKey(rows, [group_hash, *by, *order])
    bucketed = _assign_range_buckets(rows, key)

    # Groups are contiguous in sort order, so only a bucket's last group can span into the next.
    last_value = max_by(
        struct(*by, value.alias("_carried")), when(value.isNotNull(), key.column)
    )
    last_per_bucket = bucketed.groupBy(_BUCKET_COLUMN).agg(last_value.alias("end"))
    preceding_buckets = Window.orderBy(_BUCKET_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_rows = last_per_bucket.withColumn(
        "end", last("end", ignorenulls=True).over(preceding_buckets)
    )

    partition_cols = ["_group_hash", _BUCKET_COLUMN, *by]
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(_IS_DATA_ROW_COLUMN, *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_value = when(col(_IS_DATA_ROW_COLUMN), value).otherwise(col("_carried"))
    # Repartition and sort explicitly, or Spark would shuffle and sort both the value and its inputs.
    return (
        _union_with_summary_rows(summary_rows.select(_BUCKET_COLUMN, "end.*"), bucketed)
        .withColumn("_group_hash", group_hash)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, _IS_DATA_ROW_COLUMN, *order)
        .withColumn(name, last(fill_value, ignorenulls=True).over(preceding_rows))
        .filter(_IS_DATA_ROW_COLUMN)
        .drop("_group_hash", "_carried", _BUCKET_COLUMN, _IS_DATA_ROW_COLUMN)
    )


def rolling_sums(
    rows: DataFrame, value_exprs: Mapping[str, Column], order: Sequence[str], size: int
) -> DataFrame:
    """Add rolling sums of non-null values over each row and the ``size - 1`` preceding rows.

    Rows are numbered and split into blocks, each overlapping the end of the previous one. Each sum
    is the difference of two running totals, because Spark would recompute a sliding frame for
    every row. Short blocks limit the floating-point error.
    """
    block_size = lit(50 * size)
    row_number = col("_number")
    primary_block = call_function("div", row_number, block_size)
    last_block = call_function("div", row_number + (size - 1), block_size)
    block_window = Window.partitionBy("_block").orderBy(row_number)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_row_number(rows, "_number", order)
        .withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumns(
            {
                name: F.sum(expr).over(running_window)
                for name, expr in value_exprs.items()
            }
        )
        .withColumns(
            {
                name: col(name) - lag(name, size, 0).over(block_window)
                for name in value_exprs
            }
        )
        .filter(col("_block") == primary_block)
        .drop("_number", "_block")
    )


def last_n(
    rows: DataFrame, n: int, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last ``n`` rows of each group and number them from 0 in ``series_no``.

    Spark limits every group to ``n`` rows in each map task, so a skewed group is already small
    when it is shuffled.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, not {n}")
    descending_order = [desc(name) for name in order]

    def limit_per_group(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*descending_order)
        )
        return df.withColumn("_age", row_number).filter(col("_age") <= n)

    spark = rows.sparkSession
    if not by:
        rows = rows.orderBy(*descending_order).limit(n)
    elif n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark skips the map-side limit above this threshold, so salt the groups first.
        rows = limit_per_group(
            rows, *by, pmod(xxhash64(*order), lit(range_bucket_count(spark)))
        )
    group_size = F.count("*").over(Window.partitionBy(*by))
    return (
        limit_per_group(rows, *by)
        .withColumn("series_no", (group_size - col("_age")).cast("int"))
        .drop("_age")
    )


class RankIndex:
    """Split a DataFrame at exact ranks without a full shuffle.

    The first pass counts the rows per bucket. The second sorts only buckets that contain a split
    point, to find the key just before it. Rows are then assigned by comparison with those keys.

    The sort key must be unique, and ``group`` must have low cardinality, such as a class label.
    Pass ``bucket_expr`` to skip sampling when the key distribution is known.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[Column | str],
        group: Column | None = None,
        bucket_expr: Column | None = None,
    ):
        self._key = _SortKey(rows, order)
        self._group = lit(0) if group is None else group
        if bucket_expr is None:
            rows = _assign_range_buckets(rows, self._key)
            bucket_expr = col(_BUCKET_COLUMN)
        self._keys = rows.select(
            self._group.alias("group"),
            bucket_expr.alias("slice"),
            self._key.column.alias("key"),
        )
        # Per group: the sorted bucket IDs and the number of rows preceding each bucket.
        self._slices: dict[Hashable, list[int]] = {}
        self._starts: dict[Hashable, list[int]] = {}
        self.sizes: dict[Hashable, int] = {}
        bucket_counts = self._keys.groupBy("group", "slice").count().collect()
        for group_key, bucket_id, count in sorted(bucket_counts):
            start = self.sizes.get(group_key, 0)
            self._slices.setdefault(group_key, []).append(bucket_id)
            self._starts.setdefault(group_key, []).append(start)
            self.sizes[group_key] = start + count

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def part_number(
        self, split_points: Mapping[Hashable, Sequence[int]] | Sequence[int]
    ) -> Column:
        """Count the split points before each row. Point ``c`` follows its group's first ``c`` rows."""
        if not isinstance(split_points, Mapping):
            split_points = dict.fromkeys(self.sizes, split_points)
        ranks = [
            (group_key, rank)
            for group_key, group_ranks in split_points.items()
            for rank in group_ranks
        ]
        boundary_keys = self._keys_at(
            [(group_key, rank) for group_key, rank in ranks if rank > 0]
        )
        part_index = lit(0)
        for group_key, rank in ranks:
            is_after_split = (
                self._key.column > boundary_keys[group_key, rank]
                if rank > 0
                else lit(True)
            )
            part_index += when(
                (self._group == group_key) & is_after_split, 1
            ).otherwise(0)
        return part_index

    def _keys_at(
        self, ranks: Sequence[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], Column]:
        if not ranks:
            return {}
        locations = {}
        for group_key, rank in ranks:
            starts = self._starts[group_key]
            index = bisect_left(starts, rank) - 1
            locations[group_key, rank] = (
                group_key,
                self._slices[group_key][index],
                rank - starts[index],
            )
        predicates = [
            (col("group") == group_key)
            & (col("slice") == bucket_id)
            & (col("place") == row_number)
            for group_key, bucket_id, row_number in locations.values()
        ]
        bucket_window = Window.partitionBy("group", "slice").orderBy("key")
        matched_rows = (
            self._keys.filter(
                col("slice").isin([bucket_id for _, bucket_id, _ in locations.values()])
            )
            .withColumn("place", F.row_number().over(bucket_window))
            .filter(reduce(operator.or_, predicates))
            .select("group", "slice", "place", to_json("key"))
            .collect()
        )
        keys = {row[:3]: from_json(lit(row[3]), self._key.type) for row in matched_rows}
        return {rank: keys[location] for rank, location in locations.items()}
