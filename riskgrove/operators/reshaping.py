"""Union and unpivot helpers for combining several aggregations into one."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode


def union_with_tag(tag_col: str, tables: Mapping[Hashable, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames, storing each row's source name in ``tag_col``."""
    tagged_dfs = (df.withColumn(tag_col, lit(name)) for name, df in tables.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def with_placeholders(df: DataFrame, group_col: str, values: Iterable) -> DataFrame:
    """Add an otherwise null row for each value of a column, so that empty groups are reported."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias(group_col)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def unpivot_numeric(columns: Sequence[str]) -> Column:
    """Unpivot numeric columns into ``place`` (index into ``columns``) and ``value`` (double)."""
    values = array(*(col(name).cast("double") for name in columns))
    return posexplode(values).alias("place", "value")


def lookup_by_index(values: Iterable, index_col: str = "place") -> Column:
    """Look up a literal by its index, so that long names do not have to be shuffled."""
    return lit(list(values))[col(index_col)]
