"""Helpers for building expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so Spark won't recompute it in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def array_sum(array_col: Column, data_type: str = "int") -> Column:
    return aggregate(array_col, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(array_col: Column) -> Column:
    """Return an array's prefix sums. Each pass doubles the stride, so long arrays stay cheap."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(array_col.cast("array<int>"), scan)
