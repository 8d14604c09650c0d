"""Helpers for comparing Spark results with plain Python or DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskgrove.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving timestamps as instants."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, _normalise_type(f.type)) for f in actual_table.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(to_tuples(actual_table), to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows, expected_rows = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def pairwise_auc(samples: Iterable[Sequence]) -> float | None:
    """Compute the AUC of (probability, label) samples by comparing all positive-negative pairs."""
    samples = list(samples)
    negatives, positives = (
        np.array([p for p, label in samples if label == c]) for c in (0, 1)
    )
    if not len(negatives) or not len(positives):
        return None
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def _normalise_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalise_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, (float, list))
    ]
    null_mask = [value is None for value in row]
    return exact_values, null_mask, [value for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
