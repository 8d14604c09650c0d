"""Parse lines of CSV exports into typed columns, mapped by position or by header name."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from riskgrove.functions.csv_cells import (
    CELL_TYPES,
    unquote_cell,
    infer_cell_type_index,
    parse_numeric_cells,
    split_cells,
    strip_carriage_return,
)
from riskgrove.functions.numbers import cast_lossless
from riskgrove.operators.reshaping import lookup_by_index
from riskgrove.spec import RESERVED_NAMES, FeatureSpec, Field

STANDARD = "standard"
DIFFERS = "differs"
REFUSED = "refused"


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``line_text`` into typed columns; invalid lines get nulls and a ``reject_reason``.

    The reason is ``cell_count`` if the line has too few or too many cells, and ``bad_value`` if
    a cell is neither empty nor a decimal number that fits its column's type.
    """
    line = F.col("line_text")
    field_cols = {field: F.col(field.name) for field in fields}
    all_valid = reduce(
        operator.and_,
        (
            cast_lossless(col, field.type).eqNullSafe(col)
            for field, col in field_cols.items()
        ),
        F.col("_complaint").isNull(),
    )
    reason = (
        when(all_valid, None)
        .when(size(split_cells(line)) != len(fields), "cell_count")
        .otherwise("bad_value")
    )
    is_accepted = F.col("reject_reason").isNull()
    values = (
        when(is_accepted, c.try_cast(f.type)).alias(f.name)
        for f, c in field_cols.items()
    )
    return (
        lines.select(
            "*", inline(array(parse_numeric_cells(line, [f.name for f in fields])))
        )
        .withColumn("reject_reason", reason)
        .select(*lines.columns, "reject_reason", *values)
    )


def header_names(header: Column, fields: Sequence[Field]) -> Column:
    """Parse a header line into column names.

    Reserved names such as ``label`` are mapped to the aliases an inferred spec uses for them.
    """

    def resolve_name(cell: Column) -> Column:
        raw_name = unquote_cell(cell)
        alias = concat(lit("field_"), lower(raw_name))
        is_renamed = lower(raw_name).isin(*RESERVED_NAMES) & alias.isin(expected_names)
        return when(is_renamed, alias).otherwise(raw_name)

    expected_names = [field.wire_name for field in fields]
    return transform(split_cells(header), resolve_name)


def describe_headers(headers: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Validate each header in ``line_text`` against the spec's fields, allowing a leading id.

    Add the ``missing``, ``unknown`` and ``moved`` names, and a ``header_status`` that is
    ``refused`` if a feature or the label is missing. Duplicate names use the first occurrence.
    ``places`` holds the 1-based position of the id and of each field, or 0 if absent.
    """
    expected_names = [field.wire_name for field in spec.fields]
    names = F.col("names")
    known_names = lit([spec.id_column, *expected_names])
    required_names = lit([field.wire_name for field in (*spec.features, spec.label)])
    status = (
        when(size(array_except(required_names, names)) > 0, REFUSED)
        .when((names == known_names) | (names == lit(expected_names)), STANDARD)
        .otherwise(DIFFERS)
    )
    orderings = array_intersect(names, known_names), array_intersect(known_names, names)
    moved = zip_with(
        *orderings, lambda actual, expected: when(actual != expected, actual)
    )
    return headers.withColumn(
        "names", header_names(F.col("line_text"), spec.fields)
    ).withColumns(
        {
            "header_status": status,
            "missing": array_except(lit(expected_names), names),
            "unknown": array_except(names, known_names),
            "moved": array_compact(moved),
            "places": transform(
                known_names, lambda name: array_position(names, name).cast("int")
            ),
        }
    )


def parse_lines_by_name(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply ``parse_lines`` using each line's ``header_status`` and ``places``, and add the id.

    Each line must have ``cell_count`` cells. Lines whose header is ``refused`` are rejected with
    the reason ``missing_columns``.
    """
    cells = F.col("cells")
    reason = F.col("reject_reason")
    selected_cells = transform(
        "places", lambda pos: coalesce(get(cells, pos - 1), lit(""))
    )
    reordered = lines.withColumn("cells", split_cells(F.col("line_text"))).withColumns(
        {
            "written": F.col("line_text"),
            "id_text": unquote_cell(selected_cells[0]),
            "line_text": array_join(F.slice(selected_cells, 2, len(spec.fields)), ","),
        }
    )
    record_id = F.col("id_text").try_cast("bigint")
    first_reason = (
        when(F.col("header_status") == REFUSED, "missing_columns")
        .when(size(cells) != F.col("cell_count"), "cell_count")
        .when(
            reason.isNotNull() | (record_id.isNull() & (F.col("id_text") != "")),
            "bad_value",
        )
    )
    values = (
        when(reason.isNull(), F.col(name)).alias(name) for name in spec.field_names
    )
    return (
        parse_lines(reordered, spec.fields)
        .withColumns({"reject_reason": first_reason, "line_text": F.col("written")})
        .select(
            *lines.columns, "reject_reason", record_id.alias(spec.id_column), *values
        )
    )


def infer_column_types(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Infer the narrowest type per file and column from all lines with the expected cell count.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``; line 1 is the header.
    """
    cells, text = F.col("cells"), F.col("text")
    is_complete_row = (F.col("line_no") > 1) & (size(cells) == len(fields))
    # Other lines become rows of nulls, so files with no complete rows still appear in the report.
    null_cells = array_repeat(lit(None).cast("string"), len(fields))
    type_index = coalesce(
        F.max(infer_cell_type_index(text)), lit(CELL_TYPES.index("string"))
    )
    column_stats = (
        lines.withColumn("line_text", strip_carriage_return(F.col("line_text")))
        .withColumn("cells", split_cells(F.col("line_text")))
        .select(
            "file_name", posexplode(when(is_complete_row, cells).otherwise(null_cells))
        )
        .withColumn("text", unquote_cell(F.col("col")))
        .groupBy("file_name", "pos")
        .agg(
            lit(list(CELL_TYPES))[type_index].alias("inferred_type"),
            count(text).alias("line_count"),
            count_if(text == "").alias("empty_cells"),
        )
    )
    return column_stats.select(
        "file_name",
        (F.col("pos") + 1).alias("column_no"),
        lookup_by_index([field.wire_name for field in fields], "pos").alias(
            "column_name"
        ),
        "inferred_type",
        "line_count",
        "empty_cells",
    )
