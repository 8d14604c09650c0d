"""Column expressions for parsing CSV lines into cells.

The patterns use possessive quantifiers throughout, so a line of any length is matched in
linear time and without recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    when,
)

_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_BARE_NUMBER = r"[0-9.eE+ -]*+"
_MAYBE_QUOTED_NUMBER = rf'(?> *+"{_BARE_NUMBER}" *+|{_BARE_NUMBER})'
_CELL_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_NUMBER_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": "_complaint",
}

# Candidate types for schema inference, ordered from narrowest to widest.
CELL_TYPES = ("int", "bigint", "double", "string")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by CRLF line endings."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a line on commas outside double quotes."""
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA))
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def unquote_cell(cell: Column) -> Column:
    """Strip enclosing quotes and surrounding spaces from a cell."""
    trimmed = trim(cell)
    unquoted = substr(trimmed, lit(2), length(trimmed) - 2)
    return when(trimmed.like('"%"'), trim(unquoted)).otherwise(trimmed)


def parse_numeric_cells(line: Column, column_names: Sequence[str]) -> Column:
    """Parse a line into a struct with one double per column, using null for empty cells.

    The corrupt record field ``_complaint`` is set unless there is exactly one decimal or blank per
    column. Validating the characters first stops the parser from accepting other number formats.
    """

    def all_cells_match(pattern: str) -> Column:
        return line.rlike(rf"\A{pattern}(?:,{pattern}){{{len(column_names) - 1}}}\z")

    # Invalid lines must not become null: with codegen, from_csv would repeat the previous result.
    unquoted = (
        when(all_cells_match(_BARE_NUMBER), line)
        .when(all_cells_match(_MAYBE_QUOTED_NUMBER), replace(line, lit('"')))
        .otherwise("not numbers")
    )
    columns_ddl = ", ".join(f"`{name}` double" for name in column_names)
    return from_csv(unquoted, f"{columns_ddl}, _complaint string", _NUMBER_OPTIONS)


def infer_cell_type_index(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type for a cell, or null if it is empty."""
    integer_type_index = (
        when(cell.try_cast("int").isNotNull(), 0)
        .when(cell.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(cell.rlike(rf"\A{_INTEGER}\z"), integer_type_index)
        .when(cell.rlike(rf"\A{_DECIMAL}\z"), 2)
        .when(cell != "", 3)
    )
