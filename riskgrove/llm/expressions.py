"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)

from riskgrove.functions.arrays import let, prefix_sums


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (value, start, end), with code point offsets."""

    def build_spans(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern), matches, lambda a, b: length(a) + length(b)
        )
        return zip_with(
            matches,
            prefix_sums(F.slice(strides, 1, size(matches))),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(size(matches) > 0, build_spans(matches)).otherwise(
            array()
        ),
    )
