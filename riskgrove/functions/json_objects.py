"""Strict parsing of flat JSON objects with Spark's built-in parser.

Plain ``from_json`` is too permissive for input that determines who gets scored. It accepts
trailing content after the object, and for duplicate keys it keeps the earlier number if the
later value has the wrong type. It is also too strict, as it fails on deep nesting and on long
numbers or keys even in unused fields. ``with_json_columns`` handles these cases and still
parses a well-formed message only once.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from riskgrove.functions.arrays import let, prefix_sums

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "complaint"}
_PARSER_LIMIT_KEYS = ("maxNestingDepth", "maxNumLen", "maxStringLen")
_UNLIMITED_OPTIONS = _OPTIONS | dict.fromkeys(_PARSER_LIMIT_KEYS, str(2**31 - 1))

# Key of the wrapper that values are parsed in. It is random so that producers cannot spoof it.
_SENTINEL = f"items-{secrets.token_hex(8)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = rf'(?s)[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'
_STRING_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME_OR_STRING = (
    rf'(?s)("){_STRING_CHARACTER}{{10000,}}+(")(?=\s*+:)|({_STRING}|".*+)'
)


def with_json_columns(
    df: DataFrame,
    value: str,
    field_types: Mapping[str, str],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Parse the JSON column ``value`` and add ``is_object`` and the output of ``derive_columns``.

    ``derive_columns`` receives a struct of the top-level fields in ``field_types``, which is null
    unless the value is exactly one JSON object. A ``double`` field is null unless it holds a JSON
    number; a ``string`` field holds any non-null value as text; a ``variant`` field holds it as is.
    """
    parsed = col("_json")
    new_columns = {"is_object": parsed.isNotNull(), **derive_columns(parsed)}
    packed = array(
        struct(*(column.alias(name) for name, column in new_columns.items()))
    )
    for step in (*_build_parsing_steps(value, tuple(field_types.items())), packed):
        df = df.withColumn("_json", step)
    # Predicate pushdown inlines a column's expression, including the parsing, into every later
    # filter on that column, unless the column is produced by a generator.
    return df.drop(*new_columns).select("*", inline_outer(parsed)).drop("_json")


def extract_variant_number(variant: Column, variant_type: Column) -> Column:
    """Return a variant as a double if its ``schema_of_variant`` is numeric, otherwise null."""
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    return when(is_number, variant.try_cast("double"))


@lru_cache(maxsize=64)
def _build_parsing_steps(
    value: str, fields: tuple[tuple[str, str], ...]
) -> tuple[Column, ...]:
    """Build the successive ``_json`` expressions, cached to avoid a rebuild per micro-batch."""
    field_types, parsed = dict(fields), col("_json")
    text = col(value).cast("string")
    # The parser only reaches the sentinel element if the object has no trailing content.
    json_array = concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]'))
    initial_parse = from_json(
        concat(lit(f'{{"{_SENTINEL}":'), json_array, lit("}")),
        f"`{_SENTINEL}` array<{_build_struct_ddl(field_types)}>, complaint string",
        _OPTIONS,
    )
    items = when(parsed["complaint"].isNull(), parsed[_SENTINEL]).otherwise(
        _parse_with_type_checks(json_array, field_types)
    )
    is_single_object = (size(parsed) == 2) & get(parsed, 1)[_SENTINEL]
    valid_object = when(
        is_single_object & ~_has_unsupported_infinity(text), get(parsed, 0)
    )
    return initial_parse, items, valid_object


def _build_struct_ddl(field_types: Mapping[str, str]) -> str:
    fields = {**field_types, _SENTINEL: "boolean"}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def _has_unsupported_infinity(text: Column) -> Column:
    """Detect the three extra literals the parser accepts besides NaN, Infinity and -Infinity."""
    outside_strings = regexp_replace(text, f"(?s){_STRING}", "")
    return (text.contains("INF") | text.contains("+I")) & outside_strings.rlike(
        r"INF|\+I"
    )


def _parse_with_type_checks(
    json_array: Column, field_types: Mapping[str, str]
) -> Column:
    """Reparse corrupt records on a slower path: read doubles as variants, keeping only numbers."""
    relaxed_types = {
        name: "variant" if dtype == "double" else dtype
        for name, dtype in field_types.items()
    }
    string_fields = {
        name: dtype for name, dtype in field_types.items() if dtype == "string"
    }

    def parse(text: Column, fields: Mapping[str, str]) -> Column:
        return from_json(
            text, f"array<{_build_struct_ddl(fields)}>", _UNLIMITED_OPTIONS
        )

    def validate_and_parse(text: Column) -> Column:
        def extract_field(item: Column, name: str) -> Column:
            value = item[name]
            if name in string_fields:
                nested = when(
                    value.isin("{}", "[]"), get(parse(text, string_fields), 0)[name]
                )
                return coalesce(nested, value)
            is_number = field_types.get(name) == "double"
            return (
                extract_variant_number(value, schema_of_variant(value))
                if is_number
                else value
            )

        def cast_item(item: Column) -> Column:
            fields = (
                extract_field(item, name).alias(name)
                for name in (*field_types, _SENTINEL)
            )
            return when(item.isNotNull(), struct(*fields))

        # Spark tolerates invalid syntax in fields that it reads, but not in fields that it skips.
        is_json = from_json(text, "array<struct<>>", _UNLIMITED_OPTIONS).isNotNull()
        return when(
            is_json,
            transform(parse(_strip_nested_values(text), relaxed_types), cast_item),
        )

    shortened = regexp_replace(json_array, _LONG_NAME_OR_STRING, "$1$2$3")
    return let(
        when(octet_length(json_array) > 10_000, shortened).otherwise(json_array),
        validate_and_parse,
    )


def _strip_nested_values(json_array: Column) -> Column:
    """Replace nested values with empty arrays or objects in a JSON array of objects."""

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def null_if_nested(token: Column, depth: Column) -> Column:
        return when(depth - (depth_delta(token) > 0).cast("int") <= 2, token)

    def join_top_level_tokens(tokens: Column) -> Column:
        return array_join(
            zip_with(
                tokens, prefix_sums(transform(tokens, depth_delta)), null_if_nested
            ),
            "",
        )

    return let(regexp_extract_all(json_array, lit(_TOKEN), 0), join_top_level_tokens)
