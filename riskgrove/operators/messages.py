"""Encode and decode the keyed JSON messages of the input and prediction topics.

A message is *corrupt* unless its value is a single JSON object. A numeric field is *parseable* if
it is a finite JSON number that fits its type, so ``75.0`` is a valid int and ``"75"`` is not; an
unparseable field becomes null without affecting the others. An input is *valid* if all its features
are parseable. A *result* is a prediction message that is not corrupt. It is *scored* if its
probability is in [0, 1], and *labelled* if its outcome is also 0 or 1.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json, when

from riskgrove.functions.json_objects import with_json_columns
from riskgrove.functions.keys import decode_utf8, parse_record_id, record_key
from riskgrove.functions.numbers import cast_lossless
from riskgrove.operators.records import (
    feature_reject_reason,
    is_complete,
    missing_features,
)
from riskgrove.spec import FeatureSpec, Field

# The unique key of a message, and the sort order by producer timestamp.
POSITION_COLUMNS = ("partition_id", "msg_offset")
TIME_ORDER = ("sent_at", *POSITION_COLUMNS)
# A prediction has its own partition and offset, so those of its input use these names.
INPUT_POSITION_COLUMNS = ("input_partition_id", "input_offset")

# Defaults the monitor displays for unparseable fields. A missing outcome stays null.
DISPLAY_DEFAULTS = {"id": "N/A", "predicted": 0, "probability": 0.0}
DISPLAY_COLUMNS = (*DISPLAY_DEFAULTS, "actual")


def decode(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``is_corrupt`` and one typed column per field, keeping every message."""
    # Ints are parsed as doubles because many producers write them with a decimal point.
    json_types = {
        f.wire_name: "string" if f.type == "string" else "double" for f in fields
    }

    def cast_fields(payload: Column) -> dict[str, Column]:
        return {
            field.name: cast_lossless(payload[field.wire_name], field.type)
            for field in fields
        }

    parsed = with_json_columns(messages, "msg_value", json_types, cast_fields)
    return parsed.withColumn("is_corrupt", ~col("is_object")).drop("is_object")


def decode_inputs(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the record's fields and a ``status``: valid, invalid_features or corrupt."""
    status = coalesce(
        when(col("is_corrupt"), "corrupt"), feature_reject_reason(spec), lit("valid")
    )
    return decode(messages, spec.fields).withColumn("status", status).drop("is_corrupt")


def valid_inputs(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the decoded inputs that can be scored, without their raw payloads."""
    return (
        decode(messages, spec.fields)
        .filter(is_complete(spec))
        .drop("is_corrupt", "msg_value")
    )


def rejected_inputs(decoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the invalid rows of ``decode_inputs`` with their raw bytes and rejection reason."""
    status = col("status")
    bad_features = when(status == "corrupt", array()).otherwise(missing_features(spec))
    return decoded.filter(status != "valid").select(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value",
        status.alias("reason"),
        bad_features.alias("bad_features"),
    )


def decode_results(
    messages: DataFrame, spec: FeatureSpec, columns: Collection[str] = ()
) -> DataFrame:
    """Parse only the requested ``spec.result_fields`` and drop corrupt messages."""
    fields = [field for field in spec.result_fields if field.name in columns]
    return decode(messages, fields).filter(~col("is_corrupt")).drop("is_corrupt")


def scored_results(
    messages: DataFrame, spec: FeatureSpec, columns: Collection[str] = ()
) -> DataFrame:
    results = decode_results(messages, spec, {"probability", *columns})
    return results.filter(col("probability").between(0, 1)).drop("msg_value")


def labelled_results(
    messages: DataFrame, spec: FeatureSpec, columns: Collection[str] = ()
) -> DataFrame:
    return scored_results(messages, spec, {"actual", *columns}).filter(
        col("actual").isin(0, 1)
    )


def displayed_results(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Decode the result fields the monitor displays: id, predicted, probability and actual."""
    return fill_defaults(decode_results(messages, spec, DISPLAY_COLUMNS)).drop(
        "msg_value"
    )


def fill_defaults(decoded: DataFrame) -> DataFrame:
    return decoded.fillna(
        {k: v for k, v in DISPLAY_DEFAULTS.items() if k in decoded.columns}
    )


def encode_records(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Serialize each record as an input message with binary ``msg_key`` and ``msg_value``."""
    return records.select(
        record_key(col(spec.id_column), spec.key_prefix).alias("msg_key"),
        _json_bytes(spec.fields).alias("msg_value"),
    )


def decode_records(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Deserialize the output of ``encode_records``, keeping each key and value as a string."""
    return decode(messages, spec.fields).select(
        parse_record_id(col("msg_key"), spec.key_prefix).alias(spec.id_column),
        decode_utf8("msg_key"),
        decode_utf8("msg_value"),
        *spec.field_names,
    )


def encode_predictions(scored: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Serialize each scored input as a prediction message with the same key."""
    input_position = (
        col(source).alias(target)
        for source, target in zip(POSITION_COLUMNS, INPUT_POSITION_COLUMNS)
    )
    return scored.withColumns(
        {"id": decode_utf8("msg_key"), "actual": col(spec.label.name)}
    ).select(
        *input_position, "msg_key", _json_bytes(spec.result_fields).alias("msg_value")
    )


def _json_bytes(fields: Sequence[Field]) -> Column:
    """Serialize a flat JSON object, omitting nulls and values JSON cannot encode (NaN, infinity)."""
    values = [
        (
            cast_lossless(col(f.name), f.type) if f.type == "double" else col(f.name)
        ).alias(f.wire_name)
        for f in fields
    ]
    return to_json(struct(*values), {"ignoreNullFields": "true"}).cast("binary")
