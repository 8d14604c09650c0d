"""Record validation for scoring and training, including rejection reasons.

A record is *complete* if no feature is null, NaN or infinite, *labelled* if its label is 0 or 1,
and *usable* if it is both.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, when

from riskgrove.functions.numbers import cast_lossless, is_finite
from riskgrove.spec import FeatureSpec, Field


def cast_to_spec(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast the spec's columns to their declared types; values that do not fit become null."""
    dtypes = dict(records.dtypes)
    return records.withColumns(
        {
            field.name: cast_lossless(col(field.name).try_cast("double"), field.type)
            for field in spec.fields
            if dtypes.get(field.name) != field.type
        }
    )


def is_present(field: Field) -> Column:
    """Check that the field is non-null and finite. Supports Parquet predicate pushdown."""
    value = col(field.name)
    return (
        value.isNotNull() & is_finite(value)
        if field.type == "double"
        else value.isNotNull()
    )


def is_complete(spec: FeatureSpec) -> Column:
    return reduce(operator.and_, map(is_present, spec.features))


def is_labelled(spec: FeatureSpec) -> Column:
    return is_present(spec.label) & col(spec.label.name).isin(0, 1)


def is_usable(spec: FeatureSpec) -> Column:
    return is_complete(spec) & is_labelled(spec)


def label_column(spec: FeatureSpec, name: str = "label") -> Column:
    """Return the label column aliased to a spec-independent name."""
    return col(spec.label.name).alias(name)


def missing_features(spec: FeatureSpec) -> Column:
    """The names of a record's missing features, in the spec's order."""
    return array_compact(array(*(when(~is_present(f), f.name) for f in spec.features)))


def feature_reject_reason(spec: FeatureSpec) -> Column:
    """Return the rejection reason for invalid features, or null if the record can be scored."""
    return when(~is_complete(spec), "invalid_features")


def label_reject_reason(spec: FeatureSpec) -> Column:
    """Return the rejection reason for a missing or invalid label, or null if it is valid."""
    return when(~is_present(spec.label), "no_label").when(
        ~is_labelled(spec), "bad_label"
    )


def unusable_records(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the records excluded from training, with the first matching rejection reason."""
    return records.filter(~is_usable(spec)).withColumns(
        {
            "reason": coalesce(feature_reject_reason(spec), label_reject_reason(spec)),
            "missing_features": missing_features(spec),
            "can_score": is_complete(spec),
        }
    )


def feature_vectors(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the ID, ordered feature array and label of each complete record."""
    features = array(*(col(name).cast("double") for name in spec.feature_names))
    return records.filter(is_complete(spec)).select(
        spec.id_column, features.alias("features"), label_column(spec)
    )
