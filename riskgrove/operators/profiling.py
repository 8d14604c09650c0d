"""Data profiling: column statistics, quantiles, drift and schema violations."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    posexplode,
    schema_of_variant,
    stddev_samp,
    when,
    zip_with,
)

from riskgrove.functions.clock import utc_day
from riskgrove.functions.json_objects import extract_variant_number, with_json_columns
from riskgrove.functions.numbers import cast_lossless, sum_or_zero
from riskgrove.operators.ordering import running_totals
from riskgrove.operators.reshaping import (
    lookup_by_index,
    unpivot_numeric,
    with_placeholders,
)
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import local_table
from riskgrove.spec import FeatureSpec, Field

# Minimum bin share in the population stability index (PSI), to avoid log(0) on empty bins.
MIN_BIN_SHARE = 0.0001

# Results of validating a JSON field against its declared type, from worst to best.
FIELD_STATUSES = ("absent", "not_number", "not_int", "int_as_decimal", "plain")

_FEATURE_QUANTILE_ACCURACY = 2000


def profile_columns(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute missing and exact distinct counts, range, stddev and class means per spec column."""
    column_names = spec.field_names
    value, label = col("value"), col("label")
    unpivoted = records.select(
        col(spec.label.name).alias("label"), unpivot_numeric(column_names)
    )
    unpivoted = unpivoted.withColumns(
        {"value": cast_lossless(value, "double"), "is_cell": lit(True)}
    )
    unpivoted = with_placeholders(unpivoted, "place", range(len(column_names)))
    profile = unpivoted.groupBy("place").agg(
        F.count("is_cell").alias("row_count"),
        (F.count("is_cell") - F.count(value)).alias("missing_count"),
        count_distinct(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("std_dev"),
        avg(when(label == 0, value)).alias("mean_negative"),
        avg(when(label == 1, value)).alias("mean_positive"),
    )
    return profile.select(
        lookup_by_index(column_names).alias("column_name"), *profile.columns[1:]
    )


def sketch_quantiles(
    complete_records: DataFrame, feature_names: Sequence[str], num_bins: int = 32
) -> DataFrame:
    """Estimate evenly spaced quantiles of each feature, with a rank error of at most 0.05%."""
    levels = [step / num_bins for step in range(1, num_bins)]
    sketch = percentile_approx("value", levels, _FEATURE_QUANTILE_ACCURACY)
    return (
        complete_records.select(unpivot_numeric(feature_names))
        .groupBy("place")
        .agg(F.count("*").alias("record_count"), sketch.alias("values"))
        .select("*", posexplode("values").alias("step", "quantile_value"))
        .select(
            lookup_by_index(feature_names).alias("feature_name"),
            (col("step") + 1).alias("quantile_no"),
            "record_count",
            "quantile_value",
        )
    )


def daily_drift(
    baseline: DataFrame,
    inputs: DataFrame,
    feature_names: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index per feature and UTC day against a baseline.

    Upper bin edges are the baseline's exact quantiles. Neither DataFrame may have missing features.
    """
    edges = _quantile_edges(baseline, feature_names, num_bins)
    if not edges:
        schema = "sent_day date, feature_name string, message_count bigint, psi double"
        return local_table(inputs.sparkSession, schema)

    # Low-cardinality features have fewer edges, so pad them with empty bins.
    padded_edges = [
        (edges[name] + [(math.inf, 1.0)] * num_bins)[:num_bins]
        for name in feature_names
    ]
    upper_edges = lookup_by_index(
        [edge for edge, _ in feature] for feature in padded_edges
    )
    baseline_shares = [
        np.diff([0.0, *(s for _, s in feature)]).tolist() for feature in padded_edges
    ]
    bin_index = when(col("value") <= upper_edges[0], 0)
    for index in range(1, num_bins):
        bin_index = bin_index.when(col("value") <= upper_edges[index], index)

    bin_counts = array(
        *(sum_or_zero(when(col("bin") == n, col("count"))) for n in range(num_bins))
    )
    daily_histograms = (
        inputs.withColumn("sent_day", utc_day("sent_at"))
        .select("sent_day", unpivot_numeric(feature_names))
        .groupBy("sent_day", "place", bin_index.alias("bin"))
        .count()
        .groupBy("sent_day", "place")
        .agg(F.sum("count").alias("message_count"), bin_counts.alias("bin_counts"))
    )

    def compute_psi_term(count: Column, baseline_share: Column) -> Column:
        observed = greatest(count / col("message_count"), lit(MIN_BIN_SHARE))
        expected = greatest(baseline_share, lit(MIN_BIN_SHARE))
        return (observed - expected) * log(observed / expected)

    psi_terms = zip_with(
        "bin_counts", lookup_by_index(baseline_shares), compute_psi_term
    )
    return daily_histograms.select(
        "sent_day",
        lookup_by_index(feature_names).alias("feature_name"),
        "message_count",
        aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("psi"),
    )


def _quantile_edges(
    rows: DataFrame, feature_names: Sequence[str], num_bins: int
) -> dict[str, list[tuple[float, float]]]:
    """Return each feature's distinct exact quantiles, with the share of rows at or below each."""
    counts = (
        rows.select(unpivot_numeric(feature_names)).groupBy("place", "value").count()
    )
    cumulative = running_totals(materialize(counts), ["value"], ["count"], by=["place"])
    running_count = col("count_so_far")
    total = col("count_all")
    quantile_predicates = [
        ((running_count - col("count")) * num_bins < total * step)
        & (total * step <= running_count * num_bins)
        for step in range(1, num_bins)
    ]
    quantiles = cumulative.filter(reduce(operator.or_, quantile_predicates))
    edges: dict[str, list[tuple[float, float]]] = {}
    for index, value, share in sorted(
        quantiles.select("place", "value", running_count / total).collect()
    ):
        edges.setdefault(feature_names[index], []).append((value, share))
    return edges


def audit_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """For each field, count the JSON objects with each status in ``FIELD_STATUSES``."""
    wire_names = [field.wire_name for field in fields]
    parsed = with_json_columns(
        messages,
        "msg_value",
        dict.fromkeys(wire_names, "variant"),
        lambda payload: {"values": array(*(payload[name] for name in wire_names))},
    )
    is_int = lookup_by_index(field.type == "int" for field in fields)
    variant_type = col("kind")
    number = col("number")
    status = (
        when(variant_type.isNull() | (variant_type == "VOID"), "absent")
        .when(cast_lossless(number, "double").isNull(), "not_number")
        .when(is_int & cast_lossless(number, "int").isNull(), "not_int")
        .when(is_int & (variant_type != "BIGINT"), "int_as_decimal")
        .otherwise("plain")
    )
    statuses = (
        parsed.filter("is_object")
        .select(posexplode("values").alias("place", "value"))
        .withColumn("kind", schema_of_variant("value"))
        .withColumn("number", extract_variant_number(col("value"), variant_type))
        .select("place", status.alias("verdict"))
    )
    counts = (
        with_placeholders(statuses, "place", range(len(wire_names)))
        .groupBy("place")
        .agg(
            *(count_if(col("verdict") == s).alias(f"{s}_count") for s in FIELD_STATUSES)
        )
    )
    return counts.select(
        lookup_by_index(wire_names).alias("field_name"), *counts.columns[1:]
    )
