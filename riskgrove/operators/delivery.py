"""Reconcile inputs with predictions to check completeness, exactly-once delivery and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from riskgrove.functions.clock import SECOND, utc_day
from riskgrove.functions.keys import decode_utf8
from riskgrove.operators.joins import join_skewed, sample_join_keys
from riskgrove.operators.messages import (
    POSITION_COLUMNS,
    TIME_ORDER,
    decode,
    decode_results,
    valid_inputs,
)
from riskgrove.operators.ordering import with_previous
from riskgrove.operators.quality import QUANTILE_ACCURACY
from riskgrove.operators.records import is_complete
from riskgrove.operators.reshaping import union_with_tag
from riskgrove.sources.scratch import materialize
from riskgrove.spec import FeatureSpec

# The latency from an input to its prediction should be below this target.
LATENCY_TARGET = 5 * SECOND


def find_unreconciled_keys(
    inputs: DataFrame, predictions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the keys that do not have exactly one result for each valid input.

    Both topics are unioned and aggregated instead of joined, so partial aggregation reduces a
    hot key to one row per task before the shuffle.
    """
    sides = {
        "input": decode(inputs, spec.features).select(
            "msg_key", is_complete(spec).alias("valid")
        ),
        "result": decode_results(predictions, spec).select("msg_key"),
    }
    counts = (
        union_with_tag("side", sides)
        .groupBy("msg_key")
        .agg(
            count_if(col("side") == "input").alias("input_count"),
            count_if("valid").alias("valid_count"),
            count_if(col("side") == "result").alias("result_count"),
        )
    )
    expected = col("valid_count")
    actual = col("result_count")
    status = (
        when(actual < expected, "missing")
        .when(expected == 0, "orphan")
        .otherwise("surplus")
    )
    return counts.filter(actual != expected).select(
        decode_utf8("msg_key"), "input_count", expected, actual, status.alias("status")
    )


def input_and_result_times(
    inputs: DataFrame, predictions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Union the key, timestamp and position of valid inputs and results, tagged ``is_result``."""
    input_events = valid_inputs(inputs.filter(col("msg_key").isNotNull()), spec)
    input_events, result_events = (
        df.select("msg_key", *TIME_ORDER, lit(is_result).alias("is_result"))
        for df, is_result in (
            (input_events, False),
            (decode_results(predictions, spec), True),
        )
    )
    return input_events.unionByName(result_events)


def compute_latencies(
    inputs: DataFrame, predictions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Match each result to its key's latest valid input at or before it, and compute the latency.

    This as-of join sorts both topics together and forward-fills the latest input, which avoids a
    many-to-many join when messages share a key.
    """
    events = materialize(input_and_result_times(inputs, predictions, spec))
    input_struct = when(~col("is_result"), struct(*TIME_ORDER))
    inputs_first_order = ["sent_at", "is_result", *POSITION_COLUMNS]
    matched = with_previous(
        events, "input", input_struct, inputs_first_order, by=["msg_key"]
    )
    latency = unix_micros("sent_at") - unix_micros("input.sent_at")
    return matched.filter("is_result").select(
        *TIME_ORDER,
        col("input.partition_id").alias("input_partition_id"),
        col("input.msg_offset").alias("input_offset"),
        latency.alias("latency_us"),
        (latency < LATENCY_TARGET).alias("within_target"),
    )


def daily_latency(latencies: DataFrame) -> DataFrame:
    """Aggregate ``compute_latencies`` into exact counts and approximate percentiles per UTC day."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    percentiles = percentile_approx(
        "latency_us", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        latencies.filter(col("latency_us").isNotNull())
        .groupBy(utc_day("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("result_count"),
            count_if("within_target").alias("within_target"),
            F.max("latency_us").alias("max_us"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_reused_keys(inputs: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the keys shared by multiple valid inputs.

    A key is ``replayed`` if all its inputs have the same feature values, and ``reused`` otherwise.
    """
    valid = valid_inputs(inputs.filter(col("msg_key").isNotNull()), spec)
    # Each message is counted once under its partition and once under its feature values.
    subtotals = valid.groupingSets(
        [["msg_key", "partition_id"], ["msg_key", *spec.feature_names]],
        "msg_key",
        "partition_id",
        *spec.feature_names,
    ).agg(
        count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    is_record_group = col("partition_id").isNull()
    key_stats = subtotals.groupBy("msg_key").agg(
        F.sum(when(is_record_group, col("messages"))).alias("message_count"),
        count_if(is_record_group).alias("distinct_records"),
        count_if(~is_record_group).alias("partition_count"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
    reuse_kind = when(col("distinct_records") == 1, "replayed").otherwise("reused")
    return key_stats.filter(col("message_count") > 1).withColumns(
        {"msg_key": decode_utf8("msg_key"), "reuse_kind": reuse_kind}
    )


def find_unmatched_inputs(
    inputs: DataFrame, predictions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the valid inputs that have no result with the same key and feature values."""
    join_keys = ["msg_key", *spec.feature_names]
    results = decode_results(predictions, spec, spec.feature_names).filter(
        is_complete(spec)
    )
    return join_skewed(
        valid_inputs(inputs, spec),
        results.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        sample=valid_inputs(sample_join_keys(inputs), spec),
    )
