"""Evaluate published predictions against their actual outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskgrove.functions.clock import HOUR, period_start, utc_day
from riskgrove.functions.keys import parse_record_id
from riskgrove.functions.numbers import count_grid_points_below, safe_divide
from riskgrove.functions.risk import is_high_risk
from riskgrove.operators.joins import join_skewed, sample_join_keys
from riskgrove.operators.messages import POSITION_COLUMNS, scored_results
from riskgrove.operators.ranking import class_counts, evaluate
from riskgrove.operators.records import is_labelled
from riskgrove.operators.reshaping import with_placeholders
from riskgrove.sources.scratch import materialize
from riskgrove.spec import FeatureSpec

# Sketch sizes: rank error is at most 0.1%, and distinct count error is typically 0.8%.
QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def confusion_counts(results: DataFrame) -> DataFrame:
    """Count results by ``predicted`` and ``actual``; null outcomes form their own group."""
    counts = materialize(
        results.groupBy("predicted", "actual").agg(
            count("*").alias("result_count"),
            count_if(is_high_risk()).alias("above_threshold"),
        )
    )
    share = col("result_count") / counts.agg(F.sum("result_count")).scalar()
    return counts.select(
        "predicted",
        "actual",
        "result_count",
        share.alias("result_share"),
        "above_threshold",
    )


def hourly_outcomes(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix and mean probability per UTC hour, in batch or streaming."""
    is_flagged = is_high_risk()
    is_positive = col("actual").eqNullSafe(1)
    is_negative = col("actual").eqNullSafe(0)
    return scored.groupBy(period_start("sent_at", HOUR).alias("hour_start")).agg(
        count("*").alias("result_count"),
        avg("probability").alias("mean_probability"),
        count_if(is_flagged & is_positive).alias("tp"),
        count_if(is_flagged & is_negative).alias("fp"),
        count_if(~is_flagged & is_positive).alias("fn"),
        count_if(~is_flagged & is_negative).alias("tn"),
        count_if(~is_positive & ~is_negative).alias("unlabelled"),
    )


def sweep_thresholds(labelled: DataFrame) -> DataFrame:
    """Compute confusion matrices in 1% steps, marking the lowest threshold with the best F1 score.

    Each result is counted once, at the lowest threshold that classifies it as negative. Running
    totals over those 101 rows then give every matrix.
    """
    first_negative_threshold = count_grid_points_below(
        col("probability"), 100, inclusive=False
    )
    binned = labelled.select(
        first_negative_threshold.alias("threshold_percent"), "actual"
    )
    counts = (
        with_placeholders(binned, "threshold_percent", range(101))
        .groupBy("threshold_percent")
        .agg(*class_counts())
    )
    running_window = Window.orderBy("threshold_percent")
    global_window = Window.partitionBy()
    false_negatives = F.sum("positives").over(running_window)
    true_negatives = F.sum("negatives").over(running_window)
    matrices = counts.select(
        "threshold_percent",
        (F.sum("positives").over(global_window) - false_negatives).alias("tp"),
        (F.sum("negatives").over(global_window) - true_negatives).alias("fp"),
        false_negatives.alias("fn"),
        true_negatives.alias("tn"),
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
    f1_rank = row_number().over(
        Window.orderBy(f1.desc_nulls_last(), "threshold_percent")
    )
    return matrices.withColumns(
        {
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
            "specificity": safe_divide(tn, tn + fp),
            "f1_score": f1,
            "is_best": (f1_rank == 1) & f1.isNotNull(),
        }
    )


def evaluate_subgroups(labelled: DataFrame, factors: Mapping[str, Column]) -> DataFrame:
    """Run ``evaluate`` for each value of each factor in a single pass."""
    subgroup_keys = [
        struct(lit(name).alias("factor"), value.cast("double").alias("factor_value"))
        for name, value in factors.items()
    ]
    unpivoted = labelled.select(inline(array(*subgroup_keys)), "probability", "actual")
    return evaluate(unpivoted, by=["factor", "factor_value"])


def daily_risk_sketch(scored: DataFrame) -> DataFrame:
    """Estimate distinct keys and risk percentiles per UTC day, with an ``all`` rollup row."""
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    distinct_keys = hll_sketch_estimate(
        hll_sketch_agg("key_hash", _DISTINCT_SKETCH_BITS)
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "probability", list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        scored.select(
            utc_day("sent_at").alias("day"), key_hash.alias("key_hash"), "probability"
        )
        .rollup("day")
        .agg(
            count("*").alias("result_count"),
            distinct_keys.alias("distinct_keys"),
            percentiles.alias("risks"),
        )
        .select(
            coalesce(col("day").cast("string"), lit("all")).alias("period_name"),
            "result_count",
            "distinct_keys",
            *(col("risks")[index].alias(name) for index, name in enumerate(levels)),
        )
    )


def attach_outcomes(
    predictions: DataFrame, records: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Label each scored result from its message, falling back to the record matching its key."""
    join_key = parse_record_id(col("msg_key"), spec.key_prefix).alias("named_id")
    label_lookup = records.select(
        col(spec.id_column).alias("named_id"),
        spec.id_column,
        when(is_labelled(spec), col(spec.label.name)).alias("recorded"),
    )
    scored = scored_results(predictions, spec, ["actual"]).select(
        *POSITION_COLUMNS, join_key, "probability", "actual"
    )
    key_sample = sample_join_keys(predictions).select(join_key)
    has_message_label = col("actual").isin(0, 1)
    record_label = col("recorded")
    label_source = (
        when(has_message_label, "message")
        .when(record_label.isNotNull(), "table")
        .otherwise("none")
    )
    return join_skewed(scored, label_lookup, ["named_id"], "left", key_sample).select(
        *POSITION_COLUMNS,
        spec.id_column,
        "probability",
        when(has_message_label, col("actual")).otherwise(record_label).alias("actual"),
        label_source.alias("label_source"),
    )
