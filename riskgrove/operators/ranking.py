"""Ranking metrics for binary classification: the ROC curve and the area under it (AUC).

Every function takes rows with a ``probability`` and an ``actual`` of 0 or 1. The AUC is the
fraction of (positive, negative) pairs in which the positive has the higher probability, with ties
counting as half. Pairs are never materialized: rows are grouped by probability, and running totals
give the number of negatives below each. The AUC is null unless both classes are present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from riskgrove.functions.numbers import safe_divide, deterministic_sum, sum_or_zero
from riskgrove.functions.risk import is_high_risk
from riskgrove.operators.ordering import RankIndex, running_totals
from riskgrove.operators.splitting import even_split_points
from riskgrove.sources.scratch import materialize

LOG_LOSS_FLOOR = 1e-15
Z_95 = 1.96

# The error in each class's CDF is at most 1/(2 * points) + 1/accuracy. The AUC error is at most
# twice that, which stays below 0.001.
_SKETCH_POINTS = 1500
_SKETCH_ACCURACY = 10_000


def class_counts(label_col: str = "actual") -> list[Column]:
    """Return aggregate expressions that count ``negatives`` and ``positives``."""
    return [
        count_if(col(label_col) == 0).alias("negatives"),
        count_if(col(label_col) == 1).alias("positives"),
    ]


def cumulative_class_counts(
    rows: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Return class counts and their running totals per group and probability."""
    counts = rows.groupBy(*by, "probability").agg(
        *class_counts(), *(F.sum(name).alias(name) for name in sums)
    )
    return running_totals(
        materialize(counts), ["probability"], ["negatives", "positives"], by
    )


def _fraction_below(count_col: str) -> Column:
    """Return the fraction of a class below the current probability, counting ties as half."""
    return safe_divide(
        col(f"{count_col}_so_far") - col(count_col) / 2, col(f"{count_col}_all")
    )


def _auc_expr() -> Column:
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return safe_divide(F.sum(col("positives") * negatives_below), pair_count)


def evaluate(
    rows: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact AUC and standard classification metrics, per group or overall.

    The columns in ``sums`` are summed in the same pass. Select only the metrics you need;
    Spark prunes the rest.
    """
    probability, negatives, positives = map(
        col, ("probability", "negatives", "positives")
    )
    row_count = sum_or_zero(negatives + positives)
    predicted_positives = sum_or_zero(when(is_high_risk(), negatives + positives))
    true_positives = sum_or_zero(when(is_high_risk(), positives))
    correct_count = sum_or_zero(when(is_high_risk(), positives).otherwise(negatives))
    negative_prob = 1 - probability
    squared_error = (
        positives * negative_prob * negative_prob
        + negatives * probability * probability
    )
    log_likelihood = sum(
        count * log(greatest(class_prob, lit(LOG_LOSS_FLOOR)))
        for count, class_prob in ((positives, probability), (negatives, negative_prob))
    )
    return (
        cumulative_class_counts(rows, by, sums)
        .groupBy(*by)
        .agg(
            row_count.alias("row_count"),
            sum_or_zero(positives).alias("positives"),
            sum_or_zero(negatives).alias("negatives"),
            F.count(probability).alias("distinct_scores"),
            predicted_positives.alias("flagged"),
            _auc_expr().alias("auc"),
            safe_divide(correct_count, row_count).alias("accuracy"),
            safe_divide(true_positives, predicted_positives).alias("precision_score"),
            safe_divide(true_positives, sum_or_zero(positives)).alias("recall_score"),
            safe_divide(F.sum(squared_error), row_count).alias("brier_score"),
            safe_divide(F.sum(-log_likelihood), row_count).alias("log_loss"),
            *(sum_or_zero(name).alias(name) for name in sums),
        )
    )


def compute_auc(rows: DataFrame) -> float | None:
    return evaluate(rows).select("auc").first()[0]


def roc_points(rows: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall curves, using each distinct probability as a threshold."""
    true_positives, false_positives = (
        col(f"{name}_all") - col(f"{name}_so_far") + col(name)
        for name in ("positives", "negatives")
    )
    return cumulative_class_counts(rows).select(
        col("probability").alias("cut_off"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        safe_divide(true_positives, col("positives_all")).alias("true_positive_rate"),
        safe_divide(false_positives, col("negatives_all")).alias("false_positive_rate"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision_score"
        ),
    )


def auc_interval(rows: DataFrame) -> DataFrame:
    """Compute the AUC, its bootstrap standard error and 95% confidence interval without resampling.

    The stratified bootstrap variance has a closed form (Bandos, Rockette and Gur, 2007).
    It combines three variances: of a positive's mean concordance with the negatives, of a
    negative's mean concordance with the positives, and of a single pair's concordance.
    """
    negatives, positives, auc = map(col, ("negatives", "positives", "auc"))
    moments = cumulative_class_counts(rows).agg(
        _auc_expr().alias("auc"),
        deterministic_sum(positives * _fraction_below("negatives") ** 2).alias(
            "positive_squares"
        ),
        deterministic_sum(negatives * (1 - _fraction_below("positives")) ** 2).alias(
            "negative_squares"
        ),
        F.sum(positives.cast("double") * negatives).alias("tied_pairs"),
        sum_or_zero(positives).alias("positives"),
        sum_or_zero(negatives).alias("negatives"),
    )
    pair_count = positives.cast("double") * negatives
    positive_var = safe_divide(col("positive_squares"), positives) - auc**2
    negative_var = safe_divide(col("negative_squares"), negatives) - auc**2
    pair_var = auc * (1 - auc) - safe_divide(col("tied_pairs"), pair_count) / 4
    variance = safe_divide(
        (negatives - 1) * positive_var + (positives - 1) * negative_var + pair_var,
        pair_count,
    )
    std_error = sqrt(greatest(variance, lit(0.0)))
    interval = {
        "std_error": std_error,
        "lower_bound": greatest(auc - Z_95 * std_error, lit(0.0)),
        "upper_bound": least(auc + Z_95 * std_error, lit(1.0)),
    }
    return moments.select(
        (positives + negatives).alias("result_count"),
        auc,
        *(when(auc.isNotNull(), value).alias(name) for name, value in interval.items()),
    )


def sketched_auc(rows: DataFrame) -> DataFrame:
    """Estimate the AUC to within 0.001 in a single pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its probabilities. Quantiles adapt to
    the distribution, so the error bound holds even for tightly clustered probabilities.
    """
    midpoints_sql = ",".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    quantiles = percentile_approx(
        "probability", expr(f"array({midpoints_sql})"), _SKETCH_ACCURACY
    )
    class_sketches = rows.groupBy("actual").agg(
        F.count("*").alias("size"), quantiles.alias("points")
    )
    class_sizes = (
        F.max(when(col("actual") == c, col("size"))).alias(f"size_{c}") for c in (0, 1)
    )
    counts = (
        class_sketches.select("actual", "size", explode("points").alias("probability"))
        .groupBy("probability")
        .agg(*class_counts(), *class_sizes)
    )
    # This unpartitioned window processes at most 2 * _SKETCH_POINTS rows.
    cumulative_negatives = F.sum("negatives").over(Window.orderBy("probability"))
    return counts.withColumn("negatives_so_far", cumulative_negatives).agg(
        coalesce(F.max("size_1"), lit(0)).alias("positives"),
        coalesce(F.max("size_0"), lit(0)).alias("negatives"),
        _auc_expr().alias("auc"),
    )


def decile_lift(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Compute positives and lift per exact decile, highest risk first, breaking ties by ``id_cols``."""
    materialized = materialize(rows.select("probability", "actual", *id_cols))
    rank_index = RankIndex(materialized, [-col("probability"), *id_cols])
    decile = rank_index.part_number(even_split_points(rank_index.size, 10)) + 1
    decile_stats = materialized.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("result_count"),
        F.sum("actual").alias("positives"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    # These unpartitioned windows process at most ten rows.
    cumulative_positives = F.sum("positives").over(Window.orderBy("decile"))
    total_positives = F.sum("positives").over(Window.partitionBy())
    positive_rate = col("positives") / col("result_count")
    return decile_stats.withColumns(
        {
            "lift": safe_divide(positive_rate * rank_index.size, total_positives),
            "captured_share": safe_divide(cumulative_positives, total_positives),
        }
    )
