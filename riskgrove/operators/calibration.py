"""Probability calibration: reliability bins and logistic correction (Platt scaling).

Both public functions take rows with a ``probability`` and an ``actual`` of 0 or 1.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from riskgrove.functions.numbers import count_grid_points_below, sum_or_zero
from riskgrove.operators.ranking import class_counts
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import local_table

# Probabilities are clipped to this range, so that their log-odds are finite.
LOWEST, HIGHEST = 0.000001, 0.999999

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-13


def reliability_bins(labelled: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean probability with observed rate in equal-width bins.

    Every row also includes the overall expected calibration error.
    """
    bin_no = (
        least(
            count_grid_points_below(col("probability"), num_bins, inclusive=True),
            lit(num_bins),
        )
        - 1
    )
    bin_stats = labelled.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("result_count"),
        F.sum("actual").alias("positives"),
        avg("probability").alias("mean_probability"),
        avg("actual").alias("observed_rate"),
    )
    all_bins = Window.partitionBy()
    gap = F.abs(col("mean_probability") - col("observed_rate"))
    error = F.sum(gap * col("result_count")).over(all_bins) / F.sum(
        "result_count"
    ).over(all_bins)
    return bin_stats.withColumn("calibration_error", error)


def fit_logistic_correction(labelled: DataFrame) -> DataFrame:
    """Fit ``sigmoid(slope * log_odds + intercept)`` to the outcomes without regularisation.

    Rows are pre-aggregated by probability, and each Newton step is one aggregation over those
    counts. A unique finite optimum exists only if the classes overlap; otherwise the slope, the
    intercept and the loss after correction are null.
    """
    clipped = least(greatest("probability", lit(LOWEST)), lit(HIGHEST))
    counts = materialize(
        labelled.groupBy(log(clipped / (1 - clipped)).alias("x")).agg(*class_counts())
    )
    x = col("x")
    negative_x, positive_x = (
        when(col(name) > 0, x) for name in ("negatives", "positives")
    )
    negatives, positives, loss_before, classes_overlap, mean_x = counts.agg(
        sum_or_zero("negatives"),
        sum_or_zero("positives"),
        _weighted_mean(_log_loss(x)),
        (F.max(negative_x) > F.min(positive_x))
        & (F.max(positive_x) > F.min(negative_x)),
        _weighted_mean(x * (col("negatives") + col("positives"))),
    ).first()

    slope = intercept = loss_after = None
    if classes_overlap:
        # Centring keeps the steps well conditioned when the log-odds lie close together.
        centred = counts.withColumn("x", x - mean_x)
        slope, offset, loss_after = _minimise_loss(
            centred, math.log(positives / negatives)
        )
        intercept = offset - slope * mean_x
        loss_after = min(loss_after, loss_before)
    return local_table(
        labelled.sparkSession,
        "result_count bigint, slope double, intercept double, "
        "log_loss_before double, log_loss_after double",
        [(negatives + positives, slope, intercept, loss_before, loss_after)],
    )


class _LossEvaluation(NamedTuple):
    loss: float
    newton_step: np.ndarray


def _minimise_loss(
    counts: DataFrame, base_log_odds: float
) -> tuple[float, float, float]:
    """Run Newton's method from the intercept-only model, halving steps that increase the loss."""
    params = np.array([0.0, base_log_odds])
    loss, step = _evaluate_loss(counts, params)
    for _ in range(_MAX_ITERATIONS):
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(params))):
            return (*(params + step).tolist(), loss)
        trial = _evaluate_loss(counts, params + step)
        if trial.loss <= loss + _LOSS_TOLERANCE:
            params = params + step
            loss, step = trial
        else:
            step = step / 2
    raise RuntimeError(f"the correction did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_loss(counts: DataFrame, params: np.ndarray) -> _LossEvaluation:
    slope, intercept = params.tolist()
    x, positives = col("x"), col("positives")
    total = col("negatives") + positives
    log_odds = slope * x + intercept
    fitted = 1 / (1 + exp(-log_odds))
    residual = positives - total * fitted
    weight = total * fitted * (1 - fitted)
    terms = (
        _log_loss(log_odds),
        residual * x,
        residual,
        weight * x * x,
        weight * x,
        weight,
    )
    loss, *neg_gradient, h00, h01, h11 = counts.agg(*map(_weighted_mean, terms)).first()
    return _LossEvaluation(
        loss, np.linalg.lstsq([[h00, h01], [h01, h11]], neg_gradient, rcond=1e-30)[0]
    )


def _log_loss(log_odds: Column) -> Column:
    """Compute the total log loss for a row of class counts, in a form that avoids overflow."""
    log_term = log1p(exp(-F.abs(log_odds)))
    neg_loss, pos_loss = (
        greatest(z, lit(0.0)) + log_term for z in (log_odds, -log_odds)
    )
    return col("negatives") * neg_loss + col("positives") * pos_loss


def _weighted_mean(amount: Column) -> Column:
    return F.sum(amount) / F.sum(col("negatives") + col("positives"))
