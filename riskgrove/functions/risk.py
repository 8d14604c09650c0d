"""Probability thresholding and Gini impurity for binary classification."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

THRESHOLD = 0.5
_TIE_TOLERANCE = 1e-12


def is_high_risk(
    probability: Column | str = "probability", threshold: float = THRESHOLD
) -> Column:
    """Check whether the probability is strictly above the threshold. Ties count as low risk."""
    return (
        col(probability) if isinstance(probability, str) else probability
    ) > threshold


def risk_class(
    probability: Column | str = "probability", threshold: float = THRESHOLD
) -> Column:
    """Return 1 for high risk and 0 for low risk."""
    return is_high_risk(probability, threshold).cast("int")


def snap_to_threshold(probability: Column) -> Column:
    """Snap a probability to the threshold if they differ only by rounding error."""
    is_tie = F.abs(probability - THRESHOLD) <= _TIE_TOLERANCE
    return when(is_tie, THRESHOLD).otherwise(probability)


def class_probability(vector: Column, class_index: int = 1) -> Column:
    """Extract one class's probability from an MLlib probability vector."""
    return vector_to_array(vector)[class_index]


def gini_cost(negatives: Column, positives: Column) -> Column:
    """Return a group's Gini impurity multiplied by its size."""
    return try_divide(2.0 * negatives * positives, negatives + positives)


def gini_gain(left: tuple[Column, Column], right: tuple[Column, Column]) -> Column:
    """Return a split's reduction in Gini cost, given (negatives, positives) for each child.

    This equals the parent's cost minus both children's, in a form that is exactly 0 when the
    children have the same class proportions.
    """
    left_size = left[0] + left[1]
    right_size = right[0] + right[1]
    rate_diff = try_divide(left[1], left_size) - try_divide(right[1], right_size)
    return gini_cost(left_size, right_size) * rate_diff * rate_diff
