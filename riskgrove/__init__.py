"""Train, serve and monitor a random-forest risk model on Spark."""

from riskgrove.spec import CLINICAL, FeatureSpec, Field

__all__ = ["CLINICAL", "FeatureSpec", "Field"]
