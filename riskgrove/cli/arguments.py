"""Command registration and shared CLI arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from riskgrove.forest.model import Forest
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import ForestSettings
from riskgrove.spec import FeatureSpec

Argument = tuple[str, dict]


class CommandRegistry(list):
    """Registry of ``(spark, options)`` handlers and their arguments. Docstrings serve as help."""

    def add(self, *arguments: Argument) -> Callable:
        def register(handler: Callable) -> Callable:
            self.append((handler, arguments))
            return handler

        return register


def argument(flag: str, help_text: str, **options: object) -> Argument:
    if "default" in options:
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **options}


_TOPIC_HELP = "a message folder or kafka://host:port/topic"

MODEL_ARG = argument("model", "folder of the saved models")
OUTPUT_ARG = argument("output", "folder to write to")
QUARANTINE_ARG = argument("quarantine", "folder for refused rows and their reasons")
INPUTS_ARG = argument("inputs", f"the input topic: {_TOPIC_HELP}")
PREDICTIONS_ARG = argument("predictions", f"the prediction topic: {_TOPIC_HELP}")
SEED_ARG = argument(
    "--seed", "seed of all random choices", type=int, default=ForestSettings.seed
)
FOREST_ARGS = (
    argument("--trees", "number of trees", type=int, default=ForestSettings.num_trees),
    argument(
        "--depth",
        "greatest depth of a tree",
        type=int,
        default=ForestSettings.max_depth,
    ),
    argument(
        "--max-rows", "learn from a sample of so many rows instead of all", type=int
    ),
    SEED_ARG,
)


def build_forest_settings(options: Namespace) -> ForestSettings:
    return ForestSettings(options.trees, options.depth, options.seed, options.max_rows)


def load_current_model(
    spark: SparkSession, options: Namespace
) -> tuple[Forest, FeatureSpec]:
    """Load the current model and its training spec, or ``options.spec`` if no spec was saved."""
    saved_model = ModelStore(spark, options.model).current()
    return saved_model.forest, saved_model.spec or options.spec
