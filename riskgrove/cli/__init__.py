"""Command-line interface: ``python -m riskgrove COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from riskgrove.cli import batch, streams
from riskgrove.session import build_session
from riskgrove.spec import CLINICAL, FeatureSpec


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskgrove", description="Train, serve and monitor a random-forest risk model."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--spec",
        type=lambda path: FeatureSpec.from_json(Path(path).read_text()),
        default=CLINICAL,
        help="JSON file that describes the records (default: the clinical columns)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in (*batch.commands, *streams.commands):
        summary = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given SparkSession, creating one if none is provided."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskgrove").setLevel(logging.INFO)
    if spark:
        options.run(spark, options)
    else:
        with build_session(
            f"riskgrove {options.run.__name__}", options.master
        ) as spark:
            options.run(spark, options)
