"""Named queries over a data folder, each a function of ``(spark, folder)``.

Each query passes the folder's tables to the library's operators and jobs. If a job writes output,
the query points it at a scratch location and returns the rows read back from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskgrove.plans import history, models, quality, records, streams, topics, training

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (records, training, models, quality, history, topics, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
