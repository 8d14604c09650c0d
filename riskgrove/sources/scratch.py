"""Scratch storage for intermediate tables, in the shared folder set by ``spark.checkpoint.dir``.

Results that are read more than once are written there as Parquet. Unlike cached data, they survive
executor loss, and later reads benefit from column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskgrove.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope exits."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back, truncating its lineage."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in streaming jobs."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _run_folder(spark: SparkSession) -> str:
    """Return this run's scratch subfolder, which is created on first use and deleted on exit."""
    shared_root = _shared_folder(spark)
    if shared_root not in _run_folders:
        folder = f"{shared_root.rstrip('/')}/riskgrove-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[shared_root] = folder
    return _run_folders[shared_root]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
