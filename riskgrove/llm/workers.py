"""Session settings for jobs that send whole documents to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Make Arrow, NumPy and malloc release large freed blocks to the operating system.
_WORKER_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(4 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(16 << 20),
}


def limit_worker_memory(spark: SparkSession) -> None:
    """Limit Python worker memory usage without overriding existing session settings.

    Spark's default batch size suits short rows; with whole documents, each task would hold
    several copies of a large batch. Workers are also reused across tasks, so memory retained from
    one stage adds to the next stage's peak usage.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    for name, value in _WORKER_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)
