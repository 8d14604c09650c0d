"""Helpers for starting, running and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskgrove.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``name`` is unique across streams and stable across retries."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def name(self) -> str:
        return self.name_of(self.number)

    def name_of(self, batch_id: int) -> str:
        return f"{self.stream_id}-{batch_id:010d}"


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger interval (in seconds) for a streaming query.

    Without an interval, the query processes all available data and then terminates.
    """

    checkpoint: str
    interval: float | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval * 1000)} milliseconds"
            )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def append_to_table(
        self, rows: DataFrame, path: str, *partition_cols: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet table exactly once, using Spark's file sink."""
        writer = rows.writeStream.format("parquet").option("path", path)
        return self.start(
            writer.partitionBy(*partition_cols) if partition_cols else writer
        )

    def each_batch(
        self, rows: DataFrame, handler: Callable[[Batch], object], mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. It must be idempotent, as batches may be retried."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                handler(Batch(batch_df, batch_id, stream_id))

        return self.start(rows.writeStream.outputMode(mode).foreachBatch(run_batch))


def await_termination(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Block until the query ends or ``stop_event`` is set, then stop it. The checkpoint is kept."""
    try:
        while not query.awaitTermination(1):
            if stop_event and stop_event.is_set():
                break
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several sinks use it; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query copies the config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
