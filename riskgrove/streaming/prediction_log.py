"""The monitor's sequentially numbered log, written as predictions arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.numbers import sum_or_zero
from riskgrove.operators.history import LOG_LINE, log_text
from riskgrove.operators.messages import DISPLAY_COLUMNS, POSITION_COLUMNS, decode
from riskgrove.operators.ordering import with_row_number
from riskgrove.sources import files
from riskgrove.sources.scratch import materialize
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.live_table import LiveTable
from riskgrove.streaming.runner import Batch, RunConfig

LOG_SCHEMA = "partition_id bigint, msg_offset bigint, log_no bigint, log_text string"


class PredictionLog:
    """Logs one line per result, numbered from 1 without gaps across batches and restarts.

    Line numbers follow offset order in each partition. Corrupt messages are skipped and counted.
    The optional ``on_line`` callback is called with each new line, and again on a batch retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_line: Callable[[str], None] | None = None,
    ):
        self._spark = spark
        self._lines_path = f"{path}/lines"
        self._show = on_line
        schema = "total_results bigint, corrupt_messages bigint"
        self._totals = LiveTable(spark, f"{path}/totals", schema, _sum_counts)

    def start(self, source: Topic, run: RunConfig, spec: FeatureSpec) -> StreamingQuery:
        fields = [
            field for field in spec.result_fields if field.name in DISPLAY_COLUMNS
        ]
        decoded = decode(
            source.read_stream(self._spark, run.checkpoint, ordered=True), fields
        )
        return run.each_batch(
            decoded.select("is_corrupt", *POSITION_COLUMNS, *DISPLAY_COLUMNS),
            self._append,
        )

    def read(self) -> DataFrame:
        return files.read_parquet_recursive(self._spark, self._lines_path, LOG_SCHEMA)

    def totals(self) -> DataFrame:
        return _sum_counts(self._totals.read())

    def _append(self, batch: Batch) -> None:
        # Update the totals only after writing the lines, so a retry assigns the same line numbers.
        batch_df = materialize(batch.rows)
        path = f"{self._lines_path}/{batch.name}"
        is_corrupt = col("is_corrupt").cast("bigint")
        log_no = col("log_no") + self.totals().first().total_results
        lines = with_row_number(
            batch_df.filter(is_corrupt == 0), "log_no", POSITION_COLUMNS
        )
        lines = lines.select(
            *POSITION_COLUMNS, log_no.alias("log_no"), log_text().alias("log_text")
        )
        files.write_once(lines, path)
        if self._show:
            written_lines = files.read_parquet_recursive(
                self._spark, path, LOG_SCHEMA
            ).orderBy("log_no")
            for line in written_lines.select("log_no", "log_text").toLocalIterator():
                self._show(LOG_LINE % tuple(line))
        counts = (1 - is_corrupt).alias("total_results"), is_corrupt.alias(
            "corrupt_messages"
        )
        self._totals.apply(batch_df.select(*counts), batch.name)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(*(sum_or_zero(name).alias(name) for name in counts.columns))
