"""Materialized views of the topics, readable while their streams are running.

Results can arrive arbitrarily late and must still be counted, so no view uses a watermark. State
is instead bounded by the number of partitions, hours, retained results or keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exists,
    flatten,
    lit,
    max_by,
    posexplode,
    reverse,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.keys import decode_utf8
from riskgrove.functions.risk import risk_class
from riskgrove.operators.history import RECENT_RESULTS, latest_per_key
from riskgrove.operators.messages import (
    DISPLAY_COLUMNS,
    POSITION_COLUMNS,
    TIME_ORDER,
    decode,
    displayed_results,
    fill_defaults,
    scored_results,
)
from riskgrove.operators.ordering import last_n
from riskgrove.operators.quality import hourly_outcomes
from riskgrove.operators.reshaping import union_with_tag
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.live_table import LiveTable
from riskgrove.streaming.runner import Batch, RunConfig, cached

_POSITION_COLUMNS = "partition_id bigint, msg_offset bigint"
_DISPLAYED_COLUMNS = "id string, predicted int, probability double, actual int"


class RecentResults:
    """Tracks the topic's most recent results by event time, along with its running totals.

    The state is a single row, so the series and the totals always reflect the same batch.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = RECENT_RESULTS):
        self._keep = keep
        schema = (
            "total_results bigint, corrupt_messages bigint, "
            f"recent array<struct<sent_at timestamp, {_POSITION_COLUMNS}, {_DISPLAYED_COLUMNS}>>"
        )
        self._table = LiveTable(spark, path, schema, self._merge)

    def start(self, source: Topic, run: RunConfig, spec: FeatureSpec) -> StreamingQuery:
        fields = [
            field for field in spec.result_fields if field.name in DISPLAY_COLUMNS
        ]
        decoded = decode(source.read_stream(self._table.spark, run.checkpoint), fields)
        display_df = fill_defaults(decoded).select(
            "is_corrupt", *TIME_ORDER, *DISPLAY_COLUMNS
        )
        return run.each_batch(display_df, self._update)

    def totals(self) -> DataFrame:
        return self._table.read().drop("recent")

    def read(self) -> DataFrame:
        """Return the recent results as a chart series, oldest first."""
        any_actual = exists("recent", lambda result: result["actual"].isNotNull())
        series = self._table.read().select(
            "total_results",
            any_actual.alias("any_actual"),
            posexplode(reverse("recent")).alias("series_no", "result"),
        )
        return series.select(
            "series_no",
            *(f"result.{name}" for name in (*POSITION_COLUMNS, *DISPLAY_COLUMNS)),
            risk_class("result.probability").alias("above_threshold"),
            "total_results",
            "any_actual",
        )

    def _update(self, batch: Batch) -> None:
        is_result = ~col("is_corrupt")
        with cached(batch.rows) as batch_df:
            counts = batch_df.agg(
                count_if(is_result).alias("total_results"),
                count_if(~is_result).alias("corrupt_messages"),
            )
            recent = last_n(batch_df.filter(is_result), self._keep, TIME_ORDER).select(
                array(struct(*TIME_ORDER, *DISPLAY_COLUMNS)).alias("recent")
            )
            self._table.apply(
                counts.unionByName(recent, allowMissingColumns=True), batch.name
            )

    def _merge(self, df: DataFrame) -> DataFrame:
        newest_first = sort_array(flatten(collect_list("recent")), asc=False)
        return df.agg(
            F.sum("total_results").alias("total_results"),
            F.sum("corrupt_messages").alias("corrupt_messages"),
            F.slice(newest_first, 1, self._keep).alias("recent"),
        )


class RecentPerPartition:
    """Tracks the results with the highest offsets in each partition.

    Each batch is trimmed map-side and then merged with the retained rows. Per-key streaming
    state would instead shuffle every message from a hot partition to a single task.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = RECENT_RESULTS):
        self._keep = keep
        schema = f"{_POSITION_COLUMNS}, {_DISPLAYED_COLUMNS}, series_no int"
        self._table = LiveTable(spark, path, schema, self._merge)

    def start(self, source: Topic, run: RunConfig, spec: FeatureSpec) -> StreamingQuery:
        results = displayed_results(
            source.read_stream(self._table.spark, run.checkpoint), spec
        )
        unnumbered = results.select(
            *POSITION_COLUMNS, *DISPLAY_COLUMNS, lit(0).alias("series_no")
        )
        return run.each_batch(
            unnumbered, lambda batch: self._table.apply(batch.rows, batch.name)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "partition_id", "series_no", "msg_offset", *DISPLAY_COLUMNS
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return last_n(df, self._keep, ["msg_offset"], by=["partition_id"])


class LatestRisk:
    """Upserts the latest scored result per key by event time, ignoring stale late arrivals."""

    _VALUES = ("probability", "predicted", "actual")

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 8):
        schema = (
            f"msg_key binary, sent_at timestamp, {_POSITION_COLUMNS}, "
            "probability double, predicted int, actual int"
        )
        self._table = LiveTable(
            spark,
            path,
            schema,
            lambda df: latest_per_key(df, self._VALUES),
            merge_every,
        )

    def start(self, source: Topic, run: RunConfig, spec: FeatureSpec) -> StreamingQuery:
        messages = source.read_stream(self._table.spark, run.checkpoint)
        scored = fill_defaults(scored_results(messages, spec, self._VALUES))
        return run.each_batch(
            scored, lambda batch: self._table.apply(batch.rows, batch.name)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            decode_utf8("msg_key"), *POSITION_COLUMNS, "sent_at", *self._VALUES
        )


class HourlyQuality:
    """Tracks confusion matrix counts per UTC hour, updating them when late results arrive."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "hour_start timestamp, result_count bigint, mean_probability double, "
            "tp bigint, fp bigint, fn bigint, tn bigint, unlabelled bigint"
        )
        merge = _latest_by("result_count", ["hour_start"])
        self._table = LiveTable(spark, path, schema, merge, merge_every=8)

    def start(self, source: Topic, run: RunConfig, spec: FeatureSpec) -> StreamingQuery:
        messages = source.read_stream(self._table.spark, run.checkpoint)
        hourly_metrics = hourly_outcomes(scored_results(messages, spec, ["actual"]))
        return _publish_aggregate(hourly_metrics, self._table, run)

    def read(self) -> DataFrame:
        return self._table.read()


class MessageCounts:
    """Tracks running message counts and offset ranges per topic and partition."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "topic_name string, partition_id bigint, message_count bigint, corrupt_count bigint, "
            "first_offset bigint, last_offset bigint, last_sent_at timestamp"
        )
        merge = _latest_by("message_count", ["topic_name", "partition_id"])
        self._table = LiveTable(spark, path, schema, merge)

    def start(self, topics: Mapping[str, Topic], run: RunConfig) -> StreamingQuery:
        spark = self._table.spark
        streams = {
            name: topic.read_stream(spark, run.checkpoint)
            for name, topic in topics.items()
        }
        totals = (
            decode(union_with_tag("topic_name", streams), fields=[])
            .groupBy("topic_name", "partition_id")
            .agg(
                count("*").alias("message_count"),
                count_if("is_corrupt").alias("corrupt_count"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.max("sent_at").alias("last_sent_at"),
            )
        )
        return _publish_aggregate(totals, self._table, run)

    def read(self) -> DataFrame:
        return self._table.read()


def _latest_by(count_col: str, keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that keeps each key's latest running aggregate, by highest count."""

    def merge(versions: DataFrame) -> DataFrame:
        values = struct(*versions.drop(*keys).columns)
        return (
            versions.groupBy(keys)
            .agg(max_by(values, count_col).alias("v"))
            .select(*keys, "v.*")
        )

    return merge


def _publish_aggregate(
    aggregate: DataFrame, table: LiveTable, run: RunConfig
) -> StreamingQuery:
    """Run a stateful aggregation in update mode and write each batch's changed groups."""

    def publish_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            # Force evaluation so Spark commits its state even if the table already has this batch.
            batch_df.count()
            table.apply(batch_df, batch.name)

    return run.each_batch(aggregate, publish_batch, mode="update")
