"""Topics of keyed messages, backed by a Kafka broker or a folder of Parquet files.

Both backends return the ``MESSAGE_SCHEMA`` columns, so every job runs on either.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from riskgrove.operators.messages import INPUT_POSITION_COLUMNS, POSITION_COLUMNS
from riskgrove.operators.offsets import unread_messages
from riskgrove.sources import files
from riskgrove.sources.deliveries import Delivery, DeliveryFolder
from riskgrove.sources.scratch import materialize, scratch_scope
from riskgrove.sources.tables import MESSAGE_SCHEMA, is_small, local_table

BATCH_MESSAGES_PER_CORE = 2_000_000

_KAFKA_ADDRESS = re.compile(r"kafka://(?P<servers>[^/]+)/(?P<name>[\w.-]+)")

# Limit on sorted runs per delivery, i.e. write tasks times topic partitions.
_MAX_RUNS = 200_000
_ALL_FILES = 2**31 - 1

# A range of messages in one partition: (partition id, exclusive end offset, message count).
_OffsetRange = tuple[int, int, int]


@dataclass(frozen=True)
class Subscription:
    """Options for streaming reads from a topic.

    ``from_latest`` skips existing messages the first time the stream starts. With
    ``tolerate_loss``, the stream continues if messages were deleted before being read.
    ``batch_limit`` caps the micro-batch size: in messages for Kafka, in files for a folder. The
    default limit scales with the number of cores.
    """

    from_latest: bool = False
    tolerate_loss: bool = False
    batch_limit: int | None = None


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(
        self, spark: SparkSession, checkpoint: str, ordered: bool = False
    ) -> DataFrame:
        """Stream messages for the query whose checkpoint location is ``checkpoint``.

        If ``ordered``, publish order is preserved across micro-batches.
        """

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return the exclusive end offset (``next_offset``) of each non-empty ``partition_id``."""

    def append(self, messages_df: DataFrame, delivery: str | None = None) -> int:
        """Publish ``msg_key`` and ``msg_value`` and return the number of messages sent.

        Retries should reuse the same ``delivery`` name.
        """


def open_topic(address: str, subscription: Subscription = Subscription()) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith("kafka:"):
        return FolderTopic(address, subscription)
    match = _KAFKA_ADDRESS.fullmatch(address)
    if not match:
        raise ValueError(f"expected kafka://host:port/topic, not {address}")
    return KafkaTopic(match["servers"], match["name"], subscription)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file, or by a folder with one subfolder per delivery.

    Deliveries are atomic and idempotent. As in Kafka, each message is hash-partitioned by key and
    assigned the next offset in its partition. The first delivery fixes the number of
    ``partitions``. Messages keep an existing partition and offset only when they are copied from
    another topic with those columns.
    """

    path: str
    subscription: Subscription = Subscription()
    partitions: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        return files.read_parquet_recursive(spark, self.path, MESSAGE_SCHEMA)

    def read_by_input(self, spark: SparkSession) -> DataFrame:
        """Read predictions, replacing each one's partition and offset with those of its input."""
        input_position_ddl = ", ".join(
            f"{name} bigint" for name in INPUT_POSITION_COLUMNS
        )
        messages_df = files.read_parquet_recursive(
            spark, self.path, f"{input_position_ddl}, {MESSAGE_SCHEMA}"
        ).drop(*POSITION_COLUMNS)
        return messages_df.withColumnsRenamed(
            dict(zip(INPUT_POSITION_COLUMNS, POSITION_COLUMNS))
        )

    def read_stream(
        self, spark: SparkSession, checkpoint: str, ordered: bool = False
    ) -> DataFrame:
        # Spark fills a bounded batch with the oldest files, which may not hold the lowest offsets.
        max_files = _ALL_FILES if ordered else self.subscription.batch_limit
        messages_df = (
            files.file_stream_reader(spark, self.path, max_files)
            .option("ignoreMissingFiles", self.subscription.tolerate_loss)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.path)
        )
        if not self.subscription.from_latest:
            return messages_df
        # Persist the starting offsets so a restart does not skip messages that arrived since.
        start_offsets_path = f"{checkpoint}/first-offsets-{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"
        files.write_once(self.end_offsets(spark), start_offsets_path)
        return unread_messages(messages_df, spark.read.parquet(start_offsets_path))

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        folder = DeliveryFolder(spark, self.path)
        end_offsets = _read_end_offsets(folder, folder.newest())
        return local_table(
            spark, "partition_id bigint, next_offset bigint", end_offsets.items()
        )

    def append(self, messages_df: DataFrame, delivery: str | None = None) -> int:
        spark = messages_df.sparkSession
        delivery_name = delivery or uuid.uuid4().hex
        folder = DeliveryFolder(spark, self.path)
        if "sent_at" not in messages_df.columns:
            messages_df = messages_df.withColumn("sent_at", current_timestamp())
        # Optimistic concurrency: if another writer commits first, reassign offsets and retry.
        while not folder.holds(delivery_name):
            last_delivery = folder.newest() or Delivery(-1, "", self.partitions, {})
            end_offsets = _read_end_offsets(folder, last_delivery)
            with scratch_scope(spark), folder.staging() as staging_path:
                offset_ranges = _write_delivery(
                    messages_df, last_delivery.partitions, end_offsets, staging_path
                )
                new_delivery = Delivery(
                    last_delivery.number + 1,
                    delivery_name,
                    last_delivery.partitions,
                    _merge_end_offsets(end_offsets, offset_ranges),
                )
                if folder.publish(staging_path, new_delivery):
                    return sum(count for _, _, count in offset_ranges)
        return 0


def _partition_end_offsets(messages_df: DataFrame) -> DataFrame:
    end_offset = (F.max("msg_offset") + 1).alias("next_offset")
    return messages_df.groupBy("partition_id").agg(
        end_offset, F.count("*").alias("messages")
    )


def _merge_end_offsets(
    end_offsets: dict[int, int], offset_ranges: list[_OffsetRange]
) -> dict[int, int]:
    return end_offsets | {
        partition_id: max(end, end_offsets.get(partition_id, end))
        for partition_id, end, _ in sorted(offset_ranges)
    }


def _read_end_offsets(
    folder: DeliveryFolder, last_delivery: Delivery | None
) -> dict[int, int]:
    """Return end offsets from the last delivery's metadata, scanning only external files."""
    end_offsets = last_delivery.ends if last_delivery else {}
    if paths := folder.other_paths():
        reader = folder.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        end_offsets = _merge_end_offsets(
            end_offsets, _partition_end_offsets(reader.parquet(*paths)).collect()
        )
    return end_offsets


def _write_delivery(
    messages_df: DataFrame, partitions: int, end_offsets: dict[int, int], path: str
) -> list[_OffsetRange]:
    """Write messages, assigning partitions and offsets if missing, and return the offset ranges."""
    if "msg_offset" in messages_df.columns:
        _write_messages(messages_df, path)
        # Reading two columns from the new files is cheaper than rescanning the source.
        written_df = files.read_parquet_recursive(
            messages_df.sparkSession, path, MESSAGE_SCHEMA
        )
        return _partition_end_offsets(written_df).collect()
    partition_id = pmod(xxhash64(coalesce("msg_key", "msg_value")), lit(partitions))
    routed_df = messages_df.withColumn("partition_id", partition_id)
    if is_small(routed_df):
        return _write_in_one_task(routed_df, end_offsets, path)
    return _write_sorted_runs(
        routed_df.coalesce(max(1, _MAX_RUNS // partitions)), end_offsets, path
    )


def _write_in_one_task(
    routed_df: DataFrame, end_offsets: dict[int, int], path: str
) -> list[_OffsetRange]:
    """Assign offsets, count and write a small batch in one job to keep streaming latency low."""
    end_offsets_map = from_json(lit(json.dumps(end_offsets)), "map<string, bigint>")
    start_offset = zeroifnull(
        try_element_at(end_offsets_map, col("partition_id").cast("string"))
    )
    window = Window.partitionBy("partition_id").orderBy(
        "partition_id", *_input_position_columns(routed_df)
    )
    row_number = F.row_number().over(window)
    is_last = lead("partition_id").over(window).isNull()
    numbered_df = routed_df.coalesce(1).withColumns(
        {
            "msg_offset": start_offset + row_number - 1,
            "count": row_number,
            "is_last": is_last,
        }
    )
    offset_range = when(
        col("is_last"), array("partition_id", col("msg_offset") + 1, "count")
    )
    observation = Observation()
    _write_messages(
        numbered_df.observe(
            observation, to_json(collect_list(offset_range)).alias("added")
        ),
        path,
    )
    return [tuple(entry) for entry in json.loads(observation.get["added"])]


def _write_sorted_runs(
    routed_df: DataFrame, end_offsets: dict[int, int], path: str
) -> list[_OffsetRange]:
    """Assign offsets and write messages without shuffling them, regardless of volume or key skew.

    Each task sorts its own messages into one run per topic partition. Offsets are derived from
    the cumulative sum of the run lengths.
    """
    index_columns = {
        "task": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = routed_df.sortWithinPartitions(
        "partition_id", *_input_position_columns(routed_df)
    )
    indexed_df = materialize(sorted_df.withColumns(index_columns))
    run_keys = ["partition_id", "task"]
    next_offsets = Counter(end_offsets)
    offset_shifts = []
    offset_ranges = []
    run_stats = indexed_df.groupBy(run_keys).agg(F.min("place"), F.count("*")).collect()
    for partition_id, task_id, first_row_id, run_length in sorted(run_stats):
        offset_shifts.append(
            (partition_id, task_id, next_offsets[partition_id] - first_row_id)
        )
        next_offsets[partition_id] += run_length
        offset_ranges.append((partition_id, next_offsets[partition_id], run_length))
    schema = "partition_id bigint, task int, shift bigint"
    joined_df = indexed_df.join(
        broadcast(local_table(indexed_df.sparkSession, schema, offset_shifts)), run_keys
    )
    _write_messages(
        joined_df.withColumn("msg_offset", col("place") + col("shift")), path
    )
    return offset_ranges


def _input_position_columns(messages_df: DataFrame) -> list[str]:
    """Return the columns linking a prediction to its input message; empty for other messages."""
    return [name for name in INPUT_POSITION_COLUMNS if name in messages_df.columns]


def _write_messages(messages_df: DataFrame, path: str) -> None:
    columns = [
        *POSITION_COLUMNS,
        "sent_at",
        "msg_key",
        "msg_value",
        *_input_position_columns(messages_df),
    ]
    messages_df.select(columns).write.parquet(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by a Kafka broker; requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once, so a retried delivery can produce duplicates.
    """

    connector: ClassVar[str] = "kafka"

    servers: str
    name: str
    subscription: Subscription = Subscription()

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.connector).options(**self.read_options(spark))
        return self.as_messages(reader.load())

    def read_stream(
        self, spark: SparkSession, checkpoint: str, ordered: bool = False
    ) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(
            **self.stream_options(spark)
        )
        return self.as_messages(reader.load())

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        return _partition_end_offsets(self.read(spark)).drop("messages")

    def append(self, messages_df: DataFrame, delivery: str | None = None) -> int:
        observation = Observation()
        records = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        writer = records.observe(observation, F.count("*").alias("count")).write.format(
            self.connector
        )
        writer.options(**self.write_options()).save(mode="append")
        return observation.get["count"]

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false" if self.subscription.tolerate_loss else "true",
            # Split a large Kafka partition across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        default_limit = spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        return self.read_options(spark) | {
            "startingOffsets": (
                "latest" if self.subscription.from_latest else "earliest"
            ),
            "maxOffsetsPerTrigger": str(self.subscription.batch_limit or default_limit),
        }

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )
