"""Prediction topic consumers: archiving, alerting, deduplication and resumable delivery."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.clock import utc_day
from riskgrove.functions.keys import decode_utf8
from riskgrove.functions.risk import THRESHOLD, is_high_risk
from riskgrove.operators.messages import (
    DISPLAY_COLUMNS,
    POSITION_COLUMNS,
    decode,
    displayed_results,
    fill_defaults,
    decode_results,
    scored_results,
)
from riskgrove.operators.offsets import (
    find_bitmask_gaps,
    merge_masks,
    with_offset_bitmask,
    latest_committed_offsets,
    unread_messages,
)
from riskgrove.sources import files
from riskgrove.sources.tables import COMMIT_SCHEMA, MESSAGE_SCHEMA, local_table
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.live_table import LiveTable
from riskgrove.streaming.runner import Batch, RunConfig, cached, default_settings

ALERT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, id string, sent_at timestamp, "
    "probability double, actual int"
)

_SEEN_SCHEMA = "partition_id bigint, block bigint, mask bigint"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would cost an extra lookup per insert.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_archive(
    spark: SparkSession, source: Topic, path: str, run: RunConfig, spec: FeatureSpec
) -> StreamingQuery:
    """Append every message as a typed row to an archive partitioned by UTC day.

    The raw bytes of corrupt messages are preserved in ``raw_value``.
    """
    archive_df = _to_archive_rows(source.read_stream(spark, run.checkpoint), spec)
    return run.append_to_table(archive_df, path, "sent_day")


def read_archive(spark: SparkSession, path: str, spec: FeatureSpec) -> DataFrame:
    """Read the archive. Filtering on ``sent_day`` enables partition pruning."""
    schema = _to_archive_rows(local_table(spark, MESSAGE_SCHEMA), spec).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _to_archive_rows(messages: DataFrame, spec: FeatureSpec) -> DataFrame:
    archive_df = decode(messages, spec.result_fields).select(
        *POSITION_COLUMNS,
        "sent_at",
        utc_day("sent_at").alias("sent_day"),
        decode_utf8("msg_key"),
        "is_corrupt",
        *(field.name for field in spec.result_fields),
        when(col("is_corrupt"), col("msg_value")).alias("raw_value"),
    )
    return archive_df.withColumnsRenamed(spec.published_names)


def start_alerts(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    spec: FeatureSpec,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Append one alert for every scored result above the threshold."""
    scored = scored_results(
        source.read_stream(spark, run.checkpoint), spec, ["id", "actual"]
    )
    alerts = fill_defaults(scored.filter(is_high_risk(threshold=threshold)))
    columns = [*POSITION_COLUMNS, "id", "sent_at", "probability", "actual"]
    return run.append_to_table(alerts.select(*columns), path)


def start_deduplication(
    spark: SparkSession, source: Topic, path: str, run: RunConfig, spec: FeatureSpec
) -> StreamingQuery:
    """Deduplicate results by key and value and append them to a message directory.

    Duplicates can arrive arbitrarily late, so state is never evicted. It stores a SHA-256 digest
    per result instead of the payload, and uses RocksDB unless the session overrides the provider.
    """
    results = decode_results(source.read_stream(spark, run.checkpoint), spec)
    # The length prefix distinguishes null from empty keys and marks the key/value boundary.
    key_length = concat_ws("", octet_length("msg_key").cast("string"), lit(":"))
    content = concat(
        key_length.cast("binary"), coalesce("msg_key", lit(b"")), "msg_value"
    )
    hashed = results.withColumn("digest", unhex(sha2(content, 256)))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate map-side to absorb bursts of duplicates, which Spark skips for streams."""
        for batch in batches:
            codes = batch["digest"].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    deduplicated = (
        hashed.mapInArrow(deduplicate_batches, hashed.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with default_settings(spark, _ROCKSDB_STATE_CONFIG):
        return run.append_to_table(deduplicated, path)


class ResumableFeed:
    """Delivers unread results to a named reader, resuming from its committed offsets.

    Delivered results, starting offsets and bitmasks of seen offsets are stored under ``path``.
    Gaps and new commit offsets are derived from the bitmasks, so they are independent of batch
    boundaries and arrival order. The bitmasks also apply to later runs from a new checkpoint,
    which deliver only unseen offsets.
    """

    def __init__(self, spark: SparkSession, path: str, reader: str):
        self._spark = spark
        self._path = path
        self._reader = reader
        self._seen = LiveTable(
            spark, f"{path}/seen", _SEEN_SCHEMA, merge_masks, merge_every=8
        )

    def start(
        self, source: Topic, commits: DataFrame, run: RunConfig, spec: FeatureSpec
    ) -> StreamingQuery:
        # Snapshot the offsets to skip once per checkpoint; the stream then tracks processed files.
        offsets_path = f"{run.checkpoint}/feed-positions"
        seen_path = f"{run.checkpoint}/feed-seen"
        reader_offsets = latest_committed_offsets(
            commits.filter(col("reader_name") == self._reader)
        )
        files.write_once(reader_offsets, offsets_path)
        files.write_once(self._seen.read().orderBy("block"), seen_path)
        start_offsets = files.read_parquet_recursive(
            self._spark, offsets_path, COMMIT_SCHEMA
        )
        seen_masks = files.read_parquet_recursive(self._spark, seen_path, _SEEN_SCHEMA)
        seen_masks = None if seen_masks.isEmpty() else seen_masks
        checkpoint_id = uuid.uuid5(uuid.NAMESPACE_URL, run.checkpoint).hex
        files.write_once(start_offsets, f"{self._path}/starts/{checkpoint_id}")

        messages = source.read_stream(self._spark, run.checkpoint)
        unread = with_offset_bitmask(unread_messages(messages, start_offsets))
        return run.each_batch(
            unread, lambda batch: self._deliver(batch, seen_masks, spec)
        )

    def delivered(self) -> DataFrame:
        columns = "msg_offset bigint, id string, predicted int, probability double, actual int"
        return self._read("delivered", f"partition_id bigint, {columns}")

    def lost_offsets(self) -> DataFrame:
        """Return the current offset gaps between the earliest start and the latest message."""
        last_read = (F.min("next_offset") - 1).alias("msg_offset")
        lower_bounds = (
            self._read("starts", COMMIT_SCHEMA).groupBy("partition_id").agg(last_read)
        )
        return find_bitmask_gaps(
            self._seen.read().unionByName(
                with_offset_bitmask(lower_bounds).drop("msg_offset")
            )
        )

    def commits(self, skip_lost: bool = True) -> DataFrame:
        """Return the offsets to commit for a reader that tracks a single offset per partition.

        Each offset points past the latest message, which avoids redelivery. If ``skip_lost`` is
        false, it stops at the first missing offset instead, so late messages are not skipped.
        """
        next_offset = col("block") + length(F.bin("mask"))
        end_offsets = self._seen.read().select(
            "partition_id", next_offset.alias("next_offset")
        )
        offsets = self._read("starts", COMMIT_SCHEMA).unionByName(
            end_offsets, allowMissingColumns=True
        )
        commit_offset = F.max("next_offset")
        if not skip_lost:
            offsets = offsets.unionByName(self.lost_offsets(), allowMissingColumns=True)
            commit_offset = coalesce(F.min("first_lost"), commit_offset)
        # Guard against clock skew: an earlier commit with a future timestamp must not supersede this.
        committed_at = greatest(current_timestamp(), F.max("committed_at"))
        return offsets.groupBy(
            lit(self._reader).alias("reader_name"), "partition_id"
        ).agg(commit_offset.alias("next_offset"), committed_at.alias("committed_at"))

    def _deliver(
        self, batch: Batch, seen_masks: DataFrame | None, spec: FeatureSpec
    ) -> None:
        with cached(
            batch.rows if seen_masks is None else _filter_unseen(batch.rows, seen_masks)
        ) as messages:
            results = displayed_results(messages, spec).select(
                *POSITION_COLUMNS, *DISPLAY_COLUMNS
            )
            files.write_once(results, f"{self._path}/delivered/{batch.name}")
            self._seen.apply(
                messages.select("partition_id", "block", "mask"), batch.name
            )

    def _read(self, name: str, schema: str) -> DataFrame:
        return files.read_parquet_recursive(self._spark, f"{self._path}/{name}", schema)


def _filter_unseen(messages: DataFrame, seen_masks: DataFrame) -> DataFrame:
    min_block, max_block = messages.agg(F.min("block"), F.max("block")).first()
    pruned_masks = seen_masks.filter(
        col("block").between(lit(min_block), lit(max_block))
    )
    pruned_masks = pruned_masks.withColumnRenamed("mask", "seen")
    joined = messages.join(pruned_masks, ["partition_id", "block"], "left")
    return joined.filter(zeroifnull("seen").bitwiseAND(col("mask")) == 0).drop("seen")
