"""Topic throughput, offset gaps and consumer lag. Message payloads are never parsed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from riskgrove.functions.clock import MINUTE, period_start
from riskgrove.functions.numbers import sum_or_zero
from riskgrove.operators.joins import join_small
from riskgrove.operators.ordering import running_totals, with_previous
from riskgrove.operators.reshaping import union_with_tag
from riskgrove.sources.scratch import materialize

READER_PARTITION = ("reader_name", "partition_id")


def minute_throughput(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count input and output messages and bytes per non-empty UTC minute, with running counts."""
    topics = {"input": inputs, "output": outputs}
    side = col("side")
    payload_bytes = octet_length("msg_value")
    per_minute = materialize(
        union_with_tag("side", topics)
        .groupBy(period_start("sent_at", MINUTE).alias("minute_start"))
        .agg(
            *(count_if(side == name).alias(f"{name}_count") for name in topics),
            *(
                sum_or_zero(when(side == name, payload_bytes)).alias(f"{name}_bytes")
                for name in topics
            ),
        )
    )
    cumulative = running_totals(
        per_minute, ["minute_start"], [f"{name}_count" for name in topics]
    )
    return cumulative.select(
        *per_minute.columns,
        *(col(f"{name}_count_so_far").alias(f"{name}_total") for name in topics),
    )


def with_offset_bitmask(messages: DataFrame) -> DataFrame:
    """Encode each offset as a single-bit ``mask`` within its 64-offset ``block``."""
    return messages.withColumns(
        {"block": expr("msg_offset & -64"), "mask": expr("1L << int(msg_offset & 63)")}
    )


def merge_masks(bits: DataFrame, by: Sequence[str] = ("partition_id",)) -> DataFrame:
    return bits.groupBy(*by, "block").agg(bit_or("mask").alias("mask"))


def find_offset_gaps(
    messages: DataFrame, by: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Return each range of missing offsets between two messages."""
    return find_bitmask_gaps(with_offset_bitmask(messages), by)


def find_bitmask_gaps(
    bits: DataFrame, by: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Find gaps in the output of ``with_offset_bitmask``, merging masks before the shuffle.

    A full mask becomes a single range covering its block; only partial masks are exploded.
    """
    masks = merge_masks(bits, by)
    is_full = col("mask") == -1
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("mask", bit) == 1)
    range_start = col("block") + col("bit")
    offset_ranges = materialize(
        masks.withColumn(
            "bit", explode(when(is_full, lit([0])).otherwise(set_bits))
        ).select(
            *by,
            range_start.alias("first"),
            when(is_full, range_start + 63).otherwise(range_start).alias("last"),
        )
    )
    gap_start = col("before") + 1
    gap_end = col("first") - 1
    return (
        with_previous(offset_ranges, "before", col("last"), ["first"], by)
        .filter(gap_start <= gap_end)
        .select(
            *by,
            gap_start.alias("first_lost"),
            gap_end.alias("last_lost"),
            (gap_end - gap_start + 1).alias("lost_count"),
        )
    )


def find_offset_gaps_with_timestamps(
    messages: DataFrame, by: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Run ``find_offset_gaps`` and add the timestamps of the messages adjacent to each gap."""
    gaps = materialize(find_offset_gaps(messages, by))
    join_keys = [*by, "msg_offset"]
    adjacent_offsets = array(col("first_lost") - 1, col("last_lost") + 1)
    gap_boundaries = gaps.withColumn("msg_offset", explode(adjacent_offsets))
    timestamps = join_small(
        messages.select(*join_keys, "sent_at"),
        gap_boundaries.select(join_keys).distinct(),
        join_keys,
        "inner",
    )
    is_before = col("msg_offset") < col("first_lost")
    return (
        gap_boundaries.join(timestamps, join_keys)
        .groupBy(*gaps.columns)
        .agg(
            F.max(when(is_before, col("sent_at"))).alias("before_at"),
            F.max(when(~is_before, col("sent_at"))).alias("after_at"),
        )
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per reader and partition, breaking ties by highest offset."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    return (
        commits.groupBy(*READER_PARTITION)
        .agg(latest)
        .select(*READER_PARTITION, "latest.*")
    )


def unread_messages(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return each partition's messages from ``next_offset`` onward, or all if it has none."""
    next_offset = col("next_offset")
    return (
        join_small(
            messages,
            committed_offsets.select("partition_id", next_offset),
            ["partition_id"],
            "left",
        )
        .filter(next_offset.isNull() | (col("msg_offset") >= next_offset))
        .drop("next_offset")
    )


def reader_backlog(topics: Mapping[str, DataFrame], commits: DataFrame) -> DataFrame:
    """Compute consumer lag and offsets that expired unread; ``topics`` is keyed by reader name."""
    offset = col("msg_offset")
    next_offset = col("next_offset")
    messages = union_with_tag("reader_name", topics).select(
        *READER_PARTITION, offset, "sent_at"
    )
    is_pending = next_offset.isNull() | (offset >= next_offset)
    return (
        join_small(
            messages, latest_committed_offsets(commits), READER_PARTITION, "left"
        )
        .groupBy(*READER_PARTITION, next_offset)
        .agg(
            (F.max(offset) + 1).alias("end_offset"),
            count_if(is_pending).alias("pending_messages"),
            F.min(when(is_pending, col("sent_at"))).alias("oldest_pending_at"),
            greatest(F.min(offset) - next_offset, lit(0)).alias("expired_offsets"),
        )
    )
