"""Detection of missed prediction deadlines from the input and result streams."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from itertools import groupby, takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from riskgrove.functions.clock import period_number
from riskgrove.functions.keys import decode_utf8
from riskgrove.operators import joins
from riskgrove.operators.delivery import LATENCY_TARGET, input_and_result_times
from riskgrove.operators.messages import POSITION_COLUMNS, TIME_ORDER
from riskgrove.operators.reshaping import union_with_tag
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.live_table import LiveTable
from riskgrove.streaming.runner import Batch, RunConfig, cached

_SLOT = ("msg_key", "slot")
_INPUT = (*_SLOT, *TIME_ORDER)

# A period spans 2^6 slots, or more if a batch would otherwise need too many range predicates.
_PERIOD_BITS = range(6, 64, 3)
_MAX_PERIODS = 128


class OverdueInputs:
    """Tracks valid inputs with no result for their key in the next ``deadline`` microseconds.

    An input stays pending until a result timestamped within the deadline arrives, however late.
    Spark's stream-stream join is unsuitable: it drops rows behind the watermark, never emits the
    trailing inputs, and compares every input with every result for the same key.

    Time is bucketed into deadline-length slots. An on-time result falls in the input's slot or the
    next, so one equi-join resolves every input using two timestamps per key and slot: the last
    result in the slot and the first in the next. Only each slot's first and last are stored.

    Both tables are clustered by slot, and a batch reads only the periods containing its messages,
    so a few very late messages do not force a scan of the entire range in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: int = LATENCY_TARGET,
        merge_every: int = 8,
    ):
        self._spark = spark
        self._deadline = deadline
        self._answers = LiveTable(
            spark,
            f"{path}/answers",
            "msg_key binary, slot bigint, first_in_slot bigint, last_in_slot bigint, "
            "first_in_next bigint",
            _merge_result_timestamps,
            merge_every,
            order=("slot", "last_in_slot"),
        )
        self._waiting = LiveTable(
            spark,
            f"{path}/overdue",
            "msg_key binary, slot bigint, sent_at timestamp, partition_id bigint, "
            "msg_offset bigint, change bigint",
            _merge_pending_inputs,
            merge_every,
            order=("slot", "msg_offset"),
        )

    def start(
        self, inputs: Topic, results: Topic, run: RunConfig, spec: FeatureSpec
    ) -> StreamingQuery:
        streams = (
            topic.read_stream(self._spark, run.checkpoint)
            for topic in (inputs, results)
        )
        events = input_and_result_times(*streams, spec)
        events = events.withColumn("slot", period_number("sent_at", self._deadline))
        return run.each_batch(events.filter(col("msg_key").isNotNull()), self._update)

    def read(self) -> DataFrame:
        return self._waiting.read().select(
            *POSITION_COLUMNS, decode_utf8("msg_key"), "sent_at"
        )

    def _update(self, batch: Batch) -> None:
        with cached(batch.rows) as events:
            prune = _build_pruning_filter(events)
            new_inputs = events.filter(~col("is_result"))
            pending = prune(self._waiting.read())
            candidates = union_with_tag(
                "is_listed", {False: new_inputs, True: pending}
            ).select(*_INPUT, "is_listed")
            new_results = self._answers_of(events.filter("is_result"))
            stored_results = prune(self._answers.read_unmerged(), slots_after=1)
            result_times = _slot_boundary_timestamps(
                stored_results.unionByName(new_results)
            )
            self._waiting.apply(self._changes(candidates, result_times), batch.name)
            self._answers.apply(new_results, batch.name)

    def _answers_of(self, results: DataFrame) -> DataFrame:
        sent_at = unix_micros("sent_at")
        return results.select(
            *_SLOT,
            sent_at.alias("first_in_slot"),
            sent_at.alias("last_in_slot"),
            # Legacy column: older versions stored a slot's first timestamp on the prior slot's row.
            lit(None).cast("bigint").alias("first_in_next"),
        )

    def _changes(self, candidates: DataFrame, answers: DataFrame) -> DataFrame:
        """Return +1 for new inputs with no on-time result and -1 for pending inputs now matched."""
        sent_at = unix_micros("sent_at")
        is_pending = col("is_listed")
        is_on_time = (col("last_in_slot") >= sent_at) | (
            col("first_in_next") < sent_at + self._deadline
        )
        return (
            joins.join_skewed(candidates, answers, _SLOT, "left")
            .filter(is_on_time.eqNullSafe(True) == is_pending)
            .select(*_INPUT, when(is_pending, -1).otherwise(1).alias("change"))
        )


def _build_pruning_filter(events: DataFrame) -> Callable[..., DataFrame]:
    """Build a filter that prunes stored rows to a batch's periods and, if it is small, its keys."""
    periods = _summarise_periods(events)
    event_count = sum(period.rows for period in periods)

    def prune(df: DataFrame, slots_after: int = 0) -> DataFrame:
        slot = col("slot")
        predicates = (
            slot.between(period.first - 1, period.last + slots_after)
            for period in periods
        )
        pruned = df.filter(reduce(operator.or_, predicates, lit(False)))
        if event_count > joins.MAX_BROADCAST_ROWS:
            return pruned
        key_hashes = broadcast(
            events.select(xxhash64("msg_key").alias("key_hash")).distinct()
        )
        return pruned.join(
            key_hashes, xxhash64("msg_key") == col("key_hash"), "left_semi"
        )

    return prune


def _summarise_periods(events: DataFrame) -> list[Row]:
    """Return the row count (``rows``) and ``first`` and ``last`` slot of each period with events.

    The events are scanned once: coarser periods are rolled up from the finest granularity.
    """
    finest_periods = events.groupBy(shiftright("slot", _PERIOD_BITS[0])).agg(
        count("*").alias("rows"),
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
    )
    coarsest_first = (
        finest_periods.withColumn("bits", explode(lit(list(_PERIOD_BITS))))
        .groupBy("bits", expr("shiftright(first, bits)"))
        .agg(F.sum("rows"), F.min("first"), F.max("last"))
        .toDF("bits", "period", "rows", "first", "last")
        .orderBy(desc("bits"))
        .take(len(_PERIOD_BITS) * _MAX_PERIODS + 1)
    )
    by_granularity = (
        list(periods) for _, periods in groupby(coarsest_first, lambda row: row.bits)
    )
    # Stop at the first granularity with too many periods; take() may have truncated finer ones.
    within_limit = takewhile(
        lambda periods: len(periods) <= _MAX_PERIODS, by_granularity
    )
    return max(within_limit, key=len, default=[])


def _slot_boundary_timestamps(answers: DataFrame) -> DataFrame:
    """Return one row per key and slot, with its ``last_in_slot`` and ``first_in_next``."""
    slots_ahead = col("slots_ahead")
    exploded = answers.withColumn("slots_ahead", explode(lit([0, 1]))).withColumns(
        {
            "slot": col("slot") - slots_ahead,
            "last_in_slot": when(slots_ahead == 0, col("last_in_slot")),
            "first_in_next": when(slots_ahead == 1, col("first_in_slot")).otherwise(
                col("first_in_next")
            ),
        }
    )
    return _merge_result_timestamps(exploded).drop("first_in_slot")


def _merge_result_timestamps(answers: DataFrame) -> DataFrame:
    return answers.groupBy(*_SLOT).agg(
        F.min("first_in_slot").alias("first_in_slot"),
        F.max("last_in_slot").alias("last_in_slot"),
        F.min("first_in_next").alias("first_in_next"),
    )


def _merge_pending_inputs(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*_INPUT).agg(F.sum("change").alias("change"))
    return net_changes.filter(col("change") != 0)
