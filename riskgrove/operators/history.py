"""Views of the prediction history that depend on the order of results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskgrove.functions.keys import decode_utf8
from riskgrove.functions.numbers import safe_divide, format_three_decimals
from riskgrove.functions.risk import is_high_risk, risk_class
from riskgrove.operators.messages import POSITION_COLUMNS, TIME_ORDER
from riskgrove.operators.ordering import (
    last_n,
    rolling_sums,
    with_previous,
    with_row_number,
)
from riskgrove.sources.scratch import materialize

# The number of results that the monitor shows, and its log line format.
RECENT_RESULTS = 50
LOG_LINE = "[%d] %s"
LOG_TEXT = "Record %s: Predicted=%s, Probability=%s, Actual=%s"


def log_text() -> Column:
    """Format a result as the monitor's log message, without the line number prefix."""
    return format_string(
        LOG_TEXT,
        coalesce("id", lit("N/A")),
        coalesce(col("predicted").cast("string"), lit("None")),
        format_three_decimals(coalesce("probability", lit(0.0))),
        coalesce(col("actual").cast("string"), lit("N/A")),
    )


def format_log_lines(results: DataFrame) -> DataFrame:
    """Number all results in time order and render each as the monitor's log line."""
    materialized = materialize(
        results.select(*TIME_ORDER, "id", "predicted", "probability", "actual")
    )
    line = format_string(LOG_LINE, "log_no", log_text())
    numbered = with_row_number(materialized, "log_no", TIME_ORDER)
    return numbered.select("log_no", *POSITION_COLUMNS, line.alias("log_line"))


def recent_series_per_key(
    results: DataFrame, window_size: int = RECENT_RESULTS
) -> DataFrame:
    """Return each key's most recent results in time order, numbered from 0 for charting."""
    keyed = results.filter(col("msg_key").isNotNull())
    return last_n(keyed, window_size, TIME_ORDER, by=["msg_key"]).select(
        decode_utf8("msg_key"),
        "series_no",
        *POSITION_COLUMNS,
        "predicted",
        "probability",
        "actual",
        risk_class().alias("above_threshold"),
    )


def summarise_recent(
    results: DataFrame, window_size: int = RECENT_RESULTS
) -> DataFrame:
    """Return each partition's total result count and a summary of its latest results by offset."""
    materialized = materialize(
        results.select(*POSITION_COLUMNS, "predicted", "probability", "actual")
    )
    totals = materialized.groupBy("partition_id").agg(count("*").alias("total_results"))
    window_stats = (
        last_n(materialized, window_size, ["msg_offset"], by=["partition_id"])
        .groupBy("partition_id")
        .agg(
            count("*").cast("int").alias("window_size"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("actual").cast("int").alias("actual_count"),
            (count("actual") > 0).alias("any_actual"),
            count_if(col("predicted") == 1).cast("int").alias("predicted_positive"),
            avg("probability").alias("mean_probability"),
        )
    )
    return totals.join(window_stats, "partition_id")


def rolling_quality(scored: DataFrame, window_size: int = RECENT_RESULTS) -> DataFrame:
    """Compute the monitor's rolling-window metrics as of each result in the history."""
    materialized = materialize(scored.select(*TIME_ORDER, "probability", "actual"))
    measures = {
        "window_size": lit(1),
        "probability_sum": col("probability"),
        "above_threshold": risk_class(),
        "labelled": when(col("actual").isin(0, 1), 1).otherwise(0),
        "correct": when(col("actual") == risk_class(), 1).otherwise(0),
    }
    return rolling_sums(materialized, measures, TIME_ORDER, window_size).select(
        *POSITION_COLUMNS,
        col("window_size").cast("int"),
        (col("probability_sum") / col("window_size")).alias("mean_probability"),
        *(col(name).cast("int") for name in ("above_threshold", "labelled", "correct")),
        safe_divide(col("correct"), col("labelled")).alias("accuracy"),
    )


def latest_per_key(
    scored: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the timestamp, position and given columns of each non-null key's latest result.

    This uses an aggregation instead of a window, so hot keys are reduced before the shuffle.
    """
    return (
        scored.filter(col("msg_key").isNotNull())
        .groupBy(xxhash64("msg_key").alias("_hash"), "msg_key")
        .agg(F.max(struct(*TIME_ORDER, *columns)).alias("_last"), *aggregates)
        .select("*", "_last.*")
        .drop("_hash", "_last")
    )


def highest_risks(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` keys by latest probability, breaking ties by ascending key."""
    risk_order = (desc("probability"), asc("msg_key"))
    latest = latest_per_key(scored, ["probability"], count("*").alias("result_count"))
    return (
        latest.orderBy(*risk_order)
        .limit(top_n)
        .withColumn("risk_rank", row_number().over(Window.orderBy(*risk_order)))
        .select(
            "risk_rank",
            decode_utf8("msg_key"),
            "probability",
            "sent_at",
            "result_count",
        )
    )


def find_threshold_crossings(scored: DataFrame) -> DataFrame:
    """Return the results that cross the risk threshold relative to their key's previous result."""
    keyed = scored.filter(col("msg_key").isNotNull())
    materialized = materialize(keyed.select("msg_key", *TIME_ORDER, "probability"))
    lagged = with_previous(
        materialized,
        "previous_probability",
        col("probability"),
        TIME_ORDER,
        by=["msg_key"],
    )
    return lagged.filter(is_high_risk() != is_high_risk("previous_probability")).select(
        *POSITION_COLUMNS,
        decode_utf8("msg_key"),
        "sent_at",
        when(is_high_risk(), "up").otherwise("down").alias("direction"),
        "previous_probability",
        "probability",
    )
