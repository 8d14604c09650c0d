"""Kaplan-Meier survival estimates over the follow-up period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, exp, log1p, sqrt, when

from riskgrove.operators.ordering import running_totals
from riskgrove.sources.scratch import materialize


def survival_curves(
    df: DataFrame, time_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the at-risk count, survival and Greenwood's standard error per group and time.

    Label 1 marks a death and 0 a censored observation. Subjects are still at risk at their
    censoring time. Rows are pre-aggregated by time, so only the counts need to be sorted.
    """
    counts = df.groupBy(*by, time_col).agg(
        count("*").alias("leaving"), count_if(col(label_col) == 1).alias("deaths")
    )
    at_risk = col("at_risk")
    deaths = col("deaths")
    has_survivors = deaths < at_risk
    event_table = (
        running_totals(materialize(counts), [time_col], ["leaving"], by)
        .withColumn(
            "at_risk", col("leaving_all") - col("leaving_so_far") + col("leaving")
        )
        .withColumn("log_share", when(has_survivors, log1p(-deaths / at_risk)))
        .withColumn(
            "variance", when(has_survivors, deaths / at_risk / (at_risk - deaths))
        )
    )
    # Sum as decimals so that rounding errors cannot make the curve increase at bucket boundaries.
    event_table = event_table.withColumn(
        "log_share", col("log_share").cast("decimal(28, 24)")
    )
    survival = when(has_survivors, exp("log_share_so_far"))
    return running_totals(
        materialize(event_table), [time_col], ["log_share", "variance"], by
    ).select(
        *by,
        time_col,
        "at_risk",
        "deaths",
        (col("leaving") - deaths).alias("censored"),
        survival.otherwise(0.0).alias("survival"),
        (survival * sqrt("variance_so_far")).alias("std_error"),
    )
