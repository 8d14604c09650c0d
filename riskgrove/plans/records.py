"""Queries that validate, profile and split the labelled records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskgrove.jobs.prepare import quarantine_unusable, split_table
from riskgrove.operators.csv_lines import infer_column_types
from riskgrove.operators.messages import valid_inputs
from riskgrove.operators.profiling import daily_drift, profile_columns, sketch_quantiles
from riskgrove.operators.records import feature_vectors, is_labelled, label_column
from riskgrove.operators.splitting import split_sizes, hash_split
from riskgrove.plans import data_folder as data
from riskgrove.sources.scratch import scratch_path
from riskgrove.sources.tables import read_table
from riskgrove.spec import CLINICAL

log = logging.getLogger(__name__)


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each CSV export to detect conflicts with the declared schema."""
    return infer_column_types(
        read_table(spark, folder, "record_csv_lines"), CLINICAL.fields
    )


def training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete record as an ordered feature vector with its label."""
    return feature_vectors(data.records(spark, folder), CLINICAL)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records excluded from training and return them with rejection reasons."""
    quarantine_path = scratch_path(spark, "quarantine")
    quarantine_unusable(data.records(spark, folder), quarantine_path, CLINICAL)
    rejected_df = spark.read.parquet(quarantine_path)
    return rejected_df.select("record_id", "reason", "missing_features", "can_score")


def split_records_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write an exact stratified 70/30 split and return each labelled record's assignment."""
    output_path = scratch_path(spark, "splits")
    quarantine_path = scratch_path(spark, "unlabelled")
    split_table(data.records(spark, folder), output_path, quarantine_path, CLINICAL)
    split_df = spark.read.schema(
        "record_id bigint, death_event int, split string"
    ).parquet(output_path)
    return split_df.select("record_id", label_column(CLINICAL), "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and class balance for train, holdout, unlabelled and all records."""
    records = data.records(spark, folder)
    log.info("the records have the schema %s", records.schema.simpleString())
    return split_sizes(records, CLINICAL.label.name)


def approx_stable_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return an approximate 70/30 hash split whose assignments stay stable as the table grows."""
    labelled_df = data.records(spark, folder).filter(is_labelled(CLINICAL))
    return hash_split(labelled_df, ["record_id"]).select(
        "record_id", label_column(CLINICAL), "split"
    )


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column's missing values, range, dispersion and class means before training."""
    return profile_columns(data.records(spark, folder), CLINICAL)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 32-quantiles of each feature, matching the forest's binning resolution."""
    return sketch_quantiles(
        data.complete_records(spark, folder), CLINICAL.feature_names
    )


def feature_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily per-feature drift of incoming records against the labelled table."""
    incoming_df = valid_inputs(data.inputs(spark, folder), CLINICAL)
    return daily_drift(
        data.complete_records(spark, folder), incoming_df, CLINICAL.feature_names
    )
