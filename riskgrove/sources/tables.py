"""Schemas and helpers for tables in a data folder, each a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgrove.spec import CLINICAL, schema_of

MIN_BYTES_TO_REPARTITION = 400_000

MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"
COMMIT_SCHEMA = "reader_name string, partition_id bigint, next_offset bigint, committed_at timestamp"

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "clinical_records": f"{CLINICAL.id_column} bigint, {schema_of(CLINICAL.fields)}",
    "record_csv_lines": "file_name string, line_no bigint, line_text string",
    "record_messages": MESSAGE_SCHEMA,
    "prediction_messages": MESSAGE_SCHEMA,
    "drifting_messages": MESSAGE_SCHEMA,
    "reader_commits": COMMIT_SCHEMA,
    "saved_models": (
        "model_id bigint, saved_at timestamp, num_trees int, max_depth int, "
        "feature_names array<string>, feature_spec string, replaces_earlier boolean"
    ),
    "forest_nodes": (
        "model_id bigint, tree_no bigint, node_no bigint, feature_index int, threshold double, "
        "left_node bigint, right_node bigint, count_0 bigint, count_1 bigint"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def local_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is small enough that one task is faster than several."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < MIN_BYTES_TO_REPARTITION
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before expensive per-row work.

    Skips the shuffle if the input already has enough partitions or is too small to benefit.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if is_small(df) or 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)
