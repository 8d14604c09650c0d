"""Read and write CSV files with headers.

Exports are read as text and parsed into typed columns by ``parse_lines``. Spark's CSV reader would
reject ``75.0`` in an int column, accept ``1d`` or ``NaN`` as numbers and silently skip lines
containing only spaces. Every rejected line must also be reported with its text and reject reason.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    url_decode,
    when,
)

from riskgrove.functions.csv_cells import strip_carriage_return
from riskgrove.operators.csv_lines import (
    STANDARD,
    describe_headers,
    header_names,
    parse_lines,
    parse_lines_by_name,
)
from riskgrove.operators.joins import join_small
from riskgrove.sources.files import overwrite_table, file_stream_reader
from riskgrove.sources.scratch import materialize
from riskgrove.spec import (
    RESERVED_NAMES,
    FeatureSpec,
    Field,
    column_name_for,
    schema_of,
)

log = logging.getLogger(__name__)

MAX_LOGGED_HEADERS = 10

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_exports(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    extra_reason: Column | None = None,
) -> DataFrame:
    """Read and parse a CSV file or a folder of CSV files; see ``parse_data_lines``."""
    return parse_data_lines(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(path)),
        fields,
        extra_reason,
    )


def read_exports_by_name(
    spark: SparkSession,
    path: str,
    spec: FeatureSpec,
    extra_reason: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_exports``, but resolve columns by name using each file's header.

    Returns the parsed lines and a header report. The lines also include ``header_status`` and the
    record id, if the file has one. The report has one row per file with a non-standard header;
    see ``describe_headers``.
    """
    raw_df = _with_line_id(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(path))
    )
    headers_df = materialize(describe_headers(_header_lines(raw_df), spec))
    cell_count = size("names").alias("cell_count")
    layouts_df = headers_df.select("file_path", "header_status", "places", cell_count)
    parsed_df = parse_lines_by_name(
        join_small(raw_df, layouts_df, ["file_path"], "inner"), spec
    )
    lines_df = _drop_headers(
        _materialize_with_reject_reason(
            parsed_df.drop("places", "cell_count"), extra_reason
        )
    )

    report_df = headers_df.filter(col("header_status") != STANDARD).select(
        "file_path", "file_name", "header_status", "missing", "unknown", "moved"
    )
    for header in report_df.drop("file_path").take(MAX_LOGGED_HEADERS):
        log.warning("the header of %s %s: missing %s, unknown %s, moved %s", *header)
    return lines_df, report_df


def stream_exports(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw lines from new files in a folder. Pass each batch to ``parse_data_lines``."""
    return _with_file_metadata(
        file_stream_reader(spark, folder, max_files)
        .options(**_TEXT_OPTIONS)
        .text(folder)
    )


def parse_data_lines(
    raw_df: DataFrame, fields: Sequence[Field], extra_reason: Column | None = None
) -> DataFrame:
    """Parse lines by column position and materialize them, excluding headers and empty lines.

    Returns ``file_name``, ``line_text``, ``reject_reason`` and one column per field.
    ``extra_reason`` is an additional reject reason, applied to lines that parse successfully.
    Only rejected lines keep their text. Logs a warning if a header does not list the fields in
    order.
    """
    lines_df = _materialize_with_reject_reason(
        parse_lines(_with_line_id(raw_df), fields), extra_reason
    )
    names = header_names(col("line_text"), fields)
    is_standard = names.eqNullSafe(lit([field.wire_name for field in fields]))
    for header in (
        _header_lines(lines_df)
        .filter(~is_standard)
        .select("file_name")
        .take(MAX_LOGGED_HEADERS)
    ):
        log.warning(
            "%s has an unusual header, but its columns are taken by position", *header
        )
    return _drop_headers(lines_df)


def infer_spec(
    spark: SparkSession, path: str, label: str, passthrough: Sequence[str] = ()
) -> FeatureSpec:
    """Infer a spec from clean CSV files. All columns except label and passthrough are features."""
    dtypes = spark.read.csv(path, header=True, inferSchema=True).dtypes
    fields = {name: _field_for(name, dtype) for name, dtype in dtypes}
    trailing_names = [*passthrough, label]
    if list(fields)[-len(trailing_names) :] != trailing_names:
        raise ValueError(
            f"columns are read by position, so the header must end with {trailing_names}"
        )
    features = tuple(fields[name] for name in fields if name not in trailing_names)
    passthrough_fields = tuple(fields[name] for name in passthrough)
    return FeatureSpec(features, replace(fields[label], type="int"), passthrough_fields)


def write_split_files(df: DataFrame, path: str, fields: Sequence[Field]) -> None:
    """Write CSV files with headers, partitioned by ``split``, overwriting previous output."""
    renamed_df = df.select(
        *(col(field.name).alias(field.wire_name) for field in fields), "split"
    )
    overwrite_table(
        renamed_df, path, "split-csv", format="csv", partitionBy="split", header=True
    )


def read_split_files(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read the CSV files written by ``write_split_files``."""
    wire_fields = [Field(field.wire_name, field.type) for field in fields]
    df = spark.read.csv(
        path, schema=f"{schema_of(wire_fields)}, split string", header=True
    )
    return df.toDF(*(field.name for field in fields), "split")


def _field_for(header_name: str, dtype: str) -> Field:
    name = column_name_for(header_name)
    # Some reserved names would collide with the built-in fields of prediction messages.
    wire_name = name if header_name.lower() in RESERVED_NAMES else header_name
    return Field(name, "double" if dtype == "bigint" else dtype, wire_name)


def _with_line_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("line_id", monotonically_increasing_id())


def _materialize_with_reject_reason(
    parsed_df: DataFrame, extra_reason: Column | None
) -> DataFrame:
    reason = (
        col("reject_reason")
        if extra_reason is None
        else coalesce("reject_reason", extra_reason)
    )
    rejected_text = when(reason.isNotNull(), col("line_text"))
    return materialize(
        parsed_df.withColumns({"reject_reason": reason, "line_text": rejected_text})
    )


def _header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file's first block, as large files are split across tasks."""
    first_line = F.min(struct("line_id", "line_text"))
    by_file = lines_df.filter("in_first_block").groupBy("file_path", "file_name")
    return by_file.agg(
        F.min("line_id").alias("line_id"), first_line["line_text"].alias("line_text")
    )


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    data_df = join_small(
        lines_df, _header_lines(lines_df).select("line_id"), ["line_id"], "left_anti"
    )
    return data_df.filter(~col("is_blank")).drop(
        "file_path", "in_first_block", "is_blank", "line_id"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # Spark reports URI-encoded file names, where a plus sign is literal and not an encoded space.
    file_name = url_decode(F.replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        file_name.alias("file_name"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        strip_carriage_return(col("value")).alias("line_text"),
    ).withColumn("is_blank", col("line_text") == "")
