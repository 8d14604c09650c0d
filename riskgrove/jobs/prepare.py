"""Jobs that load, validate and split labelled records. Each job overwrites its previous output."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskgrove.operators.ordering import with_row_number
from riskgrove.operators.records import (
    is_labelled,
    label_reject_reason,
    unusable_records,
)
from riskgrove.operators.splitting import (
    HOLDOUT_FRACTION,
    SEED,
    seeded_hash,
    number_duplicates,
    split_with_sizes,
)
from riskgrove.sources.csv_files import (
    read_exports,
    read_exports_by_name,
    write_split_files,
)
from riskgrove.sources.files import check_paths_disjoint, overwrite_table
from riskgrove.sources.scratch import materialize, scratch_scope
from riskgrove.spec import FeatureSpec

log = logging.getLogger(__name__)


def load_exports(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    quarantine_path: str,
    spec: FeatureSpec,
) -> dict[str, int]:
    """Load CSV exports into a typed Parquet table and return line counts by outcome."""
    check_paths_disjoint(spark, source_path, output_path, quarantine_path)
    with scratch_scope(spark):
        lines = read_exports(spark, source_path, spec.fields)
        accepted = filter_accepted_lines(lines, quarantine_path, "load-csv")
        overwrite_table(
            accepted.select("file_name", *spec.field_names), output_path, "load-csv"
        )
        return count_outcomes(lines)


def load_exports_by_name(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    quarantine_path: str,
    report_path: str,
    spec: FeatureSpec,
) -> dict[str, int]:
    """Like ``load_exports``, but map columns by name and report the headers to ``report_path``."""
    check_paths_disjoint(spark, source_path, output_path, quarantine_path, report_path)
    job_name = "load-csv-by-name"
    metadata_cols = [spec.id_column, "header_status"]
    with scratch_scope(spark):
        lines, headers = read_exports_by_name(spark, source_path, spec)
        overwrite_table(headers, report_path, f"{job_name} (headers)")
        accepted = filter_accepted_lines(
            lines, quarantine_path, job_name, *metadata_cols
        )
        overwrite_table(
            accepted.select("file_name", *metadata_cols, *spec.field_names),
            output_path,
            job_name,
        )
        return count_outcomes(lines)


def records_from_exports(
    spark: SparkSession,
    source_path: str,
    spec: FeatureSpec,
    quarantine_path: str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Return the well-formed lines of CSV exports with zero-based ids, ready for publishing.

    The ids depend only on the row values, not on file or line order.
    """
    check_paths_disjoint(spark, source_path, quarantine_path)
    lines = read_export_lines(spark, source_path, spec, by_name)
    count_outcomes(lines)
    accepted = filter_accepted_lines(lines, quarantine_path, "numbering lines")
    df = number_duplicates(accepted.select(*spec.field_names))
    df = materialize(df.select(seeded_hash(df.columns, "id").alias("_draw"), "*"))
    numbered = with_row_number(df, "_number", df.columns)
    return materialize(
        numbered.select((col("_number") - 1).alias(spec.id_column), *spec.field_names)
    )


def split_exports(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    quarantine_path: str,
    spec: FeatureSpec,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    by_name: bool = False,
) -> dict[str, int]:
    """Split CSV exports into train and holdout CSV directories, stratified by label."""
    check_paths_disjoint(spark, source_path, output_path, quarantine_path)
    with scratch_scope(spark):
        lines = read_export_lines(
            spark, source_path, spec, by_name, label_reject_reason(spec)
        )
        labelled = filter_accepted_lines(lines, quarantine_path, "split-csv")
        df = materialize(number_duplicates(labelled.select(*spec.field_names)))
        df, sizes = split_with_sizes(
            df, spec.label.name, df.columns, holdout_fraction, seed
        )
        write_split_files(df, output_path, spec.fields)
        return _report_split_sizes(sizes)


def split_table(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    spec: FeatureSpec,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> dict[str, int]:
    """Write labelled records as Parquet partitioned by split, and quarantine unlabelled ones."""
    check_paths_disjoint(records.sparkSession, output_path, quarantine_path)
    unlabelled = records.filter(~is_labelled(spec)).withColumn(
        "reason", label_reject_reason(spec)
    )
    overwrite_table(unlabelled, quarantine_path, "split-table (unlabelled records)")
    labelled = records.filter(is_labelled(spec))
    df, sizes = split_with_sizes(
        labelled, spec.label.name, [spec.id_column], holdout_fraction, seed
    )
    overwrite_table(df, output_path, "split-table", partitionBy="split")
    return _report_split_sizes(sizes)


def quarantine_unusable(
    records: DataFrame, quarantine_path: str, spec: FeatureSpec
) -> None:
    """Quarantine the records excluded from training, with their values and reject reason."""
    overwrite_table(unusable_records(records, spec), quarantine_path, "check-table")


def read_export_lines(
    spark: SparkSession,
    source_path: str,
    spec: FeatureSpec,
    by_name: bool,
    reject_reason: Column | None = None,
) -> DataFrame:
    """Read the data lines of CSV exports, mapping columns by header name or by position."""
    if by_name:
        return read_exports_by_name(spark, source_path, spec, reject_reason)[0]
    return read_exports(spark, source_path, spec.fields, reject_reason)


def filter_accepted_lines(
    lines: DataFrame, quarantine_path: str | None, job_name: str, *extra_cols: str
) -> DataFrame:
    """Return the lines without a ``reject_reason``, quarantining the rest if a path is given."""
    reason = col("reject_reason")
    if quarantine_path:
        rejected = lines.filter(reason.isNotNull())
        rejected = rejected.select(
            "file_name", "line_text", reason.alias("reason"), *extra_cols
        )
        overwrite_table(rejected, quarantine_path, f"{job_name} (refused lines)")
    return lines.filter(reason.isNull())


def count_outcomes(lines: DataFrame) -> dict[str, int]:
    counts = dict(
        lines.groupBy(coalesce("reject_reason", lit("accepted"))).count().collect()
    )
    log.info("data lines by outcome: %s", counts)
    return counts


def _report_split_sizes(sizes: dict[str, int]) -> dict[str, int]:
    counts = sizes | {"total": sum(sizes.values())}
    log.info(
        "split %(total)d rows into %(train)d to train on and %(holdout)d to hold out",
        counts,
    )
    return counts
