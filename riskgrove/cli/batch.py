"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from riskgrove.cli.arguments import (
    FOREST_ARGS,
    INPUTS_ARG,
    MODEL_ARG,
    OUTPUT_ARG,
    PREDICTIONS_ARG,
    QUARANTINE_ARG,
    SEED_ARG,
    CommandRegistry,
    argument,
    load_current_model,
    build_forest_settings,
)
from riskgrove.forest.export import export_pipeline
from riskgrove.forest.store import ModelStore
from riskgrove.jobs import prepare, serve, train
from riskgrove.jobs.end_to_end import run_end_to_end
from riskgrove.operators.records import cast_to_spec
from riskgrove.operators.splitting import HOLDOUT_FRACTION
from riskgrove.plans import named_queries
from riskgrove.sources import csv_files, files
from riskgrove.sources.topics import open_topic

commands = CommandRegistry()

_CSV_SOURCE_ARG = argument("source", "a headed CSV file or a folder of them")
_BY_NAME_ARG = argument(
    "--by-name", "match CSV columns by header name", action="store_true"
)
_RECORDS_ARGS = (
    argument("source", "Parquet table of records with unique ids"),
    argument(
        "--csv", "the source is CSV without ids; number its lines", action="store_true"
    ),
    argument(
        "--bad-lines", "folder for malformed CSV lines, if not beside the other outputs"
    ),
    _BY_NAME_ARG,
)
_HOLDOUT_SHARE_ARG = argument(
    "--holdout-share", "share to hold out", type=float, default=HOLDOUT_FRACTION
)
_NO_USABLE_ROWS_MESSAGE = "there were no usable rows, so no model was saved"


def _load_records(spark: SparkSession, options: Namespace) -> DataFrame:
    paths = [vars(options).get(name) for name in ("quarantine", "output", "model")]
    files.check_paths_disjoint(spark, options.source, *paths)
    if not options.csv:
        return cast_to_spec(spark.read.parquet(options.source), options.spec)
    base_path = next(filter(None, [*paths, vars(options).get("folder")]), None)
    bad_lines_path = options.bad_lines or (
        base_path and f"{base_path.rstrip('/')}-bad-lines"
    )
    return prepare.records_from_exports(
        spark, options.source, options.spec, bad_lines_path, options.by_name
    )


@commands.add(
    *_RECORDS_ARGS,
    argument("folder", "folder for the splits, the model, the topics and the progress"),
    argument(
        "--inputs", "input topic to use instead of one in the folder", type=open_topic
    ),
    argument("--predictions", "prediction topic to use likewise", type=open_topic),
    _HOLDOUT_SHARE_ARG,
    *FOREST_ARGS,
)
def run_all(spark: SparkSession, options: Namespace) -> None:
    """Split the data, train and save a model, then publish the holdout and score it as a stream."""
    result_df = run_end_to_end(
        _load_records(spark, options),
        options.folder,
        options.spec,
        build_forest_settings(options),
        options.holdout_share,
        options.inputs,
        options.predictions,
    )
    group_columns = ["split", "label", "predicted"]
    result_df.groupBy(group_columns).count().orderBy(group_columns).show()


@commands.add(
    _CSV_SOURCE_ARG,
    argument("label", "the column to predict"),
    argument(
        "--passthrough",
        "columns to carry along but not learn from",
        nargs="*",
        default=[],
    ),
)
def infer_spec(spark: SparkSession, options: Namespace) -> None:
    """Infer a feature spec from clean CSV files and print it as JSON for use with --spec."""
    print(
        csv_files.infer_spec(
            spark, options.source, options.label, options.passthrough
        ).to_json()
    )


@commands.add(_CSV_SOURCE_ARG, OUTPUT_ARG, QUARANTINE_ARG)
def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into a typed Parquet table."""
    prepare.load_exports(
        spark, options.source, options.output, options.quarantine, options.spec
    )


@commands.add(
    _CSV_SOURCE_ARG,
    OUTPUT_ARG,
    QUARANTINE_ARG,
    argument("report", "folder for the unusual headers"),
)
def load_csv_by_name(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports with varying column order or count, matching columns by header name."""
    paths = (options.source, options.output, options.quarantine, options.report)
    prepare.load_exports_by_name(spark, *paths, options.spec)


@commands.add(
    _CSV_SOURCE_ARG,
    OUTPUT_ARG,
    QUARANTINE_ARG,
    _BY_NAME_ARG,
    _HOLDOUT_SHARE_ARG,
    SEED_ARG,
)
def split_csv(spark: SparkSession, options: Namespace) -> None:
    """Split CSV exports into train and holdout CSV folders, stratified by label."""
    paths = (options.source, options.output, options.quarantine)
    settings = (options.holdout_share, options.seed, options.by_name)
    prepare.split_exports(spark, *paths, options.spec, *settings)


@commands.add(*_RECORDS_ARGS, OUTPUT_ARG, QUARANTINE_ARG, _HOLDOUT_SHARE_ARG, SEED_ARG)
def split_table(spark: SparkSession, options: Namespace) -> None:
    """Split records into train and holdout Parquet folders, stratified by label."""
    records_df = _load_records(spark, options)
    paths = (options.output, options.quarantine)
    prepare.split_table(
        records_df, *paths, options.spec, options.holdout_share, options.seed
    )


@commands.add(*_RECORDS_ARGS, QUARANTINE_ARG)
def check_table(spark: SparkSession, options: Namespace) -> None:
    """Quarantine records that are invalid for training, with their rejection reasons."""
    prepare.quarantine_unusable(
        _load_records(spark, options), options.quarantine, options.spec
    )


@commands.add(_CSV_SOURCE_ARG, MODEL_ARG, _BY_NAME_ARG, *FOREST_ARGS)
def train_csv(spark: SparkSession, options: Namespace) -> None:
    """Train on CSV exports, report the training AUC and replace the saved model."""
    store = ModelStore(spark, options.model)
    settings = build_forest_settings(options)
    train_args = (options.source, store, options.spec, settings, options.by_name)
    if not train.train_from_exports(spark, *train_args).model_id:
        raise SystemExit(_NO_USABLE_ROWS_MESSAGE)


@commands.add(*_RECORDS_ARGS, MODEL_ARG, *FOREST_ARGS)
def train_table(spark: SparkSession, options: Namespace) -> None:
    """Train on all valid records and replace the saved model."""
    store = ModelStore(spark, options.model)
    settings = build_forest_settings(options)
    if not train.train_from_table(
        _load_records(spark, options), store, options.spec, settings
    ):
        raise SystemExit(_NO_USABLE_ROWS_MESSAGE)


@commands.add(INPUTS_ARG, MODEL_ARG, _HOLDOUT_SHARE_ARG, *FOREST_ARGS)
def train_topic(spark: SparkSession, options: Namespace) -> None:
    """Train on older labelled messages, evaluate on the newest and add the model to the store."""
    messages_df = open_topic(options.inputs).read(spark)
    store = ModelStore(spark, options.model)
    settings = build_forest_settings(options)
    fraction = options.holdout_share
    if not train.train_from_messages(
        messages_df, store, options.spec, settings, fraction
    ).model_id:
        raise SystemExit(_NO_USABLE_ROWS_MESSAGE)


@commands.add(
    *_RECORDS_ARGS,
    MODEL_ARG,
    argument(
        "--trees", "numbers of trees to try", type=int, nargs="+", default=[20, 100]
    ),
    argument("--depths", "depths to try", type=int, nargs="+", default=[5, 10]),
    SEED_ARG,
)
def tune(spark: SparkSession, options: Namespace) -> None:
    """Grid-search tree count and depth on a holdout set and add the best model to the store."""
    records_df = _load_records(spark, options)
    store = ModelStore(spark, options.model)
    param_grid = (options.trees, options.depths)
    train.tune_and_save(
        records_df, store, options.spec, *param_grid, options.seed
    ).show()


@commands.add(argument("source", "folder of a saved MLlib PipelineModel"), MODEL_ARG)
def import_model(spark: SparkSession, options: Namespace) -> None:
    """Import a saved MLlib random forest into the model store."""
    train.import_pipeline(
        options.source, ModelStore(spark, options.model), options.spec
    )


@commands.add(
    MODEL_ARG,
    OUTPUT_ARG,
    argument("--id", "a model other than the current one", type=int),
)
def export_model(spark: SparkSession, options: Namespace) -> None:
    """Export a saved model as an MLlib PipelineModel, which plain Spark can load."""
    store = ModelStore(spark, options.model)
    saved_model = store.current() if options.id is None else store.with_id(options.id)
    export_pipeline(saved_model.forest, options.output)


@commands.add(MODEL_ARG, *_RECORDS_ARGS, OUTPUT_ARG, QUARANTINE_ARG)
def score_table(spark: SparkSession, options: Namespace) -> None:
    """Score all complete records with the current model."""
    forest, options.spec = load_current_model(spark, options)
    records_df = _load_records(spark, options)
    paths = (options.output, options.quarantine)
    serve.score_table(
        records_df, forest, *paths, options.spec, keep_features=options.csv
    )


@commands.add(*_RECORDS_ARGS, INPUTS_ARG)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish every record to the input topic as a keyed JSON message."""
    serve.publish_table(
        _load_records(spark, options), open_topic(options.inputs), options.spec
    )


@commands.add(
    MODEL_ARG,
    INPUTS_ARG,
    PREDICTIONS_ARG,
    argument("--to", "another topic to publish to"),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Score valid inputs that have no prediction and publish the results."""
    forest, spec = load_current_model(spark, options)
    addresses = (options.inputs, options.predictions, options.to or options.predictions)
    serve.backfill(spark, forest, *map(open_topic, addresses), spec)


@commands.add(
    argument(
        "name", "one of: %(choices)s", choices=sorted(named_queries()), metavar="name"
    ),
    argument("folder", "the data folder"),
    argument(
        "--output",
        "new Parquet folder for the whole result, instead of showing its start",
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data folder."""
    result_df = named_queries()[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(120, truncate=80)
