"""End-to-end job: split, train, save, publish the holdout and score it as a stream."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, lit, struct, to_json, xxhash64

from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import ForestSettings
from riskgrove.functions.keys import decode_utf8, parse_record_id
from riskgrove.jobs.prepare import split_table
from riskgrove.jobs.serve import publish_table
from riskgrove.jobs.train import train_from_table
from riskgrove.operators.messages import scored_results
from riskgrove.operators.offsets import unread_messages
from riskgrove.operators.records import is_complete, label_column
from riskgrove.operators.splitting import HOLDOUT, HOLDOUT_FRACTION, TRAIN
from riskgrove.sources import files
from riskgrove.sources.topics import FolderTopic, Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.runner import RunConfig, await_termination
from riskgrove.streaming.scorer import ScorerOutputs, start_scorer


def run_end_to_end(
    df: DataFrame,
    work_dir: str,
    spec: FeatureSpec,
    settings: ForestSettings = ForestSettings(),
    holdout_fraction: float = HOLDOUT_FRACTION,
    input_topic: Topic | None = None,
    prediction_topic: Topic | None = None,
) -> DataFrame:
    """Run the pipeline and return every split record with its published prediction, if any.

    Steps exchange data through ``work_dir`` and the two topics, which default to subdirectories of
    it. A call with the same records and settings as the previous one is an idempotent retry that
    skips completed steps. Any other call starts a new run, which retrains, publishes its holdout
    and returns only the predictions of its own model.
    """
    spark = df.sparkSession
    input_topic = input_topic or FolderTopic(f"{work_dir}/inputs")
    prediction_topic = prediction_topic or FolderTopic(f"{work_dir}/predictions")
    store = ModelStore(spark, f"{work_dir}/model")

    run_name = _resolve_run_name(
        df, f"{work_dir}/runs", spec, settings, holdout_fraction
    )
    # The run's starting prediction offsets are persisted only after its split and model are saved.
    offsets_path = f"{work_dir}/runs/{run_name}/first-offsets"
    is_trained = files.is_complete(spark, offsets_path)
    if not is_trained:
        split_table(
            df,
            f"{work_dir}/splits",
            f"{work_dir}/unlabelled",
            spec,
            holdout_fraction,
            settings.seed,
        )
    schema = df.withColumn("split", lit(TRAIN)).schema
    splits_df = spark.read.schema(schema).parquet(f"{work_dir}/splits")
    train_df, holdout_df = (
        splits_df.filter(col("split") == split) for split in (TRAIN, HOLDOUT)
    )

    start_offsets_df = prediction_topic.end_offsets(spark)
    if is_trained or train_from_table(train_df, store, spec, settings):
        files.write_once(start_offsets_df, offsets_path)
        start_offsets_df = spark.read.schema(start_offsets_df.schema).parquet(
            offsets_path
        )
        publish_table(holdout_df, input_topic, spec, delivery=f"holdout-{run_name}")
        outputs = ScorerOutputs(prediction_topic, f"{work_dir}/quarantine")
        run_config = RunConfig(f"{work_dir}/checkpoint")
        await_termination(
            start_scorer(
                spark, store.current().forest, input_topic, outputs, run_config, spec
            )
        )
    elif not holdout_df.filter(is_complete(spec)).isEmpty():
        raise ValueError("there are records to score but no usable ones to learn from")

    # Include the features in the join key, as an interrupted run may have left stale inputs.
    score_cols = ["probability", "predicted"]
    join_keys = [spec.id_column, *spec.feature_names]
    messages_df = unread_messages(prediction_topic.read(spark), start_offsets_df)
    predictions_df = scored_results(
        messages_df, spec, [*score_cols, *spec.feature_names]
    ).select(
        parse_record_id(col("msg_key"), spec.key_prefix).alias(spec.id_column),
        *spec.feature_names,
        decode_utf8("msg_key"),
        *score_cols,
    )
    return (
        holdout_df.join(predictions_df.distinct(), join_keys, "left")
        .unionByName(train_df, allowMissingColumns=True)
        .select(spec.id_column, label_column(spec), "split", "msg_key", *score_cols)
    )


def _resolve_run_name(
    df: DataFrame, runs_dir: str, spec: FeatureSpec, *settings: object
) -> str:
    """Return the last run's name if its records and settings match; otherwise create a new run."""
    checksum = bit_xor(xxhash64(to_json(struct(spec.id_column, *spec.field_names))))
    run_signature = repr((tuple(df.agg(count("*"), checksum).first()), spec, settings))
    digest = hashlib.sha256(run_signature.encode()).hexdigest()[:16]
    previous_runs = files.list_names(df.sparkSession, runs_dir)
    if previous_runs and previous_runs[-1].endswith(digest):
        return previous_runs[-1]
    run_name = f"{len(previous_runs):06d}-{digest}"
    files.make_folder(df.sparkSession, f"{runs_dir}/{run_name}")
    return run_name
