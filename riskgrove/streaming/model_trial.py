"""A/B testing of the two latest models on the live stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskgrove.forest.model import (
    Forest,
    plan_broadcast_batches,
    finalize_broadcast_batch,
)
from riskgrove.forest.store import ModelStore
from riskgrove.functions.keys import decode_utf8
from riskgrove.operators.messages import POSITION_COLUMNS, rejected_inputs
from riskgrove.operators.ranking import evaluate
from riskgrove.operators.records import label_column
from riskgrove.operators.splitting import SEED, seeded_hash
from riskgrove.sources import files
from riskgrove.sources.tables import local_table
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.runner import Batch, RunConfig, cached
from riskgrove.streaming.scorer import decode_for_scoring

TRIAL_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_key string, arm string, model_id bigint, "
    "probability double, predicted int, actual int"
)
_ARMS_SCHEMA = "arm string, model_id bigint"


def assign_arm(seed: int) -> Column:
    """Assign arm A or B with a deterministic 50/50 split on the key's hash. Null keys get A."""
    is_arm_b = col("msg_key").isNotNull() & (
        seeded_hash(["msg_key"], f"arm:{seed}") < 0
    )
    return when(is_arm_b, "B").otherwise("A")


class ModelTrial:
    """Scores arm A with the current model and arm B with the previous model, if there is one.

    The first run records both model IDs under ``path``, and they stay fixed even if newer models
    are saved. Predictions are stored under the same path.
    """

    def __init__(self, store: ModelStore, path: str, seed: int = SEED):
        self._spark = store.spark
        self._store = store
        self._path = path
        self._seed = seed

    def start(
        self, source: Topic, quarantine_path: str, run: RunConfig, spec: FeatureSpec
    ) -> StreamingQuery:
        arms = self._arms()
        broadcast_separately = len(plan_broadcast_batches(list(arms.values()))) > 1
        arms = (
            arms
            if broadcast_separately
            else {arm: forest.pinned() for arm, forest in arms.items()}
        )

        def score_arm(inputs: DataFrame, arm: str) -> DataFrame:
            forest = arms[arm]
            scored = forest.score(inputs.filter(assign_arm(self._seed) == arm)).select(
                *POSITION_COLUMNS,
                decode_utf8("msg_key"),
                lit(arm).alias("arm"),
                lit(forest.model_id).cast("bigint").alias("model_id"),
                "probability",
                "predicted",
                label_column(spec, "actual"),
            )
            return (
                finalize_broadcast_batch(scored, [forest])
                if broadcast_separately
                else scored
            )

        def score_batch(batch: Batch) -> None:
            with cached(decode_for_scoring(batch.rows, spec)) as decoded:
                arm_dfs = [
                    score_arm(decoded.filter(col("status") == "valid"), arm)
                    for arm in arms
                ]
                scored = reduce(DataFrame.unionByName, arm_dfs)
                files.write_once(scored, f"{self._path}/predictions/{batch.name}")
                files.write_once(
                    rejected_inputs(decoded, spec), f"{quarantine_path}/{batch.name}"
                )

        return run.each_batch(
            source.read_stream(self._spark, run.checkpoint), score_batch
        )

    def predictions(self) -> DataFrame:
        return files.read_parquet_recursive(
            self._spark, f"{self._path}/predictions", TRIAL_SCHEMA
        )

    def report(self) -> DataFrame:
        """Return each arm's model ID, message count, labelled count and exact AUC so far."""
        predictions = self.predictions()
        is_labelled = col("actual").isin(0, 1)
        counts = predictions.groupBy("arm", "model_id").agg(
            count("*").alias("message_count"),
            count_if(is_labelled).alias("labelled_count"),
        )
        metrics = evaluate(predictions.filter(is_labelled), by=["arm"])
        return counts.join(
            metrics.select("arm", col("auc").alias("arm_auc")), "arm", "left"
        )

    def _arms(self) -> dict[str, Forest]:
        path = f"{self._path}/arms"
        models = {"A": self._store.current(), "B": self._store.newest(2)[0]}
        arm_model_ids = [(arm, model.forest.model_id) for arm, model in models.items()]
        files.write_once(local_table(self._spark, _ARMS_SCHEMA, arm_model_ids), path)
        saved_arms = files.read_parquet_recursive(
            self._spark, path, _ARMS_SCHEMA
        ).collect()
        return {
            arm: self._store.with_id(model_id).forest for arm, model_id in saved_arms
        }
