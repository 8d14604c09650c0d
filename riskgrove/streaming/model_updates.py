"""Stream scoring with model rollover and automatic retraining."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from riskgrove.forest.model import (
    Forest,
    plan_broadcast_batches,
    finalize_broadcast_batch,
)
from riskgrove.forest.store import ModelStore, SavedModel
from riskgrove.forest.training import ForestSettings, TrainingSet, fit_forest
from riskgrove.functions.keys import decode_utf8
from riskgrove.operators.messages import POSITION_COLUMNS, TIME_ORDER, valid_inputs
from riskgrove.operators.ranking import auc_interval, compute_auc
from riskgrove.operators.records import is_usable, label_column
from riskgrove.operators.splitting import HOLDOUT, TRAIN, chronological_split
from riskgrove.sources import files
from riskgrove.sources.tables import local_table, ensure_parallelism
from riskgrove.sources.topics import Topic
from riskgrove.spec import FeatureSpec
from riskgrove.streaming.runner import Batch, RunConfig, cached
from riskgrove.streaming.scorer import ScorerOutputs, decode_for_scoring, write_outcomes

log = logging.getLogger(__name__)

ROLLOVER_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_key string, model_id bigint, "
    "probability double, predicted int"
)
DECISION_SCHEMA = (
    "stream_id string, batch_no bigint, model_id bigint, first_batch_no bigint, "
    "labelled_count bigint, positives bigint, auc double, best_auc double, action string, "
    "serving_holdout_auc double, new_holdout_auc double, new_model_id bigint"
)


def start_rollover_scorer(
    store: ModelStore, source: Topic, path: str, run: RunConfig, spec: FeatureSpec
) -> StreamingQuery:
    """Score every valid input with the model that was active at its event time.

    Each batch looks up the models for its time range, so new models take effect without a restart.
    Models stay loaded while batches need them, unless they are too large to broadcast together
    and must be broadcast in sequence. Inputs that predate the first model get null predictions.
    """
    loaded_models: dict[int, Forest] = {}
    columns = [
        *POSITION_COLUMNS,
        decode_utf8("msg_key"),
        "model_id",
        "probability",
        "predicted",
    ]

    def score_batch(batch: Batch) -> None:
        with cached(valid_inputs(ensure_parallelism(batch.rows), spec)) as valid_df:
            sent_at = unix_micros("sent_at")
            min_sent_at, max_sent_at = valid_df.agg(
                F.min(sent_at), F.max(sent_at)
            ).first()
            history = (
                []
                if min_sent_at is None
                else store.in_force_between(min_sent_at, max_sent_at)
            )
            inputs = valid_df.withColumn("model_id", _active_model_id(history))
            required_ids = {
                row.model_id for row in inputs.select("model_id").distinct().collect()
            }
            for model_id in loaded_models.keys() - required_ids:
                loaded_models.pop(model_id).release()
            for forest in (
                model.forest
                for model in history
                if model.forest.model_id in required_ids
            ):
                loaded_models.setdefault(forest.model_id, forest)

            unscored = inputs.filter(col("model_id").isNull()).withColumns(
                {
                    "probability": lit(None).cast("double"),
                    "predicted": lit(None).cast("int"),
                }
            )
            output_dfs = [unscored.select(columns)]
            broadcast_batches = plan_broadcast_batches(list(loaded_models.values()))
            for forests in broadcast_batches:
                scored_dfs = (
                    f.score(inputs.filter(col("model_id") == f.model_id))
                    for f in forests
                )
                scored = reduce(DataFrame.unionByName, scored_dfs).select(columns)
                output_dfs.append(
                    finalize_broadcast_batch(scored, forests)
                    if len(broadcast_batches) > 1
                    else scored
                )
            files.write_once(
                reduce(DataFrame.unionByName, output_dfs), f"{path}/{batch.name}"
            )

    return run.each_batch(source.read_stream(store.spark, run.checkpoint), score_batch)


def _active_model_id(history: Sequence[SavedModel]) -> Column:
    model_id = when(lit(False), None)
    for model in reversed(history):
        model_id = model_id.when(
            unix_micros("sent_at") >= model.saved_at, model.forest.model_id
        )
    return model_id.cast("bigint")


@dataclass(frozen=True)
class RetrainPolicy:
    """Thresholds for detecting model degradation and settings for retraining.

    The serving model is evaluated once ``min_labels`` labels have arrived since the last
    evaluation. It has degraded if its AUC on them is below ``min_auc`` or more than ``max_drop``
    below its best so far. This must hold for the entire 95% confidence interval, so small-batch
    noise does not trigger retraining. Retraining uses the last ``history_batches`` batches.
    """

    min_auc: float = 0.8
    max_drop: float = 0.02
    min_labels: int = 500
    history_batches: int = 50
    settings: ForestSettings = ForestSettings()


@dataclass
class _Decision:
    """One row of ``DECISION_SCHEMA``, covering the labels received from ``first_batch_no`` on."""

    stream_id: str
    batch_no: int
    model_id: int
    first_batch_no: int
    labelled_count: int
    positives: int
    auc: float | None = None
    best_auc: float | None = None
    action: str = "wait"
    serving_holdout_auc: float | None = None
    new_holdout_auc: float | None = None
    new_model_id: int | None = None


class RetrainingScorer:
    """A scorer that monitors its model's AUC and retrains when it degrades.

    A candidate is fitted on the older labelled messages and compared with the serving model on a
    holdout of the latest 30%. It is saved to the store and promoted only if its AUC is higher. The
    labelled messages and one decision per batch (``wait``, ``keep``, ``retrain_rejected`` or
    ``swap``) are stored under ``path``, which is all the state needed to restart. Each batch reads
    only the previous decision, and messages are scored only on arrival or during retraining.
    """

    def __init__(
        self,
        store: ModelStore,
        outputs: ScorerOutputs,
        path: str,
        spec: FeatureSpec,
        policy: RetrainPolicy = RetrainPolicy(),
    ):
        self._spark = store.spark
        self._store = store
        self._outputs = outputs
        self._labelled_path = f"{path}/labelled"
        self._decisions_path = f"{path}/decisions"
        self._spec = spec
        self._policy = policy
        self._forest = store.current().forest.pinned()

    def start(self, source: Topic, run: RunConfig) -> StreamingQuery:
        return run.each_batch(
            source.read_stream(self._spark, run.checkpoint), self._handle
        )

    def decisions(self) -> DataFrame:
        return files.read_parquet_recursive(
            self._spark, self._decisions_path, DECISION_SCHEMA
        )

    def _handle(self, batch: Batch) -> None:
        decision_path = f"{self._decisions_path}/{batch.name}"
        if files.is_complete(self._spark, decision_path):
            return
        spec = self._spec
        with cached(decode_for_scoring(batch.rows, spec)) as decoded:
            write_outcomes(decoded, batch.name, self._forest, self._outputs, spec)
            labelled = self._forest.with_probability(
                decoded.filter(is_usable(spec))
            ).select(
                *TIME_ORDER,
                *spec.feature_names,
                label_column(spec, "actual"),
                "probability",
            )
            files.write_once(labelled, f"{self._labelled_path}/{batch.name}")
        decision = self._decide(batch)
        log.info("model check: %s", decision)
        decision_df = local_table(self._spark, DECISION_SCHEMA, [astuple(decision)])
        files.write_once(decision_df, decision_path)

    def _decide(self, batch: Batch) -> _Decision:
        policy = self._policy
        model_id = self._forest.model_id
        positives = count_if(col("actual") == 1)
        counts = self._labelled(batch, 1).agg(count("*"), positives).first()
        decision = _Decision(
            batch.stream_id, batch.number, model_id, batch.number, *counts
        )
        previous_path = f"{self._decisions_path}/{batch.name_of(batch.number - 1)}"
        previous = files.read_parquet_recursive(
            self._spark, previous_path, DECISION_SCHEMA
        ).first()
        # Retraining resets the best AUC; otherwise permanent population drift would retrain forever.
        if (
            previous
            and previous.model_id == model_id
            and previous.action in ("wait", "keep")
        ):
            decision.best_auc = previous.best_auc
            if previous.action == "wait":
                decision.first_batch_no = previous.first_batch_no
                decision.labelled_count += previous.labelled_count
                decision.positives += previous.positives
        has_both_classes = 0 < decision.positives < decision.labelled_count
        if decision.labelled_count < policy.min_labels or not has_both_classes:
            return decision

        num_batches = batch.number - decision.first_batch_no + 1
        _, decision.auc, _, _, upper_bound = auc_interval(
            self._labelled(batch, num_batches)
        ).first()
        decision.action, decision.best_auc = "keep", max(
            decision.auc, decision.best_auc or 0.0
        )
        if upper_bound < max(policy.min_auc, decision.best_auc - policy.max_drop):
            self._retrain(
                self._labelled(batch, max(num_batches, policy.history_batches)),
                decision,
            )
        return decision

    def _retrain(self, labelled: DataFrame, decision: _Decision) -> None:
        split_df = chronological_split(labelled, TIME_ORDER)
        train, holdout = (
            split_df.filter(col("split") == split) for split in (TRAIN, HOLDOUT)
        )
        training_set = TrainingSet(
            train, self._spec.feature_names, "actual", POSITION_COLUMNS
        )
        candidate = fit_forest(training_set, self._policy.settings)
        serving_auc, new_auc = (
            compute_auc(f.with_probability(holdout)) for f in (self._forest, candidate)
        )
        decision.serving_holdout_auc, decision.new_holdout_auc = serving_auc, new_auc
        decision.action = "retrain_rejected"
        if new_auc is not None and new_auc > serving_auc:
            decision.action, decision.new_model_id = "swap", self._store.add(
                candidate, self._spec
            )
            self._forest = self._store.current().forest

    def _labelled(self, batch: Batch, num_batches: int) -> DataFrame:
        """Read the labelled messages from the last ``num_batches`` batches, including this one."""
        batch_numbers = range(max(0, batch.number - num_batches + 1), batch.number + 1)
        return self._spark.read.parquet(
            *(
                f"{self._labelled_path}/{batch.name_of(batch_no)}"
                for batch_no in batch_numbers
            )
        )
