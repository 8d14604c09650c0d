"""Model storage in a directory containing the ``saved_models`` and ``forest_nodes`` tables.

The *current* model is the most recently saved one, with ties broken by the highest id.

A save writes the nodes under a new id, then commits the model by writing its header, so a failed
save leaves the serving model intact. Replaced models are no longer listed or served. Their files
are deleted only if this run wrote them; files from earlier runs are left for their owner to delete.
"""

from __future__ import annotations

import time
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from riskgrove.forest.model import Forest
from riskgrove.sources import files
from riskgrove.sources.tables import SCHEMAS, table_path
from riskgrove.spec import FeatureSpec

# Directories written by this run, keyed by store path.
_own_folders: dict[str, list[str]] = defaultdict(list)


@dataclass(frozen=True)
class SavedModel:
    """A forest with its save time (epoch microseconds) and optional feature spec."""

    forest: Forest
    saved_at: int
    spec: FeatureSpec | None


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    path: str

    def headers(self) -> DataFrame:
        replacements_df = self._table("saved_models").filter("replaces_earlier")
        cutoff = replacements_df.agg(F.max("saved_at")).scalar()
        return self._table("saved_models").filter(
            col("saved_at") >= coalesce(cutoff, "saved_at")
        )

    def nodes(self) -> DataFrame:
        return self._table("forest_nodes").join(self.headers(), "model_id", "left_semi")

    def is_empty(self) -> bool:
        return not files.exists(self.spark, table_path(self.path, "saved_models"))

    def history(self) -> list[SavedModel]:
        """Return all models, oldest first. Nodes are loaded lazily."""
        return self._open_all(self.headers())

    def newest(self, count: int) -> list[SavedModel]:
        """Return the latest ``count`` models, oldest first."""
        return self._open_all(_get_latest_headers(self.headers(), count))

    def in_force_between(self, start_us: int, end_us: int) -> list[SavedModel]:
        """Return models current at any point in an epoch microsecond range, oldest first."""
        headers_df = self.headers()
        saved_at = unix_micros("saved_at")
        initial_df = _get_latest_headers(headers_df.filter(saved_at <= start_us), 1)
        return self._open_all(
            initial_df.union(headers_df.filter(saved_at.between(start_us + 1, end_us)))
        )

    def current(self) -> SavedModel:
        models = self._latest()
        if not models:
            raise FileNotFoundError(f"no model is saved in {self.path}")
        return models[0]

    def with_id(self, model_id: int) -> SavedModel:
        """Load a model by id, even if it has been replaced, for jobs pinned to that model."""
        models = self._open_all(
            self._table("saved_models").filter(col("model_id") == model_id)
        )
        if not models:
            raise FileNotFoundError(f"no model {model_id} is saved in {self.path}")
        return models[0]

    def replace(self, forest: Forest, spec: FeatureSpec) -> int:
        """Save a model that replaces all earlier ones and return its id."""
        return self._save(forest, spec, replaces_earlier=True)

    def add(self, forest: Forest, spec: FeatureSpec) -> int:
        """Save a model, keeping the earlier ones, and return its id."""
        return self._save(forest, spec, replaces_earlier=False)

    def _save(self, forest: Forest, spec: FeatureSpec, replaces_earlier: bool) -> int:
        saved_at = time.time_ns() // 1000
        # Guard against clock skew: this model must sort after every previously saved model.
        for latest in [] if self.is_empty() else self._latest():
            saved_at = max(saved_at, latest.saved_at + 1)
        model_id = saved_at
        header_path, nodes_path = (
            f"{table_path(self.path, name)}/model-{model_id}"
            for name in ("saved_models", "forest_nodes")
        )
        forest.nodes.select(lit(model_id).alias("model_id"), "*").write.parquet(
            nodes_path
        )
        header_df = self.spark.range(0, 1, 1, 1).select(
            lit(model_id).alias("model_id"),
            timestamp_micros(lit(saved_at)).alias("saved_at"),
            lit(forest.num_trees).alias("num_trees"),
            lit(forest.max_depth).alias("max_depth"),
            lit(list(forest.feature_names)).alias("feature_names"),
            lit(spec.to_json()).alias("feature_spec"),
            lit(replaces_earlier).alias("replaces_earlier"),
        )
        header_df.write.parquet(header_path)

        written_paths = _own_folders[self.path]
        while replaces_earlier and written_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, written_paths.pop(0)
            )
            file_system.delete(hadoop_path, True)
        written_paths += [header_path, nodes_path]
        return model_id

    def _latest(self) -> list[SavedModel]:
        return self._open_all(_get_latest_headers(self._table("saved_models"), 1))

    def _table(self, name: str) -> DataFrame:
        return files.read_parquet_recursive(
            self.spark, table_path(self.path, name), SCHEMAS[name]
        )

    def _open_all(self, headers_df: DataFrame) -> list[SavedModel]:
        headers = headers_df.withColumn("saved_at", unix_micros("saved_at")).collect()
        sorted_headers = sorted(
            headers, key=lambda header: (header.saved_at, header.model_id)
        )
        nodes_df = self._table("forest_nodes")
        return [self._open(header, nodes_df) for header in sorted_headers]

    @staticmethod
    def _open(header: Row, nodes_df: DataFrame) -> SavedModel:
        model_nodes_df = nodes_df.filter(col("model_id") == header.model_id).drop(
            "model_id"
        )
        forest = Forest(
            header.feature_names,
            header.num_trees,
            header.max_depth,
            model_nodes_df,
            header.model_id,
        )
        spec = (
            FeatureSpec.from_json(header.feature_spec) if header.feature_spec else None
        )
        return SavedModel(forest, header.saved_at, spec)


def _get_latest_headers(headers_df: DataFrame, count: int) -> DataFrame:
    return headers_df.orderBy(desc("saved_at"), desc("model_id")).limit(count)
