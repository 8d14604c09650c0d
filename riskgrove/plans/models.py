"""Queries that inspect the saved models or use them to score the labelled records."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskgrove.forest import inspection
from riskgrove.forest.export import export_pipeline
from riskgrove.forest.store import ModelStore
from riskgrove.forest.training import with_pipeline_probability
from riskgrove.functions.risk import risk_class, snap_to_threshold
from riskgrove.jobs.serve import preview_scores, score_table
from riskgrove.operators.survival import survival_curves
from riskgrove.plans import data_folder as data
from riskgrove.sources.scratch import materialize, scratch_path
from riskgrove.sources.tables import ensure_parallelism
from riskgrove.spec import CLINICAL

_LABEL = CLINICAL.label.name


def score_records_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score all complete records with the current model and return the output table."""
    output_path = scratch_path(spark, "scores")
    quarantine_path = scratch_path(spark, "quarantine")
    forest = data.current_forest(spark, folder)
    score_table(
        data.records(spark, folder), forest, output_path, quarantine_path, CLINICAL
    )
    return spark.read.parquet(output_path)


def scored_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ten records scored by the current model."""
    return preview_scores(
        data.records(spark, folder), data.current_forest(spark, folder), CLINICAL
    )


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each complete record's risk into a base rate and per-feature contributions."""
    complete_df = ensure_parallelism(data.complete_records(spark, folder))
    forest = data.current_forest(spark, folder)
    explanations = inspection.explain(forest, complete_df, CLINICAL.feature_names)
    return explanations.select("record_id", "base_rate", "contributions", "probability")


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all saved models on the same usable records to choose which one to serve."""
    forests = [model.forest for model in ModelStore(spark, folder).history()]
    usable_df = ensure_parallelism(data.usable_records(spark, folder))
    return inspection.compare_forests(forests, usable_df, _LABEL)


def leaf_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each leaf's prediction with its observed outcomes to find stale leaves."""
    usable_df = ensure_parallelism(data.usable_records(spark, folder))
    return inspection.build_leaf_report(
        data.current_forest(spark, folder), usable_df, _LABEL
    )


def forest_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate model quality by tree count to check whether a smaller forest is sufficient."""
    usable_df = ensure_parallelism(data.usable_records(spark, folder))
    forest = data.current_forest(spark, folder)
    return inspection.compute_size_curve(
        forest, usable_df, _LABEL, tree_counts=(1, 5, 10, 20, 50)
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute impurity-based feature importance for each saved forest."""
    store = ModelStore(spark, folder)
    return inspection.compute_impurity_importance(store.headers(), store.nodes())


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the partial dependence of risk on ejection fraction and on serum creatinine."""
    grid = {
        "ejection_fraction": (20, 30, 40, 50, 60),
        "serum_creatinine": (0.5, 1, 1.5, 2, 4),
    }
    complete_df = ensure_parallelism(data.complete_records(spark, folder))
    return inspection.compute_partial_dependence(
        data.current_forest(spark, folder), complete_df, grid
    )


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drop in the current model's AUC when each feature is permuted."""
    forest = data.current_forest(spark, folder)
    usable_df = data.usable_records(spark, folder)
    return inspection.compute_permutation_importance(
        forest, usable_df, _LABEL, ["record_id"]
    )


def export_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Export each saved model as a Spark ML pipeline, reload it and score all complete records."""
    complete_df = ensure_parallelism(data.complete_records(spark, folder))
    scored_dfs = []
    probability = snap_to_threshold(col("loaded"))
    for forest in (model.forest for model in ModelStore(spark, folder).history()):
        path = scratch_path(spark, "export")
        export_pipeline(forest, path)
        pipeline_model = PipelineModel.load(path)
        scored_df = with_pipeline_probability(
            pipeline_model, complete_df, "loaded"
        ).select(
            lit(forest.model_id).cast("bigint").alias("model_id"),
            "record_id",
            probability.alias("probability"),
            risk_class(probability).alias("predicted"),
            lit(len(pipeline_model.stages[-1].treeWeights)).alias("loaded_trees"),
        )
        # Materialize the scores per model so that no task has to deserialize every model.
        scored_dfs.append(materialize(scored_df))
    return reduce(DataFrame.unionByName, scored_dfs)


def survival_by_risk_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute survival curves for the current model's high-risk and low-risk classes."""
    follow_up_df = ensure_parallelism(
        data.usable_records(spark, folder).filter(col("follow_up_days") >= 0)
    )
    scored_df = data.current_forest(spark, folder).score(follow_up_df)
    return survival_curves(scored_df, "follow_up_days", _LABEL, by=["predicted"])
