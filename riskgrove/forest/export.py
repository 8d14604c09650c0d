"""Export a forest to a model directory that plain Spark can load with ``PipelineModel.load``."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, lit, row_number, struct, when

from riskgrove.forest.model import Forest
from riskgrove.functions.risk import gini_gain
from riskgrove.sources import files
from riskgrove.sources.scratch import materialize, scratch_path, scratch_scope

_MLLIB = "org.apache.spark.ml.classification"


def export_pipeline(forest: Forest, path: str) -> None:
    """Save a ``VectorAssembler`` and the forest as a pipeline, overwriting any previous export."""
    spark = forest.nodes.sparkSession
    assembler = VectorAssembler(
        inputCols=list(forest.feature_names), outputCol="features", handleInvalid="skip"
    )
    pipeline = PipelineModel([assembler, _to_mllib_model(forest)])
    with files.replacing(spark, path, "export-model"):
        pipeline.write().overwrite().save(path)


def _to_mllib_model(forest: Forest) -> RandomForestClassificationModel:
    """Convert via MLlib's on-disk format, the only way MLlib accepts prebuilt trees."""
    spark = forest.nodes.sparkSession

    def build_metadata(class_name: str, params: dict, **dimensions: int) -> str:
        header = {
            "class": f"{_MLLIB}.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        param_fields = {"uid": class_name, "paramMap": params, "defaultParamMap": {}}
        return json.dumps(header | param_fields | dimensions)

    num_trees = forest.num_trees
    num_features = len(forest.feature_names)
    dimensions = {"numTrees": num_trees, "numFeatures": num_features, "numClasses": 2}
    params = {
        "numTrees": num_trees,
        "maxDepth": min(forest.max_depth, 30),
        "impurity": "gini",
    }
    tree_metadata_df = spark.range(0, forest.num_trees, 1, 1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTreeClassificationModel", {})).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    with scratch_scope(spark):
        path = scratch_path(spark, "forest")
        metadata_json = build_metadata(
            "RandomForestClassificationModel", params, **dimensions
        )
        files.write_text_file(spark, f"{path}/metadata/part-00000", metadata_json)
        tree_metadata_df.write.parquet(f"{path}/treesMetadata")
        _to_mllib_nodes(forest).write.parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)


def _to_mllib_nodes(forest: Forest) -> DataFrame:
    """Convert nodes to MLlib's schema: contiguous IDs from 0 per tree, parents before children."""
    level_order_window = Window.partitionBy("tree_no").orderBy("depth", "node_no")
    node_id = row_number().over(level_order_window) - 1
    nodes = materialize(forest.nodes_with_depth().withColumn("id", node_id))
    parents = nodes
    for side in ("left", "right"):
        children = nodes.select("tree_no", "node_no", "id", "count_0", "count_1")
        children = children.toDF(
            "tree_no", f"{side}_node", f"{side}_id", f"{side}_0", f"{side}_1"
        )
        parents = parents.join(children, ["tree_no", f"{side}_node"], "left")

    is_split = col("feature_index") >= 0
    negatives, positives = (col(f"count_{label}").cast("double") for label in (0, 1))
    weight = negatives + positives
    gain = gini_gain(
        *((col(f"{side}_0"), col(f"{side}_1")) for side in ("left", "right"))
    )
    thresholds = when(is_split, array("threshold")).otherwise(array())
    split = struct(
        col("feature_index").alias("featureIndex"),
        thresholds.alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        "id",
        (positives > negatives).cast("double").alias("prediction"),
        (2 * negatives * positives / weight**2).alias("impurity"),
        array(negatives, positives).alias("impurityStats"),
        weight.cast("bigint").alias("rawCount"),
        when(is_split, gain / weight).otherwise(-1.0).alias("gain"),
        coalesce("left_id", lit(-1)).alias("leftChild"),
        coalesce("right_id", lit(-1)).alias("rightChild"),
        split.alias("split"),
    )
    return parents.select(
        col("tree_no").cast("int").alias("treeID"), node_data.alias("nodeData")
    )
