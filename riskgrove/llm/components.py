"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from riskgrove.operators.joins import join_skewed
from riskgrove.sources.scratch import materialize

_EDGES_PER_FILE = 1_000_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), return each node's smallest reachable node as ``root``.

    Nodes that are their own root are omitted. Uses the alternating large-star/small-star
    algorithm of Kiveris et al. (2014), so path lengths shrink geometrically. A component is never
    collected in one place: minima are aggregated and joined back with hot keys salted. Edges are
    materialized after each iteration, so losing an executor only recomputes part of one iteration.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("lowest")
    endpoints = greatest("node", "other").alias("child"), least("node", "other").alias(
        "parent"
    )
    edges = materialize(input_edges.select(*endpoints).filter(child != parent))
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_FILE)
    while True:
        # Large-star: reattach each child to the minimum parent of its parent.
        min_grandparents = edges.groupBy(child.alias("parent")).agg(
            F.min("parent").alias("lowest")
        )
        large_star_edges = join_skewed(
            edges, min_grandparents, ["parent"], "left"
        ).select(
            child,
            coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        large_star_edges = materialize(large_star_edges.coalesce(num_partitions))

        # Small-star: attach each child and its other parents to the child's minimum parent.
        min_parent_by_child = large_star_edges.groupBy(child).agg(
            F.min(parent).alias("lowest")
        )
        is_reparented = parent != min_parent
        edges = materialize(
            join_skewed(large_star_edges, min_parent_by_child, ["child"], "inner")
            .groupBy(
                when(is_reparented, parent).otherwise(child).alias("child"),
                min_parent.alias("parent"),
            )
            .agg(bool_or(col("moved") | is_reparented).alias("moved"))
            .coalesce(num_partitions)
        )
        if edges.filter("moved").isEmpty():
            return edges.select(child.alias("node"), parent.alias("root"))
