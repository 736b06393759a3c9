"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm takes about
log(n) iterations regardless of graph diameter, never increases the edge count, and finds minima by aggregation, so a
node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rows import join_aggregate
from orderloom.sources.scratch import materialize, replace_materialized


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("high", "low"), ("low", "high"))
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_aggregate(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_aggregate(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a smaller node."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("edges"),
            F.count_if(F.col("neighbour") < F.col("node")).alias("downward"),
        )
    )
    return degrees.filter((F.col("downward") > 0) & (F.col("edges") > 1)).isEmpty()


def find_connected_components(input_edges: DataFrame, key: str) -> DataFrame:
    """Return each connected node as ``key``, with the smallest node reachable from it as ``component``.

    ``input_edges`` has two node id columns in either order. The smallest node of each component has no row of its own.
    """
    src, dst = input_edges.columns
    edges = materialize(
        input_edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = replace_materialized(
            edges, _small_star(_large_star(edges).distinct()).distinct()
        )
    return edges.select(F.col("high").alias(key), F.col("low").alias("component"))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component`` (the smallest member's id) and ``component_size``.

    ``nodes`` has one column of distinct ids. ``edges`` has two columns of those ids in either order.
    """
    (key,) = nodes.columns
    leaves = find_connected_components(edges, key)
    sizes = leaves.groupBy("component").agg((F.count("*") + 1).alias("component_size"))
    labelled = nodes.join(leaves, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )
    return join_aggregate(labelled, sizes, "component", "left").select(
        key, "component", F.coalesce("component_size", F.lit(1)).alias("component_size")
    )
