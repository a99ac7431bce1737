"""Connected components of a graph given as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). In practice the iteration count is logarithmic in the longest path, and
the edge count never grows. A node's neighbours are only ever aggregated to their minimum, never
collected, so neither a high-degree node nor a giant component has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.operators.reshape import explode_to_rows
from ordermart.sources.scratch import materialize


def connected_components(input_df: DataFrame) -> DataFrame:
    """Return `(node, root)` rows for a two-column edge list, where `root` is the component's smallest node.

    Root nodes get no row of their own. Self-loops and edges with a null endpoint are ignored.
    """
    src, dst = input_df.columns
    edges_df = input_df.filter(F.col(src) != F.col(dst))
    edges_df = edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = materialize(edges_df.distinct(), "links")
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = lookup(edges_df, min_neighbours_df, {"low": "node"})
    return joined_df.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    child_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup(edges_df, min_neighbours_df, "high", "inner")
    return joined_df.select(
        child_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        explode_to_rows(
            {"node": F.col(endpoint), "points": F.lit(endpoint == "high")}
            for endpoint in edges_df.columns
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
