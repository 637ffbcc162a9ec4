"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from churnspan.llm.corpus import null_safe_join
from churnspan.sources.storage import WorkTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from (node, other) edges and return a materialised (node, root) table.

    The root is the smallest node in its component and has no row of its own. No step collects adjacency lists or
    increases the edge count, so nodes may have any degree.
    """
    oriented = edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = WorkTable(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges.rows):
        previous = edges
        edges = WorkTable(_small_star(_large_star(edges.rows)))
        previous.discard()
    return edges.rows


def with_root(df: DataFrame, components: DataFrame, node: str = "node") -> DataFrame:
    """Add the ``root`` of each row's node, defaulting to the node itself if it is not in ``components``."""
    roots = components.select(col("node").alias(node), col("root").alias("found_root"))
    return (
        null_safe_join(df, roots, [node], "left")
        .withColumn("root", coalesce("found_root", node))
        .drop("found_root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return null_safe_join(edges, min_by_root, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = null_safe_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0
