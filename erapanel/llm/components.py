"""Connected components of a graph stored as an edge list.

Large-star and small-star steps alternate until every component is a star rooted at its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each step is an aggregation
and a join, so a node's adjacency list never has to fit in a single task.
"""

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

from erapanel.llm.staging import join_summary, stores_result
from erapanel.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. Roots get no row of their own.

    `edges` has two integer columns. Edge direction, self-loops and duplicate edges are ignored.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _contract_stars(edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def _min_root_per_node(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_name)).agg(F.min("root").alias("lowest"))


@stores_result
def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Redirect each edge to its root's minimum root, then attach each node's other roots to that
    node's minimum root.
    """
    with_grandparents = join_summary(
        edges, _min_root_per_node(edges, "root"), "root", "left"
    )
    edges = with_grandparents.select("node", coalesce("lowest", "root").alias("root"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, _min_root_per_node(edges, "node"), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()
