"""Join-based connected components. Nodes and edges are never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import HotKeys, salted_join
from tillstream.storage.scratch import IterationMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the minimum node in its component.

    Returns ``(node, component)``, excluding the minimum nodes themselves. Uses the alternating
    large-star/small-star algorithm of Kiveris et al. (2014): the iteration count is logarithmic in
    path length, the edge count never grows, and no adjacency lists are built.
    """
    materializer = IterationMaterializer(edges.sparkSession)
    parent_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    parent_edges = materializer.advance(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materializer.advance(
            _small_star(_large_star(parent_edges), HotKeys.of(parent_edges, "node"))
        )
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "least")
    )
    return salted_join(edges, min_neighbours, "component", how="left").select(
        "node", F.coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
    neighbour = F.col("component")
    source_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(
        neighbour
    )
    return (
        hot_nodes.join(edges, min_neighbours)
        .select(source_node.alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
