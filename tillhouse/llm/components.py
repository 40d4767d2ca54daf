"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import Workspace, stored
from tillhouse.operators.joins import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected graph given by the (a, b) pairs.

    A component is identified by its smallest node, which is itself omitted from the result. Each iteration
    rewires edges towards smaller nodes, preserving connectivity, until every component is a star.
    Neighbours are aggregated rather than collected, so there is no limit on node degree.
    """
    edges = pairs.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with Workspace(pairs.sparkSession) as workspace:
        while not _is_star_forest(edges := workspace.store(edges.distinct())):
            edges = _large_star(workspace.store(_small_star(edges)))
        return stored(
            edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge or a centre with no edge to a smaller node."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_loads = endpoints.groupBy("node").agg(
        (F.sum("is_high") + 1 - F.min("is_high")).alias("load")
    )
    return node_loads.filter("load > 1").count() == 0


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    rewired_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(rewired_node.alias("high"), F.col("smallest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))
