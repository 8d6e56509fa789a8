"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from ultralake.operators.relational import build_lookup
from ultralake.sources import scratch


def smallest_connected(links: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to `root`, the smallest node in its component.

    Roots have no row of their own, so the result is also an edge list with the same components.
    """
    larger = greatest(*links.columns)
    smaller = least(*links.columns)
    edges = links.select(larger.alias("node"), smaller.alias("root"))
    edges = scratch.materialize(
        edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return build_lookup(edges, ["node"], F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = col("node")
    root = col("root")
    smallest = col("smallest")
    larger_endpoint = when(root == smallest, node).otherwise(root)
    joined_df = edges.join(_find_min_neighbours(edges), "node")
    return joined_df.select(
        larger_endpoint.alias("node"), smallest.alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name").groupBy("name")
    not_converged = bool_or(col("end") == "node") & (count("*") > 1)
    return endpoints.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()
