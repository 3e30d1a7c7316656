"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the longest path, and the edge count never grows. No step collects an
adjacency list: each joins to a pre-aggregated minimum instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup
from marketgauge.sources.scratch import Workspace


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` has two columns, the endpoints of undirected edges. Roots get no row of their own.
    """
    endpoint_cols = edges.columns
    graph = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with Workspace(edges.sparkSession) as workspace:
        graph = workspace.stage(
            graph.filter(F.col("node") != F.col("root")).distinct(), "links"
        )
        while not _is_star_forest(graph):
            graph = workspace.stage(_small_star(_large_star(graph)), "links")
        workspace.keep("links")
    return graph


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's ``endpoint`` and that endpoint's neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias(endpoint)).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, endpoint).withColumn(
        "lowest", F.coalesce("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "root")
        .select("node", F.col("lowest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges, "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter(F.col("has_root") & (F.col("links") > 1)).isEmpty()
