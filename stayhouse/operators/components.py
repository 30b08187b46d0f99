"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup
from stayhouse.storage.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of
    iterations is logarithmic in the longest path, the edge count never grows, and a node's
    neighbours are only ever aggregated to their minimum, so high-degree nodes do not cause skew.
    """
    src_col, dst_col = edges_df.columns
    graph_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    graph_df = materialize(graph_df.filter("node <> root").distinct(), "edges")
    while not _is_star_forest(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)).distinct(), "edges")
    return graph_df


def _find_min_neighbours(graph_df: DataFrame) -> DataFrame:
    return graph_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _find_min_neighbours(graph_df).withColumnRenamed("node", "root")
    return join_lookup(graph_df, min_neighbours_df, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return join_lookup(graph_df, _find_min_neighbours(graph_df), ["node"]).selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(graph_df: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node that points to a root has another edge."""
    endpoints_df = graph_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, points)"
    )
    flagged_df = endpoints_df.groupBy("end").agg(
        F.expr("bool_or(points) AND count(*) > 1").alias("tangled")
    )
    return flagged_df.filter("tangled").isEmpty()
