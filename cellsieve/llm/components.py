"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.operators.skew import lookup_join
from cellsieve.workspace import stage_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the minimum reachable id) for a two-column edge list.

    In each iteration, every node takes the minimum of itself and its neighbours as its parent
    (``hook``). Edges to a parent are shortcut to the grandparent, and all other edges are rewired
    to their endpoints' parents (Liu and Tarjan, 2019). The edge count never grows, path lengths
    halve, and the loop ends when every component is a star. Neighbours are combined only through
    partial aggregation, so nodes may have any degree.
    """
    edges_df = stage_to_parquet(edges_df.toDF("one", "other").where("one != other"))
    while True:
        adjacency_df = edges_df.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        nodes_df = stage_to_parquet(
            adjacency_df.groupBy("node").agg(
                F.expr("least(node, min(neighbour)) AS hook"),
                F.expr("min(neighbour) < least(node, max(neighbour)) AS unsettled"),
            )
        )
        if nodes_df.where("unsettled").isEmpty():
            return nodes_df.selectExpr("node AS doc_id", "hook AS component_id")
        joined_df = edges_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        for endpoint in ("high", "low"):
            parents_df = nodes_df.selectExpr(
                f"node AS {endpoint}", f"hook AS {endpoint}_hook"
            )
            joined_df = lookup_join(joined_df, parents_df, [endpoint])
        rewired_df = joined_df.selectExpr(
            "IF(high_hook = low, high, high_hook)", "low_hook"
        )
        edges_df = stage_to_parquet(
            rewired_df.toDF("one", "other").where("one != other")
        )
