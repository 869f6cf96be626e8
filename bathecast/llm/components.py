"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bathecast.llm.tables import (
    alias_columns,
    with_group_aggregates,
    materialize_to_parquet,
)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Self-loops and duplicate edges are ignored. The iteration count grows with the logarithm of the component
    size. Each iteration is materialized to shared storage, and no task has to hold all neighbours of a node.
    """
    endpoints = alias_columns(
        node=F.greatest(src_col, dst_col), root=F.least(src_col, dst_col)
    )
    forest = materialize_to_parquet(_deduplicate_edges(edges.select(*endpoints)))
    while not _is_star_forest(forest):
        forest = materialize_to_parquet(_small_star(_large_star(forest)))
    return forest


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours = edges.selectExpr("stack(2, node, root, root, node) AS (centre, node)")
    neighbours = with_group_aggregates(
        neighbours, ["centre"], salt_by="node", least=F.min("node")
    )
    return neighbours.filter(F.col("node") > F.col("centre")).select(
        "node", F.least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = with_group_aggregates(
        edges, ["node"], salt_by="root", least=F.min("root")
    )
    return _deduplicate_edges(
        neighbours.select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("least").alias("root"),
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(has_root=F.max("has_root"), degree=F.count("*"))
    )
    return degrees.filter(F.col("has_root") & (F.col("degree") > 1)).isEmpty()
