"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.groups import with_group_aggregates
from ledgertide.llm.tables import CheckpointStore


def find_connected_components(
    input_edges: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Each step shortens paths by a constant factor without adding edges. High-degree nodes are salted across tasks.
    """
    pairs = input_edges.toDF("one", "other").where("one <> other")
    edges = checkpoints.store(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoints.store(
            _small_star_step(checkpoints.store(_large_star_step(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return degrees.where("least < node AND degree > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "root", least=F.min("root")
    )
    return (
        neighbours.where("root > node")
        .selectExpr("root AS node", "least(least, node) AS root")
        .distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["node"], "root", least=F.min("root"))
    return neighbours.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))
