"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the minimum node id of its ``component``.

    Self-loops are ignored. Each iteration merges every node into its lowest-ranked neighbour. Ranks
    are hashes that change per iteration, so even a long chain converges in a logarithmic number of
    iterations. Each iteration is materialized, and converged components are excluded from later ones.
    """
    parent_mappings = []
    edges = materialize(edges.select("a", "b").where(F.col("a") != F.col("b")))
    while not parent_mappings or not edges.isEmpty():
        parent_mappings.append(
            materialize(_select_parents(edges, len(parent_mappings)))
        )
        edges = materialize(_contract_edges(edges, parent_mappings[-1]))

    roots = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        parent_roots = roots.toDF("parent", "root")
        roots = parents.join(parent_roots, "parent", "left").select(
            "node", F.coalesce("root", "parent")
        )
    roots = materialize(roots.toDF("node", "root"))
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "root").select("node", "component")


def _select_parents(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        # The first iteration ranks by id, which immediately collapses stars centred on their minimum node.
        sort_key = (
            F.xxhash64(node_col, F.lit(iteration)) if iteration else F.col(node_col)
        )
        return F.struct(sort_key.alias("order"), F.col(node_col).alias("id"))

    symmetric_edges = edges.union(edges.select("b", "a"))
    parent = F.least(F.min(rank("b")), rank("a"))["id"]
    return symmetric_edges.groupBy("a").agg(parent).toDF("node", "parent")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        edges.join(parents.toDF("a", "new_a"), "a")
        .join(parents.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
