"""Connected components over an edge list, used by the near-duplicate operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lintel.workspace import materialize

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``, processing edges in batches."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots[a], self.roots[b]
            roots_differ = a != b
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while (
                len(a)
                and ((grandparents := self.roots[self.roots]) != self.roots).any()
            ):
                self.roots = grandparents

    def spanning_links(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one edge from each non-root node to its root, preserving connectivity."""
        is_non_root = self.roots != np.arange(len(nodes))
        return nodes[is_non_root], nodes[self.roots[is_non_root]]


def label_components(
    nodes: DataFrame, links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest ``first_id`` in its component.

    ``nodes`` has one row per ``node``, and ``links`` follows ``EDGE_SCHEMA``. While the edge count
    exceeds ``edges_per_task``, each node is contracted into the neighbour with the lowest hash
    (Lacki et al. 2018). This shrinks both chains and stars using only aggregations and joins.
    """
    mappings = []
    links = materialize(links)
    while links.count() > edges_per_task:
        mappings.append(materialize(_find_min_hash_neighbours(links, len(mappings))))
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        links = materialize(links.select(*endpoints).distinct())
    mappings.append(
        links.groupBy(lit("all")).applyInArrow(
            _merge_components_locally, "old long, new long"
        )
    )

    labelled_df = nodes.select("node", "first_id", col("node").alias("label"))
    for mapping_df in mappings:
        labelled_df = _relabel_nodes(labelled_df, "label", mapping_df)
    labelled_df = materialize(labelled_df)
    # Materialize so that both sides of the join are plain shuffles and Spark can split skewed keys.
    component_ids_df = materialize(
        labelled_df.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    return labelled_df.join(component_ids_df, "label").select("node", "component_id")


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint (``old``) to the lowest-hash node among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates_df = links.select(
        explode(array("a", "b")).alias("old"), min_hash_node.alias("new")
    )
    return candidates_df.groupBy("old").agg(
        min_by("new", hash_node("new")).alias("new")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df, col(node_col) == col("old"), "left")
    return joined_df.withColumn(node_col, coalesce("new", node_col)).drop("old", "new")


def _merge_components_locally(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*node_indices.reshape(2, -1))
    return pa.table(union_find.spanning_links(nodes), names=["old", "new"])
