"""Distributed connected components using alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buycast.llm.batches import coalesce_batches
from buycast.llm.frames import MaterializedTable

EDGE_SCHEMA = "node long, component long"


def connected_components(graph_df: DataFrame) -> MaterializedTable:
    """Label each non-root `node` with the smallest reachable node id (its root) as `component`.

    `graph_df` is an edge list with two node id columns. Each task contracts its local edges into
    stars, then each edge is redirected to the smallest neighbour of its lower endpoint. The edge
    count never grows, path lengths halve each iteration, and no task needs all of a node's edges.
    """
    src, dst = graph_df.columns
    edges_df = graph_df.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "component"
    )
    while True:
        stars = MaterializedTable.of(
            edges_df.hint("rebalance", "node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if not stars.count:
            return stars
        roots_df = stars.rows.selectExpr(
            "component AS node", "bigint(NULL) AS component"
        )
        # A node has converged if it is only a root, or has one parent edge and no children.
        unconverged = (
            stars.rows.union(roots_df)
            .groupBy("node")
            .agg(F.min("component").alias("parent"), F.count("*").alias("edges"))
            .where("parent IS NOT NULL AND edges > 1")
        )
        unconverged = MaterializedTable.of(
            unconverged.selectExpr("node AS component", "parent")
        )
        if not unconverged.count:
            return stars
        joined_df = unconverged.onto(stars.rows, "component", how="left")
        edges_df = joined_df.selectExpr(
            "node", "coalesce(parent, component) AS component"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches):
        yield pa.record_batch(
            star_edges(edges["node"].to_numpy(), edges["component"].to_numpy())
        )


def star_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Return edges linking each non-root node directly to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_leaf = parent != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "component": nodes[parent[is_leaf]]}
