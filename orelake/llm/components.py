"""Connected components of the dense, clique-like graphs formed by near duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.llm.lookups import join_lookup_table
from orelake.llm.workers import batch_by_size, prepare_workers
from orelake.scratch import materialize

_EDGES_PER_CONTRACTION = 500_000


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each connected `node` a `component_id`: the minimum `least_id` in its component.

    `nodes` has a bigint `node` and a `least_id` of any orderable type. `edges` has two node
    columns; edges are undirected and may be duplicated.
    """
    members = find_component_roots(edges).join(nodes.select("node", "least_id"), "node")
    component_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return join_lookup_table(members, component_ids, "root").select(
        "node", "component_id"
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` connected to another node to its `root`, the smallest node in its component.

    In each iteration, every task first contracts its local edges into stars. Each node is then
    reattached to its smallest grandparent, and its other edges move to their endpoints' parents, as
    in Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    Each iteration halves path lengths, never increases the edge count, and starts from a
    materialized table.
    """
    prepare_workers(input_edges.sparkSession)
    edges = input_edges.toDF("node", "parent")
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract_edges, "node bigint, parent bigint")
        )
        roots = materialize(edges.groupBy("node").agg(F.min("parent").alias("root")))
        edges = join_lookup_table(
            edges.join(roots, "node"), roots.toDF("parent", "grandparent"), "parent"
        )
        needs_update = F.expr("parent != root OR grandparent IS NOT NULL")
        if not edges.agg(F.bool_or(needs_update)).first()[0]:
            return roots.union(
                roots.select(F.col("root").alias("node"), "root").distinct()
            )
        edges = edges.selectExpr(
            "if(parent = root, node, root) AS node",
            "coalesce(grandparent, parent) AS parent",
        )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each index below `num_nodes` to the smallest index reachable through the given edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_size(batches, _EDGES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
        is_child = nodes != roots
        yield pa.record_batch({"node": nodes[is_child], "parent": roots[is_child]})
