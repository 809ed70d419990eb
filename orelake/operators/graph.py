"""Iterative graph algorithms implemented with joins and aggregations. Node ids are strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.operators.frames import union_by_name
from orelake.operators.joins import ROWS_PER_SALT, lookup_join
from orelake.scratch import materialize

_CHECKPOINT_INTERVAL = 10


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum id in its `component`.

    Component roots and isolated nodes are not returned. The algorithm alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    each iteration halves long chains, and the edge count never grows.
    """
    edges = _as_edges(links, F.greatest(*links.columns), F.least(*links.columns))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _as_edges(rows: DataFrame, child: Column, parent: Column) -> DataFrame:
    edges = rows.select(child.alias("child"), parent.alias("parent"))
    return materialize(edges.filter("child != parent").distinct())


def _min_parents(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(name)).agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its minimum grandparent, if it has one."""
    joined_df = lookup_join(edges, _min_parents(edges, "parent"), "parent")
    return _as_edges(joined_df, F.col("child"), F.coalesce("least", "parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child and its other parents to the child's minimum parent."""
    joined_df = lookup_join(edges, _min_parents(edges, "child"), "child")
    return _as_edges(
        joined_df, F.expr("if(parent = least, child, parent)"), F.col("least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, and so points to its component's root."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1").alias("inner")
    )
    return not flags.agg(F.bool_or("inner")).first()[0]


def propagate(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Iterate `value = bias + sum(weight * source value)` and return each `node` and `value`.

    `nodes` has columns node, start and bias; `edges` has source, target and weight. Map-side
    aggregation handles nodes with high in-degree. For nodes with high out-degree, the outgoing
    edges are salted and the value is replicated per salt. Lineage is truncated periodically.
    """
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "bias", "start"
    )
    terms = materialize(
        union_by_name([edges.select("source", "target", "weight"), self_loops])
    )
    hot_keys = terms.groupBy("source").count().filter(F.col("count") > ROWS_PER_SALT)
    hot_keys = hot_keys.select(
        "source", F.ceil(F.col("count") / ROWS_PER_SALT).alias("salts")
    )
    terms = lookup_join(terms, hot_keys, "source").fillna({"salts": 1, "bias": 0.0})
    terms = materialize(
        terms.withColumn("salt", F.pmod(F.xxhash64("target"), F.col("salts")))
    )

    self_loop_terms = terms.filter("start IS NOT NULL")
    values = self_loop_terms.selectExpr("target AS node", "start AS value", "salts")
    for iteration in range(1, iterations + 1):
        all_salts = "explode(sequence(0, salts - 1)) AS salt"
        replicated_values = values.selectExpr("node AS source", "value", all_salts)
        values = (
            terms.join(replicated_values, ["source", "salt"])
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.expr("sum(weight * value + bias) AS value"),
                F.expr("max(if(start IS NULL, NULL, salts)) AS salts"),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            values = materialize(values)
    return values.select("node", "value")


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank per `node`, as `value`. `links` has source, target and weight.

    Both inputs are scanned several times. Dangling nodes (those without outgoing links) distribute
    their rank evenly to all nodes. Their total rank is tracked in a virtual node that receives a
    copy of their incoming contributions, which avoids an extra aggregation in each iteration.
    """
    out_weights = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(nodes.select("node").join(out_weights, "node", "left"))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.isnull("outgoing"))
    ).first()
    uniform_rank = 1 / max(num_nodes, 1)
    virtual_id = F.lit("")

    def prefix_id(name: str) -> Column:
        return F.concat(F.lit(":"), name)

    def build_in_edges(rows: DataFrame, source: Column, weight: Column) -> DataFrame:
        target_ids = F.array(
            prefix_id("node"), F.when(F.isnull("outgoing"), virtual_id)
        )
        targets = F.explode(F.array_compact(target_ids))
        return rows.select(
            source.alias("source"), targets.alias("target"), weight.alias("weight")
        )

    transitions = lookup_join(links, nodes.toDF("source", "total"), "source")
    transitions = lookup_join(
        transitions.withColumnRenamed("target", "node"), nodes, "node"
    )
    edges = build_in_edges(
        transitions, prefix_id("source"), damping * F.col("weight") / F.col("total")
    )
    edges = edges.union(
        build_in_edges(nodes, virtual_id, F.lit(damping * uniform_rank))
    )
    edges = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))

    initial = nodes.select(
        prefix_id("node").alias("node"), F.lit(uniform_rank).alias("start")
    )
    initial = initial.union(
        nodes.sparkSession.range(1).select(
            virtual_id, F.lit(num_dangling * uniform_rank)
        )
    )
    ranks = propagate(
        initial.withColumn("bias", (1 - damping) * F.col("start")), edges, iterations
    )
    return ranks.filter(F.col("node") != virtual_id).selectExpr(
        "substr(node, 2) AS node", "value"
    )
