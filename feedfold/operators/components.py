"""Connected components for graphs whose edges stay within a scope, such as a bucket.

Most scopes have few edges and are each solved in a single task. While any scope exceeds the edge limit, the
graph is first reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node is mapped to the neighbour with the smallest hash. Each iteration removes a constant
fraction of the nodes regardless of topology, so even a long chain needs only O(log n) iterations. The edges of
a high-degree node and the nodes of a giant component are distributed across many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedfold.frames import checkpoint_and_sum
from feedfold.joins import LookupTable
from feedfold.workspace import checkpoint_rows

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by a representative node.

    :param edges: rows of ``scope`` and the endpoints ``one`` and ``other``, all non-null.
    """
    (edges, edge_count), contractions = _deduplicate_edges(edges), []
    while edge_count > edges_per_task and _has_oversized_scope(edges, edges_per_task):
        contractions.append(_build_contraction_map(edges, seed=len(contractions)))
        edges = edges.withColumn("draw", xxhash64("one", "other"))
        for endpoint in ("one", "other"):
            mapped_edges = contractions[-1].join(
                edges.withColumnRenamed(endpoint, "node"), spread_by=["draw"]
            )
            edges = mapped_edges.drop("node").withColumnRenamed("component", endpoint)
        edges, edge_count = _deduplicate_edges(edges)

    components = _union_find_by_scope(edges)
    for contraction in reversed(contractions):
        labels = components.select(
            "scope", col("node").alias("component"), col("component").alias("onward")
        )
        resolved = LookupTable(labels, ["scope", "component"]).join(
            contraction.table, ["node"], "left"
        )
        components = checkpoint_rows(
            resolved.select(
                "scope", "node", coalesce("onward", "component").alias("component")
            )
        )
    return components


def _has_oversized_scope(edges: DataFrame, max_edges: int) -> bool:
    return not edges.groupBy("scope").count().filter(col("count") > max_edges).isEmpty()


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = [
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
    ]
    return checkpoint_and_sum(
        edges.filter("one != other").select("scope", *endpoints).distinct()
    )


def _build_contraction_map(edges: DataFrame, seed: int) -> LookupTable:
    hashed_nodes = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))
        for name in ("one", "other")
    ]
    candidates = edges.select(
        "scope",
        least(*hashed_nodes).alias("draw"),
        explode(array("one", "other")).alias("node"),
    )
    return LookupTable(
        candidates.groupBy("scope", "node").agg(
            F.min("draw")["node"].alias("component")
        ),
        ["scope", "node"],
    )


def _union_find_by_scope(edges: DataFrame) -> DataFrame:
    def union_find(scope_edges: pa.Table) -> pa.Table:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for src, dst in zip(
            scope_edges["one"].to_pylist(), scope_edges["other"].to_pylist()
        ):
            parents[find_root(src)] = find_root(dst)
        nodes = list(parents)
        node_type = scope_edges["one"].type
        return pa.table(
            {
                "scope": pa.repeat(scope_edges["scope"][0], len(nodes)),
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find_root, nodes), node_type),
            }
        )

    return edges.groupBy("scope").applyInArrow(
        union_find, edges.toDF("scope", "node", "component").schema.toNullable()
    )
