"""Group linked near duplicates into connected components without materializing all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from feedfold.frames import aggregate_by
from feedfold.llm.tables import salted_join
from feedfold.operators.components import connected_components
from feedfold.workspace import checkpoint_rows


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a spanning forest with the same connectivity and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``: the ``first_id`` and ``node`` of the component member with the smallest id. Null ids sort last.

    :param nodes: a checkpointed DataFrame with a unique ``node`` and ``first_id``, the smallest id among that node's rows.
    :param edges: node pairs in the columns ``one`` and ``other``.
    """
    components = connected_components(
        edges.select(lit(0).alias("scope"), "one", "other")
    ).drop("scope")
    members = checkpoint_rows(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    leaders = aggregate_by(
        members,
        ["component"],
        members="count(*)",
        leader="min(struct(first_id IS NULL AS nameless, first_id, node))",
    )
    with_leaders = salted_join(
        members, checkpoint_rows(leaders), ["component"], "members"
    )
    return checkpoint_rows(with_leaders.drop("component", "members"))
