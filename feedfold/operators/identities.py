"""Entity resolution and referential integrity checks, needed because merges match keys exactly and never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedfold.frames import aggregate_by, broadcast_if_small, stack
from feedfold.functions.sql import column
from feedfold.functions.text import normalize_text
from feedfold.operators.components import connected_components
from feedfold.workspace import checkpoint_rows


def find_key_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys of each master that differ only in case, outer spaces or Unicode form."""
    *master_columns, key = keys
    distinct_keys = (
        df.select(*master_columns, column(key).alias("spelling"))
        .filter("spelling IS NOT NULL")
        .distinct()
    )
    groups = aggregate_by(
        distinct_keys.withColumn("normal_key", normalize_text(col("spelling"))),
        [*master_columns, "normal_key"],
        variant_count="count(*)",
        variants="sort_array(collect_list(spelling))",
    )
    return groups.filter("variant_count > 1")


def resolve_identities(df: DataFrame, scope: str, key: str, shared: str) -> DataFrame:
    """Group the keys in each ``scope`` that are transitively connected by values of the ``shared`` column.

    Null and empty values never match. ``group_key`` is the smallest key in a group. Each key is linked only to
    the smallest key with the same value, so the edge count stays linear even when many keys share
    one value.
    """
    nodes = (
        df.select(*map(column, (scope, key, shared)))
        .toDF("scope", "node", "value")
        .filter("node IS NOT NULL")
    )
    nodes_with_value = nodes.filter("string(value) != ''")
    hubs = aggregate_by(
        nodes_with_value,
        ["scope", "value"],
        hub="min(node)",
        is_shared="min(node) != max(node)",
    )
    linked_nodes = nodes_with_value.join(
        broadcast_if_small(hubs.filter("is_shared")), ["scope", "value"]
    )
    edges = linked_nodes.selectExpr("scope", "node AS one", "hub AS other")

    components = checkpoint_rows(connected_components(edges))
    groups = aggregate_by(
        components, ["scope", "component"], group_key="min(node)", group_size="count(*)"
    )
    members = components.join(broadcast_if_small(groups), ["scope", "component"])
    all_nodes = (
        nodes.select("scope", "node")
        .distinct()
        .join(members, ["scope", "node"], "left")
    )
    resolved = all_nodes.selectExpr(
        "scope", "node", "coalesce(group_key, node)", "coalesce(group_size, 1)"
    )
    return resolved.toDF(scope, key, "group_key", "group_size")


def find_orphan_rows(
    df: DataFrame, foreign_key: str, parent_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return rows whose non-null ``foreign_key`` has no match in any of the ``parent_tables``."""
    parent_keys = stack(
        table.select(column(foreign_key)) for table in parent_tables
    ).distinct()
    return df.filter(column(foreign_key).isNotNull()).join(
        broadcast_if_small(parent_keys), foreign_key, "left_anti"
    )
