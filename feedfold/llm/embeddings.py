"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated before hashing. Candidate pairs are never shuffled: the task that verifies them
returns only link counts per vector and a spanning forest. A pair that collides in several hash tables is counted
only in the first, which a task can check locally because each vector carries its probes. Oversized buckets are split
into blocks, and each pair of blocks (a *tile*) is verified separately, so no bucket is truncated and tile size does
not grow with the data.

That would still be quadratic for a large group of near duplicates. However, vectors within half the threshold angle
of a centroid form a dense cluster (the ``clump`` column) and are all linked by the triangle inequality. Centroids are
estimated from a sample, and cluster members are compared only with vectors outside their cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)

from feedfold.frames import aggregate_by, broadcast_if_small, stack, with_columns
from feedfold.llm.arrays import to_list_array
from feedfold.llm.cross_polytope import (
    CrossPolytopeLSH,
    is_candidate_pair,
    probes_home_bucket,
)
from feedfold.llm.links import spanning_forest_edges, with_component_leaders
from feedfold.llm.tables import nest_input_columns, salted_join, unnest_input_columns
from feedfold.workspace import checkpoint_rows

BLOCK_SIZE = 512

_VALID_EMBEDDING_SQL = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
_BUCKET_KEYS = ["dimensions", "table", "bucket"]
_VALUES_PER_BATCH = 1 << 17
_SAMPLED_VECTORS = 2048
_MIN_CLUSTER_SAMPLES = 4
_MIN_CLUSTER_BLOCKS = 8


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    probes: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link and group rows whose ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest ``vec_id`` in the
    connected component; and ``kept``, true where that is the row's own id. There are no false positives. Vectors that
    are null, empty or zero, or that contain a null or non-finite value, are never linked, nor are vectors of different
    lengths. Duplicate rows link to each other. A component whose ids are all null has a null ``component_id``, and its
    rows are kept. Other columns pass through unless they share a name with an output column. Empty input returns
    an empty result.

    :param recall: probability of finding a pair at exactly ``min_cosine``, at any data size; higher for closer pairs.
    :param block_size: target number of vectors on each side of a block comparison.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and there must be a probe"
        )
    rows = checkpoint_rows(
        nest_input_columns(
            vectors,
            vec_id=col("vec_id"),
            vector=when(expr(_VALID_EMBEDDING_SQL), col("embedding")),
        )
    )
    distinct = aggregate_by(rows, ["vector"], first_id="min(vec_id)", copies="count(*)")
    nodes = checkpoint_rows(distinct.withColumn("node", monotonically_increasing_id()))

    valid_nodes = nodes.filter("vector IS NOT NULL").select("node", "copies", "vector")
    count, dimensions = valid_nodes.selectExpr(
        "count(*)", "coalesce(mode(cardinality(vector), true), 1)"
    ).first()
    family = CrossPolytopeLSH.fit(
        3 * count * probes // (2 * block_size), dimensions, min_cosine, recall, probes
    )
    # The margin prevents rounding errors from linking two members whose similarity is just below the threshold.
    cluster_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    centroids = _clump_centres(
        valid_nodes, count, dimensions, cluster_cosine, _MIN_CLUSTER_BLOCKS * block_size
    )
    hash_batches = partial(
        _hash_vectors, family=family, centres=centroids, clump_cosine=cluster_cosine
    )
    hashed = checkpoint_rows(
        valid_nodes.mapInArrow(
            hash_batches,
            f"{valid_nodes.schema.toDDL()}, probes array<long>, clump long",
        )
    )
    links = stack(
        [
            checkpoint_rows(_verify_buckets(hashed, family, min_cosine, block_size)),
            _link_within_clusters(hashed),
        ]
    )

    node_leaders = with_component_leaders(
        nodes.select("node", "first_id"), links.filter("other IS NOT NULL")
    )
    degrees = aggregate_by(
        links.withColumnRenamed("one", "node"), ["node"], links="sum(links)"
    )
    groups = nodes.join(node_leaders.drop("first_id"), "node").join(
        degrees, "node", "left"
    )
    grouped = with_columns(
        salted_join(rows, checkpoint_rows(groups), ["vector"], "copies"),
        n_links="if(vector IS NULL, 0, coalesce(links, 0) + copies - 1)",
        component_id="if(vector IS NULL, vec_id, leader.first_id)",
    )
    return unnest_input_columns(
        with_columns(grouped, kept="vec_id <=> component_id"),
        "n_links",
        "component_id",
        "kept",
    )


def _clump_centres(
    nodes: DataFrame, count: int, dimensions: int, clump_cosine: float, min_size: int
) -> np.ndarray:
    """Estimate unit centroids of dense clusters with about ``min_size`` nodes or more. Used only as an optimization."""
    centroids = [np.empty((0, dimensions))]
    stride = count // _SAMPLED_VECTORS + 1
    sampled_nodes = nodes.filter(
        f"cardinality(vector) = {dimensions} AND xxhash64(vector) % {stride} = 0"
    )
    if count >= min_size and (
        sample := sampled_nodes.select("vector").limit(2 * _SAMPLED_VECTORS).toArrow()
    ):
        unit_vectors = _l2_normalize(
            _to_scaled_matrix(sample["vector"].combine_chunks())
        )
        is_similar = unit_vectors @ unit_vectors.T >= clump_cosine
        min_samples = max(_MIN_CLUSTER_SAMPLES, min_size * len(unit_vectors) / count)
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= min_samples:
            centroids.append(
                _l2_normalize(unit_vectors[members].mean(axis=0, keepdims=True))
            )
            is_similar[:, members] = False
    return np.concatenate(centroids)


def _hash_vectors(
    batches: Iterator[pa.RecordBatch],
    family: CrossPolytopeLSH,
    centres: np.ndarray,
    clump_cosine: float,
) -> Iterator[pa.RecordBatch]:
    """Add ``probes`` and a nullable cluster id, ``clump``. Cluster ids are negative to avoid collisions with node ids."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            same_length, chunk_size = (
                batch.filter(lengths == length),
                _VALUES_PER_BATCH // length + 1,
            )
            for chunk in (
                same_length[start : start + chunk_size]
                for start in range(0, len(same_length), chunk_size)
            ):
                unit_vectors = _l2_normalize(_to_scaled_matrix(chunk["vector"]))
                cluster_ids = np.zeros(len(chunk), np.int64)
                if centres.size and length == centres.shape[1]:
                    in_cluster = unit_vectors @ centres.T >= clump_cosine
                    cluster_ids = np.where(
                        in_cluster.any(axis=1), -1 - in_cluster.argmax(axis=1), 0
                    )
                buckets = family.buckets(unit_vectors).reshape(len(chunk), -1)
                with_probes = chunk.append_column(
                    "probes",
                    to_list_array(
                        buckets.ravel(), np.full(len(chunk), buckets.shape[1])
                    ),
                )
                yield with_probes.append_column(
                    "clump", pa.array(cluster_ids, mask=cluster_ids == 0)
                )


def _link_within_clusters(hashed: DataFrame) -> DataFrame:
    """Link all members of each dense cluster, using the output schema of :func:`_verify_buckets`."""
    members = hashed.filter("clump IS NOT NULL")
    with_sizes = members.join(
        broadcast(aggregate_by(members, ["clump"], rows="sum(copies)")), "clump"
    )
    return with_sizes.selectExpr(
        "node AS one", "clump AS other", "rows - copies AS links"
    )


def _verify_buckets(
    hashed: DataFrame, family: CrossPolytopeLSH, min_cosine: float, block_size: int
) -> DataFrame:
    """Verify candidate pairs. Each row has a partial ``links`` count for node ``one`` and an optional edge to ``other``."""
    entries = with_columns(
        hashed.select("*", posexplode("probes").alias("table", "bucket")),
        table=f"table div {family.probes}",
        dimensions="cardinality(vector)",
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, family, min_cosine)

    tiles = _assign_tiles(entries, block_size).groupBy(*_BUCKET_KEYS, "low", "high")
    return tiles.applyInArrow(verify, "one long, other long, links long")


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign each entry to a ``block`` in its bucket, and replicate it to every tile that includes that block.

    The largest cluster in an oversized bucket gets dedicated trailing blocks, which are not paired with each other.
    """
    buckets = aggregate_by(
        aggregate_by(entries, [*_BUCKET_KEYS, "clump"], size="count(*)"),
        _BUCKET_KEYS,
        largest="max(struct(size, clump)) FILTER (WHERE clump IS NOT NULL)",
        size="sum(size)",
    )
    oversized_buckets = with_columns(
        buckets.filter(col("size") > block_size),
        loose=f"ceil((size - zeroifnull(largest.size)) / {block_size})",
        clumped=f"ceil(zeroifnull(largest.size) / {block_size})",
    )
    with_sizes = salted_join(
        entries, broadcast_if_small(oversized_buckets), _BUCKET_KEYS, "size", "left"
    )
    paired = with_sizes.fillna({"loose": 1, "clumped": 0}).selectExpr(
        *entries.columns,
        "IF(clump = largest.clump, loose + pmod(xxhash64(node), clumped), pmod(xxhash64(node), loose)) AS block",
        "explode(IF(loose > 0, sequence(0, IF(clump = largest.clump, loose, loose + clumped) - 1), NULL)) AS against",
    )
    return with_columns(
        paired, low="least(block, against)", high="greatest(block, against)"
    ).drop("against")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as doubles, scaling each by a power of two to avoid overflow and underflow when squaring."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _verify_tile(
    tile: pa.Table, family: CrossPolytopeLSH, min_cosine: float
) -> pa.Table:
    table, bucket, low, high = (
        tile[name][0].as_py() for name in ("table", "bucket", "low", "high")
    )
    node, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    probes = (
        tile["probes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), family.tables, -1)
    )
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)

    home_rows = np.flatnonzero(probes[:, table, 0] == bucket)
    is_similar = (
        vectors[home_rows] @ vectors.T / np.outer(norms[home_rows], norms) >= min_cosine
    )
    group_ids = pc.coalesce(tile["clump"], tile["node"]).to_numpy()
    is_similar &= group_ids[home_rows, None] != group_ids
    indexed, query = np.nonzero(
        is_similar if low == high else is_similar & (block[home_rows, None] != block)
    )
    indexed = home_rows[indexed]
    # If two vectors probe each other's home bucket, count the pair only where the smaller node id is the indexed side.
    keep = (node[indexed] < node[query]) | ~probes_home_bucket(
        probes[indexed, table], probes[query, table]
    )
    indexed, query = indexed[keep], query[keep]
    for earlier_table in range(table if len(indexed) else 0):
        keep = ~is_candidate_pair(
            probes[indexed, earlier_table], probes[query, earlier_table]
        )
        indexed, query = indexed[keep], query[keep]

    link_counts = (
        np.bincount(indexed, copies[query], len(tile))
        + np.bincount(query, copies[indexed], len(tile))
    ).astype(np.int64)
    linked = np.flatnonzero(link_counts)
    roots, members = spanning_forest_edges(indexed, query)
    root = np.arange(len(tile))
    root[members] = roots
    other = pa.array(node[root[linked]], mask=root[linked] == linked)
    return pa.table({"one": node[linked], "other": other, "links": link_counts[linked]})
