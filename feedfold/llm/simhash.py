"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Querying every shard's tree with every fingerprint would be quadratic. Instead, the 64 bits are split into more blocks
than the maximum Hamming distance: near-duplicate fingerprints then match on some combination of blocks and share that
combination's *bucket* (Manku, Jain and Das Sarma, 2007). Each bucket is split into shards of bounded size, with one
tree per shard. A shard searches its own tree locally, and the trees of the bucket's later shards are broadcast to it,
or shuffled if they exceed the broadcast threshold. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from feedfold.frames import aggregate_by, broadcast_if_small
from feedfold.llm import bk_trees
from feedfold.llm.arrays import to_list_array, apply_text_udf
from feedfold.llm.links import spanning_forest_edges, with_component_leaders
from feedfold.llm.tables import (
    nest_input_columns,
    salted_join,
    materialize_large_table,
    unnest_input_columns,
)
from feedfold.workspace import checkpoint_rows

SEED = 42
TREE_SIZE = 512

_SHINGLES_PER_BATCH = (1 << 16) - 1
_QUERIES_PER_BATCH = 2048
_MAX_BUCKETS_PER_FINGERPRINT = 128


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text``, as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined by spaces and hashed with XXH64.
    A bit is set if it is set in more than half of these hashes. A shorter text forms a single shingle, and a text that
    is null or has no words gets fingerprint zero. Long texts are never truncated.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return unnest_input_columns(
        nest_input_columns(
            documents, fingerprint=apply_text_udf(compute_fingerprints, "long")
        ),
        "fingerprint",
    )


def group_near_duplicates(
    fingerprinted: DataFrame, max_distance: int = 4, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component of near-duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is null only if
    all ids in the component are null. Null fingerprints are treated as zero, duplicate rows are preserved, and empty
    input produces empty output. Other columns pass through unless they share a name with the output column; they are
    materialized once, so drop unused ones first.

    :param tree_size: target number of fingerprints per tree. Does not affect results.
    """
    nested_df, nodes = _group_fingerprints(fingerprinted, max_distance, tree_size)
    components = nodes.select(
        "node", "copies", col("leader.first_id").alias("component_id")
    )
    return unnest_input_columns(
        salted_join(nested_df, components, ["node"], "copies"), "component_id"
    )


def drop_near_duplicates(
    fingerprinted: DataFrame, max_distance: int = 4, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` component: the one with the smallest ``doc_id``.

    Null ids sort last. Ties are broken by fingerprint, then by a hash of the row.
    """
    nested_df, nodes = _group_fingerprints(fingerprinted, max_distance, tree_size)
    leaders = nodes.filter("node = leader.node").select(
        expr("struct(node, first_id AS doc_id)").alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = (
        nested_df.withColumn("key", struct("node", "doc_id"))
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unnest_input_columns(deduplicated.join(leaders, "key", "left_semi"))


def choose_bucket_masks(
    num_fingerprints: int, max_distance: int, tree_size: int
) -> list[int]:
    """Choose bit masks such that near-duplicates match under at least one, and a typical bucket fits in one tree."""
    masks = []
    for num_blocks in range(max_distance + 1, 65):
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        candidate_masks = [
            sum(combination)
            for combination in combinations(block_masks, num_blocks - max_distance)
        ]
        if len(candidate_masks) > _MAX_BUCKETS_PER_FINGERPRINT:
            break
        masks = candidate_masks
        if (
            num_fingerprints >> min(mask.bit_count() for mask in masks)
            <= tree_size // 2
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _group_fingerprints(
    fingerprinted: DataFrame, max_distance: int, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nested input rows, and their distinct fingerprints with each one's component leader."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    # Rows may contain full texts. Columnar storage compresses them and lets the search skip reading them.
    nested_df = materialize_large_table(
        nest_input_columns(
            fingerprinted, doc_id=col("doc_id"), node=zeroifnull("fingerprint")
        ),
        "fingerprinted",
    )
    nodes = checkpoint_rows(
        aggregate_by(nested_df, ["node"], first_id="min(doc_id)", copies="count(*)")
    )
    trees = _build_sharded_trees(
        nodes, choose_bucket_masks(nodes.count(), max_distance, tree_size), tree_size
    )

    query_shards = trees.select(
        "mask", "bits", col("shard").alias("asker"), col("nodes").alias("queries")
    )
    cross_shard_searches = query_shards.join(
        broadcast_if_small(trees.filter("shard > 0")), ["mask", "bits"]
    ).filter("asker < shard")
    searches = trees.selectExpr("nodes AS queries", "nodes", "parents").union(
        cross_shard_searches.select("queries", "nodes", "parents")
    )
    return nested_df, with_component_leaders(
        nodes,
        searches.mapInArrow(
            partial(_search_trees, radius=max_distance), "one long, other long"
        ),
    )


def _build_sharded_trees(
    nodes: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    masked = array(*[col("node").bitwiseAND(lit(mask)) for mask in masks])
    entries = nodes.select("node", posexplode(masked).alias("mask", "bits"))
    bucket_sizes = aggregate_by(entries, ["mask", "bits"], size="count(*)")
    oversized_buckets = broadcast_if_small(bucket_sizes.filter(col("size") > tree_size))
    shard = zeroifnull(pmod(xxhash64("node"), ceil(col("size") / tree_size)))
    sharded = salted_join(
        entries, oversized_buckets, ["mask", "bits"], "size", "left"
    ).withColumn("shard", shard)
    shards = aggregate_by(
        sharded, ["mask", "bits", "shard", "size"], nodes="collect_list(node)"
    )
    candidate_shards = shards.filter("size IS NOT NULL OR cardinality(nodes) > 1").drop(
        "size"
    )
    schema = "mask int, bits long, shard long, nodes array<long>, parents array<int>"
    return checkpoint_rows(candidate_shards.mapInArrow(_build_tree_batches, schema))


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        sizes = shards["nodes"].value_lengths().to_numpy()
        yield shards.append_column(
            "parents",
            to_list_array(
                bk_trees.build_trees(shards["nodes"].flatten().to_numpy(), sizes), sizes
            ),
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for searches in batches:
        queries, nodes, parents = (
            column.flatten().to_numpy() for column in searches.columns
        )
        forest = bk_trees.BKForest(
            nodes, parents, searches["nodes"].value_lengths().to_numpy()
        )
        tree_idx = np.repeat(
            np.arange(len(searches)), searches["queries"].value_lengths().to_numpy()
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query_slice = slice(start, start + _QUERIES_PER_BATCH)
            edges = spanning_forest_edges(
                *forest.search(queries[query_slice], tree_idx[query_slice], radius)
            )
            yield pa.record_batch(list(edges), names=["one", "other"])
