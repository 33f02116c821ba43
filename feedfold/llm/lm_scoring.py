"""Score documents with a neural language model trained on the corpus itself.

Token counts are exact, and the model is trained on every training token. The model predicts *symbols*: each frequent
token has its own symbol, and rare tokens are grouped into classes by their two-character suffix. A token's
probability is its symbol's probability times the token's share of that symbol's add-one smoothed count. Probabilities
therefore sum to one over the full vocabulary plus the unknown token, while the model size stays fixed.

The vocabulary is never collected to the driver. Texts are dictionary-encoded in blocks, so very frequent words do not
cause skew. Words are hash-partitioned into buckets. Each block shuffles one row per bucket containing its distinct
words (an entry of ``parcels``), and receives one row back with their corpus-wide counts and symbols.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    right,
    transform,
)

from feedfold.frames import aggregate_by, partition_count
from feedfold.functions.sql import literal
from feedfold.llm.arrays import (
    MEGABYTE,
    iter_block_slices,
    to_binary_array,
    dictionary_encode_words,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from feedfold.llm.log_bilinear import LogBilinear
from feedfold.llm.tables import bucket_count, materialize_large_table
from feedfold.session import using_settings
from feedfold.workspace import checkpoint_rows, own_scratch_folder

END_TOKEN = "\n"
"""End-of-text token. It is whitespace, so it cannot collide with a word."""

_BLOCK_BYTES = 10 * MEGABYTE
_SYMBOL_BYTES_PER_BATCH = 3 * MEGABYTE
_SUFFIX_LENGTH = 2
_MAX_TABULATED_CONTEXTS = 1 << 21
# Packed blocks are about half the size of plain rows, so halve Spark's minimum partition size for training tasks.
_TRAINING_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k"
}


@dataclass(frozen=True)
class LmSettings:
    """Model size and training hyperparameters."""

    frequent_tokens: int = 768
    endings: int = 255
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 24
    batch_tokens: int = 2048
    learning_rate: float = 0.15
    epochs: int = 1
    averagings: int = 4
    """Number of times per epoch that the models trained in parallel tasks are averaged."""


@dataclass(frozen=True)
class _SymbolVocabulary:
    """Symbols in id order: frequent tokens, suffix classes, then one fallback symbol."""

    tokens: list[str]
    endings: list[str]
    masses: np.ndarray
    """Sum of the add-one smoothed token counts for each symbol."""
    train_tokens: int

    @property
    def other(self) -> int:
        return len(self.masses) - 1

    def assign(self, words: pa.Array, suffixes: pa.Array) -> np.ndarray:
        """Map words seen in training to their symbol ids."""
        token_ids = pc.index_in(words, pa.array(self.tokens, words.type))
        suffix_ids = pc.add(
            pc.index_in(suffixes, pa.array(self.endings, suffixes.type)),
            len(self.tokens),
        )
        return (
            pc.coalesce(token_ids, suffix_ids)
            .fill_null(self.other)
            .to_numpy()
            .astype(np.uint16)
        )


def score_documents(
    documents: DataFrame, held_out: Column, settings: LmSettings = LmSettings()
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token, so a null or
    empty text has one token. Duplicate rows are counted and scored individually. With no training documents, every
    token is unknown and all scores are 0. Input columns other than ``doc_id`` are dropped. Counts are exact, but the
    trained model varies slightly with partitioning. Empty input produces empty output.

    :return: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
        text's log10 probability under an add-one unigram model (``base_score``) and the trained model (``score``).
    """
    if settings.frequent_tokens + settings.endings + 2 > 1 << 16:
        raise ValueError("symbols must fit 16 bits")
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        col("text").cast("string").alias("text"),
    )
    with own_scratch_folder(documents.sparkSession):
        encoded_df, symbols = _encode_documents(texts, settings)
    total_mass = float(symbols.masses.sum())
    model = LogBilinear(
        symbols.masses / total_mass, settings.context, settings.dimensions
    )
    _train(model, encoded_df, settings)
    should_precompute = model.context_count <= min(
        symbols.train_tokens, _MAX_TABULATED_CONTEXTS
    )
    log_normalizers = (
        _precompute_log_normalizers(documents.sparkSession, model)
        if should_precompute
        else None
    )

    @arrow_udf("double")
    def model_score_udf(texts: pa.Array) -> pa.Array:
        score = partial(
            _score_texts,
            model,
            symbols.masses,
            log_normalizers.value if log_normalizers else None,
        )
        return pa.array(
            np.concatenate(
                [
                    score(texts[block])
                    for block in iter_block_slices(texts, _SYMBOL_BYTES_PER_BATCH)
                ]
            )
        )

    return encoded_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(symbols.train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * math.log10(total_mass)).alias(
            "base_score"
        ),
        (col("log_counts") + model_score_udf("symbols")).alias("score"),
    )


def _encode_documents(
    texts: DataFrame, settings: LmSettings
) -> tuple[DataFrame, _SymbolVocabulary]:
    """Count the training tokens, build the symbol vocabulary, and encode each document as symbol ids."""
    blocks_df = materialize_large_table(
        texts.mapInArrow(
            partial(_dictionary_encode_blocks, buckets=bucket_count(texts)),
            "documents array<struct<doc_id: long, held_out: boolean, n_tokens: long>>, codes binary, buckets binary,"
            " parcels array<struct<bucket: int, words: string, counts: binary>>",
        ).withColumn("block", monotonically_increasing_id()),
        "coded",
    )
    by_bucket = blocks_df.select("block", inline("parcels")).groupBy("bucket")
    schema = "bucket int, words array<string>, counts array<long>, parcels array<struct<block: long, places: binary>>"
    counts_df = materialize_large_table(
        by_bucket.applyInArrow(_count_bucket_words, schema), "counted"
    )
    vocab_df = counts_df.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    )
    symbols = _build_symbol_vocabulary(vocab_df, settings)
    with_suffixes_df = counts_df.withColumn("endings", transform("words", _word_suffix))
    schema = "block long, bucket int, counts binary, symbols binary"
    lookup_df = with_suffixes_df.mapInArrow(
        partial(_lookup_word_symbols, symbols=symbols), schema
    )

    cogrouped = (
        blocks_df.drop("parcels").groupBy("block").cogroup(lookup_df.groupBy("block"))
    )
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, symbols binary"
    with using_settings(texts.sparkSession, _TRAINING_SPARK_CONF):
        return checkpoint_rows(cogrouped.applyInArrow(_encode_block, schema)), symbols


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], _BLOCK_BYTES)
    ):
        doc_indices, codes, words = dictionary_encode_words(
            pc.ascii_lower(texts["text"].fill_null(""))
        )
        n_words = np.bincount(doc_indices, minlength=len(texts))
        codes = np.insert(codes, np.cumsum(n_words), len(words))
        words = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
        train_mask = np.repeat(
            ~texts["held_out"].to_numpy(zero_copy_only=False), n_words + 1
        )
        counts = np.bincount(codes[train_mask], minlength=len(words))
        documents = (
            texts.drop_columns("text")
            .append_column("n_tokens", pa.array(n_words + 1))
            .to_struct_array()
        )
        hashes = map(
            zlib.crc32, words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        bucket_ids = (np.fromiter(hashes, np.int64, len(words)) % buckets).astype(
            np.int32
        )
        packed_counts = _pack_word_counts(words, counts, bucket_ids)
        yield pa.record_batch(
            {
                "documents": to_list_array(documents, [len(documents)]),
                "codes": [zstandard.compress(codes, 1)],
                "buckets": [zstandard.compress(bucket_ids, 1)],
                "parcels": to_list_array(packed_counts, [len(packed_counts)]),
            }
        )


def _pack_word_counts(
    words: pa.Array, counts: np.ndarray, bucket_ids: np.ndarray
) -> pa.StructArray:
    """Build one struct per bucket with its words (space-separated, in dictionary code order) and their counts."""
    order, (buckets, sizes) = np.argsort(bucket_ids, kind="stable"), np.unique(
        bucket_ids, return_counts=True
    )
    joined_words = pc.binary_join(
        to_list_array(words.take(order), sizes), pa.scalar(" ", words.type)
    )
    packed_counts = to_binary_array(
        counts[order].astype(np.int32), lengths_to_offsets(sizes)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [buckets, joined_words, packed_counts], ["bucket", "words", "counts"]
    )


def _count_bucket_words(parcels: pa.Table) -> pa.Table:
    """Count a bucket's training words and map each block's words to 1-based indices into them (0 if unseen)."""
    word_lists = pc.split_pattern(parcels["words"].combine_chunks(), " ")
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    block_counts = to_byte_buffer(parcels["counts"].combine_chunks())[0].view(np.int32)
    counts = np.bincount(codes, block_counts).astype(np.int64)
    seen = counts > 0
    indices = to_binary_array(
        (np.cumsum(seen, dtype=np.int32) * seen)[codes], word_lists.offsets.to_numpy()
    ).cast(pa.binary())
    indices_by_block = pa.StructArray.from_arrays(
        [parcels["block"].combine_chunks(), indices], ["block", "places"]
    )
    columns = {
        "words": encoded.dictionary.filter(seen),
        "counts": counts[seen],
        "parcels": indices_by_block,
    }
    return pa.table(
        {
            "bucket": parcels["bucket"][:1],
            **{name: to_list_array(arr, [len(arr)]) for name, arr in columns.items()},
        }
    )


def _lookup_word_symbols(
    batches: Iterator[pa.RecordBatch], symbols: _SymbolVocabulary
) -> Iterator[pa.RecordBatch]:
    for bucket in (row for batch in batches for row in batch.to_struct_array()):
        counts = np.insert(bucket["counts"].values.to_numpy(), 0, 0)
        symbol_ids = np.insert(
            symbols.assign(bucket["words"].values, bucket["endings"].values),
            0,
            symbols.other,
        )
        block_ids, packed_indices = bucket["parcels"].values.flatten()
        data, offsets = to_byte_buffer(packed_indices)
        word_indices = data.view(np.int32)
        offsets = offsets // 4
        yield pa.record_batch(
            {
                "block": block_ids,
                "bucket": pa.repeat(bucket["bucket"], len(block_ids)),
                "counts": to_binary_array(counts[word_indices], offsets).cast(
                    pa.binary()
                ),
                "symbols": to_binary_array(symbol_ids[word_indices], offsets).cast(
                    pa.binary()
                ),
            }
        )


def _word_suffix(word: Column) -> Column:
    return right(word, lit(_SUFFIX_LENGTH))


def _build_symbol_vocabulary(
    vocab_df: DataFrame, settings: LmSettings
) -> _SymbolVocabulary:
    train_tokens, vocab_size = vocab_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    smoothed_df = vocab_df.selectExpr("word", "count + 1 AS mass")
    frequent = dict(
        smoothed_df.orderBy(desc("mass"), "word").take(settings.frequent_tokens)
    )
    rare_df = smoothed_df.filter(f"word NOT IN ({literal('', *frequent)})").withColumn(
        "word", _word_suffix(col("word"))
    )
    suffixes = dict(
        aggregate_by(rare_df, ["word"], mass="sum(mass)")
        .orderBy(desc("mass"), "word")
        .take(settings.endings)
    )
    masses = [*frequent.values(), *suffixes.values()]
    other_mass = train_tokens + vocab_size + 1 - sum(masses)
    return _SymbolVocabulary(
        list(frequent), list(suffixes), np.array([*masses, other_mass]), train_tokens
    )


def _encode_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    documents = pa.Table.from_struct_array(block["documents"][0].values)
    codes = np.frombuffer(zstandard.decompress(block["codes"][0].as_buffer()), np.int32)
    order = np.argsort(
        np.frombuffer(zstandard.decompress(block["buckets"][0].as_buffer()), np.int32),
        kind="stable",
    )
    counts = np.empty(len(order), np.int64)
    symbols = np.empty(len(order), np.uint16)
    answers = answers.sort_by("bucket")
    counts[order] = to_byte_buffer(answers["counts"].combine_chunks())[0].view(np.int64)
    symbols[order] = to_byte_buffer(answers["symbols"].combine_chunks())[0].view(
        np.uint16
    )
    offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
    return (
        documents.append_column(
            "n_known",
            [np.add.reduceat((counts > 0)[codes], offsets[:-1], dtype=np.int64)],
        )
        .append_column(
            "log_counts", [np.add.reduceat(np.log10(counts + 1)[codes], offsets[:-1])]
        )
        .append_column(
            "symbols", to_binary_array(symbols[codes], offsets).cast(pa.binary())
        )
    )


def _train(model: LogBilinear, encoded_df: DataFrame, settings: LmSettings) -> None:
    """Train on all training tokens, one document shard per round, averaging the per-task models in two stages."""
    n_reducers = math.isqrt(partition_count(encoded_df)) + 1
    for round_idx in range(settings.epochs * settings.averagings):
        shard_df = encoded_df.filter(
            f"NOT held_out AND pmod(xxhash64(doc_id) - {round_idx}, {settings.averagings}) = 0"
        )
        train_fn = partial(
            _train_partition, model=model, settings=settings, turn=round_idx
        )
        states_df = shard_df.select("symbols").mapInArrow(
            train_fn, "tokens long, state binary"
        )
        if (
            means := states_df.repartition(n_reducers)
            .mapInArrow(_average_model_states, states_df.schema)
            .toArrow()
        ):
            (mean,) = _average_model_states(means.to_batches())
            model.state = np.frombuffer(mean["state"][0].as_py(), np.float32).reshape(
                model.state.shape
            )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    model: LogBilinear,
    settings: LmSettings,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    model.state, n_tokens = model.state.copy(), 0
    for texts in (
        batch[0][block]
        for batch in batches
        for block in iter_block_slices(batch[0], _SYMBOL_BYTES_PER_BATCH)
    ):
        targets, offsets = _unpack_symbols(texts)
        contexts = model.contexts_of(targets, offsets)
        rng = np.random.default_rng([turn, zlib.crc32(targets)])
        minibatches = np.array_split(
            rng.permutation(len(targets)), -(-len(targets) // settings.batch_tokens)
        )
        negatives = rng.choice(
            len(model.frequencies),
            (len(minibatches), settings.noise_samples),
            p=model.frequencies,
        )
        for idx, noise in zip(minibatches, negatives):
            model.step(
                model.nce_gradient(contexts.take(idx, axis=0), targets[idx], noise),
                settings.learning_rate,
            )
        n_tokens += len(targets)
    if n_tokens:
        yield pa.record_batch({"tokens": [n_tokens], "state": [model.state.tobytes()]})


def _average_model_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_tokens, weighted_sum = 0, 0.0
    for row in (row for batch in batches for row in batch.to_pylist()):
        n_tokens += row["tokens"]
        weighted_sum += row["tokens"] * np.frombuffer(row["state"], np.float32).astype(
            np.float64
        )
    if n_tokens:
        yield pa.record_batch(
            {
                "tokens": [n_tokens],
                "state": [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
            }
        )


def _unpack_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    return data.view(np.uint16), offsets // 2


def _precompute_log_normalizers(spark: SparkSession, model: LogBilinear) -> Broadcast:
    """Broadcast each context's log normalizer to avoid recomputing it per block. The size depends only on the model."""

    @arrow_udf("double")
    def log_normalizer_udf(context_ids: pa.Array) -> pa.Array:
        return pa.array(model.log_totals(context_ids.to_numpy()))

    log_normalizers = (
        spark.range(model.context_count)
        .withColumn("total", log_normalizer_udf("id"))
        .toArrow()
    )
    return spark.sparkContext.broadcast(
        log_normalizers.sort_by("id")["total"].to_numpy()
    )


def _score_texts(
    model: LogBilinear,
    masses: np.ndarray,
    log_totals: np.ndarray | None,
    texts: pa.Array,
) -> np.ndarray:
    """Sum log10(symbol probability / symbol mass) over each text. The caller adds the per-token log counts."""
    targets, offsets = _unpack_symbols(texts)
    scores = (
        model.log_probabilities(
            model.contexts_of(targets, offsets), targets, log_totals
        )
        - np.log(masses)[targets]
    )
    return np.add.reduceat(scores, offsets[:-1]) / math.log(10)
