"""Language-model scoring with a hashed maximum-entropy model, trained on all input texts across the cluster.

Each text is tokenised into all its words, with A-Z lowercased, plus an end-of-text token. Tokens are identified by a
64-bit hash and counted in a table that grows with the corpus. The most frequent words are broadcast, and the counts
and ranks of the rest are joined in, so every word is learned and predicted in context. For training, texts are
encoded as ranks once and stored in packed blocks of many tokens. Each step sums the gradient of its mini-batch across
executors and applies one AdaGrad update, so the weights don't depend on how the data is partitioned. Both the number
and the size of the mini-batches grow with the token count. The weight table has one column per distinct feature, up
to ``most_columns``; beyond that, hash collisions become increasingly common.

Null text is treated as empty, and an empty text contains only the end-of-text token. Duplicate rows are trained on
and scored individually, regardless of id. With no training data, every token maps to the unknown word, with
probability 1. Other columns are never read, and empty input produces empty output.

Fitting reduces the session's Arrow batch size unless it has been set explicitly.
"""

import math
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillguard.llm.arrays import aligned_zeros, aggregate_slices
from tillguard.llm.cluster import limit_arrow_batch_bytes, distribute_package
from tillguard.llm.maxent import (
    OUTPUTS,
    SMOOTHING,
    HashedSoftmax,
    Tokens,
    Vocabulary,
    get_context_offsets,
    compute_context_features,
)
from tillguard.llm.texts import TextBlock, per_text, iter_text_blocks
from tillguard.scratch import materialised, staged

# A rare token is shuffled with its history (the preceding words its features share); features are computed afterwards.
_RARE_TOKENS_TYPE = "array<struct<key: long, history: array<long>>>"
_PARTIAL_SCORES_TYPE = f"struct<n_tokens: long, log_counts: double, score: double, rare: {_RARE_TOKENS_TYPE}>"
# A packed block stores arrays as bytes. A text block has the ``lengths`` of its texts in tokens, the token ``ranks``
# (-1 for rare tokens) and the ``keys`` of the rare tokens. A ``rare`` block has one row per rare token: step, key or
# rank, and history.
_PACKED_BLOCK_SCHEMA = (
    "step long, bucket long, lengths binary, ranks binary, keys binary, rare binary"
)
# Sentinel step for rare tokens whose ranks have not been looked up yet.
_UNRANKED = -1
# Bytes of text to pack into blocks at a time.
_PACKED_BYTES = 2**23
# Approximate number of rare tokens joined with the vocabulary in one task.
_BUCKET_TOKENS = 2**18
# Words with the same count are bucketed for ranking by this many leading bits of their keys.
_BUCKET_BITS = 10
_MIN_COLUMNS = 2**14
# The distinct feature count is estimated by sampling the features whose hash is a multiple of this.
_FEATURE_STRIDE = 256
# In an epoch of n steps, each step processes about n times this many tokens.
_TOKENS_PER_STEP = 2**18
# AdaGrad's initial accumulator value. A feature must be seen about ten times before it gets a full-size update.
_DAMPING = 50.0
# Kept small because a task holds the weights, their gradient and several copies of each batch read from the JVM.
_BATCH_BYTES = 2**20
# Larger prediction batches amortise the per-class computation over more tokens.
_PREDICTION_BATCH_BYTES = 2**20
# Token counts are pre-aggregated over this many text blocks before Spark sums them.
_BLOCKS_PER_COUNT_BATCH = 32
# Each task fetches and sends a full table, which costs about as much as training on one token per column.
_TASK_TOKENS_PER_COLUMN = 3
# Minimum number of slices in which a step's gradient is aggregated and fetched.
_GRADIENT_PARTS = 16


@dataclass(frozen=True)
class TrainingConfig:
    # Offsets of the preceding words in each feature: a bigram, a trigram and a skip-bigram.
    contexts: Sequence[Sequence[int]] = ((1,), (1, 2), (2,))
    # Minimum number of updates per epoch.
    steps: int = 8
    epochs: int = 1
    learning_rate: float = 0.35
    # Size limits for the two broadcasts: 16 MB of counts and 64 MB of weights.
    most_frequent_words: int = 2**20
    most_columns: int = 2**20

    def steps_for(self, n_tokens: int) -> int:
        """Return the number of updates per epoch.

        It scales with the square root of the token count, so each step also grows and can use more executors.
        """
        return max(self.steps, math.ceil(math.sqrt(n_tokens / _TOKENS_PER_STEP)))


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    n_training_tokens: int
    contexts: Sequence[Sequence[int]]
    words: Broadcast
    weights: Broadcast

    @classmethod
    def fit(
        cls, documents_df: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on every ``text``, assigning each document to a step by a hash of ``doc_id``."""
        sc = documents_df.sparkSession.sparkContext
        distribute_package(documents_df.sparkSession)
        limit_arrow_batch_bytes(documents_df.sparkSession, _BATCH_BYTES)
        partial_counts_df = documents_df.select("text").mapInArrow(
            _count_tokens, "key long, count long"
        )
        counts_df = materialised(
            partial_counts_df.groupBy("key").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        counts_df, vocabulary = _rank_vocabulary(
            counts_df, training.most_frequent_words
        )
        n_tokens = int(vocabulary.counts @ vocabulary.n_words)
        words = sc.broadcast(vocabulary)

        # Every word is a bigram context, so a large vocabulary alone fills the weight table.
        is_table_full = (1,) in map(
            tuple, training.contexts
        ) and vocabulary.size > training.most_columns
        n_features = (
            training.most_columns
            if is_table_full
            else _estimate_distinct_features(documents_df, training.contexts)
        )
        n_columns = min(max(n_features, _MIN_COLUMNS), training.most_columns)
        weights = _train_weights(
            documents_df,
            counts_df,
            words,
            training,
            n_columns,
            training.steps_for(n_tokens),
        )
        return cls(
            counts_df,
            n_tokens,
            training.contexts,
            words,
            sc.broadcast(_AlignedArray(weights)),
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the text for each row.

        ``score`` comes from the model, and ``base_score`` from a unigram baseline with add-0.5 smoothing.
        """
        words = self.words
        contexts = self.contexts
        weights = self.weights

        def compute_partial_scores(block: TextBlock) -> pa.Array:
            tokens = Tokens.of(block)
            model = HashedSoftmax(words.value, weights.value)
            features = tokens.features(contexts)
            ranks = model.words.ranks(tokens.keys)
            scores = np.zeros(len(ranks))
            is_frequent = ranks >= 0
            scores[is_frequent] = model.log_probabilities(
                features.compress(is_frequent, axis=0), ranks[is_frequent]
            )
            sums = (
                tokens.per_text(values, float)
                for values in (model.words.log_counts[ranks], scores)
            )
            fields = (
                tokens.counts,
                *sums,
                _build_token_history_lists(tokens, contexts, ~is_frequent),
            )
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "log_counts", "score", "rare"]
            )

        @F.arrow_udf("double")
        def score_rare_tokens(histories: pa.Array, ranks: pa.Array) -> pa.Array:
            model = HashedSoftmax(words.value, weights.value)
            features = compute_context_features(
                _to_matrix(histories, len(get_context_offsets(contexts))), contexts
            )
            return pa.array(model.log_probabilities(features, ranks.to_numpy()))

        partial_scores = per_text(
            compute_partial_scores,
            _PARTIAL_SCORES_TYPE,
            "text",
            _PREDICTION_BATCH_BYTES,
        )
        scored_df = documents_df.select("doc_id", partial_scores.alias("part"))
        scored_df = materialised(
            scored_df.select(
                "doc_id", "part.*", F.monotonically_increasing_id().alias("row")
            ),
            "lm-scores",
        )
        rare_words_df = self.counts.filter(
            F.col("rank") >= len(words.value.frequent_keys)
        )
        # These join keys were rare in training. Any that are hot here are split by Spark's skew join handling.
        rare_df = scored_df.select("row", F.inline("rare")).join(
            rare_words_df, "key", "left"
        )
        aggregations = {
            "n_unknown": F.count_if(F.col("count") == 0),
            "rare_log_counts": F.sum(F.log10(F.col("count") + SMOOTHING)),
            "rare_score": F.sum(score_rare_tokens("history", "rank")),
        }
        rare_df = rare_df.fillna({"count": 0, "rank": words.value.size - 1})
        rare_df = rare_df.groupBy("row").agg(
            *(column.alias(name) for name, column in aggregations.items())
        )
        log_totals = F.col("n_tokens") * math.log10(words.value.total)
        joined_df = scored_df.join(rare_df, "row", "left").fillna(0, list(aggregations))
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"),
            (F.col("log_counts") + F.col("rare_log_counts") - log_totals).alias(
                "base_score"
            ),
            (F.col("score") + F.col("rare_score")).alias("score"),
        )


@dataclass(frozen=True)
class _AlignedArray:
    """Wrapper that unpickles as a memory-aligned copy of ``values``, for fast random row access."""

    values: np.ndarray

    def __reduce__(self) -> tuple:
        return (
            aligned_zeros,
            (self.values.shape, self.values.dtype),
            None,
            None,
            iter([(..., self.values)]),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys_per_block = (
        Tokens.of(block).keys
        for batch in batches
        for block in iter_text_blocks(batch["text"])
    )
    for keys in batched(keys_per_block, _BLOCKS_PER_COUNT_BATCH):
        yield pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "count"]
        )


def _rank_vocabulary(
    counts_df: DataFrame, max_frequent_words: int
) -> tuple[DataFrame, Vocabulary]:
    """Assign each word a ``rank`` by descending count and then by key, avoiding a single-partition sort of all words."""
    bucketed_df = counts_df.withColumn("bucket", F.shiftright("key", 64 - _BUCKET_BITS))
    bucket_sizes_df = bucketed_df.groupBy("count", "bucket").agg(
        F.count("*").alias("n_words")
    )
    # The histogram is small: n tokens produce fewer than sqrt(2 n) distinct counts.
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("n_words"))

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum("n_words").over(window) - F.col("n_words")

    starts_df = histogram_df.select(
        "count", count_preceding_words(Window.orderBy(F.desc("count"))).alias("start")
    )
    offsets_df = bucket_sizes_df.select(
        "count",
        "bucket",
        count_preceding_words(Window.partitionBy("count").orderBy("bucket")).alias(
            "offset"
        ),
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("count", "bucket").orderBy("key")) - 1
    )
    ranked_df = bucketed_df.join(offsets_df, ["count", "bucket"]).join(
        F.broadcast(starts_df), "count"
    )
    ranked_df = ranked_df.select(
        "key",
        "count",
        (F.col("start") + F.col("offset") + rank_in_bucket).alias("rank"),
    )
    ranked_df = materialised(ranked_df, "token-ranks")
    frequent_df = ranked_df.filter(F.col("rank") < max_frequent_words).select(
        "key", "rank"
    )
    keys = frequent_df.toArrow().sort_by("rank")["key"].to_numpy().copy()
    # Otherwise Arrow's memory pool would retain its freed buffers for the duration of training.
    pa.default_memory_pool().release_unused()
    histogram = histogram_df.toArrow().sort_by([("count", "descending")])
    return ranked_df, Vocabulary(
        keys, np.append(histogram["count"], 0), np.append(histogram["n_words"], 1)
    )


def _estimate_distinct_features(
    documents_df: DataFrame, contexts: Sequence[Sequence[int]]
) -> int:
    """Estimate the number of distinct context features across all texts."""

    def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                features = Tokens.of(block).features(contexts)
                yield pa.record_batch(
                    [np.unique(features[features & (_FEATURE_STRIDE - 1) == 0])],
                    ["feature"],
                )

    features_df = documents_df.select("text").mapInArrow(
        sample_features, "feature long"
    )
    return _FEATURE_STRIDE * features_df.distinct().count()


def _build_token_history_lists(
    tokens: Tokens, contexts: Sequence[Sequence[int]], mask: np.ndarray
) -> pa.Array:
    """Return one list per text with the key and history of each token selected by ``mask``."""
    histories = tokens.histories(contexts, mask)
    history_lists = pa.ListArray.from_arrays(
        np.arange(len(histories) + 1) * histories.shape[1], histories.ravel()
    )
    entries = pa.StructArray.from_arrays(
        [tokens.keys[mask], history_lists], ["key", "history"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(tokens.per_text(mask, np.int64))), entries
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def _train_weights(
    documents_df: DataFrame,
    counts_df: DataFrame,
    words: Broadcast,
    training: TrainingConfig,
    n_columns: int,
    n_steps: int,
) -> np.ndarray:
    """Train the weight table with mini-batch AdaGrad.

    Frequent tokens are looked up in the broadcast vocabulary, and rare tokens get their ranks from a join by bucket.
    """
    token_totals = dict(
        counts_df.groupBy(F.col("rank") < training.most_frequent_words)
        .agg(F.sum("count"))
        .collect()
    )
    n_frequent = token_totals.get(True, 0)
    n_rare = token_totals.get(False, 0)
    n_buckets = n_rare // _BUCKET_TOKENS + 1
    n_tasks = (n_frequent + n_rare) // (
        n_steps * n_columns * _TASK_TOKENS_PER_COLUMN
    ) + 1
    texts_df = documents_df.select(
        "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_steps)).alias("step")
    )
    blocks_df = texts_df.mapInArrow(
        lambda batches: _pack_batches(
            batches, words.value, training.contexts, n_buckets
        ),
        _PACKED_BLOCK_SCHEMA,
    )
    weights = _create_zero_memmap(n_columns)
    squared_grad_sums = _create_zero_memmap(n_columns).ravel()
    squared_grad_sums += _DAMPING
    with (
        staged(blocks_df, ["step"]) as blocks_df,
        staged(
            _rank_rare_tokens(blocks_df, counts_df, training, n_buckets), ["step"]
        ) as rare_df,
    ):
        # Text and rare-token blocks go to the same tasks, so give their partitions similar token counts.
        n_rare_partitions = (
            blocks_df.filter(F.col("step") == 0).rdd.getNumPartitions()
            * n_rare
            // max(n_frequent, 1)
            + 1
        )
        for step in list(range(n_steps)) * training.epochs:
            in_step = F.col("step") == step
            step_df = (
                blocks_df.filter(in_step)
                .unionByName(rare_df.filter(in_step).coalesce(n_rare_partitions))
                .coalesce(n_tasks)
            )
            for weight_slice, gradient in _iter_gradient_slices(
                step_df, words, training.contexts, weights
            ):
                squared_grad_sums[weight_slice] += gradient**2
                weights.ravel()[weight_slice] -= (
                    training.learning_rate
                    * gradient
                    / np.sqrt(squared_grad_sums[weight_slice])
                )
    return weights


def _make_packed_block(
    step: int, bucket: int = 0, **arrays: np.ndarray
) -> pa.RecordBatch:
    binary_columns = dict.fromkeys(("lengths", "ranks", "keys", "rare"), [b""])
    binary_columns |= {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.record_batch({"step": [step], "bucket": [bucket], **binary_columns})


def _unpack_arrays(
    binary_column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(value.as_buffer() for value in binary_column), dtype
    )


def _group_by_label(
    rows: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of ``(label, rows)`` pairs, one per distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(rows.take(order, axis=0), starts[1:]))


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive record batches into batches of about ``n_bytes`` bytes."""
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while buffered_bytes < n_bytes and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    words: Vocabulary,
    contexts: Sequence[Sequence[int]],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield packed blocks of texts grouped by step, and of their rare tokens grouped by key bucket."""
    for batch in _rebatch_by_size(batches, _PACKED_BYTES):
        rare_chunks = []
        for step, row_indices in _group_by_label(
            np.arange(len(batch)), batch["step"].to_numpy()
        ):
            for tokens in map(
                Tokens.of, iter_text_blocks(batch["text"].take(row_indices))
            ):
                ranks = words.ranks(tokens.keys).astype(np.int32)
                rare_indices = np.flatnonzero(ranks < 0)
                rare_chunks.append(
                    np.column_stack(
                        [
                            np.full(len(rare_indices), step),
                            tokens.keys[rare_indices],
                            tokens.histories(contexts, rare_indices),
                        ]
                    )
                )
                yield _make_packed_block(
                    step,
                    lengths=tokens.counts,
                    ranks=ranks,
                    keys=tokens.keys[rare_indices],
                )
        rare_tokens = np.concatenate(rare_chunks)
        for bucket, bucket_tokens in _group_by_label(
            rare_tokens, rare_tokens[:, 1] % n_buckets
        ):
            yield _make_packed_block(_UNRANKED, bucket, rare=bucket_tokens)


def _rank_rare_tokens(
    blocks_df: DataFrame, counts_df: DataFrame, training: TrainingConfig, n_buckets: int
) -> DataFrame:
    """Replace the keys of rare tokens with their ranks and repack them by step.

    Frequent words are excluded, so the join has no hot keys.
    """

    def rank_bucket(bucket: pa.Table, words: pa.Table) -> pa.Table:
        rare_tokens = _unpack_arrays(bucket["rare"]).reshape(
            -1, 2 + len(get_context_offsets(training.contexts))
        )
        word_indices = pc.index_in(pa.array(rare_tokens[:, 1]), words["key"])
        rare_tokens = rare_tokens.compress(np.asarray(word_indices.is_valid()), axis=0)
        rare_tokens[:, 1] = words["rank"].take(word_indices.drop_null()).to_numpy()
        ranked_blocks = [
            _make_packed_block(step, rare=step_tokens)
            for step, step_tokens in _group_by_label(rare_tokens, rare_tokens[:, 0])
        ]
        return pa.Table.from_batches(
            ranked_blocks, _make_packed_block(_UNRANKED).schema
        )

    tokens_df = blocks_df.filter(F.col("step") == _UNRANKED).select("bucket", "rare")
    rare_words_df = counts_df.filter(F.col("rank") >= training.most_frequent_words)
    rare_words_df = rare_words_df.select(
        F.pmod("key", F.lit(n_buckets)).alias("bucket"), "key", "rank"
    )
    return (
        tokens_df.groupBy("bucket")
        .cogroup(rare_words_df.groupBy("bucket"))
        .applyInArrow(rank_bucket, _PACKED_BLOCK_SCHEMA)
    )


def _create_zero_memmap(n_columns: int) -> np.ndarray:
    """Create a zero-filled array for sequential access, memory-mapped to a temporary file with the same lifetime."""
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, np.float32, "w+", shape=(n_columns, OUTPUTS)))


def _iter_gradient_slices(
    blocks_df: DataFrame,
    words: Broadcast,
    contexts: Sequence[Sequence[int]],
    weights: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the flattened gradient over ``blocks_df``, using a snapshot of ``weights`` taken at the start."""
    broadcast_weights = blocks_df.sparkSession.sparkContext.broadcast(
        _AlignedArray(weights)
    )

    def accumulate_gradient(gradient: np.ndarray, batch: pa.RecordBatch) -> None:
        model = HashedSoftmax(words.value, broadcast_weights.value)
        rare_tokens = _unpack_arrays(batch["rare"]).reshape(
            -1, 2 + len(get_context_offsets(contexts))
        )
        model.add_gradient(
            gradient,
            compute_context_features(rare_tokens[:, 2:], contexts),
            rare_tokens[:, 1].copy(),
        )
        ranks = _unpack_arrays(batch["ranks"], np.int32)
        keys = np.empty(len(ranks), np.int64)
        is_frequent = ranks >= 0
        ranks = ranks[is_frequent].astype(np.int64)
        keys[is_frequent], keys[~is_frequent] = model.words.frequent_keys.take(
            ranks
        ), _unpack_arrays(batch["keys"])
        model.add_gradient(
            gradient,
            Tokens(keys, _unpack_arrays(batch["lengths"])).features(
                contexts, is_frequent
            ),
            ranks,
        )

    slices_rdd = aggregate_slices(
        blocks_df, accumulate_gradient, weights.shape, np.float32, _GRADIENT_PARTS
    ).rdd.cache()
    try:
        # count() materialises the slices in parallel; toLocalIterator alone would compute one partition at a time.
        # Running it in the JVM avoids a second Python worker per task.
        slices_rdd._jrdd.count()
        for row in slices_rdd.toLocalIterator():
            values = np.frombuffer(row.content, np.float32)
            yield slice(row.slice, row.slice + len(values)), values
    finally:
        # Clean up shuffle files eagerly. If left to the garbage collector, gradients accumulate on disk across steps.
        slices_rdd.unpersist().cleanShuffleDependencies(blocking=True)
        broadcast_weights.destroy()
        # Force a GC, as the JVM tends to grow its heap instead of reclaiming its copies of the weights and gradient.
        blocks_df.sparkSession._jvm.java.lang.System.gc()
