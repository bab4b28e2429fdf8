"""A toxicity classifier trained to avoid bias against texts that mention an identity group.

The model is a logistic regression on the unigrams, word prefixes and bigrams over-represented in toxic documents.
Abuse often names its target, so naive training learns that the identity term itself is toxic. To counter this, identity
terms in labelled sentences are swapped and any change in the logit is penalised (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019). The change d is the model applied to the difference of the two feature
vectors. Passing that difference to MLlib once with each label adds log cosh(d / 2), a smooth |d|, to the loss.

The full text is the only input. Null is treated as empty, and an empty text scores the same as a text with no toxic
features. Identical texts and duplicate rows get identical scores. Rows with a label other than 0 or 1 are excluded from
training. With no toxic examples every score is 0; with only toxic examples every score is 1. The score is a column
expression, so it cannot collide with existing columns.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillguard.llm.additive import sigmoid
from tillguard.llm.arrays import sum_over_tasks
from tillguard.llm.cluster import distribute_package
from tillguard.llm.identities import IDENTITY_FAMILIES, IdentitySwapper
from tillguard.llm.labelled import sample_labelled_documents
from tillguard.llm.texts import (
    TextBlock,
    make_byte_mask,
    chain,
    per_text,
    iter_text_blocks,
)
from tillguard.scratch import checkpoint, materialised

_WORD_BYTES = make_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_STEM_BYTES = 4
# Critical value of the G-test at p = 0.05.
_MIN_SIGNIFICANCE_SCORE = 3.84
# Candidates considered per selected feature, taken from the most frequent features in toxic documents.
_CANDIDATES_PER_FEATURE = 32
_EXAMPLE_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", "double")
    .add("weight", "double")
)
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class TrainingConfig:
    # Upper limits on the number of labelled documents and model features.
    most_rows: int = 100_000
    most_features: int = 2**15
    # Total weight of a document's counterfactuals, relative to a weight of 1 for its label. 0 disables the penalty.
    fairness: float = 4.0
    identity_families: Sequence[Sequence[str]] = IDENTITY_FAMILIES
    # Elastic-net regularisation strength, in units of one document's loss.
    shrinkage: float = 0.3


@dataclass(frozen=True)
class _Vocabulary:
    """The model's feature hashes, each with a scale factor that measures its association with toxicity."""

    hashes: pd.Index
    scales: np.ndarray

    def vectors(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: text indices, feature indices and values."""
        text_indices, hashes, n_words = _extract_features(block)
        feature_indices = self.hashes.get_indexer(hashes)
        n_features = max(len(self.hashes), 1)
        in_vocab = np.flatnonzero(feature_indices >= 0)
        flat_indices, counts = np.unique(
            text_indices[in_vocab] * n_features + feature_indices[in_vocab],
            return_counts=True,
        )
        text_indices, feature_indices = np.divmod(flat_indices, n_features)
        # Weak length normalisation: discount isolated matches in a long text without masking an abusive passage.
        length_norm = ((n_words + 20) / 300) ** 0.25
        return (
            text_indices,
            feature_indices,
            np.log1p(counts) * self.scales[feature_indices] / length_norm[text_indices],
        )

    def rows(self, block: TextBlock) -> list[dict[int, float]]:
        text_indices, feature_indices, values = self.vectors(block)
        offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
        return [
            dict(zip(feature_indices[a:b].tolist(), values[a:b].tolist()))
            for a, b in zip(offsets, offsets[1:])
        ]


@dataclass(frozen=True)
class ToxicityClassifier:
    lexicon: _Vocabulary
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityClassifier":
        """Train on up to ``training.most_rows`` documents whose ``doc_id`` has a ``label_col`` value in ``labels``."""
        distribute_package(documents.sparkSession)
        sample_df = sample_labelled_documents(
            documents,
            labels.where(F.col(label_col).isin(0, 1)),
            label_col,
            training.most_rows,
        )
        # Deduplicate, or every word of a heavily duplicated toxic document would appear significant.
        sample_df = (
            sample_df.select("text", (F.col("label") == 1).alias("toxic"))
            .fillna({"text": ""})
            .distinct()
        )
        sample_df = materialised(sample_df, "toxicity-sample")
        n_rows, n_toxic = sample_df.agg(F.count("*"), F.count_if("toxic")).first()
        if n_toxic in (0, n_rows):
            return cls(
                _Vocabulary(pd.Index([], "int64"), np.zeros(0)),
                np.zeros(0),
                math.inf if n_toxic else -math.inf,
            )
        vocabulary = _select_features(sample_df, training.most_features)
        examples = materialised(
            _build_training_examples(sample_df, vocabulary, training),
            "toxicity-examples",
        )
        examples = examples.coalesce(math.ceil(n_rows / _EXAMPLES_PER_TASK))
        # The bias is the last feature rather than MLlib's intercept, because it must cancel in difference vectors.
        regression = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=training.shrinkage / examples.agg(F.sum("weight")).first()[0],
            elasticNetParam=0.5,
            maxIter=60,
        )
        coefficients = regression.fit(examples).coefficients.toArray()
        return cls(vocabulary, coefficients[:-1], float(coefficients[-1]))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic."""
        return per_text(self._scores, "double", text)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return documents.where(self.score("text") < threshold)

    def _scores(self, block: TextBlock) -> pa.Array:
        text_indices, feature_indices, values = self.lexicon.vectors(block)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    text_indices, values * self.weights[feature_indices], len(block)
                )
            )
        )


def _extract_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices and hashes of all unigrams, prefixes and bigrams, in that order, and word counts per text."""
    block = block.lowered()
    words = block.spans(_WORD_BYTES)
    text_indices = words.owners()
    hashes = block.hashes(words.starts, words.lengths)
    long_words = np.flatnonzero(words.lengths > _STEM_BYTES)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    stems = ~block.hashes(
        words.starts[long_words], np.full(len(long_words), _STEM_BYTES)
    )
    bigrams = chain(hashes[bigram_starts], hashes[bigram_starts + 1])
    text_indices = np.concatenate(
        [text_indices, text_indices[long_words], text_indices[bigram_starts]]
    )
    return (
        text_indices,
        np.concatenate([hashes, stems, bigrams]).view(np.int64),
        words.counts,
    )


def _distinct_feature_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the feature hashes of each block, deduplicated within each text."""
    for block in iter_text_blocks(texts):
        text_indices, hashes, _ = _extract_features(block)
        yield hashes[~pd.Index(hashes + text_indices).duplicated()]


def _select_features(sample_df: DataFrame, max_features: int) -> _Vocabulary:
    """Select the features most significantly over-represented in toxic documents, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(
                np.concatenate(list(_distinct_feature_hashes(batch["text"]))),
                return_counts=True,
            )
            yield pa.record_batch({"hash": hashes, "n": counts})

    toxic_counts_df = (
        sample_df.where("toxic")
        .select("text")
        .mapInArrow(count_features, "hash long, n long")
    )
    toxic_counts_df = checkpoint(
        toxic_counts_df.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    )
    candidates = (
        toxic_counts_df.orderBy(F.desc("n"), "hash")
        .limit(_CANDIDATES_PER_FEATURE * max_features)
        .toArrow()
    )
    hashes = pd.Index(candidates["hash"].to_numpy())
    n_toxic = candidates["n"].to_numpy()

    def count_candidates(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for block_hashes in _distinct_feature_hashes(batch["text"]):
            np.add.at(counts, hashes.get_indexer(block_hashes), np.int32(1))

    n_clean = sum_over_tasks(
        sample_df.where("NOT toxic").select("text"),
        count_candidates,
        (len(hashes) + 1,),
        np.int32,
    )[:-1]
    # Under the null hypothesis, the toxic rate follows document count for frequent features and text length for rare ones.
    is_toxic = F.col("toxic").cast("int")
    length = F.octet_length("text") + 1
    base_rate = sample_df.agg(
        F.greatest(F.avg(is_toxic), F.sum(is_toxic * length) / F.sum(length))
    ).first()[0]
    toxic_rate = n_toxic / (n_toxic + n_clean)
    g_stat = 2 * (
        n_toxic * np.log(toxic_rate / base_rate)
        + n_clean * np.log(np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate))
    )
    significant = np.flatnonzero(
        (toxic_rate > base_rate) & (g_stat >= _MIN_SIGNIFICANCE_SCORE)
    )
    selected = significant[
        np.argsort(-g_stat[significant], kind="stable")[:max_features]
    ]
    return _Vocabulary(
        hashes[selected],
        np.log((n_toxic / base_rate + 1) / (n_clean / (1 - base_rate) + 1))[selected],
    )


def _build_training_examples(
    sample_df: DataFrame, vocabulary: _Vocabulary, training: TrainingConfig
) -> DataFrame:
    """Build one sparse example per document and two per counterfactual that changes any feature."""
    swapper = IdentitySwapper(training.identity_families)
    identity_hashes = _extract_features(TextBlock.of(list(swapper.substitutes)))[1][
        : len(swapper.substitutes)
    ]

    def iter_penalty_examples(
        text: bytes,
    ) -> Iterator[tuple[dict[int, float], float, float]]:
        mentions = list(swapper.counterfactuals(text.lower()))
        for sentence, swapped in mentions:
            original, *variants = vocabulary.rows(TextBlock.of([sentence, *swapped]))
            weight = training.fairness / (2 * len(mentions) * len(variants))
            for variant in variants:
                if diff := {
                    i: d
                    for i in original | variant
                    if (d := original.get(i, 0.0) - variant.get(i, 0.0))
                }:
                    yield from ((diff, 0.0, weight), (diff, 1.0, weight))

    def to_sparse_vector(row: dict[int, float]) -> dict:
        """Convert a row to MLlib's struct representation of a sparse vector."""
        indices = sorted(row)
        return {
            "type": 0,
            "size": len(vocabulary.hashes) + 1,
            "indices": indices,
            "values": [row[i] for i in indices],
        }

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = iter(batch["toxic"].to_pylist())
            for block in iter_text_blocks(batch["text"]):
                rows = [
                    (row | {len(vocabulary.hashes): 1.0}, float(next(labels)), 1.0)
                    for row in vocabulary.rows(block)
                ]
                # MLlib ignores zero-variance features. An empty row makes the bias vary and adds a constant loss.
                rows.append(({}, 0.0, float(len(block))))
                if training.fairness:
                    text_indices, hashes, _ = _extract_features(block)
                    for index in np.unique(
                        text_indices[pd.Index(hashes).isin(identity_hashes)]
                    ):
                        rows += iter_penalty_examples(block.text(index))
                vectors, targets, weights = zip(*rows)
                yield pa.record_batch(
                    [list(map(to_sparse_vector, vectors)), targets, weights],
                    schema=to_arrow_schema(_EXAMPLE_SCHEMA),
                )

    return sample_df.mapInArrow(featurise, _EXAMPLE_SCHEMA)
