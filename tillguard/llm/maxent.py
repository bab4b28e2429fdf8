"""Numerical routines for a hashed maximum-entropy language model, applied to one block of texts at a time.

Words are binned by frequency into 16 classes (Mikolov et al., "Strategies for Training Large Scale Neural Network
Language Models", 2011), and each class is split recursively until every leaf holds a single word:

    P(word | history) = P(class | history) P(subclass | class, history) ... P(word | last class, history).

Every factor is a softmax over weights hashed by n-gram or skip-gram feature and by class. The softmaxes use word
counts as priors, so with all weights zero this is exactly the smoothed unigram model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd

from tillguard.llm.texts import TextBlock, chain, positions_within_groups

OUTPUTS = 16
SMOOTHING = 0.5

_TOKENS_PER_RUN = 2**12
# Row n holds the bin edges of an n-word class with one word per bin, relative to the class's first rank.
_SINGLE_WORD_BOUNDS = np.minimum.outer(np.arange(OUTPUTS + 1), np.arange(OUTPUTS + 1))
# Weights are viewed as complex numbers to add two at a time. These are the pair indices for each row of a batch.
_OUTPUT_PAIR_INDICES = np.tile(np.arange(OUTPUTS // 2), _TOKENS_PER_RUN)
_BEGIN, _END = np.uint64(0), np.uint64(1)


@dataclass(frozen=True)
class Tokens:
    """Hashes of each text's lower-cased words, followed by an end-of-text token."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Tokens":
        words = block.spans()
        hashes = block.lowered().hashes(words.starts, words.lengths)
        return cls(
            np.insert(hashes, np.cumsum(words.counts), _END).view(np.int64),
            words.counts + 1,
        )

    def per_text(self, values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(
            values, np.cumsum(self.counts) - self.counts, dtype=dtype
        )

    def features(
        self,
        contexts: Sequence[Sequence[int]],
        selection: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a row of context hashes per selected token. A context lists the offsets of preceding words."""
        return compute_context_features(self.histories(contexts, selection), contexts)

    def histories(
        self,
        contexts: Sequence[Sequence[int]],
        selection: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a row per selected token with the word key at each offset from ``get_context_offsets``."""
        keys = self.keys.view(np.uint64)
        position = positions_within_groups(self.counts)[selection]
        lagged = [
            np.where(position >= lag, np.roll(keys, lag)[selection], _BEGIN)
            for lag in get_context_offsets(contexts)
        ]
        return np.stack(lagged).view(np.int64).T


def get_context_offsets(contexts: Sequence[Sequence[int]]) -> list[int]:
    """Return the distinct lookback offsets used by the contexts, in ascending order."""
    return sorted({offset for context in contexts for offset in context})


def compute_context_features(
    histories: np.ndarray, contexts: Sequence[Sequence[int]]
) -> np.ndarray:
    """Compute hashed context features from rows of ``Tokens.histories``."""
    keys_by_offset = dict(
        zip(get_context_offsets(contexts), histories.T.view(np.uint64))
    )
    hashes = [
        reduce(
            chain,
            (keys_by_offset[offset] for offset in context),
            np.uint64([context_id]),
        )
        for context_id, context in enumerate(contexts, 1)
    ]
    return np.stack(hashes, axis=1).view(np.int64)


@dataclass(frozen=True)
class WordClasses:
    """The class hierarchy for a set of words. Bin ``OUTPUTS * c + i`` is output ``i`` of class ``c``."""

    # The leaf bin of each word.
    leaves: np.ndarray
    # Per class: its bin in the parent class (-1 for the root), its hash, and the smoothed count of each output.
    parents: np.ndarray
    hashes: np.ndarray
    priors: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """All tokens ranked by descending count, followed by the unknown word. A class is a range of ranks.

    Classes depend only on the histogram of word counts, so keys are stored for just the most frequent words.
    """

    frequent_keys: np.ndarray
    # The distinct counts in descending order, ending with 0 for the unknown word, and the number of words with each.
    counts: np.ndarray
    n_words: np.ndarray

    @property
    def size(self) -> int:
        return int(self.n_words.sum())

    @property
    def total(self) -> float:
        """The total smoothed count, including the unknown word."""
        return float(self._cumulative[1][-1])

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank, or -1 if it is not a frequent word."""
        return self._index.get_indexer(keys)

    @cached_property
    def log_counts(self) -> np.ndarray:
        """log10 of each frequent word's smoothed count, indexed by rank, with 0 at index -1."""
        count_indices = np.searchsorted(
            np.cumsum(self.n_words), np.arange(len(self.frequent_keys)), "right"
        )
        return np.append(np.log10(self.counts + SMOOTHING)[count_indices], 0)

    def classes(self, ranks: np.ndarray) -> WordClasses:
        """Build the class hierarchy for distinct, ascending word ranks. Each class is split only once."""
        active = np.arange(len(ranks))
        leaves = np.empty(len(ranks), np.int64)
        levels = []
        n_bins = 0
        low = np.array([0])
        high = np.array([self.size])
        parents = np.array([-1])
        while len(low):
            edges, priors = self.split(low, high)
            levels.append(
                (
                    parents,
                    chain(low.view(np.uint64), high.view(np.uint64)),
                    priors.astype(np.float32),
                )
            )
            starts = edges.ravel().searchsorted(ranks[active], "right") - 1
            bins = n_bins + starts - starts // (OUTPUTS + 1)
            leaves[active], n_bins = bins, n_bins + priors.size
            low = edges.take(starts)
            high = edges.take(starts + 1)
            needs_split = high - low > 1
            first = np.flatnonzero(needs_split & _is_group_start(bins))
            active = active[needs_split]
            low = low[first]
            high = high[first]
            parents = bins[first]
        return WordClasses(leaves, *map(np.concatenate, zip(*levels)))

    def split(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each class into bins of roughly equal smoothed count. Return the bin edges and counts per class."""
        # Fast path: most classes hold a few words with the same count and get one bin per word.
        ends = self._cumulative[0][1:]
        sizes = np.minimum(high - low, OUTPUTS)
        count_indices = ends.searchsorted(low, "right")
        edges = _SINGLE_WORD_BOUNDS.take(sizes, axis=0)
        priors = np.diff(_SINGLE_WORD_BOUNDS).astype(float).take(sizes, axis=0)
        edges += low[:, None]
        priors *= (self.counts[count_indices] + SMOOTHING)[:, None]
        remaining = np.flatnonzero(
            (high - low > OUTPUTS) | (high > ends[count_indices])
        )
        edges[remaining], priors[remaining] = self._split_by_count(
            low[remaining], high[remaining]
        )
        return edges, priors

    def _split_by_count(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ranks, masses = self._cumulative
        bins = np.arange(OUTPUTS + 1)
        low = low[:, None]
        high = high[:, None]
        low_mass = np.interp(low, ranks, masses)
        high_mass = np.interp(high, ranks, masses)
        edges = np.rint(
            np.interp(
                low_mass + (high_mass - low_mass) * (bins / OUTPUTS), masses, ranks
            )
        ).astype(np.int64)
        # A word that exceeds a bin's share still takes only one bin. Empty bins have zero count and zero probability.
        edges = np.minimum(np.maximum(edges, low + bins), high)
        return edges, np.diff(np.interp(edges, ranks, masses))

    @cached_property
    def _cumulative(self) -> tuple[np.ndarray, np.ndarray]:
        """The ranks at which the count changes, and the cumulative smoothed count before each."""
        masses = self.n_words * (self.counts + SMOOTHING)
        return np.append(0.0, np.cumsum(self.n_words)), np.append(
            0.0, np.cumsum(masses)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent_keys)


@dataclass(frozen=True)
class HashedSoftmax:
    """Hierarchical softmax. Each (feature, class) pair hashes to a bucket of ``weights`` with one weight per output."""

    words: Vocabulary
    weights: np.ndarray

    def log_probabilities(self, features: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token."""
        probabilities = np.ones(len(ranks))
        for indices, _, odds, targets in self._softmaxes(features, ranks):
            probabilities[indices] *= odds.take(targets) / np.einsum("ij->i", odds)
        return np.log10(probabilities)

    def add_gradient(
        self, gradient: np.ndarray, features: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Accumulate the gradient of the tokens' negative log-likelihood, updating only their features' buckets."""
        for _, buckets, errors, targets in self._softmaxes(features, ranks):
            errors /= np.einsum("ij->i", errors)[:, None]
            errors.ravel()[targets] -= 1
            for feature_buckets in buckets:
                _scatter_add_rows(gradient, feature_buckets, errors)

    def _softmaxes(
        self, features: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token indices, hash buckets, odds, targets) for each softmax factor, in bounded batches of tokens.

        The odds have one row per token. The targets index the true outputs in the flattened odds.
        """
        # Sorting by rank makes each class's tokens contiguous, and many of them read the same weights.
        order = np.argsort(ranks)
        is_new_rank = _is_group_start(ranks.take(order))
        classes = self.words.classes(ranks.take(order[is_new_rank]))
        leaves = classes.leaves.take(is_new_rank.cumsum() - 1)
        for start in range(0, len(order), _TOKENS_PER_RUN):
            indices, bins = (
                order[start : start + _TOKENS_PER_RUN],
                leaves[start : start + _TOKENS_PER_RUN],
            )
            hashes = np.ascontiguousarray(features.take(indices, axis=0).T).view(
                np.uint64
            )
            while len(indices):
                class_ids = bins // OUTPUTS
                buckets = hashes + classes.hashes.take(class_ids)
                buckets >>= 32
                buckets *= np.uint64(len(self.weights))
                buckets >>= 32
                buckets = buckets.view(np.int64)
                targets = (np.arange(len(indices)) - class_ids) * OUTPUTS + bins
                yield indices, buckets, self._odds(
                    buckets, classes.priors.take(class_ids, axis=0)
                ), targets
                bins = classes.parents.take(class_ids)
                if bins.min() < 0:
                    non_root = np.flatnonzero(bins >= 0)
                    indices, bins, hashes = (
                        array.take(non_root, axis=-1)
                        for array in (indices, bins, hashes)
                    )

    def _odds(self, buckets: np.ndarray, prior: np.ndarray) -> np.ndarray:
        odds = self.weights.take(buckets[0], axis=0)
        for feature_buckets in buckets[1:]:
            odds += self.weights.take(feature_buckets, axis=0)
        np.exp(odds, out=odds)
        odds *= prior
        return odds


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add a batch of rows to ``table`` at ``indices``. Faster than an element-wise ``np.add.at``."""
    sums = table.take(indices, axis=0)
    row_ids = np.arange(len(indices), dtype=np.int32)
    row_dtype = f"V{table.strides[0]}"
    sums += rows
    # The target rows are in the CPU cache and about to be overwritten, so use them to record each one's last writer.
    last_writers = table.view(np.int32)[:, 0]
    last_writers[indices] = row_ids
    (duplicates,) = (last_writers[indices] != row_ids).nonzero()
    table.view(row_dtype)[:, 0][indices] = sums.view(row_dtype)[:, 0]
    # Only the last row for each duplicate index has been added, so add the rest.
    flat_indices = (indices.take(duplicates) * (OUTPUTS // 2)).repeat(OUTPUTS // 2)
    flat_indices += _OUTPUT_PAIR_INDICES[: len(flat_indices)]
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices,
        rows.take(duplicates, axis=0).view(np.complex64).ravel(),
    )
