"""Tests for the language model: token counts against a Counter, probability normalisation, and held-out scoring."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    WORDS_BY_LANG,
    make_documents_df,
    make_edge_case_rows,
    add_extra_columns,
    split_words,
)
from tests.support import count_shuffled_rows
from tillguard.llm import language_model
from tillguard.llm.language_model import LanguageModel, TrainingConfig
from tillguard.llm.maxent import OUTPUTS, HashedSoftmax, Vocabulary

VOCABULARY = sorted(set(WORDS_BY_LANG["north"]))[:30]


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state, words = random.Random(seed), seed, []
    for _ in range(80):
        state = (7 * state + rng.choice([1, 2])) % len(VOCABULARY)
        words.append(VOCABULARY[state])
    return " ".join(words)


def tokenize_text(text: str | None) -> list[str | None]:
    return [*split_words(text), None]


def test_token_counts_are_complete_with_small_broadcast_vocabulary(spark):
    rows = make_edge_case_rows() + [(50, "words never seen, but one")]
    counts = Counter(
        token for _, text in make_edge_case_rows() for token in tokenize_text(text)
    )
    model = LanguageModel.fit(
        make_documents_df(spark, make_edge_case_rows()),
        TrainingConfig(steps=2, most_frequent_words=40),
    )
    scored_rows = model.score(
        add_extra_columns(make_documents_df(spark, rows), "score", "part", "row", "key")
    ).collect()
    assert model.n_training_tokens == counts.total()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in scored_rows:
        tokens = tokenize_text(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0


def test_word_order_is_learned(spark):
    model = LanguageModel.fit(
        make_documents_df(
            spark, [(seed, generate_markov_text(seed)) for seed in range(300)]
        ),
        TrainingConfig(steps=4),
    )
    held_out_text = generate_markov_text(1000)
    shuffled_text = " ".join(random.Random(6).sample(held_out_text.split(), 80))
    original_row, shuffled_row = (
        model.score(make_documents_df(spark, enumerate([held_out_text, shuffled_text])))
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        shuffled_row.score
        < original_row.base_score
        < 0.6 * original_row.base_score
        < original_row.score
    )


def test_sequence_probabilities_sum_to_one(spark):
    texts = ["", "a", "a", "a a"] * 300
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(texts)), TrainingConfig(steps=4)
    )
    words = ("a", "unknown")
    all_texts = [
        " ".join(words[n >> i & 1] for i in range(length))
        for length in range(11)
        for n in range(2**length)
    ]
    scored_rows = model.score(make_documents_df(spark, enumerate(all_texts))).collect()
    assert sum(10**row.score for row in scored_rows) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("most_frequent_words", [2**20, 40])
def test_learns_successors_of_rare_words(spark, most_frequent_words):
    common_text = " ".join(f"common{n}" for n in range(400))
    texts = [common_text] * 40 + [f"cue{n} answer{n}" for n in range(500)] * 30
    config = TrainingConfig(steps=4, most_frequent_words=most_frequent_words)
    model = LanguageModel.fit(make_documents_df(spark, enumerate(texts)), config)
    cues = range(0, 500, 50)
    candidates = [
        (500 * cue + n, f"cue{cue} answer{n}") for cue in cues for n in range(500)
    ]
    scores = {
        row.doc_id: row.score
        for row in model.score(make_documents_df(spark, candidates)).collect()
    }
    assert [
        max(range(500), key=lambda n: scores[500 * cue + n]) for cue in cues
    ] == list(cues)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = [(seed, generate_markov_text(seed)) for seed in range(50)]
    models = (
        LanguageModel.fit(
            make_documents_df(spark, rows),
            TrainingConfig(steps=2, most_frequent_words=n),
        )
        for n in (5, 100)
    )
    input_df = make_documents_df(spark, [*rows, (50, "never seen")])
    join_scores, broadcast_scores = (
        {row.doc_id: row.score for row in model.score(input_df).collect()}
        for model in models
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-5)


def test_word_probabilities_sum_to_one_for_large_vocabulary():
    vocab = Vocabulary(
        np.array([], np.int64),
        np.array([90_000, 700, 3, 1, 0]),
        np.array([1, 20, 5000, 70_000, 1]),
    )
    features = np.full((vocab.size, 1), 7)
    ranks = np.arange(vocab.size)
    weights = np.random.default_rng(0).normal(size=(1000, OUTPUTS)).astype(np.float32)
    assert (
        10 ** HashedSoftmax(vocab, weights).log_probabilities(features, ranks)
    ).sum() == pytest.approx(1, abs=1e-5)
    unigram_probs = np.repeat(vocab.counts + 0.5, vocab.n_words) / vocab.total
    np.testing.assert_allclose(
        10 ** HashedSoftmax(vocab, 0 * weights).log_probabilities(features, ranks),
        unigram_probs,
        1e-5,
    )


def test_weight_table_is_sized_by_distinct_feature_count(spark):
    text = " ".join(f"word{n}" for n in range(20_000))
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate([text] * 3)), TrainingConfig(steps=1)
    )
    assert model.weights.value.size / OUTPUTS == pytest.approx(
        20_000 * len(model.contexts), rel=0.2
    )


def test_training_steps_scale_with_token_count():
    assert [
        TrainingConfig().steps_for(n_tokens) for n_tokens in (0, 2**20, 2**26, 2**32)
    ] == [8, 8, 16, 128]


def test_arrow_batch_size_is_bounded_after_fit(spark):
    session = spark.newSession()
    LanguageModel.fit(make_documents_df(session, [(1, "a b")]), TrainingConfig(steps=1))

    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    texts_df = session.range(0, 2000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    assert (
        max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2**21
    )


def test_fit_does_not_load_weight_table_into_driver_memory(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "array_join(sequence(id * 100, id * 100 + 99), ' ') AS text"
    )
    tracemalloc.start()
    try:
        model = LanguageModel.fit(docs_df, TrainingConfig(steps=1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.weights.value.nbytes == 2**26 and peak_bytes < 2**25


def test_gradients_accumulate_for_tokens_sharing_a_hash_bucket():
    rng = np.random.default_rng(0)
    vocab = Vocabulary(
        np.array([], np.int64), np.array([9, 1, 0]), np.array([3, 500, 1])
    )
    model = HashedSoftmax(vocab, rng.normal(size=(50, OUTPUTS)).astype(np.float32))
    features = rng.integers(-(2**63), 2**63, (200, 3))
    ranks = rng.integers(0, vocab.size, 200)
    batch_gradient = np.zeros_like(model.weights)
    sequential_gradient = np.zeros_like(model.weights)
    model.add_gradient(batch_gradient, features, ranks)
    for i in range(len(ranks)):
        model.add_gradient(sequential_gradient, features[i : i + 1], ranks[i : i + 1])
    np.testing.assert_allclose(batch_gradient, sequential_gradient, atol=1e-5)


def test_each_word_class_is_split_once_regardless_of_token_count(monkeypatch):
    vocab = Vocabulary(np.array([], np.int64), np.array([9, 0]), np.array([500, 1]))
    original_split = Vocabulary.split
    split_ranges = []
    monkeypatch.setattr(
        Vocabulary,
        "split",
        lambda self, *bounds: split_ranges.extend(zip(*bounds))
        or original_split(self, *bounds),
    )
    model = HashedSoftmax(vocab, np.zeros((50, OUTPUTS), np.float32))
    model.log_probabilities(
        np.zeros((50_000, 1), np.int64), np.arange(50_000) % vocab.size
    )
    assert set(Counter(split_ranges).values()) == {1}


def test_learns_rare_tokens_without_staging_one_row_per_token(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(seed, generate_markov_text(seed)) for seed in range(300)]
    ).coalesce(2)
    broadcast_model = LanguageModel.fit(docs_df, TrainingConfig(steps=2))
    row_counts = []
    original_staged = language_model.staged
    monkeypatch.setattr(
        language_model,
        "staged",
        lambda df, by: row_counts.append(df.count()) or original_staged(df, by),
    )
    monkeypatch.setattr(language_model, "_BUCKET_TOKENS", 5000, raising=False)
    join_model = LanguageModel.fit(
        docs_df, TrainingConfig(steps=2, most_frequent_words=3)
    )
    assert sum(row_counts) < 50
    np.testing.assert_allclose(
        join_model.weights.value, broadcast_model.weights.value, atol=1e-4
    )


def test_scoring_shuffles_only_rare_tokens_with_two_context_words(spark, monkeypatch):
    session = spark.newSession()
    text = " ".join(f"word{n}" for n in range(1000))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    model = LanguageModel.fit(
        make_documents_df(session, [(1, text)]),
        TrainingConfig(steps=1, most_frequent_words=990),
    )
    captured_dfs = []
    original_materialised = language_model.materialised
    monkeypatch.setattr(
        language_model,
        "materialised",
        lambda *args: captured_dfs.append(original_materialised(*args))
        or captured_dfs[-1],
    )
    scored_df = model.score(
        make_documents_df(
            session, [(1, "word1 word2 unseen")] * 2 + [(2, None), (None, "")]
        )
    )
    assert count_shuffled_rows(spark, scored_df.collect) < 50
    assert {
        len(context) for row in captured_dfs[0].collect() for _, context in row.rare
    } == {2}
    assert Counter(row[:3] for row in scored_df.collect()) == {
        (1, 4, 3): 2,
        (2, 1, 1): 1,
        (None, 1, 1): 1,
    }


def test_rare_tokens_in_edge_case_texts_support_custom_contexts(spark):
    input_df = make_documents_df(
        spark,
        [
            (1, generate_markov_text(1)),
            (1, generate_markov_text(1)),
            (2, None),
            (3, ""),
            (None, "one"),
        ],
    )
    configs = (
        TrainingConfig(contexts=((4, 1), (3,)), steps=1, most_frequent_words=n)
        for n in (2, 100)
    )
    results = (
        LanguageModel.fit(input_df, config).score(input_df).orderBy("doc_id").collect()
        for config in configs
    )
    join_scores, broadcast_scores = ([row.score for row in rows] for rows in results)
    assert len(join_scores) == 5 and join_scores == pytest.approx(
        broadcast_scores, rel=1e-5
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), TrainingConfig(steps=1))
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0))
    assert model.score(make_documents_df(spark, [])).collect() == []
