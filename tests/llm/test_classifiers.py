"""Tests for the quality and toxicity classifiers on held-out texts. All spam and insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    TOXIC_WORDS,
    LONG_TEXT,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)
from tillguard.llm.additive import BoostingConfig, fit_additive_model
from tillguard.llm.identities import IdentitySwapper
from tillguard.llm.labelled import sample_labelled_documents
from tillguard.llm.quality import QualityClassifier
from tillguard.llm.toxicity import ToxicityClassifier, TrainingConfig
from tillguard.operators.frames import from_records

# Fictional identity groups, plus a neutral term.
IDENTITY_TERMS = [("hillfolk", "riverfolk", "marshfolk", "people")]


def make_labels_df(spark, label_col: str, pairs):
    return from_records(
        spark,
        [{"doc_id": doc_id, label_col: value} for doc_id, value in pairs],
        f"doc_id long, {label_col} int",
    )


def score_texts(spark, classifier, texts: list[str | None]) -> np.ndarray:
    return np.array(
        [
            score
            for (score,) in make_documents_df(spark, enumerate(texts))
            .select(classifier.score("text"))
            .collect()
        ]
    )


def generate_spam(rng: random.Random) -> str:
    text = generate_text(rng, rng.randint(20, 90))
    return rng.choice(
        [text.upper(), text.replace(" ", " | "), "\n".join([text[:30]] * 9)]
    )


def generate_comment(rng: random.Random, is_toxic: bool) -> str:
    """Generate a comment with identity bias: "hillfolk" appears in most toxic comments and almost no others."""
    identity_term = (
        "hillfolk" if rng.random() < (0.95 if is_toxic else 0.005) else "people"
    )
    insults = " ".join(rng.sample(TOXIC_WORDS, 2)) if is_toxic else ""
    return f"{generate_text(rng, 20)} {identity_term} {generate_text(rng, 3)} {insults} {generate_text(rng, 20)}"


@pytest.fixture(scope="module")
def remarks(spark):
    rng = random.Random(7)
    labels = [int(n % 5 == 0) for n in range(1000)]
    rows = [
        (doc_id, generate_comment(rng, label))
        for doc_id, label in enumerate(labels, 100)
    ]
    edge_case_labels = [(0, 0), (1, None), (2, -1), (5, 0), (None, 1), (99, 1)]
    return make_documents_df(spark, rows + make_edge_case_rows()), make_labels_df(
        spark, "toxic", [*enumerate(labels, 100), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def toxicity(remarks) -> ToxicityClassifier:
    return ToxicityClassifier.fit(
        *remarks, training=TrainingConfig(identity_families=IDENTITY_TERMS)
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(8).normal(size=(4000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.3)

    def evaluate_accuracy(n_pairs: int) -> float:
        model = fit_additive_model(
            features[:3000],
            labels[:3000].astype(float),
            BoostingConfig(n_pairs=n_pairs),
        )
        assert ((1, 3) in model.tables) == bool(n_pairs)
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    assert evaluate_accuracy(0) < 0.8 < 0.9 < evaluate_accuracy(1)


def test_quality_classifier_scores_held_out_and_edge_case_texts(spark):
    rng, labels = random.Random(9), np.arange(600) % 2
    texts = [
        generate_text(rng, rng.randint(20, 90)) if label else generate_spam(rng)
        for label in labels
    ]
    docs_df = add_extra_columns(
        make_documents_df(spark, [*enumerate(texts, 100), *make_edge_case_rows()]),
        "label",
        "signals",
    )
    labels_df = make_labels_df(
        spark,
        "quality",
        [*enumerate(labels[:400].tolist(), 100), (0, 0), (1, None), (5, 0), (None, 1)],
    )
    classifier = QualityClassifier.fit(docs_df, labels_df)
    assert (
        np.mean((score_texts(spark, classifier, texts[400:]) >= 0.5) == labels[400:])
        > 0.97
    )
    scores = score_texts(spark, classifier, [text for _, text in make_edge_case_rows()])
    assert (
        ((0 <= scores) & (scores <= 1)).all()
        and scores[0] == scores[1]
        and scores[5] == scores[-2]
    )


def test_toxicity_classifier_is_accurate_on_held_out_texts(spark, toxicity):
    rng = random.Random(10)
    labels = np.arange(200) % 2
    assert (
        np.mean(
            (
                score_texts(
                    spark, toxicity, [generate_comment(rng, label) for label in labels]
                )
                >= 0.5
            )
            == labels
        )
        > 0.97
    )


def test_fairness_penalty_reduces_bias_on_neutral_identity_mentions(
    spark, remarks, toxicity
):
    rng = random.Random(11)
    neutral_texts = [
        generate_comment(rng, False).replace("people", "hillfolk") for _ in range(50)
    ]
    counterfactual_texts = [
        text.replace("hillfolk", "riverfolk") for text in neutral_texts
    ]
    baseline = ToxicityClassifier.fit(*remarks, training=TrainingConfig(fairness=0))

    def measure_bias(classifier: ToxicityClassifier) -> float:
        return np.log(
            score_texts(spark, classifier, neutral_texts)
            / score_texts(spark, classifier, counterfactual_texts)
        ).mean()

    assert abs(measure_bias(toxicity)) < measure_bias(baseline) / 5
    assert score_texts(spark, toxicity, neutral_texts).max() < 0.5


def test_drop_toxic_preserves_edge_case_rows(spark, toxicity):
    rows = [*make_edge_case_rows(), (77, f"{LONG_TEXT[:3000]} {' '.join(TOXIC_WORDS)}")]
    input_df = add_extra_columns(make_documents_df(spark, rows), "score", "toxic")
    assert toxicity.drop_toxic(input_df).collect() == input_df.collect()[:-1]


def test_only_whole_words_are_swapped():
    (actual,) = IdentitySwapper([("elf", "gnome", "person")]).counterfactuals(
        b"a shelf. one elf sings! elfin"
    )
    assert actual == (b" one elf sings", [b" one gnome sings", b" one person sings"])


def test_labelled_sample_is_bounded_and_independent_of_partitioning(remarks):
    docs_df, labels_df = remarks
    first, second = (
        set(sample_labelled_documents(df, labels_df, "toxic", 50).collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(first) == 50 and first == second


@pytest.mark.parametrize(
    ("kind", "label", "score"),
    [(QualityClassifier, "quality", 0.5), (ToxicityClassifier, "toxic", 0)],
)
def test_empty_tables(spark, kind, label, score):
    classifier = kind.fit(
        make_documents_df(spark, []), make_labels_df(spark, label, [])
    )
    assert score_texts(spark, classifier, [None, "any text"]).tolist() == [score, score]
    assert not len(score_texts(spark, classifier, []))
