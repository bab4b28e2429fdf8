"""Tests for soft-membership mixing: fitted sampling rates against targets, with token counts recomputed from the text."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
    split_words,
)
from tests.support import get_query_plan
from tillguard.llm.domains import ANY_DOMAIN, DomainClassifier
from tillguard.llm.mixing import fit_mixture, temperature_weights


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    lang_source_pairs = [
        (
            rng.choices(["north", "south"], [3, 1])[0],
            rng.choice(["web", "web", "books", None]),
        )
        for _ in range(900)
    ]
    return make_documents_df(
        spark,
        [
            (n, generate_text(rng, rng.randint(5, 60), lang), lang, source)
            for n, (lang, source) in enumerate(lang_source_pairs)
        ],
    )


@pytest.fixture(scope="module")
def classifier(corpus) -> DomainClassifier:
    return DomainClassifier.fit(corpus, corpus.where("doc_id < 400"), "lang")


def test_expected_and_sampled_token_counts_match_targets(corpus, classifier):
    source_weights = {"web": 0.2, "books": 0.5, None: 0.3}
    mixture = fit_mixture(
        corpus, classifier, {"north": 1, "south": 1, "absent": 5}, source_weights
    )
    plan = mixture.plan.collect()
    docs_by_id = {row.doc_id: row for row in corpus.collect()}
    total_tokens = sum(len(split_words(row.text)) for row in docs_by_id.values())
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    assert all(
        row.posterior[classifier.domains.index(docs_by_id[row.doc_id].lang)] > 0.9
        for row in plan
    )
    assert sum(
        row.rate * row.n_tokens * row.posterior[0] for row in plan
    ) == pytest.approx(total_tokens / 2, rel=0.01)
    for source, weight in source_weights.items():
        expected_tokens = sum(
            row.rate * row.n_tokens for row in plan if row.source == source
        )
        assert expected_tokens == pytest.approx(weight * total_tokens, rel=0.01)

    mixed_df = mixture.apply(corpus)
    sampled_tokens = sum(
        len(split_words(row.text)) for row in mixed_df.collect() if row.lang == "south"
    )
    assert sampled_tokens == pytest.approx(total_tokens / 2, rel=0.1)
    assert not any(
        keyword in get_query_plan(mixed_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_rare_source_and_language_are_upsampled_to_targets(spark, classifier):
    rng = random.Random(8)
    rows = [(n, generate_text(rng, 100), "north", "web") for n in range(500)] + [
        (500, generate_text(rng, 50, "south"), "south", "zine")
    ]
    input_df = make_documents_df(spark, rows)
    mixture = fit_mixture(
        input_df, classifier, temperature_weights(0.5), temperature_weights(0.5)
    )
    assert mixture.sources.expected == pytest.approx(mixture.sources.target, rel=0.01)
    assert mixture.domains.expected == pytest.approx(mixture.domains.target, rel=0.01)
    target_tokens = 50_050 * 50**0.5 / (50**0.5 + 50_000**0.5)
    assert mixture.apply(input_df).where("source = 'zine'").count() == pytest.approx(
        target_tokens / 50, abs=1
    )


def test_sampling_rates_stay_bounded_when_target_is_infeasible(corpus, classifier):
    plan = fit_mixture(corpus, classifier, {"south": 1}, max_rate=2.0).plan.collect()
    assert all(
        row.rate == pytest.approx(2 * round(row.posterior[1]), abs=0.01) for row in plan
    )


def test_edge_case_rows_are_sampled_as_planned_with_columns_preserved(
    spark, classifier
):
    input_df = add_extra_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "drawn",
        "copies",
        "rate",
        "digest",
    )
    mixture = fit_mixture(
        input_df, classifier, temperature_weights(1), temperature_weights(1), budget=2.0
    )
    plan = mixture.plan.collect()
    assert {row.doc_id: row.n_tokens for row in plan} == {
        n: len(split_words(text)) for n, text in make_edge_case_rows()
    }
    assert all(sum(row.posterior) == pytest.approx(1) for row in plan)
    assert Counter(mixture.apply(input_df).collect()) == Counter(2 * input_df.collect())


def test_empty_input_returns_empty_output(spark):
    empty_df = make_documents_df(spark, [])
    classifier = DomainClassifier.fit(empty_df, empty_df, "lang")
    assert classifier.domains == [ANY_DOMAIN]
    assert (
        fit_mixture(
            empty_df, classifier, temperature_weights(0.5), temperature_weights(0.5)
        )
        .apply(empty_df)
        .collect()
        == []
    )
