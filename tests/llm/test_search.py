"""Tests comparing pruned top-k search with brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import add_extra_columns
from tillguard.llm.search import top_inner_products
from tillguard.operators.frames import from_records


def table(spark, rows: list[tuple], element_type: str = "long"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return add_extra_columns(
        from_records(spark, records, f"vec_id long, embedding array<{element_type}>"),
        "length",
        "band",
        "score",
    )


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("tile_rows", [None, 40])
def test_pruned_search_matches_brute_force_including_ties(spark, tile_rows):
    rng = np.random.default_rng(12)
    random_vectors = (
        (
            rng.normal(size=(600, 12))
            * 0.7 ** np.arange(12)
            * rng.lognormal(3, 1, (600, 1))
        )
        .astype(int)
        .tolist()
    )
    vectors = list(
        zip(
            rng.permutation(903).tolist(),
            [*random_vectors, *[[900] * 12] * 300, [0] * 12, [], [-7, 2]],
        )
    )
    queries = vectors[::15] + vectors[-2:]
    result_df = top_inner_products(
        table(spark, vectors), table(spark, queries), 5, tile_rows=tile_rows
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, queries, 5)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0, -0.5]),
        (3, [0.25, 0.0]),
        (3, [0.25, 0.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, "double")
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 5).collect()
    ) == brute_force_top_k(valid_rows, valid_rows[:3], 5)


def test_ranks_scores_that_differ_below_double_precision(spark):
    vectors = [(n, [2**30, n % 7]) for n in range(30)]
    queries = [(99, [2**30, 1])]
    result_df = top_inner_products(table(spark, vectors), table(spark, queries), 5)
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, queries, 5)


def test_empty_tables_and_overflow(spark):
    empty_df = table(spark, [])
    large_value_df = table(spark, [(1, [2**40])])
    assert (
        top_inner_products(empty_df, large_value_df, 5).collect()
        == top_inner_products(large_value_df, empty_df, 5).collect()
        == []
    )
    with pytest.raises(OverflowError):
        top_inner_products(large_value_df, large_value_df, 5)
