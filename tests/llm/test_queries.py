"""Tests for the corpus queries and pipeline on the sample tables."""

import random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TOXIC_WORDS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)
from tests.support import assert_same_rows, read_parquet, collect_records
from tillguard.llm import queries
from tillguard.llm.pieces import PieceTokenizer
from tillguard.scratch import materialised


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copy_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["copies", "neighbours"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{queries.table_path(sample_dir, name)}'"
            )
        assert_same_rows(
            collect_records(query(spark, sample_dir)),
            pa.table(connection.sql(statement)).to_pylist(),
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_has_high_recall_per_class_on_held_out_documents(
    spark, sample_dir, query, label
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_parquet(sample_dir, "labels")
    }
    scored = collect_records(query(spark, sample_dir))
    assert len(scored) == len(read_parquet(sample_dir, "documents"))
    for value in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == value
        ]
        assert predictions.count(value) >= 0.8 * len(predictions) > 0


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = [
        row
        for row in collect_records(queries.language_model_scores(spark, sample_dir))
        if row["held_out"]
    ]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(13)
    langs = ["north", "north", "north", "south"] * 50
    clean = [
        (
            n,
            generate_text(rng, 50, lang),
            lang,
            rng.choice(["web", "web", "web", "books"]),
        )
        for n, lang in enumerate(langs, 100)
    ]
    toxic = [
        (
            n,
            f"{generate_text(rng, 50)} {' '.join(rng.sample(TOXIC_WORDS, 4))}",
            "north",
            "web",
        )
        for n in range(400, 440)
    ]
    exact_duplicate = (500, clean[0][1].upper())
    near_duplicate = (501, clean[1][1].replace(" ", "\n"))
    input_df = add_extra_columns(
        make_documents_df(
            spark,
            [*make_edge_case_rows(), *clean, *toxic, exact_duplicate, near_duplicate],
        ),
        "score",
        "locator",
        "rate",
    )
    input_df.write.parquet(queries.table_path(tmp_path, "documents"))
    labels_df = input_df.filter("doc_id >= 100").selectExpr(
        "doc_id", "int(doc_id BETWEEN 400 AND 439) AS toxic"
    )
    labels_df.write.parquet(queries.table_path(tmp_path, "labels"))

    docs_df, text_by_id, removed_ids = (
        queries.read(spark, tmp_path, "documents"),
        dict(input_df.select("doc_id", "text").collect()),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        previous_df, docs_df = docs_df, materialised(
            stage(spark, docs_df, str(tmp_path)), name
        )
        removed_ids[name] = {
            row.doc_id
            for row in previous_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        }
    assert removed_ids["toxicity"] == set(range(400, 440))
    assert removed_ids["exact_dedup"] == {0, 3, 100}
    assert removed_ids["simhash_near_dedup"] == {2, 12, 501}
    assert (
        docs_df.filter("lang = 'south'").count() > 2 * langs.count("south")
        and not removed_ids["sentencepiece"]
    )
    decoded = docs_df.select(
        "doc_id", PieceTokenizer.load(spark).decode("token_ids")
    ).collect()
    assert len(decoded) == previous_df.count() and all(
        text_by_id[doc_id] == text for doc_id, text in decoded
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    empty_df.write.parquet(queries.table_path(tmp_path, "documents"))
    empty_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        queries.table_path(tmp_path, "labels")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
