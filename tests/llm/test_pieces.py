"""Tests for lattice encoding and the max-plus scan, using the SentencePiece library as the reference."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)
from tillguard.llm.lattice import lattice_of
from tillguard.llm.pieces import DEFAULT_MODEL, PieceTokenizer, max_plus_product
from tillguard.operators.frames import from_values

MODEL_PROTO = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)


@pytest.fixture(scope="module")
def tokenizer(spark) -> PieceTokenizer:
    return PieceTokenizer.load(spark)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("the ing-=\n.aé"), min_size=1))
def test_lattice_best_path_matches_reference_encoding(texts):
    assert lattice_of(MODEL_PROTO).encode(
        list(map(REFERENCE_TOKENIZER.normalize, texts))
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_max_plus_product_is_associative():
    rng = random.Random(3)
    states = [(1, 0), (2, 1), (3, 2)]
    a, b, c = (
        {row: {column: -rng.randrange(99) for column in states} for row in states}
        for _ in range(3)
    )
    assert max_plus_product(max_plus_product(a, b), c) == max_plus_product(
        a, max_plus_product(b, c)
    )


def test_encode_decode_round_trips_edge_case_rows(spark, tokenizer):
    input_df = add_extra_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "row",
        "ids",
        "key",
        "a.b",
        "token_ids",
    )
    encoded_df = tokenizer.encode(input_df)
    assert encoded_df.columns == input_df.columns
    decoded_rows = encoded_df.withColumn(
        "decoded", tokenizer.decode("token_ids")
    ).collect()
    assert Counter((row.doc_id, row.decoded) for row in decoded_rows) == Counter(
        make_edge_case_rows()
    )
    assert all(
        row.token_ids
        == (None if row.text is None else REFERENCE_TOKENIZER.encode(row.text))
        for row in decoded_rows
    )
    assert {(row.row, row.ids, row.key) for row in decoded_rows} == {
        ("row", "ids", "key")
    }


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_token_ids_are_independent_of_chunk_boundaries(spark, tokenizer, chunk_chars):
    rng = random.Random(4)
    repetitive_texts = [
        pattern * count
        for pattern in ("a", " ", "-", "ab", "=\n", "😀", "the")
        for count in (47, 48, 131)
    ]
    texts = [
        *repetitive_texts,
        *(generate_text(rng, 40, lang) for lang in ("north", "south")),
        "internationalisation " * 9,
    ]
    encoded_df = tokenizer.encode(
        make_documents_df(spark, enumerate(texts)), chunk_chars=chunk_chars
    )
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == dict(
        enumerate(REFERENCE_TOKENIZER.encode(texts))
    )


def test_decode_handles_special_malformed_and_out_of_range_ids(spark, tokenizer):
    valid_sequences = [
        [1, *REFERENCE_TOKENIZER.encode("hello"), 2],
        [0],
        [REFERENCE_TOKENIZER.piece_to_id("<0xE2>")],
        [],
    ]
    ids_df = from_values(
        spark, "ids array<int>", [*valid_sequences, None, [5, None], [-1], [32_000]]
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in valid_sequences
    ] + [None] * 4
    assert [
        text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()
    ] == expected


def test_arrow_batch_size_is_bounded_for_long_texts(spark, tokenizer):
    batch_size_udf = F.arrow_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    texts_df = spark.range(0, 100, 1, 1).selectExpr(
        "repeat(string(id % 10), 200000) AS text"
    )
    assert texts_df.select(F.max(batch_size_udf("text"))).first()[0] < 10


def test_empty_input_returns_empty_output(spark, tokenizer):
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []
