"""Tests comparing extendible hash sharding with a recursive bucket-splitting reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)
from tillguard.llm.sharding import assign_shards, plan_shards, write_shards

MAX_SHARD_BYTES = 4000
ROWS = [
    (doc_id, generate_text(random.Random(doc_id % 150), 30))
    for doc_id in range(100, 400)
]


def compute_expected_shards(
    items: list[tuple[int, int]], prefix: str = "b"
) -> dict[str, tuple[int, int]]:
    """Return the document and byte counts per shard, given each document's signed hash and size."""
    n_bytes = sum(size for _, size in items)
    if n_bytes <= MAX_SHARD_BYTES or len({doc_hash for doc_hash, _ in items}) == 1:
        return {prefix: (len(items), n_bytes)} if items else {}
    buckets = (
        [item for item in items if (item[0] >> (64 - len(prefix))) & 1 == bit]
        for bit in (0, 1)
    )
    return {
        shard: sizes
        for bit, bucket in enumerate(buckets)
        for shard, sizes in compute_expected_shards(bucket, f"{prefix}{bit}").items()
    }


def test_splits_only_oversized_buckets_and_writes_all_rows(spark, tmp_path):
    input_df = add_extra_columns(
        make_documents_df(spark, ROWS + make_edge_case_rows()),
        "shard",
        "hash",
        "prefix",
        "shard__entry",
    )
    manifest = write_shards(input_df, str(tmp_path), MAX_SHARD_BYTES).collect()
    items = input_df.select(
        F.xxhash64("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0))
    ).collect()
    assert {
        row.shard: (row.n_documents, row.n_bytes) for row in manifest
    } == compute_expected_shards(items)
    assert [row.n_documents for row in manifest if row.oversized] == [1, 1, 1]

    written_df = spark.read.parquet(str(tmp_path / "documents"))
    assert Counter(written_df.select(input_df.columns).collect()) == Counter(
        input_df.collect()
    )
    assert dict(written_df.groupBy("shard_").count().collect()) == {
        row.shard: row.n_documents for row in manifest
    }
    assert len(written_df.inputFiles()) == len(manifest)


def test_corpus_growth_moves_documents_only_to_child_shards(spark):
    def get_shard_assignments(rows: list[tuple]) -> dict[int, str]:
        input_df = make_documents_df(spark, rows)
        return dict(
            assign_shards(input_df, plan_shards(input_df, MAX_SHARD_BYTES))
            .select("doc_id", "shard")
            .collect()
        )

    before = get_shard_assignments(ROWS[:200])
    after = get_shard_assignments(ROWS)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert len(set(after.values())) > len(set(before.values()))


def test_empty_table_has_no_shards(spark, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, []), str(tmp_path), MAX_SHARD_BYTES
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        plan_shards(make_documents_df(spark, []), 0)
