"""Tests for streaming exact deduplication against an in-memory reference that groups rows by text."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    make_documents_df,
    lowered,
    make_edge_case_rows,
    add_extra_columns,
)
from tests.support import get_query_plan
from tillguard.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates


def get_expected_decisions(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    decisions = Counter()
    for doc_id, text in rows:
        ids_by_text[lowered(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        decisions.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return decisions


def collect_decisions(deduplicator: ExactDeduplicator) -> Counter:
    deduplicator.catch_up()
    return Counter(map(tuple, deduplicator.decisions().drop("locator").collect()))


def append_source_documents(deduplicator: ExactDeduplicator, rows: list[tuple]) -> None:
    make_documents_df(deduplicator.spark, rows).write.parquet(
        deduplicator.source, mode="append"
    )


def test_deduplicates_edge_case_texts_and_hot_key_across_runs(spark, tmp_path):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "new files"), str(tmp_path / "store")
    )
    first_batch = make_edge_case_rows() + [
        (doc_id, "Copied Often") for doc_id in range(100, 400)
    ]
    second_batch = [
        (-1, "One"),
        (900, "copied often"),
        (901, None),
        (902, "copied  often"),
    ]
    append_source_documents(deduplicator, first_batch)
    assert collect_decisions(deduplicator) == get_expected_decisions(first_batch)
    append_source_documents(deduplicator, second_batch)
    assert collect_decisions(deduplicator) == get_expected_decisions(
        first_batch + second_batch
    )
    assert not any(
        keyword in get_query_plan(deduplicator.decisions())
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "landed"), str(tmp_path / "store"), digest_bytes=1
    )
    rows = [(doc_id, f"text {doc_id % 600}") for doc_id in range(1000)] + [
        (1000, ""),
        (1001, None),
    ]
    append_source_documents(deduplicator, rows)
    assert collect_decisions(deduplicator) == get_expected_decisions(rows)


def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "landed"), str(tmp_path / "store")
    )
    rows = [(1, "a"), (2, "A"), (3, "b")]
    original_record = ExactDeduplicator._record

    def record_then_fail(*args) -> None:
        original_record(*args)
        raise InterruptedError("stopped before the commit")

    append_source_documents(deduplicator, rows)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patched.setattr(ExactDeduplicator, "_record", record_then_fail)
        deduplicator.catch_up()
    assert collect_decisions(deduplicator) == get_expected_decisions(rows)


def test_batch_hashes_texts_once_and_uses_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "landed"), str(tmp_path / "store")
    )
    active_queries = []
    original_record = ExactDeduplicator._record
    monkeypatch.setattr(
        ExactDeduplicator,
        "_record",
        lambda *args: active_queries.extend(spark.streams.active)
        or original_record(*args),
    )
    append_source_documents(deduplicator, [(1, "a"), (2, "A"), (3, "b")])
    deduplicator.catch_up()
    (progress,) = active_queries[0].recentProgress
    (state,) = progress.stateOperators
    assert (progress.numInputRows, state.numRowsTotal) == (
        3,
        2,
    ) and "rocksdbPutCount" in state.customMetrics


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "Same"), (2, "same"), (2, "same"), (3, None), (4, ""), (None, "own")]
    input_df = add_extra_columns(
        make_documents_df(spark, rows), "locator", "document", "kept", "_metadata"
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(deduplicated_df.select("doc_id", "locator").collect()) == {
        (doc_id, "locator"): 1 for doc_id in (2, 4, None)
    }


def test_empty_input_returns_empty_output(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []
