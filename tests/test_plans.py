"""Tests that Spark query plans avoid patterns that do not scale to a large cluster."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import get_query_plan
from tillguard.operators.ordered import SLICE_COLUMN, with_slice_id
from tillguard.queries import cleaning, evaluation, features, losses, messages, registry
from tillguard.queries.catalog import all_queries

BATCH_QUERY_MODULES = {
    module.__name__
    for module in (cleaning, evaluation, features, losses, messages, registry)
}


def find_unpartitioned_windows(plan: str) -> list[str]:
    """Find unpartitioned windows, excluding those over slice summaries, which hold one row per partition.

    A window specification starts with its partition columns, which have no sort direction.
    """
    return re.findall(
        rf"windowspecdefinition\((?!{SLICE_COLUMN}#)(?:specifiedwindowframe|[^,]* (?:ASC|DESC) NULLS)",
        plan,
    )


def test_queries_avoid_cross_joins_unpartitioned_windows_and_row_wise_udfs(
    spark, awkward_dir, monkeypatch
):
    df_class, plans = type(spark.range(1)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    queries = [
        query
        for query in all_queries().values()
        if query.__module__ in BATCH_QUERY_MODULES
    ]
    with ThreadPoolExecutor(4) as pool:
        plans += list(
            pool.map(lambda query: get_query_plan(query(spark, awkward_dir)), queries)
        )

    assert len(plans) > len(queries)
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not find_unpartitioned_windows(plan)
        assert "percentile_approx" not in plan or "Coalesce" in plan


@pytest.mark.parametrize(
    ("query", "exchanges"),
    [(evaluation.weekly_auc, 5), (losses.false_declines_by_customer, 3)],
)
def test_ordered_queries_shuffle_by_slice_once(
    spark, tiny_dir, monkeypatch, query, exchanges
):
    df_class, plans = type(spark.range(1)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    plans.append(get_query_plan(query(spark, tiny_dir)))
    shuffles = re.findall(r"\bExchange (.*)", "\n".join(plans))
    assert (
        len(shuffles) == exchanges
        and sum(SLICE_COLUMN in shuffle for shuffle in shuffles) == 1
    )


def test_slice_lookup_uses_constant_boundaries(spark):
    assert not re.search(
        "Exchange|from_json|sort_array",
        get_query_plan(with_slice_id(spark.range(1000), [], ["id"])),
    )


def test_detects_unpartitioned_windows(spark):
    assert find_unpartitioned_windows(
        get_query_plan(spark.range(3).selectExpr("sum(id) OVER (ORDER BY id)"))
    )
    assert find_unpartitioned_windows(
        get_query_plan(spark.range(3).selectExpr("sum(id) OVER ()"))
    )


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (
            features.feature_vectors,
            {"transaction_id", "tx_datetime", "terminal_id", "tx_amount"},
            "IsNotNull",
        ),
        (
            evaluation.calibration_table,
            {"transaction_id", "run_id", "tx_fraud", "score"},
            "In(tx_fraud",
        ),
        (messages.offset_gaps, {"msg_partition", "msg_offset", "msg_time"}, ""),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, capsys, query, columns, pushed
):
    query(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert scans and all(set(re.findall(r"(\w+):", scan)) == columns for scan in scans)
    assert pushed in "".join(re.findall(r"PushedFilters: (.*)", plan))


@pytest.mark.parametrize(
    "query",
    [
        features.feature_vectors,
        messages.decode_messages,
        messages.request_validation_errors,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, tiny_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, tiny_dir))
