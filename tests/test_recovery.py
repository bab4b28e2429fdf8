"""Tests that data lost with an executor is recomputed with the same result."""

import pytest

from tests.support import assert_same_rows, collect_records
from tillguard.queries import cleaning, evaluation, losses, messages, registry


def simulate_executor_loss(spark) -> None:
    """Invalidate all shuffle outputs and cached partitions, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


QUERIES = [
    cleaning.outlier_fence_sweep,
    evaluation.weekly_auc,
    evaluation.roc_pr_curve,
    evaluation.threshold_backtest,
    evaluation.paired_promotion_decision,
    losses.false_declines_by_customer,
    registry.model_swap_impact,
]


@pytest.mark.parametrize("query", QUERIES)
def test_executor_loss_during_or_after_query_does_not_change_results(
    spark, awkward_dir, monkeypatch, query
):
    baseline_df = query(spark, awkward_dir)
    expected = collect_records(baseline_df)
    checkpoint = type(baseline_df).checkpoint
    simulate_executor_loss(spark)
    assert_same_rows(collect_records(baseline_df), expected)

    def checkpoint_then_lose_executor(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_then_lose_executor)
    assert_same_rows(collect_records(query(spark, awkward_dir)), expected)


def test_replay_batch_is_not_resampled_after_executor_loss(spark, awkward_dir):
    batch_df = messages.replay_batch(spark, awkward_dir)
    before = collect_records(batch_df)
    simulate_executor_loss(spark)
    assert before and collect_records(batch_df) == before
