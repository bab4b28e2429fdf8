"""Tests comparing sampling- and sketch-based queries with exact brute-force results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations
from statistics import mean, stdev

import numpy as np
import pytest

from tests.support import (
    delong_standard_error,
    pairwise_auc,
    make_payment,
    compute_placement_values,
    read_parquet,
    collect_records,
    sql,
    student_t_p_value,
)
from tillguard.operators.frames import from_records
from tillguard.plans import accuracy, features
from tillguard.queries import cleaning, evaluation, losses, messages
from tillguard.queries import features as feature_queries
from tillguard.queries.catalog import expand_subqueries
from tillguard.schemas import PAST_SCORE_SCHEMA, TRANSACTION_SCHEMA

SCORES_SCHEMA = "run_id string, transaction_id long, tx_fraud int, score double"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_rows_by(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def load_scores_by_run(data_dir: str) -> dict[str, list[dict]]:
    return group_rows_by(
        sql(data_dir, expand_subqueries("FROM $judged_scores ORDER BY transaction_id")),
        "run_id",
    )


def compute_row_placements(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return compute_placement_values(
        [row["score"] for row in rows], [row["tx_fraud"] for row in rows]
    )


def has_enough_samples_per_class(rows: list[dict]) -> bool:
    label_counts = Counter(row["tx_fraud"] for row in rows)
    return min(label_counts[0], label_counts[1]) >= 100


def assert_spread_matches_standard_error(
    rows: list[dict], auc_mean: float, auc_std: float
) -> None:
    std_error = delong_standard_error(*compute_row_placements(rows))
    assert abs(auc_mean - pairwise_auc(rows)) <= 0.5 * std_error + 0.001
    assert 0.6 * std_error - 1e-12 <= auc_std <= 1.5 * std_error + 1e-12


def test_bootstrap_spread_matches_standard_error(spark, data_dir):
    scores_by_run = load_scores_by_run(data_dir)
    replicates_by_run = group_rows_by(
        collect_records(evaluation.bootstrap_auc_replicates(spark, data_dir)), "run_id"
    )
    assert replicates_by_run.keys() == scores_by_run.keys()
    for run_id, rows in scores_by_run.items():
        assert sorted(row["replicate"] for row in replicates_by_run[run_id]) == list(
            range(1, 101)
        )
        assert all(
            abs(row["n_drawn"] - len(rows)) <= 6 * math.sqrt(len(rows))
            for row in replicates_by_run[run_id]
        )
        aucs = [row["roc_auc"] for row in replicates_by_run[run_id]]
        if has_enough_samples_per_class(rows):
            assert_spread_matches_standard_error(rows, mean(aucs), stdev(aucs))
        elif pairwise_auc(rows) is None:
            assert aucs == [None] * 100


def test_t_tests_match_bootstrap_statistics(spark, data_dir):
    scores_by_run = load_scores_by_run(data_dir)
    results = collect_records(evaluation.bootstrap_ttest(spark, data_dir))
    assert sorted((result["run_a"], result["run_b"]) for result in results) == list(
        combinations(sorted(scores_by_run), 2)
    )
    for result in results:
        for side in "ab":
            if has_enough_samples_per_class(scores_by_run[result[f"run_{side}"]]):
                assert_spread_matches_standard_error(
                    scores_by_run[result[f"run_{side}"]],
                    result[f"mean_{side}"],
                    result[f"sd_{side}"],
                )
        if (
            None in (result["sd_a"], result["sd_b"])
            or result["sd_a"] == result["sd_b"] == 0
        ):
            assert result["t"] is result["p_value"] is None
        else:
            t = (result["mean_a"] - result["mean_b"]) / math.sqrt(
                (result["sd_a"] ** 2 + result["sd_b"] ** 2) / 100
            )
            assert (result["t"], result["p_value"]) == (
                pytest.approx(t),
                pytest.approx(student_t_p_value(t, 198), abs=1e-6),
            )


def test_paired_auc_gain_is_evaluated_on_common_payments(spark, data_dir):
    scores_by_run = {
        run_id: {(row["transaction_id"], row["tx_fraud"]): row for row in rows}
        for run_id, rows in load_scores_by_run(data_dir).items()
    }
    common_keys = {
        (a, b): sorted(scores_by_run[a].keys() & scores_by_run[b].keys())
        for a, b in permutations(scores_by_run, 2)
    }
    results = collect_records(evaluation.paired_promotion_decision(spark, data_dir))
    results_by_pair = {
        (result["champion"], result["challenger"]): result for result in results
    }
    assert results_by_pair.keys() == {
        pair for pair, keys in common_keys.items() if keys
    }
    for pair, result in results_by_pair.items():
        champion_rows, challenger_rows = (
            [scores_by_run[run_id][key] for key in common_keys[pair]] for run_id in pair
        )
        assert result["n_common"] == len(champion_rows)
        assert result["promote"] == (
            result["gain_low"] is not None and result["gain_low"] > 0
        )
        if pairwise_auc(champion_rows) is None:
            assert (
                result["auc_gain"] is result["gain_low"] is result["gain_high"] is None
            )
            continue
        assert result["auc_gain"] == pytest.approx(
            pairwise_auc(challenger_rows) - pairwise_auc(champion_rows)
        )
        if has_enough_samples_per_class(champion_rows):
            std_error = delong_standard_error(
                *(
                    after - before
                    for after, before in zip(
                        compute_row_placements(challenger_rows),
                        compute_row_placements(champion_rows),
                    )
                )
            )
            for margin in (
                result["auc_gain"] - result["gain_low"],
                result["gain_high"] - result["auc_gain"],
            ):
                assert 0.9 * std_error - 0.001 <= margin <= 4 * std_error + 0.001


def test_binned_auc_is_close_to_exact_auc(spark, data_dir):
    scores_by_run = load_scores_by_run(data_dir)
    results = collect_records(evaluation.approx_roc_auc(spark, data_dir))
    assert sorted(result["run_id"] for result in results) == sorted(scores_by_run)
    for result in results:
        rows = scores_by_run[result["run_id"]]
        assert result["n_rows"] == len(rows) and 1 <= result["n_bins"] <= 1000
        assert result["roc_auc"] == pytest.approx(pairwise_auc(rows), abs=0.001)


def test_binned_auc_handles_tightly_clustered_scores(spark):
    rng = random.Random(4)

    def make_row(transaction_id: int) -> dict:
        fraud = int(rng.random() < 0.2)
        score = 0.5 if rng.random() < 1 / 3 else 0.5 + 1e-9 * rng.gauss(fraud, 1)
        return {
            "run_id": "crowded",
            "transaction_id": transaction_id,
            "tx_fraud": fraud,
            "score": score,
        }

    rows = [make_row(transaction_id) for transaction_id in range(6000)]
    result = accuracy.binned_auc(from_records(spark, rows, PAST_SCORE_SCHEMA)).first()
    assert result.roc_auc == pytest.approx(pairwise_auc(rows), abs=0.001)


def test_approx_quartiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    rows = sql(
        data_dir,
        expand_subqueries(
            "SELECT strftime(tx_datetime, '%Y-%m') AS period, tx_amount FROM $complete_rows"
        ),
    )
    rows_by_period = group_rows_by(rows, "period") | ({"all": rows} if rows else {})
    results = collect_records(cleaning.approx_outlier_fence(spark, data_dir))
    assert sorted(result["period"] for result in results) == sorted(rows_by_period)
    for result in results:
        amounts = sorted(row["tx_amount"] for row in rows_by_period[result["period"]])
        tolerance = 0.001 * len(amounts) + 1
        for quartile, probability in ((result["q1"], 0.25), (result["q3"], 0.75)):
            min_rank = bisect_left(amounts, quartile) + 1
            max_rank = bisect_right(amounts, quartile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(amounts)
                <= max_rank + tolerance
            )
        assert result["fence"] == result["q3"] + 3 * (result["q3"] - result["q1"])
        assert (result["n_rows"], result["rows_above"]) == (
            len(amounts),
            sum(a > result["fence"] for a in amounts),
        )


def test_approx_distinct_customers_are_close_to_exact_counts(spark, data_dir):
    valid_rows = [
        row | {"day": row["tx_datetime"].date()}
        for row in read_parquet(data_dir, "transactions")
        if row["tx_datetime"] and row["customer_id"] not in (None, -9999)
    ]
    rows_by_day = group_rows_by(valid_rows, "day")
    results = collect_records(losses.approx_affected_customers(spark, data_dir))
    assert sorted(result["tx_date"] for result in results) == sorted(rows_by_day)
    for result in results:
        window = [
            row
            for days_ago in range(30)
            for row in rows_by_day.get(result["tx_date"] - timedelta(days_ago), [])
        ]
        for name, rows in (
            ("active", window),
            ("defrauded", [row for row in window if row["tx_fraud"] == 1]),
        ):
            assert result[f"{name}_customers"] == pytest.approx(
                len({row["customer_id"] for row in rows}), rel=0.03
            )


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    latency_expr = "(epoch_us(first_result_at) - epoch_us(first_message_at)) / 1000"
    query = f"SELECT first_message_at::DATE AS day, {latency_expr} AS ms FROM $exchanges WHERE ms IS NOT NULL"
    rows_by_day = group_rows_by(sql(data_dir, expand_subqueries(query)), "day")
    results = collect_records(messages.approx_scoring_latency(spark, data_dir))
    assert sorted(result["msg_date"] for result in results) == sorted(rows_by_day)
    for result in results:
        latencies = sorted(row["ms"] for row in rows_by_day[result["msg_date"]])
        size = len(latencies)
        assert (result["n_transactions"], result["max_ms"]) == (size, latencies[-1])
        for percentile in (50, 95, 99):
            min_rank = math.floor((percentile / 100 - 0.002) * size)
            max_rank = math.ceil((percentile / 100 + 0.002) * size) + 1
            assert (
                latencies[max(min_rank, 1) - 1]
                <= result[f"p{percentile}_ms"]
                <= latencies[min(max_rank, size) - 1]
            )


def test_split_proportions_hold_overall_and_for_fraud_and_low_ids(spark, data_dir):
    select_clause = "SELECT transaction_id, count(*) AS n_rows, count(*) FILTER (tx_fraud = 1) > 0 AS any_fraud"
    actual = collect_records(
        feature_queries.split_train_validation_test(spark, data_dir).orderBy(
            "transaction_id"
        )
    )
    expected = sql(
        data_dir,
        f"{select_clause} FROM transactions WHERE transaction_id IS NOT NULL GROUP BY ALL ORDER BY ALL",
    )
    assert [
        {name: row[name] for name in row if name != "split"} for row in actual
    ] == expected
    for rows in (
        actual,
        [row for row in actual if row["any_fraud"]],
        actual[: len(actual) // 2],
    ):
        sizes = Counter(row["split"] for row in rows)
        for split, fraction in {"test": 0.3, "validation": 0.14, "train": 0.56}.items():
            assert (
                abs(sizes[split] - fraction * len(rows))
                <= 5 * math.sqrt(len(rows) * fraction * (1 - fraction)) + 1
            )


def test_split_depends_only_on_id_and_seed(spark):
    rows = [make_payment(transaction_id) for transaction_id in range(200)]

    def assign_splits(rows: list[dict], **kwargs: int) -> dict[int, str]:
        assigned_df = features.split_by_id(
            from_records(spark, rows, TRANSACTION_SCHEMA), **kwargs
        )
        return dict(assigned_df.select("transaction_id", "split").collect())

    assert (
        assign_splits(rows)
        == assign_splits(
            [row | {"tx_amount": None} for row in reversed(rows)] + rows[:9]
        )
        != assign_splits(rows, seed=1)
    )
