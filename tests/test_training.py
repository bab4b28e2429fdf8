"""Tests for training jobs with small trees: counts are checked against plain Python, and models by holdout AUC."""

import math
from datetime import date

import pytest

from tests import learnable
from tests.learnable import VALIDATION_START
from tests.support import (
    parse_utc,
    pairwise_auc,
    make_payment,
    collect_records,
    predict_reference_probability,
    write_parquet,
)
from tillguard.jobs import studies
from tillguard.model.trees import BoostingParams
from tillguard.schemas import TRANSACTION_SCHEMA
from tillguard.sources.registry import ModelStore, RunLog

SMALL = BoostingParams(max_depth=4, max_iter=3)
STUMP = BoostingParams(max_depth=1, max_iter=1)
SMALL_GRID = [
    STUMP,
    SMALL._replace(max_iter=1),
    SMALL,
    SMALL._replace(subsampling_rate=0.7),
]

EXAMPLES = learnable.get_training_examples(learnable.generate_history())
TRAIN_EXAMPLES = [row for row in EXAMPLES if row["tx_datetime"] < VALIDATION_START]
HOLDOUT_EXAMPLES = [row for row in EXAMPLES if row["tx_datetime"] >= VALIDATION_START]
LONG_HISTORY_ROWS = 100_000


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def log(spark, tmp_path) -> RunLog:
    return RunLog(spark, str(tmp_path / "runs"))


def compute_model_auc(model, rows: list[dict]) -> float:
    model_record = model.to_record()
    return pairwise_auc(
        [
            row | {"score": predict_reference_probability(model_record, row)}
            for row in rows
        ]
    )


def beats_amount_baseline(auc: float, rows: list[dict]) -> bool:
    return auc > pairwise_auc(rows, "tx_amount") + 0.05


def test_ablating_each_feature_group_reduces_auc(spark, learnable_history):
    results = collect_records(
        studies.feature_ablation(spark, learnable_history, VALIDATION_START, SMALL)
    )
    by_variant = {row["variant"]: row for row in results}
    expected_feature_counts = {"all": 6, "no_amount": 5, "no_terminal": 5, "no_time": 2}
    assert {
        name: row["n_features"] for name, row in by_variant.items()
    } == expected_feature_counts
    assert {(row["n_train"], row["n_test"]) for row in by_variant.values()} == {
        (len(TRAIN_EXAMPLES), len(HOLDOUT_EXAMPLES))
    }
    baseline = by_variant.pop("all")
    assert baseline["auc_lost"] == 0 and beats_amount_baseline(
        baseline["roc_auc"], HOLDOUT_EXAMPLES
    )
    assert all(
        row["auc_lost"] == baseline["roc_auc"] - row["roc_auc"] > 0.02
        for row in by_variant.values()
    )


def test_walk_forward_promotes_only_challengers_that_beat_champion(
    spark, store, log, tmp_path
):
    non_fraud_rows = [
        make_payment(tx_id, tx_datetime=parse_utc("2024-01-31 23:59:59"))
        for tx_id in range(-5, 0)
    ]
    rows = (
        EXAMPLES
        + non_fraud_rows
        + [make_payment(-9, tx_datetime=parse_utc("2024-08-01 00:00"))]
    )
    history_path = write_parquet(tmp_path / "history", rows, TRANSACTION_SCHEMA)
    folds = collect_records(
        studies.walk_forward(
            spark, history_path, store.location, log.location, params=SMALL
        )
    )
    assert [fold["month"] for fold in folds] == [
        date(2024, month, 1) for month in (4, 5, 6, 8)
    ]

    champion_month = champion = None
    for fold, run in zip(
        folds, log.table().orderBy("started_at").collect(), strict=True
    ):
        months = [row["tx_datetime"].date().replace(day=1) for row in rows]
        test_rows = [row for row, month in zip(rows, months) if month == fold["month"]]
        challenger = store.load(run.model_path)
        assert (fold["n_train"], fold["n_test"]) == (
            sum(month < fold["month"] for month in months),
            len(test_rows),
        )
        assert (
            fold["challenger_auc"]
            == run.val_roc_auc
            == pytest.approx(compute_model_auc(challenger, test_rows))
        )
        assert fold["champion_month"] == champion_month
        assert fold["champion_auc"] == pytest.approx(
            champion and compute_model_auc(champion, test_rows)
        )
        assert fold["promoted"] == (
            champion is None
            or (fold["challenger_auc"] or 0) > (fold["champion_auc"] or 0)
        )
        if fold["promoted"]:
            champion_month = fold["month"]
            champion = challenger
