"""Training experiments that compare several models using chronological train/test splits.

Each variant fits its scaler and split points on its own training rows, as a standalone training run would.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.draws import uniform
from tillguard.functions.features import DAY_PARTS, FEATURES
from tillguard.functions.measures import safe_divide, total
from tillguard.functions.validity import MODEL_INPUT_COLUMNS
from tillguard.jobs.training import stored_examples
from tillguard.model.scoring import model_auc, pooled_auc, with_prediction
from tillguard.model.training import TrainingSet
from tillguard.model.trees import DEFAULT_BOOSTING_PARAMS, BoostingParams
from tillguard.operators.cleaning import (
    compute_amount_fence,
    labelled_examples,
    within_fence,
)
from tillguard.operators.frames import from_records
from tillguard.operators.ranking import class_counts
from tillguard.scratch import staged
from tillguard.session import run_concurrently
from tillguard.sources.registry import ModelStore, Run, RunLog
from tillguard.sources.tables import read_transactions

# Features excluded by each ablation variant.
ABLATIONS = {
    "all": (),
    "no_amount": ("tx_amount",),
    "no_terminal": ("terminal_id",),
    "no_time": ("hour", *DAY_PARTS),
}

LEARNING_CURVE_FRACTIONS = (0.05, 0.2, 0.5, 1.0)


def outlier_rule_effect(
    spark: SparkSession,
    data: str,
    test_start: datetime,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train with amount outliers 'kept' and 'removed', and evaluate both on a test set that includes outliers."""
    is_test = F.col("tx_datetime") >= test_start
    with stored_examples(spark, data) as examples:
        is_inlier = within_fence(compute_amount_fence(examples.filter(~is_test)))
        datasets = {"kept": examples, "removed": examples.filter(is_test | is_inlier)}
        training_sets = dict(
            zip(
                datasets,
                run_concurrently(
                    spark,
                    lambda df: TrainingSet.of(df, held_out=is_test),
                    datasets.values(),
                ),
            )
        )

    def evaluate_variant(variant: str) -> dict[str, Any]:
        training_set = training_sets[variant]
        model = training_set.fit(params)
        is_flagged = F.col("prediction") == 1
        metrics = with_prediction(training_set.held_out(), model).agg(
            safe_divide(total("fraud", is_flagged), F.sum("fraud")).alias("recall"),
            total("at_stake", ~is_flagged).alias("missed_amount"),
        )
        return {
            "variant": variant,
            "n_train": training_set.n_rows,
            "n_train_fraud": training_set.n_fraud,
            "n_test": training_set.n_held_out,
            "roc_auc": pooled_auc(training_set.held_out(), model),
            **metrics.first().asDict(),
        }

    results = run_concurrently(spark, evaluate_variant, training_sets)
    count_fields = "n_train long, n_train_fraud long, n_test long"
    return from_records(
        spark,
        results,
        f"variant string, {count_fields}, roc_auc double, recall double, missed_amount double",
    )


def feature_ablation(
    spark: SparkSession,
    data: str,
    test_start: datetime,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Retrain without each feature group and report the drop in test AUC relative to using all features."""
    with stored_examples(spark, data) as examples:
        training_set = TrainingSet.of(
            examples, held_out=F.col("tx_datetime") >= test_start
        )

    def evaluate_variant(variant: str) -> dict[str, Any]:
        features = [name for name in FEATURES if name not in ABLATIONS[variant]]
        return {
            "variant": variant,
            "n_features": len(features),
            "n_train": training_set.n_rows,
            "n_test": training_set.n_held_out,
            "roc_auc": pooled_auc(
                training_set.held_out(), training_set.fit(params, features)
            ),
        }

    results = dict(zip(ABLATIONS, run_concurrently(spark, evaluate_variant, ABLATIONS)))
    schema = "variant string, n_features int, n_train long, n_test long, roc_auc double"
    baseline_auc = F.lit(results["all"]["roc_auc"]).cast("double")
    return from_records(spark, list(results.values()), schema).withColumn(
        "auc_lost", baseline_auc - F.col("roc_auc")
    )


def learning_curve(
    spark: SparkSession,
    data: str,
    test_start: datetime,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
) -> DataFrame:
    """Train on nested random samples of the training rows, one per fraction, and report train and test AUC."""
    random_key = uniform("row_key", "learning_curve")
    is_test = F.col("tx_datetime") >= test_start
    with stored_examples(spark, data) as examples:
        n_pool = examples.filter(~is_test).count()
        datasets = [
            examples.filter(is_test | (random_key < fraction)) for fraction in shares
        ]
        training_sets = dict(
            zip(
                shares,
                run_concurrently(
                    spark, lambda df: TrainingSet.of(df, held_out=is_test), datasets
                ),
            )
        )

    def evaluate_fraction(fraction: float) -> dict[str, Any]:
        training_set = training_sets[fraction]
        result = {
            "share": fraction,
            "n_pool": n_pool,
            "n_train": training_set.n_rows,
            "n_test": training_set.n_held_out,
        }
        if training_set.has_both_classes:
            model = training_set.fit(params)
            result |= {
                "train_auc": pooled_auc(training_set.learnt(), model),
                "test_auc": pooled_auc(training_set.held_out(), model),
            }
        return result

    results = run_concurrently(spark, evaluate_fraction, shares)
    schema = "share double, n_pool long, n_train long, n_test long, train_auc double, test_auc double"
    return from_records(spark, results, schema)


def walk_forward(
    spark: SparkSession,
    data: str,
    model_store: str,
    run_log: str,
    experiment: str = "walk-forward",
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Backtest monthly retraining, promoting a challenger if it beats the champion's AUC on its test month.

    Each challenger is trained on all earlier months. Challengers are independent and train concurrently; only
    the champion comparisons run sequentially. Examples are partitioned by month to allow partition pruning.
    """
    store = ModelStore(spark, model_store)
    tracker = RunLog(spark, run_log)
    month_col = F.col("month")
    labelled = labelled_examples(read_transactions(spark, data))
    monthly = labelled.select(
        *MODEL_INPUT_COLUMNS, "tx_fraud", utc.month("tx_datetime").alias("month")
    )
    with staged(monthly, partition_by=["month"]) as examples:

        def train_challenger(month: date) -> tuple[str, float | None]:
            model = store.save(
                TrainingSet.of(examples.filter(month_col < month)).fit(params),
                runs_by_month[month],
            )
            auc = model_auc(examples.filter(month_col == month), model)
            tracker.record(runs_by_month[month], params, model, val_roc_auc=auc)
            return model.path, auc

        results = _get_backtest_months(examples.groupBy("month").agg(*class_counts()))
        runs_by_month = {result["month"]: Run(experiment) for result in results}
        champion_month = champion_path = None
        for result, (challenger_path, auc) in zip(
            results, run_concurrently(spark, train_challenger, runs_by_month)
        ):
            result |= {
                "challenger_auc": auc,
                "champion_month": champion_month,
                "promoted": True,
            }
            if champion_path:
                champion_auc = model_auc(
                    examples.filter(month_col == result["month"]),
                    store.load(champion_path),
                )
                result |= {
                    "champion_auc": champion_auc,
                    "promoted": auc is not None and auc > champion_auc,
                }
            if result["promoted"]:
                champion_month, champion_path = result["month"], challenger_path
    comparison_fields = "challenger_auc double, champion_month date, champion_auc double, promoted boolean"
    return from_records(
        spark, results, f"month date, n_train long, n_test long, {comparison_fields}"
    )


def _get_backtest_months(monthly_counts: DataFrame) -> list[dict[str, Any]]:
    """Return the months whose preceding data contains both classes, with their train and test row counts."""
    months = []
    cumulative_fraud = 0
    cumulative_legit = 0
    for month, n_fraud, n_legit in sorted(monthly_counts.collect()):
        if cumulative_fraud and cumulative_legit:
            months.append(
                {
                    "month": month,
                    "n_train": cumulative_fraud + cumulative_legit,
                    "n_test": n_fraud + n_legit,
                }
            )
        cumulative_fraud = cumulative_fraud + n_fraud
        cumulative_legit = cumulative_legit + n_legit
    return months
