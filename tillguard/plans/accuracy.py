"""Ranking, classification and calibration metrics. Each function takes the archived predictions as input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.measures import (
    confusion_counts,
    precision,
    safe_divide,
    recall,
)
from tillguard.functions.validity import is_fraud
from tillguard.operators import ranking
from tillguard.operators.frames import coalesce_for_aggregation
from tillguard.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tillguard.operators.quantiles import with_bin_from_array
from tillguard.operators.ranking import get_evaluable_scores, score_counts
from tillguard.policy import DEFAULT_THRESHOLD, MIN_PRECISION
from tillguard.scratch import checkpoint, materialised

RUN_KEY = ["run_id"]


def ranking_metrics(past_scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each model."""
    points = ranking.with_cumulative_counts(
        score_counts(get_evaluable_scores(past_scores), RUN_KEY), RUN_KEY
    )
    fraud, n_good = F.col("fraud"), F.col("n_good")
    n_good_below = n_good - F.col("fp") + F.col("good") / 2
    return (
        points.groupBy("run_id", "n_fraud", "n_good")
        .agg(
            F.sum(fraud * n_good_below).alias("wins"),
            F.sum(fraud * precision()).alias("precisions"),
        )
        .select(
            "run_id",
            (F.col("n_fraud") + n_good).alias("n_rows"),
            "n_fraud",
            safe_divide("wins", F.col("n_fraud").cast("double") * n_good).alias(
                "roc_auc"
            ),
            safe_divide("precisions", "n_fraud").alias("average_precision"),
        )
    )


def roc_pr_curves(past_scores: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall curve point per model and distinct score."""
    return ranking.with_cumulative_counts(
        score_counts(get_evaluable_scores(past_scores), RUN_KEY), RUN_KEY
    ).select(
        "run_id",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        precision().alias("precision"),
        safe_divide("tp", "n_fraud").alias("recall"),
        safe_divide("fp", "n_good").alias("false_positive_rate"),
    )


def binned_auc(past_scores: DataFrame, n_bins: int = 1000) -> DataFrame:
    """Approximate each model's AUC with up to ``n_bins`` quantile bins. The error is at most about ``1 / n_bins``."""
    scores = materialised(
        get_evaluable_scores(past_scores).drop("transaction_id"), "scores"
    )
    probabilities = F.expr(
        f"array({', '.join(f'{step / n_bins}D' for step in range(1, n_bins))})"
    )
    edges = (
        coalesce_for_aggregation(scores)
        .groupBy("run_id")
        .agg(F.percentile_approx("score", probabilities, 10 * n_bins).alias("cuts"))
    )
    # A score that spans several quantiles gets its own bin; otherwise it would tie with the scores just below it.
    is_frequent = F.get("cuts", F.col("below") + 1).eqNullSafe(F.col("score"))
    with_edges = scores.join(
        broadcast_if_small(edges, MAX_BROADCAST_ROWS // n_bins), "run_id"
    )
    with_bin_index = with_bin_from_array(with_edges, "score", "cuts", n_bins, "below")
    binned = with_bin_index.withColumn(
        "score", F.col("below") + is_frequent.cast("int")
    )
    metrics = ranking.roc_auc(
        score_counts(binned, RUN_KEY).withColumn("n_bins", F.lit(1)),
        RUN_KEY,
        sums=["n_bins"],
    )
    return metrics.select("run_id", "n_rows", F.col("n_bins").cast("int"), "roc_auc")


def weekly_auc(past_scores: DataFrame) -> DataFrame:
    """Compute each model's exact weekly AUC and its best AUC over all earlier weeks."""
    keys = ["run_id", "week"]
    counts = score_counts(
        get_evaluable_scores(past_scores, utc.week("tx_datetime").alias("week")), keys
    )
    earlier_weeks = (
        Window.partitionBy("run_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranking.roc_auc(counts, keys).withColumn(
        "best_earlier_auc", F.max("roc_auc").over(earlier_weeks)
    )


def recall_by_scenario(past_scores: DataFrame) -> DataFrame:
    """Compute recall at the default threshold and AUC against all good rows, per model and fraud scenario."""
    scores = get_evaluable_scores(
        past_scores,
        F.when(is_fraud(), F.col("tx_fraud_scenario")).alias("tx_fraud_scenario"),
    )
    true_positives = F.count_if(
        is_fraud() & (F.col("score") > DEFAULT_THRESHOLD)
    ).alias("n_caught")
    counts = score_counts(scores, ["run_id", "tx_fraud_scenario"], true_positives)
    return (
        ranking.roc_auc(
            counts, RUN_KEY, fraud_by=["tx_fraud_scenario"], sums=["n_caught"]
        )
        .filter(F.col("n_fraud") > 0)
        .withColumn("recall", safe_divide("n_caught", "n_fraud"))
        .select(
            "run_id", "tx_fraud_scenario", "n_fraud", "n_caught", "recall", "roc_auc"
        )
    )


def monthly_confusion(
    past_scores: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Compute each model's monthly confusion matrix at the default threshold and check it against ``min_precision``."""
    return (
        get_evaluable_scores(past_scores, utc.month("tx_datetime").alias("month"))
        .groupBy("run_id", "month")
        .agg(*confusion_counts(F.col("score") > DEFAULT_THRESHOLD))
        .withColumns(
            {
                "precision": precision(),
                "recall": recall(),
                "precision_met": precision() >= min_precision,
            }
        )
    )


def calibration(past_scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per model and equal-width score bin."""
    score = F.col("score")
    error = score - F.col("tx_fraud")
    return (
        get_evaluable_scores(past_scores)
        .groupBy(
            "run_id",
            F.least(F.floor(score * n_bins), F.lit(n_bins - 1))
            .cast("int")
            .alias("bin"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_fraud()).alias("n_fraud"),
            F.avg(score).alias("mean_score"),
            F.avg("tx_fraud").alias("fraud_rate"),
            F.avg(error * error).alias("brier"),
        )
    )


def operating_points(
    past_scores: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Return the threshold that maximises recall subject to ``min_precision`` for each model."""
    thresholds = ranking.best_thresholds(
        score_counts(get_evaluable_scores(past_scores), RUN_KEY), RUN_KEY, min_precision
    )
    recall_or_zero = F.coalesce(safe_divide("tp", "n_fraud"), F.lit(0.0))
    return thresholds.select(
        "run_id",
        "threshold",
        "tp",
        "fp",
        precision().alias("precision"),
        recall_or_zero.alias("recall"),
    )


def threshold_backtest(
    past_scores: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Evaluate each month after a model's first, using the threshold selected on all earlier months."""
    keys = ["run_id", "month"]
    counts = checkpoint(
        score_counts(
            get_evaluable_scores(past_scores, utc.month("tx_datetime").alias("month")),
            keys,
        )
    )
    thresholds = ranking.thresholds_from_earlier_periods(
        counts, RUN_KEY, "month", min_precision
    )
    return (
        counts.join(broadcast_if_small(thresholds.select(*keys, "threshold")), keys)
        .groupBy(*keys, "threshold")
        .agg(*ranking.confusion_counts_at_threshold())
        .withColumns({"precision": precision(), "recall": recall()})
    )
