"""Model evaluation and comparison using archived predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.operators.ranking import is_evaluable, get_evaluable_scores
from tillguard.plans import accuracy, comparison
from tillguard.sources.tables import DataFolder


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return accuracy.ranking_metrics(DataFolder(spark, data_dir).read("past_scores"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from a curve of about 1000 points."""
    return accuracy.binned_auc(DataFolder(spark, data_dir).read("past_scores"))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return accuracy.roc_pr_curves(DataFolder(spark, data_dir).read("past_scores"))


def weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly AUC to track degradation over time."""
    return accuracy.weekly_auc(DataFolder(spark, data_dir).read("past_scores"))


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall per fraud scenario."""
    return accuracy.recall_by_scenario(DataFolder(spark, data_dir).read("past_scores"))


def confusion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly confusion matrix at the default threshold and check the required precision."""
    return accuracy.monthly_confusion(DataFolder(spark, data_dir).read("past_scores"))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rates."""
    return accuracy.calibration(DataFolder(spark, data_dir).read("past_scores"))


def threshold_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's recall at the required precision."""
    return accuracy.operating_points(DataFolder(spark, data_dir).read("past_scores"))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest thresholds tuned on earlier months against the following month."""
    return accuracy.threshold_backtest(DataFolder(spark, data_dir).read("past_scores"))


def bootstrap_auc_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC on 100 bootstrap resamples of its predictions."""
    return comparison.auc_replicates(
        get_evaluable_scores(DataFolder(spark, data_dir).read("past_scores"))
    )


def bootstrap_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the bootstrap AUCs of each pair of models."""
    return comparison.bootstrap_t_tests(
        get_evaluable_scores(DataFolder(spark, data_dir).read("past_scores"))
    )


def daily_auc_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on the daily AUCs of each pair of models."""
    return comparison.daily_t_tests(
        get_evaluable_scores(
            DataFolder(spark, data_dir).read("past_scores"), "tx_datetime"
        )
    )


def paired_promotion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a challenger outperforms a champion using a paired bootstrap over the same transactions."""
    scores = DataFolder(spark, data_dir).read("past_scores").filter(is_evaluable())
    return comparison.paired_gains(comparison.scores_per_payment(scores))
