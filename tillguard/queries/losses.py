"""Reports on fraud losses and false declines."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.plans import losses
from tillguard.sources.tables import DataFolder


def monthly_missed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's monthly loss from missed fraud at the required precision with the loss limit."""
    return losses.missed_fraud_loss(DataFolder(spark, data_dir).read("past_scores"))


def recall_bound_for_loss_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum recall at which each model stays within the loss limit every month."""
    return losses.recall_bounds(DataFolder(spark, data_dir).read("past_scores"))


def monthly_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fraudulent transactions any model must detect each month to stay within the loss limit."""
    return losses.fraud_exposure(DataFolder(spark, data_dir).read("transactions"))


def false_declines_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose legitimate transactions were declined by each model."""
    return losses.false_declines(DataFolder(spark, data_dir).read("past_scores"))


def top_loss_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals by missed fraud amount for each model and month."""
    return losses.top_loss_terminals(DataFolder(spark, data_dir).read("past_scores"))


def approx_affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and defrauded customers for each day over a rolling 30-day window."""
    return losses.affected_customers(DataFolder(spark, data_dir).read("transactions"))
