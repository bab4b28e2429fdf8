"""Ingestion, cleaning and data quality queries for the history and delivered batches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.jobs import ingestion
from tillguard.operators.frames import coalesce_for_aggregation
from tillguard.operators.versions import select_most_complete_versions
from tillguard.plans import outliers, quality
from tillguard.scratch import new_scratch_path
from tillguard.sources.tables import DataFolder


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw history using the declared schema and return daily totals for the copy."""
    source = DataFolder(spark, data_dir).path("transactions")
    return quality.daily_totals(
        ingestion.load(spark, source, new_scratch_path(spark, "loaded"))
    )


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history after removing duplicates, incomplete rows, amount outliers and unknown customers."""
    return ingestion.prepare(
        spark,
        DataFolder(spark, data_dir).path("transactions"),
        new_scratch_path(spark, "prepared"),
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows removed by cleaning, and report the row count, fraud count and fraud amount per rule."""
    source = DataFolder(spark, data_dir).path("transactions")
    return ingestion.audit_cleaning(
        spark, source, new_scratch_path(spark, "quarantine")
    )


def merge_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current transactions table from the history, then upsert the batches in three incremental runs."""
    data = DataFolder(spark, data_dir)
    target = new_scratch_path(spark, "current")
    deliveries = coalesce_for_aggregation(data.read("tx_batches"))
    (cutoffs,) = deliveries.agg(
        F.percentile_approx(F.unix_seconds("batch_time"), [1 / 3, 2 / 3])
    ).first()
    paths = data.path("transactions"), data.path("tx_batches"), target
    for cutoff in cutoffs or []:
        ingestion.merge_deliveries(
            spark, *paths, until=datetime.fromtimestamp(cutoff, UTC)
        )
    return ingestion.merge_deliveries(spark, *paths)


def one_row_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the most complete version, and count each id's rows and versions."""
    return select_most_complete_versions(
        DataFolder(spark, data_dir).read("transactions")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, range, distinct count and most frequent value of each raw column."""
    return quality.column_profile(DataFolder(spark, data_dir).read("transactions"))


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that fail a consistency check on their time columns, labels or amount."""
    return quality.failed_checks(DataFolder(spark, data_dir).read("transactions"))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues, late rows, redelivered ids and delivery gaps for each batch."""
    data = DataFolder(spark, data_dir)
    return quality.delivery_quality(data.read("tx_batches"), data.read("transactions"))


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud labels changed by a later batch."""
    data = DataFolder(spark, data_dir)
    return quality.label_changes(data.read("transactions"), data.read("tx_batches"))


def outlier_fence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and fraud that would be removed at each of five outlier fence widths."""
    return outliers.fence_sweep(DataFolder(spark, data_dir).read("transactions"))


def outlier_trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively until none remain, and report the counts removed per iteration."""
    return outliers.trim_until_stable(DataFolder(spark, data_dir).read("transactions"))


def approx_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount quartiles and outlier fence, per month and overall."""
    return outliers.estimated_fences(DataFolder(spark, data_dir).read("transactions"))
