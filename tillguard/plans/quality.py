"""Data profiling and quality checks for the raw history and delivered batches."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.measures import finite_or_null, is_finite, total
from tillguard.functions.validity import (
    has_known_customer,
    is_complete,
    is_fraud,
    is_labelled,
)
from tillguard.operators.frames import from_values, explode_entries
from tillguard.operators.joins import prefilter_by_keys
from tillguard.operators.ordered import with_preceding_max
from tillguard.schemas import TRANSACTION_COLUMNS

# The epoch for tx_time_seconds and tx_time_days.
CLOCK_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)

LATE_AFTER_SECONDS = utc.HOUR


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Count rows, distinct ids and frauds and sum finite amounts per UTC date. Null timestamps share a null date."""
    return transactions.groupBy(utc.date("tx_datetime").alias("tx_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("transaction_id").alias("n_ids"),
        F.count_if(is_fraud()).alias("n_fraud"),
        total(finite_or_null("tx_amount")).alias("amount"),
    )


def column_profile(transactions: DataFrame) -> DataFrame:
    """Return each column's missing, non-missing and exact distinct counts, range and most frequent value.

    Timestamps are converted to whole epoch seconds. Integers are grouped as longs, since large ids would
    collide as doubles.
    """

    def to_numeric_struct(name: str) -> Column:
        long_value = F.lit(None)
        double_value = F.lit(None)
        if name == "tx_amount":
            double_value = finite_or_null(name)
        else:
            long_value = F.unix_seconds(name) if name == "tx_datetime" else F.col(name)
        return F.struct(
            long_value.cast("long").alias("whole"),
            double_value.cast("double").alias("real"),
        )

    counts = (
        transactions.select(
            explode_entries(
                {name: to_numeric_struct(name) for name in TRANSACTION_COLUMNS},
                "column_name",
                "number",
            )
        )
        .groupBy("column_name", "number.whole", "number.real")
        .agg(F.count("*").alias("n"))
    )
    value = F.coalesce("real", F.col("whole").cast("double"))
    is_present = value.isNotNull()
    mode = F.min(
        F.when(
            is_present, F.struct((-F.col("n")).alias("rarity"), value.alias("value"))
        )
    )
    # Add a placeholder row per column so that every column is reported even when the table is empty.
    placeholders = from_values(
        transactions.sparkSession, "column_name string", TRANSACTION_COLUMNS
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("n", ~is_present).alias("n_missing"),
            total("n", is_present).alias("n_present"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            mode["value"].alias("top_value"),
            F.coalesce(-mode["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def failed_checks(
    transactions: DataFrame, clock_origin: datetime = CLOCK_ORIGIN
) -> DataFrame:
    """Return one row per distinct transaction row and failed check. A check that evaluates to null is not a failure."""
    elapsed_seconds = F.unix_seconds("tx_datetime") - int(clock_origin.timestamp())
    failure_conditions = {
        "seconds": F.col("tx_time_seconds") != elapsed_seconds,
        "days": F.col("tx_time_days") != F.floor(elapsed_seconds / utc.DAY),
        "label": ~is_labelled(),
        "scenario": is_labelled() & (is_fraud() == (F.col("tx_fraud_scenario") == 0)),
        "amount": is_finite("tx_amount") & (F.col("tx_amount") <= 0),
    }
    # Deduplicate after filtering so that only the few failing rows are shuffled.
    return (
        transactions.select(
            "*", explode_entries(failure_conditions, "failed_check", "failed")
        )
        .filter("failed")
        .distinct()
        .select("transaction_id", "tx_datetime", "failed_check")
    )


def delivery_quality(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, unknown-customer, late and previously seen rows per batch.

    Also reports the time since the previous batch.
    """
    is_late = (
        utc.micros_between("tx_datetime", "batch_time")
        > LATE_AFTER_SECONDS * utc.MICROS
    )
    quality_counts = (
        deliveries.groupBy("batch_time", *TRANSACTION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("batch_time")
        .agg(
            total("copies").alias("n_rows"),
            total(F.col("copies") - 1).alias("n_repeats"),
            total("copies", ~is_complete()).alias("n_incomplete"),
            total("copies", ~has_known_customer()).alias("n_unknown_customer"),
            total("copies", is_late).alias("n_late"),
            total("copies", F.isnotnull("transaction_id")).alias("n_identified"),
        )
    )
    # A row can only be new in its id's first batch, so both sides of the anti join are reduced to one row per id.
    new_counts = (
        deliveries.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id", "batch_time")
        .agg(F.count("*").alias("n"))
        .groupBy("transaction_id")
        .agg(
            F.min_by("n", "batch_time").alias("n"),
            F.min("batch_time").alias("batch_time"),
        )
        .join(
            _prefilter_redelivered_history(history, deliveries)
            .select("transaction_id")
            .distinct(),
            "transaction_id",
            "anti",
        )
        .groupBy("batch_time")
        .agg(F.sum("n").alias("n_new"))
    )
    return (
        with_preceding_max(
            quality_counts, [], ["batch_time"], F.col("batch_time"), "previous"
        )
        .join(new_counts, "batch_time", "left")
        .withColumn("n_known", F.col("n_identified") - F.coalesce("n_new", F.lit(0)))
        .withColumn(
            "gap_seconds",
            F.floor(utc.micros_between("previous", "batch_time") / utc.MICROS),
        )
        .drop("n_identified", "n_new", "previous")
    )


def label_changes(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each change to a transaction's label since its previous batch, or since the history if it has none.

    Rows are deduplicated to one per id and batch before ordering. Within a batch, the fraud label takes precedence.
    """

    def aggregate_labels(df: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
        labelled = df.filter(F.isnotnull("transaction_id") & is_labelled())
        return labelled.groupBy("transaction_id", *group_cols).agg(
            F.max("tx_fraud").alias(output_col)
        )

    transaction_window = Window.partitionBy("transaction_id").orderBy("batch_time")
    return (
        aggregate_labels(deliveries, "new_label", "batch_time")
        .join(
            aggregate_labels(
                _prefilter_redelivered_history(history, deliveries), "first_label"
            ),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            "batch_time",
            F.lag("batch_time").over(transaction_window).alias("previous_batch_time"),
            F.coalesce(
                F.lag("new_label").over(transaction_window), "first_label"
            ).alias("old_label"),
            "new_label",
        )
        .filter(F.col("old_label") != F.col("new_label"))
        .withColumn("change_no", F.row_number().over(transaction_window))
    )


def _prefilter_redelivered_history(
    history: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return a superset of the history rows with a delivered id. Avoids shuffling the history for small deliveries."""
    return prefilter_by_keys(history, deliveries.select("transaction_id"))
