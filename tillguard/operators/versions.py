"""Per-key deduplication and aggregation. Hot keys are aggregated before the shuffle to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions.measures import finite_or_null
from tillguard.policy import SEED
from tillguard.schemas import TRANSACTION_COLUMNS

# Tie-break order for versions of a transaction; the greatest is kept. It includes every column except
# the id, so the result does not depend on input order.
VERSION_ORDER = (
    "tx_datetime",
    "tx_fraud",
    "tx_amount",
    "customer_id",
    "terminal_id",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud_scenario",
)

# Approximate row count at which an id is a hot key. Counts are sampled, which affects the plan but not the result.
_HOT_KEY_ROW_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.001
# Any id beyond this many most frequent keys accounts for at most about 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_cols`` of its maximum row. Nulls sort first."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_cols`` of its minimum row. Nulls sort first."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    return max_row_per_key(
        rows, keys, ["batch_id", *rows.drop("batch_id", *keys).columns]
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def select_most_complete_versions(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the version with the fewest missing values. Versions are never merged.

    ``n_rows`` is the id's row count and ``n_versions`` its distinct row count. Rows with a null id are dropped.
    The id column is scanned eagerly to detect hot keys, so ``transactions`` should be materialised.
    """
    # Adding zero normalises -0.0 to 0.0, as grouping does.
    rows = transactions.filter(F.isnotnull("transaction_id")).withColumn(
        "tx_amount", finite_or_null("tx_amount") + 0.0
    )
    is_hot = F.col("transaction_id").isin(_hot_ids(rows))
    return _deduplicate_by_sorting(rows.filter(~is_hot)).unionByName(
        _deduplicate_by_aggregating(rows.filter(is_hot))
    )


def _hot_ids(rows: DataFrame) -> list[int]:
    counts = (
        rows.select("transaction_id")
        .sample(_SAMPLE_FRACTION, SEED)
        .groupBy("transaction_id")
        .count()
    )
    hot_keys = counts.filter(
        F.col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return [row.transaction_id for row in hot_keys.take(_MAX_HOT_KEYS)]


def _count_non_null_fields() -> Column:
    return sum(F.isnotnull(name).cast("int") for name in VERSION_ORDER)


def _deduplicate_by_sorting(rows: DataFrame) -> DataFrame:
    """Deduplicate with a window, using one shuffle that sends all rows for an id to the same task.

    The last row in the window is the most complete version, and its ranks give ``n_rows`` and ``n_versions``.
    """
    window = Window.partitionBy("transaction_id").orderBy("n_present", *VERSION_ORDER)
    ranked = rows.withColumn("n_present", _count_non_null_fields()).select(
        *TRANSACTION_COLUMNS,
        F.row_number().over(window).cast("long").alias("n_rows"),
        F.dense_rank().over(window).cast("long").alias("n_versions"),
        F.lead("transaction_id").over(window).isNull().alias("is_last"),
    )
    return ranked.filter("is_last").drop("is_last")


def _deduplicate_by_aggregating(rows: DataFrame) -> DataFrame:
    """Deduplicate in two shuffles, pre-aggregating exact duplicates and distributing an id's versions across tasks."""
    versions = rows.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.max(F.struct(_count_non_null_fields(), *VERSION_ORDER)).alias("best"),
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .select("*", "best.*")
        .select(*TRANSACTION_COLUMNS, "n_rows", "n_versions")
    )
