"""The four cleaning rules, each applied to the output of the previous one.

1. ``repeat``: deduplicate on all nine columns.
2. ``missing``: drop rows with a null or a non-finite amount.
3. ``outlier``: drop rows with an amount above the upper Tukey fence.
4. ``unknown_customer``: drop rows with the placeholder customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.measures import positive_amount, total
from tillguard.functions.validity import (
    has_known_customer,
    is_complete,
    is_fraud,
    is_labelled,
    is_scorable,
)
from tillguard.operators.quantiles import QUARTILES, exact_quantiles
from tillguard.policy import FENCE_WIDTH
from tillguard.schemas import TRANSACTION_COLUMNS
from tillguard.scratch import staged

CLEANING_RULES = ("repeat", "missing", "outlier", "unknown_customer")

_COPIES_PER_TASK = 100_000


def distinct_complete(transactions: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate (rules 1 and 2). Filtering first gives the same result with a smaller shuffle."""
    return transactions.filter(is_complete()).distinct()


def distinct_scorable(transactions: DataFrame) -> DataFrame:
    """Return the distinct rows that the model can score."""
    return transactions.filter(is_scorable()).distinct()


def labelled_examples(
    transactions: DataFrame, has_duplicates: bool = True
) -> DataFrame:
    """Return the distinct rows usable for training or evaluation. Skips the shuffle if ``has_duplicates`` is False.

    ``row_key`` is a hash of the full row, used as the random sampling key after the unused columns are dropped.
    """
    labelled_df = transactions.filter(is_labelled() & is_scorable())
    return (labelled_df.distinct() if has_duplicates else labelled_df).select(
        "transaction_id",
        "tx_datetime",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
        F.xxhash64(*TRANSACTION_COLUMNS).alias("row_key"),
    )


def upper_fence(
    q1: float | Column, q3: float | Column, iqr_multiplier: float = FENCE_WIDTH
) -> float | Column:
    """Return the upper Tukey fence: ``iqr_multiplier`` interquartile ranges above the third quartile."""
    return q3 + iqr_multiplier * (q3 - q1)


def compute_amount_fence(
    df: DataFrame, iqr_multiplier: float = FENCE_WIDTH
) -> float | None:
    """Compute the outlier fence from the exact amount quartiles of a materialised DataFrame; None if it is empty."""
    quartiles = exact_quantiles(df, "tx_amount", QUARTILES)
    return upper_fence(*quartiles, iqr_multiplier) if quartiles else None


def compute_history_fence(
    transactions: DataFrame, iqr_multiplier: float = FENCE_WIDTH
) -> float | None:
    """Compute the outlier fence that cleaning the raw ``transactions`` would use."""
    with staged(distinct_complete(transactions).select("tx_amount")) as amounts_df:
        return compute_amount_fence(amounts_df, iqr_multiplier)


def within_fence(fence: float | None) -> Column:
    """Check that the amount is not an outlier; always true if ``fence`` is None."""
    return F.lit(True) if fence is None else F.col("tx_amount") <= fence


def is_valid(fence: float | None) -> Column:
    """Check that the row passes the three row-level rules."""
    return is_complete() & within_fence(fence) & has_known_customer()


def count_duplicates(transactions: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("copies"))


def removed_rows(
    counts_df: DataFrame, fence: float | None, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Given the output of ``count_duplicates``, return every row that cleaning removes, tagged with its ``rule``."""
    duplicate, missing, outlier, unknown_customer = CLEANING_RULES
    rule = (
        F.when(~is_complete(), missing)
        .when(~within_fence(fence), outlier)
        .otherwise(unknown_customer)
    )
    invalid_df = counts_df.filter(~is_valid(fence)).select(
        *TRANSACTION_COLUMNS, rule.alias("rule")
    )

    # A row may have too many duplicates for one task, so split them into chunks and repartition.
    n_copies = F.col("copies")
    chunk_start = F.col("first_copy")
    duplicates_df = (
        counts_df.filter(n_copies > 1)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(2), n_copies, F.lit(copies_per_task))),
        )
        .repartition(*TRANSACTION_COLUMNS, chunk_start)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + copies_per_task - 1, n_copies)
                )
            ),
        )
        .select(*TRANSACTION_COLUMNS, F.lit(duplicate).alias("rule"))
    )
    return duplicates_df.unionByName(invalid_df)


def summarise_removals(removed_df: DataFrame, n_rows: int) -> DataFrame:
    """Summarise each rule: its input count, starting from ``n_rows``, and the rows, frauds and fraud amount it removed."""
    rule_summaries = []
    rows_in = F.lit(n_rows).cast("long")
    for rule_no, rule_name in enumerate(CLEANING_RULES, start=1):
        matches_rule = F.col("rule") == rule_name
        rule_summaries.append(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(rule_name).alias("rule"),
                rows_in.alias("rows_in"),
                F.count_if(matches_rule).alias("rows_removed"),
                F.count_if(matches_rule & is_fraud()).alias("fraud_removed"),
                total(positive_amount(), matches_rule & is_fraud()).alias(
                    "fraud_amount_removed"
                ),
            )
        )
        rows_in -= F.count_if(matches_rule)
    return removed_df.agg(F.array(*rule_summaries).alias("lines")).select(
        F.inline("lines")
    )
