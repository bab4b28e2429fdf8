"""Numeric column expressions and aggregates shared by the reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. The result is never null."""
    column = F.col(column) if isinstance(column, str) else column
    # Spark orders NaN above infinity, and plain comparisons allow Parquet predicate pushdown.
    return column.isNotNull() & (column > -math.inf) & (column < math.inf)


def finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def positive_amount() -> Column:
    """Return the transaction amount if it is finite and positive, otherwise null."""
    amount = F.col("tx_amount")
    return F.when((amount > 0) & (amount < math.inf), amount)


def confusion_counts(
    is_flagged: Column, weight: Column | str | None = None
) -> list[Column]:
    """Return the confusion matrix aggregates tp, fp, fn and tn, excluding rows where ``is_flagged`` is null."""
    weight = F.lit(1) if weight is None else weight
    is_fraud = F.col("tx_fraud") == 1
    return [
        total(weight, is_flagged & is_fraud).alias("tp"),
        total(weight, is_flagged & ~is_fraud).alias("fp"),
        total(weight, ~is_flagged & is_fraud).alias("fn"),
        total(weight, ~is_flagged & ~is_fraud).alias("tn"),
    ]


def precision() -> Column:
    """Compute precision from the tp and fp columns."""
    return safe_divide("tp", F.col("tp") + F.col("fp"))


def recall() -> Column:
    """Compute recall from the tp and fn columns."""
    return safe_divide("tp", F.col("tp") + F.col("fn"))
