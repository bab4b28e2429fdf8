"""Impact of outlier removal. Fraud is concentrated in large amounts, so the reports count the fraud rows removed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.measures import positive_amount, safe_divide, total
from tillguard.functions.validity import is_fraud
from tillguard.operators.cleaning import distinct_complete, upper_fence
from tillguard.operators.frames import (
    coalesce_for_aggregation,
    from_records,
    explode_entries,
)
from tillguard.operators.joins import broadcast_if_small
from tillguard.operators.ordered import with_running_sums
from tillguard.operators.quantiles import QUARTILES, exact_quantiles
from tillguard.policy import FENCE_WIDTH
from tillguard.scratch import materialised, staged

FENCE_WIDTHS = (1.5, 3.0, 6.0, 12.0, 24.0)

_TRIM_SCHEMA = "round_no int, rows_in long, q1 double, q3 double, fence double, rows_removed long, fraud_removed long"


def fence_sweep(
    transactions: DataFrame, widths: Sequence[float] = FENCE_WIDTHS
) -> DataFrame:
    """Return the upper fence for each IQR multiplier ``k``, with the row count, fraud count and fraud shares above it."""
    amounts = materialised(
        distinct_complete(transactions).select("tx_amount", "tx_fraud"), "amounts"
    )
    # Empty input has no quartiles. Any fallback works, since the report is then empty too.
    q1, q3 = exact_quantiles(amounts, "tx_amount", QUARTILES) or (0.0, 0.0)
    fences = {float(k): F.lit(upper_fence(q1, q3, k)) for k in widths}
    max_exceeded_fence = F.array_max(
        F.array(
            *(F.when(F.col("tx_amount") > fence, fence) for fence in fences.values())
        )
    )
    is_outlier = F.col("highest_passed") >= F.col("fence")
    return (
        amounts.groupBy(max_exceeded_fence.alias("highest_passed"))
        .agg(*_row_counts(), total(positive_amount(), is_fraud()).alias("fraud_amount"))
        .select("*", explode_entries(fences, "k", "fence"))
        .groupBy("k", "fence")
        .agg(
            total("n", is_outlier).alias("rows_removed"),
            total("fraud", is_outlier).alias("fraud_removed"),
            safe_divide(total("fraud", is_outlier), F.sum("fraud")).alias(
                "fraud_share_removed"
            ),
            safe_divide(total("fraud_amount", is_outlier), F.sum("fraud_amount")).alias(
                "fraud_amount_share_removed"
            ),
        )
    )


def trim_until_stable(transactions: DataFrame, width: float = FENCE_WIDTH) -> DataFrame:
    """Remove outliers iteratively until none remain, and return one summary row per iteration.

    Each iteration keeps the lowest amounts, so ranks are computed and staged only once. An iteration then reads
    only the parts of the files that contain its quartiles and the amounts above its fence.
    """
    counts = distinct_complete(transactions).groupBy("tx_amount").agg(*_row_counts())
    amount = F.col("tx_amount")
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    ranks = with_running_sums(counts, [], ["tx_amount"], {"last_rank": "n"})
    iterations = []
    with staged(ranks.withColumn("first_rank", last_rank - F.col("n") + 1)) as ranked:
        (rows_in,) = ranked.agg(total("n")).first()
        while rows_in:
            is_q1, is_q3 = (
                F.lit(math.ceil(prob * rows_in)).between(first_rank, last_rank)
                for prob in QUARTILES
            )
            q1, q3 = (
                ranked.filter(is_q1 | is_q3).agg(F.min(amount), F.max(amount)).first()
            )
            fence = upper_fence(q1, q3, width)
            outliers = ranked.filter((amount > fence) & (last_rank <= rows_in))
            removed = outliers.agg(
                total("n").alias("rows_removed"), total("fraud").alias("fraud_removed")
            ).first()
            stats = {
                "round_no": len(iterations) + 1,
                "rows_in": rows_in,
                "q1": q1,
                "q3": q3,
                "fence": fence,
            }
            iterations.append(stats | removed.asDict())
            if not removed.rows_removed:
                break
            rows_in -= removed.rows_removed
    return from_records(transactions.sparkSession, iterations, _TRIM_SCHEMA)


def estimated_fences(transactions: DataFrame, width: float = FENCE_WIDTH) -> DataFrame:
    """Return approximate quartiles per month and overall ('all'), with the exact count above the resulting fence.

    The quartiles come from a mergeable sketch with a relative rank error of at most about 1/10,000.
    """
    amounts = distinct_complete(transactions).select(
        utc.month("tx_datetime").alias("month"), "tx_amount"
    )
    periods = F.explode(
        F.array(F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all"))
    )
    by_period = materialised(amounts, "amounts").select(
        periods.alias("period"), "tx_amount"
    )
    quartiles = F.percentile_approx("tx_amount", [0.25, 0.75])
    fences = (
        coalesce_for_aggregation(by_period)
        .groupBy("period")
        .agg(
            F.count("*").alias("n_rows"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumn("fence", upper_fence(F.col("q1"), F.col("q3"), width))
    )
    return (
        by_period.join(broadcast_if_small(fences), "period")
        .groupBy(*fences.columns)
        .agg(F.count_if(F.col("tx_amount") > F.col("fence")).alias("rows_above"))
    )


def _row_counts() -> list[Column]:
    return [F.count("*").alias("n"), F.count_if(is_fraud()).alias("fraud")]
