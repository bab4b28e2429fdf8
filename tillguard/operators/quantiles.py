"""Exact quantiles and quantile binning.

Spark's exact ``percentile`` collects every distinct value in a single task. This module instead uses
approximate quantiles to bound each exact one. A second pass counts each distinct value within the bounds
and collapses each range between them into a single count. Only these counts need to be sorted.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, batched

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.operators.frames import coalesce_for_aggregation
from tillguard.operators.ordered import with_running_sums

QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# The sketch's rank error is at most row count / accuracy. The bounds allow four times that on each side.
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY

# Above this many distinct values within the bounds, rank on the cluster instead of collecting to the driver.
MAX_COLLECTED_ROWS = 100_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> list[float] | None:
    """Return the exact quantiles of a column of finite values, or None if there are no values.

    The quantile for probability p is the value at rank ceil(p * n) of the n values in ascending order.
    ``probabilities`` must be ascending. ``df`` is scanned twice, so it should be materialised.
    """
    value = F.col(column)
    bound_probs = [
        min(max(p + sign * _QUANTILE_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    n_values, bounds = (
        coalesce_for_aggregation(df)
        .agg(F.count(value), F.percentile_approx(value, bound_probs, _SKETCH_ACCURACY))
        .first()
    )
    if not n_values:
        return None
    ranks = [math.ceil(p * n_values) for p in probabilities]

    # Clamp out-of-bounds values up to the next interval, or down to the last one. This preserves the quantiles.
    clamp_cases = (
        F.when(value <= high, F.greatest(value, F.lit(low)))
        for low, high in batched(bounds, 2)
    )
    counts = df.groupBy(F.coalesce(*clamp_cases, F.lit(bounds[-1])).alias("value")).agg(
        F.count("*").alias("n")
    )
    collected = sorted(counts.take(max_collected_rows + 1))
    if len(collected) <= max_collected_rows:
        cumulative_counts = list(accumulate(row.n for row in collected))
        return [collected[bisect_left(cumulative_counts, rank)].value for rank in ranks]
    ranked = with_running_sums(counts, [], ["value"], {"rank": "n"})
    return list(
        ranked.agg(
            *(F.min(F.when(F.col("rank") >= rank, F.col("value"))) for rank in ranks)
        ).first()
    )


def with_bin(
    df: DataFrame, value: Column, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bin index by binary search: the number of ``cuts`` (distinct, ascending) strictly below ``value``."""
    if not cuts:
        return df.withColumn(output_col, F.lit(0))
    # Bucketizer's bins are left-inclusive, so split just above each cut to keep the cut in the lower bin.
    splits = [-math.inf, *(math.nextafter(cut, math.inf) for cut in cuts), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_unbinned", outputCol=output_col, handleInvalid="keep"
    )
    return bucketizer.transform(df.withColumn("_unbinned", value)).select(
        *df.columns, F.col(output_col).cast("int")
    )


def with_bin_from_array(
    df: DataFrame, value_col: str, cuts_col: str, max_cuts: int, output_col: str
) -> DataFrame:
    """Add a bin index like ``with_bin``, reading each row's cut points from an ascending array column.

    The binary search is unrolled into one projection per bit, since a loop over an array would not use codegen.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        candidate_bin = F.col(output_col) + 2**bit
        df = df.withColumn(
            output_col,
            F.when(
                F.get(cuts_col, candidate_bin - 1) < F.col(value_col), candidate_bin
            ).otherwise(F.col(output_col)),
        )
    return df
