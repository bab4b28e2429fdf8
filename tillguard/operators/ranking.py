"""Exact ranking metrics: ROC AUC, ROC and precision-recall curves, and threshold selection.

All are computed from *score counts*: one row per group and distinct ``score``, with its ``fraud`` and
``good`` row counts. Pre-aggregating collapses ties before the shuffle, and sorting is partitioned into
score ranges (slices), so no single task processes all of a model's scores. Scores are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions.measures import positive_amount, precision, safe_divide, total
from tillguard.functions.validity import is_fraud, is_labelled
from tillguard.operators.joins import broadcast_if_small
from tillguard.operators.ordered import (
    SLICE_COLUMN,
    with_slice_id,
    with_running_sums,
    sum_preceding_slices,
    within_slice_window,
)
from tillguard.policy import MIN_PRECISION
from tillguard.scratch import checkpoint


def is_evaluable() -> Column:
    """Return whether an archived prediction has a label and a score in [0, 1]."""
    return is_labelled() & F.col("score").between(0.0, 1.0)


def get_evaluable_scores(
    past_scores: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the deduplicated evaluable predictions, including any ``extra_cols``.

    A model scores a transaction at most once, so it is safe to deduplicate after dropping unused columns.
    """
    evaluable = past_scores.filter(is_evaluable())
    return evaluable.select(
        "run_id", "transaction_id", "score", "tx_fraud", *extra_cols
    ).distinct()


def class_counts() -> list[Column]:
    """Return the ``fraud`` and ``good`` count aggregates for labelled rows."""
    return [
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(~is_fraud()).alias("good"),
    ]


def total_fraud_loss() -> Column:
    """Return the ``at_stake`` aggregate: the total amount lost if a group's frauds go undetected."""
    return total(positive_amount(), is_fraud()).alias("at_stake")


def score_counts(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Count labelled rows by class for each group and score, and compute any ``extra_aggs``."""
    return df.groupBy(*keys, "score").agg(*class_counts(), *extra_aggs)


def roc_auc(
    counts: DataFrame,
    keys: Sequence[str],
    fraud_by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_fraud``, ``roc_auc`` and the totals of the ``sums`` columns per group.

    The AUC is the fraction of fraud/good pairs in which the fraud scores higher, with ties counting as half.
    It is null unless both classes are present. ``fraud_by`` splits a group's frauds into subgroups and
    compares each with all good rows in the group.
    """
    asc_window = within_slice_window(keys, ["score"])
    ties_window = asc_window.rangeBetween(Window.currentRow, Window.currentRow)
    slice_totals = (
        with_slice_id(counts, keys, ["score"])
        .withColumn(
            "wins",
            F.col("fraud")
            * (F.sum("good").over(asc_window) - F.sum("good").over(ties_window) / 2),
        )
        .groupBy(*keys, SLICE_COLUMN, *fraud_by)
        .agg(*(F.sum(name).alias(name) for name in ("fraud", "good", "wins", *sums)))
    )
    # Count pairs as doubles: the product of two row counts can overflow a 64-bit integer.
    fraud = F.col("fraud").cast("double")
    cross_slice_cols = {
        "wins": F.col("wins") + fraud * sum_preceding_slices("good", keys),
        "pairs": fraud * F.sum("good").over(Window.partitionBy(*keys)),
    }
    return (
        slice_totals.withColumns(cross_slice_cols)
        .groupBy(*keys, *fraud_by)
        .agg(
            total(F.col("fraud") + F.col("good")).alias("n_rows"),
            total("fraud").alias("n_fraud"),
            safe_divide(F.sum("wins"), F.sum("pairs")).alias("roc_auc"),
            *(total(name).alias(name) for name in sums),
        )
    )


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``tp`` and ``fp`` with each score as the threshold, and the group's ``n_fraud`` and ``n_good``."""
    return with_running_sums(
        counts,
        keys,
        [-F.col("score")],
        {"tp": "fraud", "fp": "good"},
        {"n_fraud": "fraud", "n_good": "good"},
    )


def best_thresholds(
    counts: DataFrame, keys: Sequence[str], min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Return the ``threshold`` that maximises recall subject to ``min_precision`` for each group.

    Rows scoring at or above the threshold are flagged. Ties are broken by taking the highest threshold.
    The result also includes its ``tp`` and ``fp`` and the group's ``n_fraud``. If no score qualifies,
    the threshold is null and no rows are flagged.
    """
    sliced = with_slice_id(counts, keys, [-F.col("score")])
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(*_class_sums())
    candidates = sliced.join(
        _filter_candidate_slices(slice_totals, keys, min_precision),
        [*keys, SLICE_COLUMN],
    )
    return _pick_thresholds(candidates, keys, min_precision)


def thresholds_from_earlier_periods(
    counts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Compute ``best_thresholds`` for each period after a group's first, using all earlier periods.

    Scores are sliced once across all periods. Only slice totals are accumulated over time, which
    avoids replicating the full history for every later period.
    """
    sliced = with_slice_id(counts, keys, [-F.col("score")])
    period_totals = checkpoint(
        sliced.groupBy(*keys, SLICE_COLUMN, period_col).agg(*_class_sums())
    )
    group_periods = period_totals.groupBy(*keys).agg(
        F.collect_set(period_col).alias("_periods")
    )
    slice_totals = (
        period_totals.join(group_periods, list(keys))
        .withColumn(
            "_for",
            F.explode(F.filter("_periods", lambda period: period > F.col(period_col))),
        )
        .groupBy(*keys, "_for", SLICE_COLUMN)
        .agg(*_class_sums())
    )
    candidate_slices = _filter_candidate_slices(
        slice_totals, [*keys, "_for"], min_precision
    )
    candidates = sliced.join(candidate_slices, [*keys, SLICE_COLUMN]).filter(
        F.col(period_col) < F.col("_for")
    )
    return _pick_thresholds(
        candidates, [*keys, "_for"], min_precision
    ).withColumnRenamed("_for", period_col)


def reaches_threshold() -> Column:
    """Return whether ``score`` is at or above ``threshold``; false if the threshold is null."""
    return F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))


def confusion_counts_at_threshold() -> list[Column]:
    """Return the ``tp``, ``fp`` and ``fn`` aggregates for score counts with a ``threshold`` column."""
    is_flagged = reaches_threshold()
    return [
        total("fraud", is_flagged).alias("tp"),
        total("good", is_flagged).alias("fp"),
        total("fraud", ~is_flagged).alias("fn"),
    ]


def _class_sums() -> list[Column]:
    return [F.sum("fraud").alias("fraud"), F.sum("good").alias("good")]


def _filter_candidate_slices(
    slice_totals: DataFrame, keys: Sequence[str], min_precision: float
) -> DataFrame:
    """Prune slices that cannot reach ``min_precision`` even if all their frauds rank first.

    This avoids sorting them. A group's first slice is always kept, so every group appears in the result.
    """
    cumulative = slice_totals.select(
        *keys,
        SLICE_COLUMN,
        "fraud",
        sum_preceding_slices("fraud", keys).alias("tp_before"),
        sum_preceding_slices("good", keys).alias("fp_before"),
        F.sum("fraud").over(Window.partitionBy(*keys)).alias("n_fraud"),
    )
    max_tp = F.col("tp_before") + F.col("fraud")
    min_fp = F.col("fp_before")
    is_candidate = (min_fp == 0) | (
        safe_divide(max_tp, max_tp + min_fp) >= min_precision
    )
    return broadcast_if_small(cumulative.filter(is_candidate).drop("fraud"))


def _pick_thresholds(
    candidates: DataFrame, keys: Sequence[str], min_precision: float
) -> DataFrame:
    desc_window = within_slice_window(keys, [F.desc("score")])
    cumulative_counts = {
        "tp": F.col("tp_before") + F.sum("fraud").over(desc_window),
        "fp": F.col("fp_before") + F.sum("good").over(desc_window),
    }
    return (
        candidates.withColumns(cumulative_counts)
        .groupBy(*keys, "n_fraud")
        .agg(
            F.max(
                F.when(precision() >= min_precision, F.struct("tp", "score", "fp"))
            ).alias("best")
        )
        .select(
            *keys,
            F.col("best.score").alias("threshold"),
            "best.tp",
            "best.fp",
            "n_fraud",
        )
        .fillna(0, ["tp", "fp"])
    )
