"""Customer costs of fraud and false declines, compared with the monthly loss limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.measures import (
    positive_amount,
    precision,
    safe_divide,
    recall,
    total,
)
from tillguard.functions.validity import has_known_customer, is_fraud
from tillguard.operators import ranking
from tillguard.operators.joins import broadcast_if_small
from tillguard.operators.ordered import longest_streaks, with_running_sums
from tillguard.operators.ranking import get_evaluable_scores
from tillguard.policy import DEFAULT_THRESHOLD, MIN_PRECISION, MONTHLY_LOSS_LIMIT
from tillguard.scratch import checkpoint

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def loss_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute score counts per group and ``month``, with the potential fraud loss in ``at_stake``."""
    with_month = scores.withColumn("month", utc.month("tx_datetime"))
    return ranking.score_counts(
        with_month, [*keys, "month"], ranking.total_fraud_loss()
    )


def monthly_outcomes(
    counts: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``loss_counts`` into monthly tp, fp, fn and missed fraud ``loss`` at each group's threshold."""
    loss = F.round(total("at_stake", ~ranking.reaches_threshold()), 2)
    return (
        counts.join(
            broadcast_if_small(thresholds.select(*keys, "threshold")),
            list(keys),
            "left",
        )
        .groupBy(*keys, "month", "threshold")
        .agg(*ranking.confusion_counts_at_threshold(), loss.alias("loss"))
    )


def summarise_monthly_outcomes(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``monthly_outcomes`` into overall ``precision``, ``recall`` (0 if no frauds) and ``worst_month_loss``."""
    return (
        outcomes.groupBy(*keys, "threshold")
        .agg(
            *(F.sum(name).alias(name) for name in ("tp", "fp", "fn")),
            F.max("loss").alias("worst_month_loss")
        )
        .withColumns(
            {"precision": precision(), "recall": F.coalesce(recall(), F.lit(0.0))}
        )
    )


def missed_fraud_loss(
    past_scores: DataFrame,
    min_precision: float = MIN_PRECISION,
    loss_limit: float = MONTHLY_LOSS_LIMIT,
) -> DataFrame:
    """Compute each model's monthly loss from missed fraud at its best threshold for ``min_precision``."""
    counts = checkpoint(
        loss_counts(
            get_evaluable_scores(past_scores, "tx_datetime", "tx_amount"), ["run_id"]
        )
    )
    return monthly_outcomes(
        counts, ranking.best_thresholds(counts, ["run_id"], min_precision), ["run_id"]
    ).select(
        "run_id",
        "month",
        "threshold",
        (F.col("tp") + F.col("fn")).alias("n_fraud"),
        F.col("fn").alias("n_missed"),
        "loss",
        (F.col("loss") <= loss_limit).alias("within_limit"),
    )


def recall_bounds(
    past_scores: DataFrame, loss_limit: float = MONTHLY_LOSS_LIMIT
) -> DataFrame:
    """Find each model's highest threshold, and thus lowest recall, that keeps every month within ``loss_limit``.

    In ascending score order, the first score at which a month's cumulative loss exceeds the limit must be
    flagged. The threshold is the minimum such score across months, or null if no month exceeds the limit.
    """
    counts = checkpoint(
        loss_counts(
            get_evaluable_scores(past_scores, "tx_datetime", "tx_amount"), ["run_id"]
        )
    )
    thresholds = (
        with_running_sums(
            counts.filter(F.col("at_stake") > 0),
            ["run_id", "month"],
            ["score"],
            {"loss": "at_stake"},
        )
        .filter(F.round("loss", 2) > loss_limit)
        .groupBy("run_id")
        .agg(F.min("score").alias("threshold"))
    )
    return summarise_monthly_outcomes(
        monthly_outcomes(counts, thresholds, ["run_id"]), ["run_id"]
    ).select(
        "run_id",
        "threshold",
        F.col("recall").alias("recall_bound"),
        "precision",
        "worst_month_loss",
    )


def fraud_exposure(
    transactions: DataFrame, loss_limit: float = MONTHLY_LOSS_LIMIT
) -> DataFrame:
    """Compute the minimum number of frauds to detect each month to stay within ``loss_limit``.

    The best case detects the largest frauds first, and the worst case the smallest first.
    Amounts are summed exactly, in whole kopecks.
    """
    limit_kopecks = round(loss_limit * 100)
    amount = F.col("tx_amount").try_cast("decimal(24,2)")
    # Every fraud above the limit must be detected anyway, so cap amounts just above the limit for ranking.
    kopecks = F.least(amount * 100, F.lit(limit_kopecks + 1)).cast("long")
    counts = (
        transactions.filter(
            is_fraud() & F.isnotnull("tx_datetime") & positive_amount().isNotNull()
        )
        .distinct()
        .groupBy(utc.month("tx_datetime").alias("month"), kopecks.alias("kopecks"))
        .agg(
            F.count("*").alias("n"),
            total(amount).alias("exact"),
            total("tx_amount", amount.isNull()).alias("vast"),
        )
        .withColumn(
            "stake",
            F.col("kopecks").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)"),
        )
    )
    cumulative = with_running_sums(
        counts, ["month"], ["kopecks"], {"up_to": "stake"}, {"month_stake": "stake"}
    )

    def count_required_detections(preceding_loss: Column) -> Column:
        max_missed = F.floor(safe_divide(limit_kopecks - preceding_loss, "kopecks"))
        n_missed = F.when(preceding_loss > limit_kopecks, 0).otherwise(
            F.least("n", max_missed)
        )
        return F.sum(F.col("n") - n_missed)

    return (
        cumulative.groupBy("month")
        .agg(
            F.sum("n").alias("n_fraud"),
            (F.sum("exact").cast("double") + F.sum("vast")).alias("fraud_amount"),
            count_required_detections(
                (F.col("up_to") - F.col("stake")).cast("double")
            ).alias("catch_best"),
            count_required_detections(
                (F.col("month_stake") - F.col("up_to")).cast("double")
            ).alias("catch_worst"),
        )
        .withColumns(
            {
                "recall_best": safe_divide("catch_best", "n_fraud"),
                "recall_worst": safe_divide("catch_worst", "n_fraud"),
            }
        )
    )


def false_declines(past_scores: DataFrame) -> DataFrame:
    """Summarise false declines per model and affected known customer: count, amount, latest time and longest streak."""
    is_declined = F.col("score") > DEFAULT_THRESHOLD
    good_payments = get_evaluable_scores(
        past_scores.filter(~is_fraud() & has_known_customer()),
        "customer_id",
        "tx_datetime",
        F.when(is_declined, positive_amount()).alias("declined_amount"),
    ).withColumn("last_declined_at", F.when(is_declined, F.col("tx_datetime")))
    customer_stats = longest_streaks(
        good_payments,
        ["run_id", "customer_id"],
        ["tx_datetime", "transaction_id"],
        is_declined,
        sums=["declined_amount"],
        maxima=["last_declined_at"],
    )
    return customer_stats.filter(F.col("n_hits") > 0).select(
        "run_id",
        "customer_id",
        F.col("n_rows").alias("n_good"),
        F.col("n_hits").alias("n_declined"),
        F.coalesce("declined_amount", F.lit(0.0)).alias("declined_amount"),
        "last_declined_at",
        "longest_streak",
    )


def top_loss_terminals(past_scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` terminals by missed fraud loss per model and month, with their share of the monthly total."""
    keys = ["run_id", "month"]
    false_negatives = past_scores.filter(
        is_fraud()
        & (F.col("score") <= DEFAULT_THRESHOLD)
        & positive_amount().isNotNull()
    )
    terminal_losses = (
        get_evaluable_scores(
            false_negatives,
            utc.month("tx_datetime").alias("month"),
            "terminal_id",
            "tx_amount",
        )
        .groupBy(*keys, "terminal_id")
        .agg(F.count("*").alias("n_missed"), F.sum("tx_amount").alias("amount"))
        .withColumn("loss", F.round("amount", 2))
    )
    # Spark pushes the row number limit down into each task, before the shuffle by month.
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("loss"), "terminal_id")
    )
    return (
        terminal_losses.withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .join(
            terminal_losses.groupBy(*keys).agg(F.sum("amount").alias("month_amount")),
            keys,
        )
        .select(
            *keys,
            "position",
            "terminal_id",
            "n_missed",
            "loss",
            safe_divide("amount", "month_amount").alias("loss_share")
        )
    )


def affected_customers(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct active and defrauded known customers per date over the trailing ``window_days`` days.

    One HyperLogLog sketch is built per day and metric. Each window merges these instead of rescanning the rows.
    """
    daily_sketches = (
        transactions.filter(F.isnotnull("tx_datetime") & has_known_customer())
        .groupBy(utc.date("tx_datetime").alias("day"))
        .agg(
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(
                F.when(is_fraud(), F.col("customer_id")), _SKETCH_BITS
            ).alias("defrauded"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("tx_date"))
        .agg(
            F.min("age").alias("age"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("defrauded")).alias(
                "defrauded_customers"
            ),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )
