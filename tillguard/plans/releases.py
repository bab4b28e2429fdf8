"""Pre-release evaluation of saved models on current data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.measures import (
    finite_or_null,
    positive_amount,
    safe_divide,
    total,
)
from tillguard.functions.validity import is_labelled, is_scorable
from tillguard.model.cells import Cells
from tillguard.model.scoring import (
    margin_counts,
    score_with_each_model,
    with_probability,
)
from tillguard.model.trees import FraudModel
from tillguard.operators import ranking
from tillguard.operators.cleaning import labelled_examples
from tillguard.operators.frames import from_values, union_all
from tillguard.operators.ordered import with_running_sums
from tillguard.operators.versions import max_row_per_key
from tillguard.plans import losses
from tillguard.policy import DEFAULT_THRESHOLD, MIN_PRECISION, MONTHLY_LOSS_LIMIT
from tillguard.scratch import checkpoint
from tillguard.sources.registry import RANKING_METRIC, ModelStore

MODEL_KEY = ["model_path"]

# Floating-point sums of the same leaf values depend on summation order; round them so equal scores tie.
SCORE_DECIMALS = 9

# Maximum number of models loaded and broadcast at once.
MODELS_PER_PASS = 8


def model_ranking(
    transactions: DataFrame, store: ModelStore, runs: DataFrame
) -> DataFrame:
    """Rank the saved models by exact AUC on the same history, and include each model's logged test AUC."""
    counts = _summarise_per_model(
        labelled_examples(transactions),
        store,
        lambda scores: ranking.score_counts(scores, MODEL_KEY),
    )
    logged_aucs = runs.groupBy("model_path").agg(
        F.max(finite_or_null(RANKING_METRIC)).alias("logged_auc")
    )
    metrics = (
        store.table()
        .select("model_path", F.lit(1).alias("one"))
        .join(ranking.roc_auc(_round_scores(counts), MODEL_KEY), "model_path", "left")
        .join(logged_aucs, "model_path", "left")
        .fillna(0, ["n_rows"])
    )
    ranked = with_running_sums(
        metrics,
        [],
        [F.isnull("roc_auc"), -F.col("roc_auc"), "model_path"],
        {"position": "one"},
    )
    return ranked.select(
        "model_path", "n_rows", "roc_auc", F.col("position").cast("int"), "logged_auc"
    )


def swap_impact(
    transactions: DataFrame, store: ModelStore, candidate: FraudModel
) -> DataFrame:
    """Compare the candidate's decisions with those of every other saved model.

    Returns the row count and amount per label flagged by both models, by only one, or by neither.
    """
    new_flag = F.col("fraud_probability") > DEFAULT_THRESHOLD
    old_flag = F.col("score") > DEFAULT_THRESHOLD
    change = (
        F.when(new_flag & old_flag, "both")
        .when(new_flag, "new_only")
        .when(old_flag, "old_only")
        .otherwise("neither")
    )

    def summarise_changes(scores: DataFrame) -> DataFrame:
        return scores.groupBy(
            F.col("model_path").alias("old_model_path"),
            "tx_fraud",
            change.alias("change"),
        ).agg(F.count("*").alias("n_rows"), total(positive_amount()).alias("amount"))

    return _summarise_per_model(
        with_probability(labelled_examples(transactions), candidate),
        store,
        summarise_changes,
        skip=candidate.path,
    )


def release_gate(
    deliveries: DataFrame,
    store: ModelStore,
    min_precision: float = MIN_PRECISION,
    loss_limit: float = MONTHLY_LOSS_LIMIT,
) -> DataFrame:
    """Check each saved model against the loss limit at the required precision, on each transaction's latest delivery."""
    latest = max_row_per_key(
        deliveries.filter(
            is_scorable() & is_labelled() & F.isnotnull("transaction_id")
        ),
        ["transaction_id"],
        ["batch_time", "tx_datetime", "tx_fraud", "tx_amount", "terminal_id"],
    )
    counts = _round_scores(
        _summarise_per_model(
            latest, store, lambda scores: losses.loss_counts(scores, MODEL_KEY)
        )
    )
    outcomes = losses.monthly_outcomes(
        counts, ranking.best_thresholds(counts, MODEL_KEY, min_precision), MODEL_KEY
    )
    return (
        store.table()
        .select("model_path")
        .join(
            losses.summarise_monthly_outcomes(outcomes, MODEL_KEY), "model_path", "left"
        )
        .select("model_path", "threshold", "recall", "worst_month_loss")
        .fillna(0.0, ["recall", "worst_month_loss"])
        .withColumn(
            "passes",
            F.isnotnull("threshold") & (F.col("worst_month_loss") <= loss_limit),
        )
    )


def boosting_curve(transactions: DataFrame, model: FraudModel) -> DataFrame:
    """Compute log loss, exact AUC and the flagged row count after each boosting iteration.

    The history is pre-aggregated by cell to avoid replicating its rows for every tree.
    """

    def softplus(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

    tree_counts = range(1, len(model.trees) + 1)
    margin = F.col("margin")
    n_fraud = F.col("fraud")
    n_legitimate = F.col("good")
    counts = margin_counts(
        Cells.of(model).pool(labelled_examples(transactions)), model, [0, *tree_counts]
    ).withColumns(
        {
            "score": F.round(margin, SCORE_DECIMALS),
            "loss": n_fraud * softplus(-2 * margin)
            + n_legitimate * softplus(2 * margin),
            "n_flagged": F.when(margin > 0, n_fraud + n_legitimate),
        }
    )
    return (
        from_values(transactions.sparkSession, "n_trees int", tree_counts)
        .join(
            ranking.roc_auc(counts, ["n_trees"], sums=["loss", "n_flagged"]),
            "n_trees",
            "left",
        )
        .select(
            "n_trees",
            safe_divide("loss", "n_rows").alias("log_loss"),
            "roc_auc",
            "n_flagged",
        )
        .fillna(0, ["n_flagged"])
    )


def _summarise_per_model(
    df: DataFrame,
    store: ModelStore,
    summarise: Callable[[DataFrame], DataFrame],
    skip: str | None = None,
) -> DataFrame:
    """Score ``df`` with every saved model except ``skip``, a few per pass, and union the outputs of ``summarise``."""
    summaries = []
    for models in store.in_groups(MODELS_PER_PASS, skip):
        if not summaries and len(models) == MODELS_PER_PASS:
            # More passes may follow, so checkpoint the input to avoid repeating its upstream shuffle.
            df = checkpoint(df)
        scores = score_with_each_model(
            df, {model.path: model for model in models}, "model_path"
        )
        summaries.append(checkpoint(summarise(scores)))
    if not summaries:
        return summarise(
            df.limit(0).withColumns({"model_path": F.lit(""), "score": F.lit(0.0)})
        )
    return union_all(summaries)


def _round_scores(counts: DataFrame) -> DataFrame:
    return counts.withColumn("score", F.round("score", SCORE_DECIMALS))
