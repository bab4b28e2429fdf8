"""Feature extraction, scaling, dataset splitting and drift monitoring."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.draws import in_test, in_validation
from tillguard.functions.features import (
    FEATURES,
    feature_stddevs,
    features,
    scaled_features,
    time_of_day,
)
from tillguard.functions.measures import safe_divide
from tillguard.functions.validity import is_fraud, is_scorable
from tillguard.operators.cleaning import distinct_scorable, labelled_examples
from tillguard.operators.frames import from_values, explode_entries
from tillguard.operators.quantiles import exact_quantiles
from tillguard.operators.ranking import roc_auc, score_counts
from tillguard.policy import SEED
from tillguard.scratch import staged
from tillguard.session import run_concurrently

SCALED_COLUMNS = (
    "scaled_amount",
    "scaled_terminal",
    "scaled_hour",
    "scaled_night",
    "scaled_morning",
    "scaled_afternoon",
)

# Drift is measured over historical decile bins, except for the hour, which has one bin per value.
DECILES = tuple(Fraction(step, 10) for step in range(1, 10))


def feature_vectors(transactions: DataFrame) -> DataFrame:
    """Return the UTC hour, its six-hour bucket and the six unscaled features for each scorable row."""
    hour = utc.hour("tx_datetime")
    return transactions.filter(is_scorable()).select(
        "transaction_id",
        "tx_datetime",
        hour.alias("hour"),
        time_of_day(hour).alias("time_of_day"),
        F.array(*features().values()).alias("features"),
    )


def fit_scaler(history: DataFrame) -> list[float]:
    """Compute the sample standard deviations of the six features over the distinct scorable rows."""
    return distinct_scorable(history).agg(feature_stddevs()).first()[0]


def scale_deliveries(deliveries: DataFrame, stddevs: Sequence[float]) -> DataFrame:
    """Return the scaled features for each scorable row in ``deliveries``."""
    scaled_cols = (
        value.alias(name)
        for name, value in zip(SCALED_COLUMNS, scaled_features(stddevs).values())
    )
    return deliveries.filter(is_scorable()).select(
        "transaction_id", "batch_time", *scaled_cols
    )


def scaler_staleness(models: DataFrame, stddevs: Sequence[float]) -> DataFrame:
    """Return the saved and current standard deviations and the current-to-saved ratio, per model and feature."""
    stddev_pairs = {
        name: F.struct(
            F.get("feature_std", index).alias("saved_std"),
            F.lit(current_std).alias("current_std"),
        )
        for index, (name, current_std) in enumerate(zip(FEATURES, stddevs))
    }
    return (
        models.select("model_path", explode_entries(stddev_pairs, "feature", "pair"))
        .select("model_path", "feature", "pair.*")
        .withColumn("ratio", safe_divide("current_std", "saved_std"))
    )


def split_by_id(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each id to 'train', 'validation' or 'test' by hash, so its duplicates and versions share a split."""
    split = (
        F.when(in_test("transaction_id", seed), "test")
        .when(in_validation("transaction_id", seed), "validation")
        .otherwise("train")
    )
    return (
        transactions.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count_if(is_fraud()) > 0).alias("any_fraud"),
        )
        .withColumn("split", split)
    )


def fraud_by_time_of_day(transactions: DataFrame) -> DataFrame:
    """Compute fraud rate and lift per hour, with six-hour subtotals and a grand total; -1 stands for "all"."""
    hour = utc.hour("tx_datetime")
    rollup = (
        labelled_examples(transactions)
        .groupBy(time_of_day(hour).alias("time_of_day"), hour.alias("hour"))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_fraud()).alias("n_fraud"))
        .rollup("time_of_day", "hour")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_fraud").alias("n_fraud"))
        .fillna(-1, ["time_of_day", "hour"])
        .withColumn("fraud_rate", safe_divide("n_fraud", "n_rows"))
    )
    # The rollup has at most 29 rows, and the grand total sorts first.
    report = rollup.agg(
        F.sort_array(F.collect_list(F.struct(*rollup.columns))).alias("lines")
    )
    return report.select(
        F.inline("lines"), F.get("lines", 0)["fraud_rate"].alias("overall")
    ).select(*rollup.columns, safe_divide("fraud_rate", "overall").alias("lift"))


def single_feature_auc(transactions: DataFrame) -> DataFrame:
    """Compute each feature's distinct value count and its exact ROC AUC when used as the score."""
    feature_scores = labelled_examples(transactions).select(
        "tx_fraud", explode_entries(features(), "feature", "score")
    )
    counts = score_counts(feature_scores, ["feature"]).withColumn("n_values", F.lit(1))
    return (
        from_values(transactions.sparkSession, "feature string", FEATURES)
        .join(roc_auc(counts, ["feature"], sums=["n_values"]), "feature", "left")
        .select("feature", "n_values", "roc_auc")
        .fillna(0, ["n_values"])
    )


def feature_drift(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of amount, terminal and hour per delivery date against ``history``.

    Each bin count is smoothed by adding 0.5, so the PSI stays finite when bins are empty.
    """
    monitored_cols = ["tx_amount", "terminal_id", utc.hour("tx_datetime").alias("hour")]
    quantile_cols = ("tx_amount", "terminal_id")
    with staged(distinct_scorable(history).select(*monitored_cols)) as baseline:
        deciles = run_concurrently(
            history.sparkSession,
            lambda name: exact_quantiles(baseline, name, DECILES) or [],
            quantile_cols,
        )
        cuts = {**dict(zip(quantile_cols, deciles)), "hour": range(23)}
        histogram_aggs = [
            F.count("*").alias("n_rows"),
            *(_bin_counts(name, cuts[name]) for name in cuts),
        ]
        expected = baseline.agg(*histogram_aggs).first()
    psi_by_feature = {
        name: _population_stability_index(F.col(name), F.lit(expected[name]))
        for name in cuts
    }
    return (
        distinct_scorable(deliveries)
        .filter(F.lit(expected.n_rows > 0))
        .select(utc.date("batch_time").alias("batch_date"), *monitored_cols)
        .groupBy("batch_date")
        .agg(*histogram_aggs)
        .select("*", explode_entries(psi_by_feature, "feature", "psi"))
        .select("batch_date", "feature", "n_rows", "psi")
    )


def _bin_counts(column: str, cuts: Sequence[float]) -> Column:
    """Aggregate a column into an array of bin counts. A value's bin index is the number of cut points below it."""
    cumulative_counts = [
        F.lit(0),
        *(F.count_if(F.col(column) <= cut) for cut in cuts),
        F.count("*"),
    ]
    return F.array(
        *(upper - lower for lower, upper in pairwise(cumulative_counts))
    ).alias(column)


def _population_stability_index(observed: Column, expected: Column) -> Column:
    """Compute the PSI from arrays of observed and expected bin counts."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def to_proportions(counts: Column) -> Column:
        return F.transform(
            counts, lambda n: (n + 0.5) / (array_sum(counts) + 0.5 * F.size(counts))
        )

    return array_sum(
        F.zip_with(
            to_proportions(observed),
            to_proportions(expected),
            lambda p, q: (p - q) * F.ln(p / q),
        )
    )
