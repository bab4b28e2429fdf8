"""Reports on the experiment run log. Experiment names are matched exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions.measures import finite_or_null, is_finite
from tillguard.model.trees import DEFAULT_BOOSTING_PARAMS, BoostingParams
from tillguard.model.tuning import GRID
from tillguard.policy import SIGNIFICANCE_LEVEL
from tillguard.sources.registry import RANKING_METRIC

_DECIMAL_PATTERN = r"\A\d+(\.\d+)?\z"


def best_runs(runs: DataFrame, models: DataFrame) -> DataFrame:
    """Return the run with the highest test AUC per experiment, and whether its model is still in the store."""
    saved_models = models.select("model_path", F.lit(True).alias("loadable"))
    return (
        runs.groupBy("experiment")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_finite(RANKING_METRIC)).alias("n_ranked"),
            F.min(_run_sort_key()).alias("best"),
        )
        .withColumn("model_path", F.col("best.model_path"))
        .join(saved_models, "model_path", "left")
        .select(
            "experiment",
            "n_runs",
            "n_ranked",
            F.col("best.run_id").alias("best_run_id"),
            F.col("best.auc").alias("best_auc"),
            "model_path",
            F.isnotnull("loadable").alias("loadable"),
        )
    )


def champion_history(
    runs: DataFrame, significance_level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each run that has a finite test AUC with the champion: the best earlier run in its experiment."""
    experiment_window = Window.partitionBy("experiment").orderBy(
        F.unix_micros("started_at")
    )
    champion = F.min(_run_sort_key()).over(
        experiment_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        F.when(F.isnull("champion"), "first")
        .when(F.col(RANKING_METRIC) <= F.col("champion.auc"), "no_gain")
        .when(F.col("p_value") < significance_level, "significant_gain")
        .otherwise("unproven_gain")
    )
    return (
        runs.filter(is_finite(RANKING_METRIC))
        .withColumn("champion", champion)
        .select(
            "run_id",
            "experiment",
            F.col("champion.run_id").alias("champion_run_id"),
            F.col("champion.auc").alias("champion_auc"),
            outcome.alias("outcome"),
        )
    )


def grid_point_wins(
    runs: DataFrame, grid: Sequence[BoostingParams] = GRID
) -> DataFrame:
    """Summarise the runs that selected each grid point, per experiment: count, latest start and mean validation AUC."""

    def parse_numeric_param(name: str) -> Column:
        raw_value = F.try_element_at("params", F.lit(name))
        return F.when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double"))

    def to_struct(params: BoostingParams) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in params._asdict().items())
        )

    is_selected = F.col("chosen") == F.array(
        *(F.col(name).cast("double") for name in BoostingParams._fields)
    )
    validation_auc = F.coalesce(
        finite_or_null("val_roc_auc"), finite_or_null("roc_auc")
    )
    return (
        runs.withColumn(
            "chosen",
            F.array(*map(parse_numeric_param, DEFAULT_BOOSTING_PARAMS.for_mllib())),
        )
        .select("*", F.inline(F.array(*map(to_struct, grid))))
        .groupBy("experiment", *BoostingParams._fields)
        .agg(
            F.count_if(is_selected).alias("n_wins"),
            F.max(F.when(is_selected, F.col("started_at"))).alias("last_win_at"),
            F.avg(F.when(is_selected, validation_auc)).alias("mean_val_auc"),
        )
    )


def _run_sort_key() -> Column:
    """Build a sort key whose minimum is the best run: highest finite test AUC, with ties broken by lowest run id."""
    auc = F.col(RANKING_METRIC)
    return F.when(
        is_finite(auc),
        F.struct((-auc).alias("shortfall"), "run_id", auc.alias("auc"), "model_path"),
    )
