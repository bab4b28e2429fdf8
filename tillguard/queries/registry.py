"""Queries over the run log and the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import scoring
from tillguard.plans import releases, runs
from tillguard.scratch import new_scratch_path
from tillguard.sources.tables import DataFolder


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best run and whether its model can still be loaded."""
    data = DataFolder(spark, data_dir)
    return runs.best_runs(data.read("model_runs"), data.models.table())


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion at the time of each training run and whether the run outperformed it."""
    return runs.champion_history(DataFolder(spark, data_dir).read("model_runs"))


def grid_point_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the grid search selected each hyperparameter combination, per experiment."""
    return runs.grid_point_wins(DataFolder(spark, data_dir).read("model_runs"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full transaction history with the latest model and store the predictions."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "scored")
    return scoring.score_table(
        spark, data.path("transactions"), data.path("saved_models"), output_path
    ).rows


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by their AUC on the same transaction history."""
    data = DataFolder(spark, data_dir)
    return releases.model_ranking(
        data.read("transactions"), data.models, data.read("model_runs")
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decisions and amounts affected by replacing each older model with the latest one."""
    data = DataFolder(spark, data_dir)
    return releases.swap_impact(
        data.read("transactions"), data.models, data.models.load()
    )


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which saved models meet both the precision and loss requirements on the latest transaction batches."""
    data = DataFolder(spark, data_dir)
    return releases.release_gate(data.read("tx_batches"), data.models)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model after each boosting round."""
    data = DataFolder(spark, data_dir)
    return releases.boosting_curve(data.read("transactions"), data.models.load())
