"""The model store and the run log: append-only Parquet tables with one row per model and per run.

Any number of training runs can append to them concurrently.
"""

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard import files
from tillguard.functions.features import FEATURES
from tillguard.functions.measures import is_finite
from tillguard.model.trees import BoostingParams, FraudModel
from tillguard.operators.frames import from_records
from tillguard.schemas import MODEL_SCHEMA, RUN_METRICS, RUN_SCHEMA

log = logging.getLogger(__name__)

RANKING_METRIC = "test_bootstrap_roc_auc"


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not in the store."""


@dataclass(frozen=True)
class Run:
    """A training run, with an id and start time assigned on creation."""

    experiment: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class ModelStore:
    """Saved models. A single row holds a model's features, scaler, trees and threshold, so saves are atomic."""

    spark: SparkSession
    location: str

    def table(self) -> DataFrame:
        return _read_log(self.spark, self.location, MODEL_SCHEMA)

    def save(self, model: FraudModel, run: Run) -> FraudModel:
        """Save the model under the run's id and return it with its path set."""
        return self.save_as(model, f"models/{run.run_id}.parquet")

    def save_as(self, model: FraudModel, path: str) -> FraudModel:
        """Save the model under ``path``, which must be unique within the store."""
        saved = replace(model, path=path)
        entry = {
            **saved.to_record(),
            "features": FEATURES,
            "saved_at": datetime.now(UTC),
        }
        _append(from_records(self.spark, [entry], MODEL_SCHEMA), self.location)
        log.info(
            "Saved %s, with %d trees, in %s.",
            saved.path,
            len(saved.trees),
            self.location,
        )
        return saved

    def extend(self, models: DataFrame) -> None:
        """Append the models from another store's table, skipping paths that already exist."""
        _append(models.join(self.table(), "model_path", "anti"), self.location)

    def holds(self, path: str) -> bool:
        return not self.table().filter(F.col("model_path") == path).isEmpty()

    def load(self, path: str | None = None) -> FraudModel:
        """Load the model saved under ``path``, or the latest model if no path is given."""
        if path is None:
            return self.newest(1)[0]
        row = self.table().filter(F.col("model_path") == path).first()
        if row is None:
            raise ModelNotFoundError(f"{self.location} holds no model {path}.")
        return _row_to_model(row)

    def newest(self, limit: int) -> list[FraudModel]:
        """Load up to ``limit`` models, latest first. Raise ``ModelNotFoundError`` if there are none."""
        rows = (
            self.table().orderBy(F.desc("saved_at"), F.desc("model_path")).take(limit)
        )
        if not rows:
            raise ModelNotFoundError(f"{self.location} holds no model.")
        return [_row_to_model(row) for row in rows]

    def in_groups(
        self, batch_size: int, skip: str | None = None
    ) -> Iterator[list[FraudModel]]:
        """Yield all models in batches of ``batch_size``, excluding the one saved under ``skip``."""
        models_df = self.table().filter(~F.col("model_path").eqNullSafe(skip))
        for path_rows in batched(
            models_df.select("model_path").toLocalIterator(), batch_size
        ):
            batch_df = models_df.filter(
                F.col("model_path").isin([row.model_path for row in path_rows])
            )
            yield [_row_to_model(row) for row in batch_df.collect()]


@dataclass(frozen=True)
class RunLog:
    """The parameters, metrics and model path of every training run."""

    spark: SparkSession
    location: str

    def table(self) -> DataFrame:
        return _read_log(self.spark, self.location, RUN_SCHEMA)

    def record(
        self,
        run: Run,
        params: BoostingParams,
        model: FraudModel,
        **metrics: float | None,
    ) -> None:
        """Log a run whose model has been saved. Metric names must match the log's metric columns."""
        unknown_metrics = set(metrics) - set(RUN_METRICS)
        if unknown_metrics:
            raise ValueError(
                f"The run log has no column {', '.join(sorted(unknown_metrics))}."
            )
        param_pairs = [(name, str(value)) for name, value in params.for_mllib().items()]
        entry = {
            **vars(run),
            "params": param_pairs,
            "model_path": model.path,
            **metrics,
        }
        _append(from_records(self.spark, [entry], RUN_SCHEMA), self.location)
        log.info(
            "Logged run %s of %r: %s, %s.", run.run_id, run.experiment, params, metrics
        )

    def extend(self, runs: DataFrame) -> None:
        """Append the runs whose ids are not yet logged. ``runs`` must match the log's schema."""
        _append(runs.join(self.table(), "run_id", "anti"), self.location)

    def contenders(self, experiment: str) -> DataFrame:
        """Return the experiment's runs that have a finite test AUC and a model path."""
        experiment_runs = self.table().filter(F.col("experiment") == experiment)
        return experiment_runs.filter(
            is_finite(RANKING_METRIC) & F.isnotnull("model_path")
        )

    def champion(
        self, experiment: str, model_store: ModelStore
    ) -> tuple[str, FraudModel] | None:
        """Return the id and model of the experiment's best run with a loadable model, or None if there is none."""
        loadable_runs = self.contenders(experiment).join(
            model_store.table(), "model_path", "semi"
        )
        best_run = (
            loadable_runs.orderBy(*run_ranking_order())
            .select("run_id", "model_path")
            .first()
        )
        return (
            None
            if best_run is None
            else (best_run.run_id, model_store.load(best_run.model_path))
        )


def run_ranking_order() -> list[Column]:
    """Return the sort order for runs: test AUC descending, with ties broken by the lowest run id."""
    return [F.desc(RANKING_METRIC), F.asc("run_id")]


def _row_to_model(row: Row) -> FraudModel:
    """Deserialise a model row. If its feature list is null, assume the six standard features."""
    if row.features is not None and tuple(row.features) != FEATURES:
        raise ValueError(
            f"{row.model_path} reads the features {', '.join(row.features)}, which aren't supported."
        )
    return FraudModel.from_record(row)


def _read_log(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    if not files.exists(spark, location):
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


def _append(df: DataFrame, location: str) -> None:
    """Write to a unique subdirectory, since concurrent writers sharing a staging area delete each other's files."""
    df.write.parquet(f"{location}/entry={uuid.uuid4().hex}")
