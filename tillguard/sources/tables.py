"""Read input tables and enforce their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tillguard import schemas
from tillguard.functions.json_values import parse_timestamp
from tillguard.sources.registry import ModelStore, RunLog
from tillguard.sources.topics import FolderTopic

INPUT_SCHEMAS = {
    "transactions": schemas.TRANSACTION_SCHEMA,
    "tx_batches": schemas.DELIVERY_SCHEMA,
    "tx_messages": schemas.MESSAGE_SCHEMA,
    "result_messages": schemas.MESSAGE_SCHEMA,
    "api_requests": schemas.REQUEST_SCHEMA,
    "past_scores": schemas.PAST_SCORE_SCHEMA,
    "model_runs": schemas.RUN_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a table is missing a declared column."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types.

    A missing column raises ``SchemaError`` immediately. A value that cannot be cast safely
    fails the query instead of being truncated or set to null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in actual_types]
    if missing_columns:
        raise SchemaError(f"Missing columns: {', '.join(missing_columns)}.")
    return df.select(
        *(_cast_to_declared_type(field, actual_types[field.name]) for field in schema)
    )


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform_to_schema(spark.read.parquet(location), schema)


def read_transactions(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.TRANSACTION_SCHEMA)


@dataclass(frozen=True)
class DataFolder:
    """A directory that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def topic(self, name: str) -> FolderTopic:
        """Open a table of recorded messages as a topic."""
        return FolderTopic(self.path(name))

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("saved_models"))

    def copy_registry(self, target: str) -> tuple[str, str]:
        """Copy the model store and the run log for a job that appends to them, and return the two new paths."""
        model_store_path = f"{target}/models"
        run_log_path = f"{target}/runs"
        ModelStore(self.spark, model_store_path).extend(self.models.table())
        RunLog(self.spark, run_log_path).extend(self.read("model_runs"))
        return model_store_path, run_log_path


def _cast_to_declared_type(field: StructField, actual: DataType) -> Column | str:
    declared = field.dataType
    if actual.simpleString() == declared.simpleString():
        return field.name
    value = F.col(field.name)
    # Strings and timezone-naive timestamps are interpreted as UTC, not in the session time zone.
    converted = (
        parse_timestamp(value.cast("string"))
        if isinstance(declared, TimestampType)
        else value.try_cast(declared)
    )
    is_valid = converted.isNotNull()
    if isinstance(declared, IntegralType) and isinstance(actual, NumericType):
        is_valid &= converted == value
    error_message = F.concat(
        F.lit(f"{field.name} does not fit {declared.simpleString()}: "),
        value.cast("string"),
    )
    return (
        F.when(value.isNull() | is_valid, converted)
        .otherwise(F.raise_error(error_message))
        .alias(field.name)
    )
