"""Plain Parquet tables, readable by any Parquet reader, with writes that are idempotent across reruns and replays.

Every write is a dynamic partition overwrite: Spark stages the affected partitions and commits them once the job
has succeeded, so a failed write changes nothing. A table supports one writer at a time, and a query that reads a
partition while it is being replaced must be retried.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard import files
from tillguard.operators.frames import (
    coalesce_for_aggregation,
    from_records,
    from_values,
)
from tillguard.operators.joins import filter_by_keys

# The partition columns. A part holds one micro-batch of a stream, or all rows of an overwrite-only table.
PART, BUCKET = "part", "bucket"

# Target about 100 MB per id bucket, but cap the bucket count to keep directory listing manageable.
ROWS_PER_BUCKET = 5_000_000
MAX_BUCKETS = 100_000
# Salt each bucket: Spark cannot split one task's shuffle output for a single key, and a whole input split is too
# large for one writer to sort.
_KEYS_PER_BUCKET = 16
# Rows with adjacent ids compress well together, so this many consecutive ids share a salt.
_IDS_PER_RUN = 1024

type Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


class StoredTable:
    """A table at ``location`` that is either fully overwritten or written in numbered parts.

    A ``bucket`` expression, such as a row's day, adds an outer partition level that ``near`` uses for pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        bucket: Column | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.bucket = bucket

    def exists(self) -> bool:
        """Return whether the table has a committed partition."""
        return files.find_visible_entry(self.spark, self.location) is not None

    def has(self, part_id: int) -> bool:
        """Return whether the given part exists. Only applies to unbucketed tables."""
        return files.exists(self.spark, f"{self.location}/{PART}={part_id}")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read all parts, or those up to and including ``as_of``. An unwritten table with a schema reads as empty."""
        return self._read([self.location] if self.exists() else [], as_of)

    def near(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like ``read``, but pruned to the buckets that ``df`` maps to. No other directory is listed."""
        return self._read(_bucket_folders(self.location, df, self.bucket), as_of)

    def replace(self, df: DataFrame) -> None:
        """Overwrite a single-part table with ``df``."""
        self.append(df, 0)

    def append(self, df: DataFrame, part_id: int) -> None:
        """Write or overwrite part ``part_id``. Streams pass their batch id, which makes replays idempotent."""
        self.schema = self.schema or df.schema
        part_df = df.withColumn(PART, F.lit(part_id))
        part_dir = f"{self.location}/{PART}={part_id}"
        if self.bucket is not None:
            _overwrite_partitions(
                self._arranged(part_df.withColumn(BUCKET, self.bucket)),
                self.location,
                [BUCKET, PART],
            )
            return
        previous_entry = files.find_visible_entry(self.spark, part_dir)
        _overwrite_partitions(self._arranged(part_df), self.location, [PART])
        if files.find_visible_entry(self.spark, part_dir) == previous_entry:
            # Dynamic partition overwrite is a no-op for empty input, so write the part as an empty file.
            df.limit(0).write.parquet(part_dir, mode="overwrite")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _read(self, folders: Sequence[str], as_of: int | None) -> DataFrame:
        df = _scan(self.spark, self.location, folders, self.schema)
        return (
            df.filter(F.col(PART) <= as_of) if folders and as_of is not None else df
        ).drop(PART)


class PartialAggregateTable(StoredTable):
    """A stream's partial aggregates: each part has one row per key, and the parts are merged on read.

    ``merge`` aggregates its input to one row per key. It must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Merge,
        bucket: Column | None = None,
    ):
        super().__init__(spark, location, schema, bucket)
        self.keys = list(keys)
        self.merge = merge

    def upsert(self, df: DataFrame, part_id: int) -> None:
        """Merge ``df`` into the table; ``part_id`` works as in ``append``."""
        self.append(self._merged(df), part_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the partial aggregates and merge them into one row per key."""
        return self._merged(super().read(as_of))

    def lookup(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Return the merged rows matching ``keys_df`` up to part ``as_of``. ``keys_df`` holds the bucketing key."""
        return self._merged(filter_by_keys(self.near(keys_df, as_of), keys_df))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df, self.keys).select(*df.columns)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Sort by key so that lookups can skip row groups and pages with no matching keys.
        return (
            df
            if self.bucket is None
            else df.sortWithinPartitions(BUCKET, PART, *self.keys)
        )


class PersistedValue:
    """A value that is computed once and persisted, so that it stays fixed across reruns and new data."""

    def __init__(self, spark: SparkSession, location: str, kind: str):
        self.table = StoredTable(spark, location, f"value {kind}")

    def keep(self, compute: Callable[[], Any]) -> None:
        """Compute and persist the value, unless a previous run has already done so."""
        if not self.table.exists():
            self.value = compute()
            self.table.replace(
                from_values(self.table.spark, self.table.schema, [self.value])
            )

    @cached_property
    def value(self) -> Any:
        return self.table.read().first().value


class IdRangeTable:
    """Transactions range-partitioned into buckets and sorted by id. An update rewrites only the affected buckets.

    Ids must not be null. They increase over time, so new transactions fall into only a few buckets.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._width = PersistedValue(
            spark, f"{self.location}/_settings/bucket_width", "long"
        )

    def lay_out_for(self, history: DataFrame) -> None:
        """Set the bucket width once, based on the density of the history's ids in their interquartile range."""

        def compute_bucket_width() -> int:
            quartiles_expr = F.percentile_approx("transaction_id", [0.25, 0.75])
            n_rows, quartiles = (
                coalesce_for_aggregation(history)
                .agg(F.count("transaction_id"), quartiles_expr)
                .first()
            )
            if not n_rows:
                return ROWS_PER_BUCKET
            n_buckets = min(n_rows / ROWS_PER_BUCKET, MAX_BUCKETS)
            return min(
                math.ceil(2 * (quartiles[1] - quartiles[0] + 1) / n_buckets), 2**62
            )

        self._width.keep(compute_bucket_width)

    def read(self) -> DataFrame:
        visible_entry = files.find_visible_entry(self.spark, self.location)
        return _scan(
            self.spark,
            self.location,
            [self.location] if visible_entry else [],
            self.schema,
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that ``df`` maps to. No other directory is listed."""
        return _scan(
            self.spark,
            self.location,
            _bucket_folders(self.location, df, self._bucket()),
            self.schema,
        )

    def rewrite(self, df: DataFrame, unique_ids: bool = False) -> None:
        """Overwrite the affected buckets with ``df``. A skewed bucket or id is split across multiple files.

        Range partitioning evaluates ``df`` twice. With ``unique_ids`` it is evaluated once: adaptive query
        execution splits the buckets by size, into sorted files whose id ranges may overlap.
        """
        sort_columns = (BUCKET, *self.schema.names)
        columns = (*self.schema.names, self._bucket().alias(BUCKET))
        if unique_ids:
            salt = F.pmod(
                F.xxhash64(F.expr(f"transaction_id div {_IDS_PER_RUN}")),
                F.lit(_KEYS_PER_BUCKET),
            )
            salted_df = df.withColumn("_key", self._bucket() * _KEYS_PER_BUCKET + salt)
            partitioned_df = salted_df.hint("rebalance", "_key").select(*columns)
        else:
            partitioned_df = df.select(*columns).repartitionByRange(*sort_columns)
        _overwrite_partitions(
            partitioned_df.sortWithinPartitions(*sort_columns), self.location, [BUCKET]
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.expr(f"transaction_id div {self._width.value}"), F.lit(MAX_BUCKETS)
        )


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Compact a stream's table into a single part of large files at ``target``, keeping the latest part id.

    Run this after the stream has caught up and stopped. Once the copy replaces the table, the stream can resume.
    """
    df = spark.read.parquet(table)
    partition_by = [name for name in (BUCKET, PART) if name in df.columns]
    merged_df = df.withColumn(PART, F.lit(df.agg(F.max(PART)).first()[0]))
    order = *partition_by, *df.drop(*partition_by).columns
    merged_df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(
        target, partitionBy=partition_by
    )


def _overwrite_partitions(
    df: DataFrame, location: str, partition_by: list[str]
) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        location, mode="overwrite", partitionBy=partition_by
    )


def _bucket_folders(location: str, df: DataFrame, bucket: Column) -> list[str]:
    folders = (
        f"{location}/{BUCKET}={value}"
        for (value,) in df.select(bucket).distinct().collect()
    )
    return [folder for folder in folders if files.exists(df.sparkSession, folder)]


def _scan(
    spark: SparkSession,
    location: str,
    folders: Sequence[str],
    schema: StructType | str | None,
) -> DataFrame:
    if folders:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.option("basePath", location).parquet(*folders).drop(BUCKET)
    if schema is None:
        raise FileNotFoundError(f"No table has been written at {location}.")
    return from_records(spark, [], schema)
