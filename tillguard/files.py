"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the micro-batch size so that a failure reprocesses one batch instead of the whole backlog.
BATCH_BYTES = 64 * 2**30


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(path)
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def find_visible_entry(spark: SparkSession, location: str) -> str | None:
    """Return the name of any non-hidden entry, or None if the directory has none or doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        statuses = file_system.listStatus(path)
        for index in range(len(statuses)):
            if not (name := statuses[index].getPath().getName()).startswith((".", "_")):
                return name
    return None


def append_idempotently(df: DataFrame, location: str, key: str | None = None) -> None:
    """Atomically append ``df`` to a streaming source directory. Later calls with the same ``key`` are no-ops."""
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    file_system, target_path = resolve_hadoop_path(
        spark, f"{location}/landing={key or attempt_id}"
    )
    if file_system.exists(target_path):
        return
    staging_dir = f"{location}/_landing-{attempt_id}"
    df.write.parquet(staging_dir)
    if not file_system.rename(resolve_hadoop_path(spark, staging_dir)[1], target_path):
        raise OSError(f"{staging_dir} could not be moved into place.")


def make_directory(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
    nested: bool = False,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, or stream a single file.

    With ``nested``, subdirectories such as those written by ``append_idempotently`` add no partition columns.
    """
    # The default maxFileAge would skip files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.isFile(path):
        return reader.parquet(location, recursiveFileLookup=nested)
    # The file source requires a directory or a glob, so pass a glob that matches only this file.
    parent_dir, separator, file_name = location.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
