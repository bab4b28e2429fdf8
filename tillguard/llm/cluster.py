"""Cluster utilities for the corpus operators: package distribution, skew-aware joins and deterministic sampling."""

import io
import zipfile
from collections.abc import Sequence
from pathlib import Path
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillguard
from tillguard.files import resolve_hadoop_path
from tillguard.operators.joins import MAX_BROADCAST_ROWS, salted_join
from tillguard.scratch import checkpoint, new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_distribution_lock = Lock()
_distributed_to: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors via a zip archive in shared storage."""
    context = spark.sparkContext
    with _distribution_lock:
        if context.applicationId in _distributed_to:
            return
        package_dir = Path(tillguard.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        file_system, path = resolve_hadoop_path(
            spark, new_scratch_path(spark, "tillguard") + ".zip"
        )
        stream = file_system.create(path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(file_system.makeQualified(path).toString())
        _distributed_to.add(context.applicationId)


def limit_arrow_batch_bytes(spark: SparkSession, n_bytes: int) -> None:
    """Limit Arrow batches to about ``n_bytes`` for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, n_bytes)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys. Broadcast the table if it is small, otherwise salt hot keys."""
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_columns, how)


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"{name}_"
    return name
