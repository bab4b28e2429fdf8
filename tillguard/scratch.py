"""Intermediate results, persisted to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillguard.files import resolve_hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillguard-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate the lineage, so that all downstream readers see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialised(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a large result as Parquet. Unlike ``checkpoint``, this allows column pruning and row group skipping.

    The table's directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, label)
    rows.write.parquet(location, mode="errorifexists", compression="zstd")
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary Parquet table, for large results that are read many times.

    The table's directory is created on entry and deleted on exit, so all actions on it must run inside the block.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, "staged")
    rows.write.parquet(
        location, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    try:
        yield spark.read.schema(rows.schema).parquet(location)
    finally:
        file_system, path = resolve_hadoop_path(spark, location)
        file_system.delete(path, True)
