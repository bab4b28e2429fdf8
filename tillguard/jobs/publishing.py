"""Jobs that publish historical transactions to the input topic."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.operators.frames import coalesce_for_aggregation
from tillguard.operators.joins import broadcast_if_small
from tillguard.operators.wire import transaction_payload
from tillguard.policy import PEAK_RATE
from tillguard.scratch import checkpoint
from tillguard.sources.tables import read_transactions
from tillguard.sources.topics import Topic

REPLAY_FRACTION = 0.1


def replay(
    spark: SparkSession,
    source: str,
    target: Topic,
    batch_size: int = PEAK_RATE,
    seed: int | None = None,
) -> DataFrame:
    """Publish up to ``batch_size`` rows from a 10% sample of the history and return the published batch.

    Each call resamples unless ``seed`` is given. Rows are ordered by a random key before the limit, so the
    batch is not biased towards the first files. Sampling needs only file paths and row indices, so data
    columns are read from at most as many files as the batch has rows.
    """
    history = read_transactions(spark, source).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    random_key = F.rand(secrets.randbits(62) if seed is None else seed).alias("draw")
    candidates = history.select("file_path", "row_index", random_key).filter(
        F.col("draw") < REPLAY_FRACTION
    )
    row_locations = checkpoint(
        coalesce_for_aggregation(candidates).orderBy("draw").limit(batch_size)
    )
    in_sampled_file = F.col("file_path").isin(
        [path for (path,) in row_locations.select("file_path").distinct().collect()]
    )
    sampled = history.filter(in_sampled_file).join(
        broadcast_if_small(row_locations), ["file_path", "row_index"], "semi"
    )
    batch = checkpoint(sampled.select("transaction_id", transaction_payload()))
    target.publish(batch)
    return batch


def backfill(spark: SparkSession, source: str, target: Topic) -> None:
    """Publish every historical transaction as a JSON message, including invalid and duplicate rows."""
    target.publish(read_transactions(spark, source).select(transaction_payload()))
