"""Deduplicate an at-least-once result topic into one decision per transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.operators.wire import decode_valid_results
from tillguard.schemas import TOPIC_ORDER
from tillguard.sources.topics import Topic
from tillguard.streaming.job import StreamJob

_FIRST_RESULT_SCHEMA = (
    "transaction_id long, n_results long, lowest double, highest double, "
    "first struct<msg_time timestamp, msg_partition long, msg_offset long, fraud_probability double, prediction double>"
)


class ResultDeduplicator(StreamJob):
    """Upserts each transaction's first valid result in topic order, and counts its duplicates.

    Duplicates can arrive arbitrarily late, so per-transaction state is kept in the table rather than in a state
    store, where it could never be evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        results: Topic,
        output: str,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.results = results
        self.decisions = self.keyed_table(
            "decisions",
            _FIRST_RESULT_SCHEMA,
            ["transaction_id"],
            _merge_result_aggregates,
        )

    def stream(self) -> DataFrame:
        return decode_valid_results(self.results.read_stream(self.spark)).select(
            "transaction_id",
            F.lit(1).cast("long").alias("n_results"),
            F.col("fraud_probability").alias("lowest"),
            F.col("fraud_probability").alias("highest"),
            F.struct(*TOPIC_ORDER, "fraud_probability", "prediction").alias("first"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.decisions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per transaction; ``conflicting`` is true if its results differ in fraud probability."""
        return self.decisions.read().select(
            "transaction_id",
            F.col("first.msg_time").alias("decided_at"),
            "first.fraud_probability",
            "first.prediction",
            "n_results",
            (F.col("lowest") != F.col("highest")).alias("conflicting"),
        )


def _merge_result_aggregates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_results").alias("n_results"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.min("first").alias("first"),
    )
