"""Input topic monitors that do not require labels. No watermark is set, because late messages must be counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.model.scoring import with_prediction
from tillguard.model.trees import FraudModel
from tillguard.operators.versions import latest_per_key, sum_per_key
from tillguard.operators.wire import MALFORMED, decode_transactions
from tillguard.policy import NORMAL_RATE, PEAK_RATE
from tillguard.sources.topics import Topic
from tillguard.streaming.job import StreamJob

_WINDOW_SCHEMA = (
    "window_start timestamp, n_messages long, n_malformed long, n_unscorable long, n_flagged long, "
    "mean_probability double, batch_id long"
)


class ThroughputMonitor(StreamJob):
    """Counts all messages per second, without reading their payloads.

    Per-second state would grow too large to keep in memory, so each batch adds its counts to the ``seconds`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        output: str,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.source = source
        self.seconds = self.keyed_table(
            "seconds", "second timestamp, n long", ["second"], sum_per_key
        )

    def stream(self) -> DataFrame:
        second = utc.truncate("msg_time", 1).alias("second")
        return self.source.read_stream(self.spark).select(
            second, F.lit(1).cast("long").alias("n")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.seconds.upsert(batch, batch_id)

    def result(
        self, rate_thresholds: Sequence[int] = (NORMAL_RATE, PEAK_RATE)
    ) -> DataFrame:
        """Return each hour's message count, peak second (earliest on ties) and seconds above each rate threshold."""
        message_count = F.col("n")
        return (
            self.seconds.read()
            .groupBy(utc.truncate("second", utc.HOUR).alias("hour_start"))
            .agg(
                F.sum(message_count).alias("n_messages"),
                F.max(message_count).alias("peak_per_second"),
                F.min(F.struct(-message_count, "second"))["second"].alias("peak_at"),
                *(
                    F.count_if(message_count > rate)
                    .cast("int")
                    .alias(f"seconds_over_{rate}")
                    for rate in rate_thresholds
                ),
            )
        )


class RejectRateMonitor(StreamJob):
    """Counts rejected and flagged messages in one-hour windows that slide every 15 minutes.

    State grows by 96 windows a day regardless of volume. The latest metrics are upserted into the ``windows`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        model: FraudModel,
        output: str,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.source = source
        self.model = model
        self.windows = self.keyed_table(
            "windows", _WINDOW_SCHEMA, ["window_start"], latest_per_key
        )

    def stream(self) -> DataFrame:
        reason = F.col("reject_reason")
        return (
            with_prediction(
                decode_transactions(self.source.read_stream(self.spark)), self.model
            )
            .groupBy(
                F.window("msg_time", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(reason == MALFORMED).alias("n_malformed"),
                F.count_if(reason != MALFORMED).alias("n_unscorable"),
                F.count_if(F.col("prediction") == 1).alias("n_flagged"),
                F.avg("fraud_probability").alias("mean_probability"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.windows.has(batch_id):
            # The metrics are already written, but Spark commits a batch's state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            # Only a few windows change per batch, so repartition to avoid writing a small file per state partition.
            self.windows.upsert(
                batch.repartition(1).withColumn(
                    "batch_id", F.lit(batch_id).cast("long")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the metrics and reject rate for each non-empty window."""
        rejected_count = F.col("n_malformed") + F.col("n_unscorable")
        return (
            self.windows.read()
            .drop("batch_id")
            .withColumn("reject_rate", rejected_count / F.col("n_messages"))
        )
