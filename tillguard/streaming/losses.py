"""Track cumulative monthly losses from missed fraud and alert when they exceed the limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import scratch
from tillguard.functions import utc
from tillguard.functions.validity import is_fraud
from tillguard.model.scoring import with_prediction
from tillguard.model.trees import FraudModel
from tillguard.operators.frames import cached
from tillguard.operators.ordered import with_running_sums
from tillguard.operators.versions import latest_per_key, min_row_per_key, sum_per_key
from tillguard.operators.wire import json_payload, scorable_transactions
from tillguard.policy import MONTHLY_LOSS_LIMIT
from tillguard.schemas import TOPIC_ORDER
from tillguard.sources.topics import Topic
from tillguard.streaming.job import StreamJob

_FRAUD_SCHEMA = "transaction_id long, msg_time timestamp, msg_partition long, msg_offset long, month date, loss double"
_RECOUNT_SCHEMA = "month date, loss double, reported_then double, batch_id long"


class LossMonitor(StreamJob):
    """Sums missed fraud losses by transaction month and publishes one alert per month that exceeds ``limit``.

    Fraudulent transactions are deduplicated to their first message in topic order. A late message may sort
    first, so computing the exact loss requires a full scan of the ``frauds`` table. The last computed loss plus
    the losses reported since, including duplicates, is an upper bound on it. A month is recomputed only when
    that bound exceeds the limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        alerts: Topic,
        model: FraudModel,
        output: str,
        checkpoint: str | None = None,
        limit: float = MONTHLY_LOSS_LIMIT,
    ):
        super().__init__(spark, output, checkpoint)
        self.source = source
        self.alerts = alerts
        self.model = model
        self.limit = limit
        self.frauds = self.keyed_table(
            "frauds", _FRAUD_SCHEMA, ["transaction_id"], _first_message_per_key
        )
        self.reported = self.keyed_table(
            "reported", "month date, reported double", ["month"], sum_per_key
        )
        self.recounts = self.keyed_table(
            "recounts", _RECOUNT_SCHEMA, ["month"], latest_per_key
        )

    def stream(self) -> DataFrame:
        messages = scorable_transactions(self.source.read_stream(self.spark))
        frauds = messages.filter(
            F.isnotnull("transaction_id") & is_fraud() & (F.col("tx_amount") > 0)
        )
        loss = F.when(F.col("prediction") == 0, F.col("tx_amount")).otherwise(0.0)
        return with_prediction(frauds, self.model).select(
            "transaction_id",
            *TOPIC_ORDER,
            utc.month("tx_datetime").alias("month"),
            loss.alias("loss")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.frauds.upsert(batch, batch_id)
            self.reported.upsert(
                batch.select("month", F.col("loss").alias("reported")), batch_id
            )
        candidate_months = self._may_have_passed(batch_id)
        if candidate_months.isEmpty():
            return

        losses = (
            self.frauds.read(as_of=batch_id)
            .groupBy("month")
            .agg(F.round(F.sum("loss"), 2).alias("loss"))
        )
        recomputed_losses = scratch.checkpoint(
            candidate_months.join(losses, "month", "left").fillna(0.0, ["loss"])
        )
        months_over_limit = recomputed_losses.filter(F.col("loss") > self.limit)
        payloads = months_over_limit.select(
            json_payload("month", "loss", F.lit(self.limit).alias("limit"))
        )
        self.alerts.publish(payloads, self.batch_name(batch_id))
        self.recounts.upsert(
            recomputed_losses.withColumn("batch_id", F.lit(batch_id).cast("long")),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the count, total loss and message time of the limit breach for each month with missed fraud."""
        losses_by_msg_time = (
            self.frauds.read()
            .filter(F.col("loss") > 0)
            .groupBy("month", "msg_time")
            .agg(F.count("*").alias("n"), F.sum("loss").alias("amount"))
        )
        return (
            with_running_sums(
                losses_by_msg_time, ["month"], ["msg_time"], {"so_far": "amount"}
            )
            .groupBy("month")
            .agg(
                F.sum("n").alias("n_missed"),
                F.round(F.sum("amount"), 2).alias("loss"),
                F.min(
                    F.when(F.round("so_far", 2) > self.limit, F.col("msg_time"))
                ).alias("alert_at"),
            )
        )

    def _may_have_passed(self, batch_id: int) -> DataFrame:
        """Return the months with no alert yet whose upper bound on loss exceeds the limit.

        Each row includes the month's current reported total as ``reported_then``.
        """
        months = (
            self.reported.read(as_of=batch_id)
            .join(self.recounts.read(), "month", "left")
            .fillna(0.0)
        )
        upper_bound = F.col("loss") + (F.col("reported") - F.col("reported_then"))
        candidate_months = months.filter(
            (F.col("loss") <= self.limit) & (upper_bound > self.limit)
        )
        return candidate_months.select(
            "month", F.col("reported").alias("reported_then")
        )


def _first_message_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return min_row_per_key(rows, keys, [*TOPIC_ORDER, "month", "loss"])
