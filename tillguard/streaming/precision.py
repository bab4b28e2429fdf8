"""Compute the deployed model's precision and recall by matching the input and result streams.

A stream-stream join on id and time range would match every duplicate of a replayed transaction with each of
its results, and could only evict state by dropping late messages. Instead, time is bucketed into slots as long
as the match window, so a message's window spans the end of one slot and the start of the next. The window
contains a result if and only if it contains the first slot's latest result or the next slot's earliest. Only
those result timestamps are stored, and each micro-batch recomputes only the affected slots. The tables are
partitioned by day, so a late message triggers reprocessing of its own slot but none of the intervening ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.measures import confusion_counts, precision, recall, total
from tillguard.functions.validity import is_labelled
from tillguard.operators.frames import cached
from tillguard.operators.joins import salted_join
from tillguard.operators.versions import latest_per_key, sum_per_key
from tillguard.operators.wire import decode_valid_results, scorable_transactions
from tillguard.scratch import checkpoint
from tillguard.sources.topics import Topic
from tillguard.streaming.job import StreamJob

# A result matches a message from 10 seconds before it (to allow for clock skew) to 10 minutes after it.
EARLY_SECONDS = 10
LATE_SECONDS = 10 * utc.MINUTE

_SLOT_MICROS = (EARLY_SECONDS + LATE_SECONDS) * utc.MICROS
_RESULT_JOIN_KEY = ["slot", "transaction_id"]

# Per-slot schemas: messages whose window starts in the slot, their candidate results, and the confusion counts.
_LABELLED_MESSAGE_SCHEMA = (
    "slot long, transaction_id long, msg_time timestamp, tx_fraud int, n long"
)
_SLOT_RESULT_SCHEMA = "slot long, transaction_id long, last_result long, last_flag long, next_result long, next_flag long"
_CONFUSION_COUNTS_SCHEMA = "slot long, msg_date date, n_unanswered long, tp long, fp long, fn long, tn long, batch_id long"


class PrecisionMonitor(StreamJob):
    """Tracks daily precision and recall. A labelled message is flagged if any result in its window predicts fraud."""

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        results: Topic,
        output: str,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.source = source
        self.results = results
        day = F.expr(f"slot div {utc.DAY * utc.MICROS}")
        message_key = [*_RESULT_JOIN_KEY, "msg_time", "tx_fraud"]
        self.questions = self.keyed_table(
            "questions", _LABELLED_MESSAGE_SCHEMA, message_key, sum_per_key, day
        )
        self.answers = self.keyed_table(
            "answers", _SLOT_RESULT_SCHEMA, _RESULT_JOIN_KEY, _merge_slot_results, day
        )
        self.tallies = self.keyed_table(
            "tallies", _CONFUSION_COUNTS_SCHEMA, ["slot", "msg_date"], latest_per_key
        )

    def stream(self) -> DataFrame:
        messages = scorable_transactions(self.source.read_stream(self.spark))
        results = decode_valid_results(self.results.read_stream(self.spark))
        return (
            messages.filter(F.isnotnull("transaction_id") & is_labelled())
            .select("transaction_id", "msg_time", "tx_fraud")
            .unionByName(
                results.select("transaction_id", "msg_time", "prediction"),
                allowMissingColumns=True,
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            messages = _assign_message_slots(batch.filter(F.isnull("prediction")))
            results = _assign_result_slots(batch.filter(F.isnotnull("prediction")))
            self.questions.upsert(messages, batch_id)
            self.answers.upsert(results, batch_id)
            affected_slots = checkpoint(
                messages.select("slot").union(results.select("slot")).distinct()
            )
        counts = _compute_confusion_counts(
            self.questions.lookup(affected_slots, batch_id),
            self.answers.lookup(affected_slots, batch_id),
        )
        self.tallies.upsert(
            counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        """Return the unmatched message count and the metrics for matched messages, per UTC message date."""
        daily_counts = sum_per_key(
            self.tallies.read().drop("slot", "batch_id"), ["msg_date"]
        )
        return daily_counts.withColumns({"precision": precision(), "recall": recall()})


def _slot_start(micros: Column) -> Column:
    """Return the slot start in epoch microseconds, the unit used for all time comparisons in this module."""
    return micros - F.pmod(micros, _SLOT_MICROS)


def _window_start() -> Column:
    return F.unix_micros("msg_time") - EARLY_SECONDS * utc.MICROS


def _assign_message_slots(messages: DataFrame) -> DataFrame:
    count_col = F.lit(1).cast("long").alias("n")
    return messages.select(
        _slot_start(_window_start()).alias("slot"),
        "transaction_id",
        "msg_time",
        "tx_fraud",
        count_col,
    )


def _assign_result_slots(results: DataFrame) -> DataFrame:
    """Emit each result as a ``last_*`` candidate for its own slot and a ``next_*`` candidate for the previous slot."""
    result_micros = F.unix_micros("msg_time")
    is_own_slot = F.col("back") == 0
    is_flagged = F.col("prediction") == 1
    return results.withColumn("back", F.explode(F.lit([0, _SLOT_MICROS]))).select(
        (_slot_start(result_micros) - F.col("back")).alias("slot"),
        "transaction_id",
        F.when(is_own_slot, result_micros).alias("last_result"),
        F.when(is_own_slot & is_flagged, result_micros).alias("last_flag"),
        F.when(~is_own_slot, result_micros).alias("next_result"),
        F.when(~is_own_slot & is_flagged, result_micros).alias("next_flag"),
    )


def _merge_slot_results(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = (F.max(name).alias(name) for name in ("last_result", "last_flag"))
    earliest = (F.min(name).alias(name) for name in ("next_result", "next_flag"))
    return rows.groupBy(*keys).agg(*latest, *earliest)


def _compute_confusion_counts(messages: DataFrame, results: DataFrame) -> DataFrame:
    def has_match_in_window(suffix: str) -> Column:
        start = _window_start()
        has_match = (F.col(f"last_{suffix}") >= start) | (
            F.col(f"next_{suffix}") <= start + _SLOT_MICROS
        )
        return F.coalesce(has_match, F.lit(False))

    has_result = has_match_in_window("result")
    return (
        salted_join(
            messages, results, _RESULT_JOIN_KEY, spread_by=["msg_time"], how="left"
        )
        .groupBy("slot", utc.date("msg_time").alias("msg_date"))
        .agg(
            total("n", ~has_result).alias("n_unanswered"),
            *confusion_counts(F.when(has_result, has_match_in_window("flag")), "n"),
        )
    )
