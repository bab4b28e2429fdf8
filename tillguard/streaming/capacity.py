"""Benchmark the scorer's throughput in messages per second."""

from collections import defaultdict
from collections.abc import Sequence
from queue import SimpleQueue
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillguard.model.trees import FraudModel
from tillguard.operators.frames import from_records
from tillguard.policy import NORMAL_RATE, PEAK_RATE
from tillguard.schemas import MESSAGE_POSITION
from tillguard.sources.topics import FolderTopic, Topic
from tillguard.streaming.job import wait_until_drained
from tillguard.streaming.scorer import Scorer

# The recorded topic is replayed in this many roughly equal batches. The first is a warm-up, excluded from the rates.
BATCHES = 5

_EVENT_WAIT_SECONDS = 120

_REPORT_SCHEMA = (
    "target_rate int, n_messages long, n_batches int, overall_rate double, worst_rate double, "
    "sustained boolean, longest_batch_seconds double"
)


class BatchMetrics(NamedTuple):
    """The duration and message count of a micro-batch."""

    seconds: float
    messages: int


class _BatchMetricsListener(StreamingQueryListener):
    """Collects metrics for every non-empty batch of each run, since a query retains only its last 100 updates."""

    def __init__(self) -> None:
        self._batches: dict[str, list[BatchMetrics]] = defaultdict(list)
        self._ended: SimpleQueue[str] = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        """Do nothing; there are no metrics until a batch has run."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.numInputRows:
            metrics = BatchMetrics(
                progress.durationMs["triggerExecution"] / 1000, progress.numInputRows
            )
            self._batches[str(progress.runId)].append(metrics)

    def onQueryTerminated(self, event) -> None:
        self._ended.put(str(event.runId))

    def batches_of(self, stopped_query: StreamingQuery) -> list[BatchMetrics]:
        """Wait for the query's termination event, then return its metrics. Events are asynchronous but ordered."""
        while self._ended.get(timeout=_EVENT_WAIT_SECONDS) != stopped_query.runId:
            pass
        return self._batches[stopped_query.runId]


def measure_capacity(
    spark: SparkSession,
    recording: Topic,
    model: FraudModel,
    output: str,
    rates: Sequence[int] = (NORMAL_RATE, PEAK_RATE),
    batches: int = BATCHES,
) -> DataFrame:
    """Replay a recorded topic through one running scorer in roughly equal batches; return one row per target rate.

    A batch of n messages that is read, scored, published and checkpointed in s seconds has a throughput of n / s.
    A target rate is ``sustained`` if every batch after the warm-up batch reaches it.
    """
    input_topic = FolderTopic(f"{output}/input")
    messages = recording.read(spark)
    listener = _BatchMetricsListener()
    input_topic.create(spark)
    spark.streams.addListener(listener)
    try:
        query = Scorer(
            spark,
            input_topic,
            FolderTopic(f"{output}/results"),
            model,
            f"{output}/scorer",
        ).start()
        try:
            for batch_id in range(batches):
                input_topic.deliver(
                    messages.filter(
                        F.pmod(F.xxhash64(*MESSAGE_POSITION), F.lit(batches))
                        == batch_id
                    )
                )
                wait_until_drained(query)
        finally:
            query.stop()
        batch_metrics = listener.batches_of(query)
    finally:
        spark.streams.removeListener(listener)
    return from_records(
        spark,
        [summarise_capacity(rate, batch_metrics) for rate in rates],
        _REPORT_SCHEMA,
    )


def summarise_capacity(
    target_rate: int, batches: Sequence[BatchMetrics]
) -> dict[str, Any]:
    """Build the report row for one target rate. Counts include all batches; rates exclude the warm-up batch."""
    row = {
        "target_rate": target_rate,
        "n_messages": sum(batch.messages for batch in batches),
        "n_batches": len(batches),
    }
    steady_batches = batches[1:]
    if not steady_batches:
        return row | {"sustained": False}
    worst_rate = min(batch.messages / batch.seconds for batch in steady_batches)
    return row | {
        "overall_rate": sum(batch.messages for batch in steady_batches)
        / sum(batch.seconds for batch in steady_batches),
        "worst_rate": worst_rate,
        "sustained": worst_rate >= target_rate,
        "longest_batch_seconds": max(batch.seconds for batch in steady_batches),
    }
