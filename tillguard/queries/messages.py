"""Publishing, decoding and reconciling messages and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.jobs import publishing, results, scoring
from tillguard.operators import wire
from tillguard.plans import topics
from tillguard.schemas import MESSAGE_POSITION, TRANSACTION_COLUMNS
from tillguard.scratch import new_scratch_path
from tillguard.sources.tables import DataFolder
from tillguard.sources.topics import FolderTopic


def replay_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one random batch of at most 400 historical transactions as JSON."""
    topic = FolderTopic(new_scratch_path(spark, "replay"))
    return publishing.replay(
        spark, DataFolder(spark, data_dir).path("transactions"), topic
    )


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history as JSON and read it back to show that the round trip is lossless."""
    topic = FolderTopic(new_scratch_path(spark, "backfill"))
    publishing.backfill(spark, DataFolder(spark, data_dir).path("transactions"), topic)
    return wire.decode_transactions(topic.read(spark)).select(
        F.col("payload").cast("string"), *TRANSACTION_COLUMNS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the input topic into typed transactions, each with a validation status."""
    decoded = wire.decode_transactions(DataFolder(spark, data_dir).read("tx_messages"))
    return decoded.select(
        *MESSAGE_POSITION, *TRANSACTION_COLUMNS, wire.message_status().alias("status")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each scoring request with a fraud probability or a rejection reason."""
    data = DataFolder(spark, data_dir)
    target = new_scratch_path(spark, "requests")
    return scoring.answer_requests(
        spark, data.path("api_requests"), data.path("saved_models"), target
    )


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each scoring request."""
    return wire.request_errors(DataFolder(spark, data_dir).read("api_requests"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the input and result topics."""
    data = DataFolder(spark, data_dir)
    return topics.offset_gaps(
        {"input": data.read("tx_messages"), "result": data.read("result_messages")}
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with no result, too few or too many results, or a result without an input message."""
    data = DataFolder(spark, data_dir)
    return topics.find_result_mismatches(
        data.read("tx_messages"), data.read("result_messages")
    )


def backfill_missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new transaction that has no valid result, and publish the results."""
    data = DataFolder(spark, data_dir)
    sink = FolderTopic(new_scratch_path(spark, "late-results"))
    source_topics = data.topic("tx_messages"), data.topic("result_messages")
    table_paths = data.path("transactions"), data.path("tx_batches")
    return results.repair_results(
        spark, *source_topics, *table_paths, data.models.load(), sink
    )


def archive_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each transaction's first published score with its latest delivered label."""
    data = DataFolder(spark, data_dir)
    target = new_scratch_path(spark, "archive")
    table_paths = data.path("transactions"), data.path("tx_batches")
    return results.archive_scores(
        spark, data.topic("result_messages"), *table_paths, target
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions awaiting a result, per minute."""
    data = DataFolder(spark, data_dir)
    return topics.backlog(data.read("tx_messages"), data.read("result_messages"))


def approx_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from a transaction's message to its result."""
    data = DataFolder(spark, data_dir)
    return topics.daily_latency(data.read("tx_messages"), data.read("result_messages"))
