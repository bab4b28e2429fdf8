"""Message topics backed by Kafka or by a directory of Parquet files.

Both are read as ``schemas.MESSAGE_SCHEMA`` and publish a ``payload`` column, without message keys.
Directory writes are idempotent per batch name. Kafka cannot detect a replayed batch, so its delivery is at-least-once.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import files
from tillguard.schemas import MESSAGE_SCHEMA

_KAFKA_SCHEME = "kafka://"
_KAFKA_DEFAULTS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "true",
    "maxOffsetsPerTrigger": "100000000",
    # Without this, a hot topic partition is read by a single task.
    "maxRecordsPerPartition": "500000",
}

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory. A single Parquet file of recorded messages can also be read as a topic."""

    location: str
    batch_bytes: int = files.BATCH_BYTES

    def create(self, spark: SparkSession) -> None:
        """Create the empty topic, so that a stream can start before the first message arrives."""
        files.make_directory(spark, self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest, picking up new files as they arrive."""
        return files.stream_parquet(
            spark, self.location, MESSAGE_SCHEMA, self.batch_bytes, nested=True
        )

    def publish(self, payloads: DataFrame, batch_name: str | None = None) -> None:
        """Publish to a new topic partition per task, so (partition, offset) pairs are unique without coordination."""
        partition = F.shiftrightunsigned(
            F.xxhash64(F.lit(uuid.uuid4().hex), F.spark_partition_id()), 1
        )
        messages = payloads.select(
            partition.alias("msg_partition"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.col("payload").cast("binary"),
        )
        files.append_idempotently(messages, self.location, batch_name)

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and timestamps."""
        files.append_idempotently(messages.select(*MESSAGE_SCHEMA.names), self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector and override the defaults. By default a stream starts at the
    earliest offsets and fails on data loss. With ``failOnDataLoss=false`` it skips the missing offsets.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **_KAFKA_DEFAULTS,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, payloads: DataFrame, batch_name: str | None = None) -> None:
        payloads.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self.sink_options()
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert the Kafka connector's records to ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").alias("payload"),
    )


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/topic[?option=value&...]`` URI or a directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    endpoint, _, query = address.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, topic_name = endpoint.partition("/")
    if not servers or not topic_name:
        raise ValueError(
            f"Expected {_KAFKA_SCHEME}servers/topic, got {_KAFKA_SCHEME}{endpoint}."
        )
    return KafkaTopic(
        servers,
        topic_name,
        dict(option.split("=", 1) for option in query.split("&") if option),
    )
