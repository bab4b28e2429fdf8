"""Monitoring for the input and result topics: offset gaps, reconciliation, backlog and latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.operators.frames import (
    coalesce_for_aggregation,
    explode_entries,
    union_all,
)
from tillguard.operators.ordered import with_running_sums
from tillguard.operators.wire import decode_valid_results, scorable_transactions

# A partition's offsets are sorted in blocks of 2^16. Offsets are unique, so this caps the rows per block.
OFFSET_BLOCK_BITS = 16


def offset_gaps(
    topics: Mapping[str, DataFrame], block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find missing offset ranges per topic and partition, with the timestamps of the adjacent messages.

    Consecutive messages are compared within offset blocks. A second window compares only each block's first
    message with the previous block's last, so a hot partition is never sorted in a single task.
    """
    partition_cols = ["topic", "msg_partition"]
    message = F.struct(
        F.col("msg_offset").alias("offset"), F.col("msg_time").alias("time")
    )
    block_window = Window.partitionBy(
        *partition_cols, F.shiftright("msg_offset", block_bits)
    ).orderBy("msg_offset")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_missing = F.col("after.offset") - F.col("before.offset") - 1
    is_block_start = F.isnull("before")
    # Gaps within a block are already resolved; partition them by offset to separate them from the block starts.
    boundary_window = Window.partitionBy(
        *partition_cols, F.when(~is_block_start, F.col("after.offset"))
    ).orderBy("after.offset")
    return (
        union_all(
            messages.withColumn("topic", F.lit(name))
            for name, messages in topics.items()
        )
        .select(
            *partition_cols,
            F.lag(message).over(block_window).alias("before"),
            message.alias("after"),
            F.last(message).over(full_block_window).alias("block_end"),
        )
        .filter(is_block_start | (n_missing > 0))
        .withColumn(
            "before", F.coalesce("before", F.lag("block_end").over(boundary_window))
        )
        .filter(n_missing > 0)
        .select(
            *partition_cols,
            (F.col("before.offset") + 1).alias("first_missing"),
            (F.col("after.offset") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
            F.col("before.time").alias("time_before"),
            F.col("after.time").alias("time_after"),
        )
    )


def summarise_messages_and_results(
    messages: DataFrame, results: DataFrame
) -> DataFrame:
    """Count scorable messages and valid results per transaction id, with the earliest timestamp of each.

    The topics are unioned and aggregated instead of joined, so a frequently replayed id does not cause fan-out.
    """
    message_times = scorable_transactions(messages).select(
        "transaction_id", F.col("msg_time").alias("asked_at")
    )
    result_times = decode_valid_results(results).select(
        "transaction_id", F.col("msg_time").alias("answered_at")
    )
    return (
        message_times.unionByName(result_times, allowMissingColumns=True)
        .filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("asked_at").alias("n_messages"),
            F.count("answered_at").alias("n_results"),
            F.min("asked_at").alias("first_message_at"),
            F.min("answered_at").alias("first_result_at"),
        )
    )


def find_result_mismatches(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Return ids whose message and result counts differ, marked 'unanswered', 'orphan', 'too_few' or 'too_many'."""
    n_messages = F.col("n_messages")
    n_results = F.col("n_results")
    status = (
        F.when(n_results == 0, "unanswered")
        .when(n_messages == 0, "orphan")
        .when(n_results < n_messages, "too_few")
        .otherwise("too_many")
    )
    return (
        summarise_messages_and_results(messages, results)
        .filter(n_messages != n_results)
        .select(
            "transaction_id",
            n_messages,
            n_results,
            status.alias("status"),
            "first_message_at",
            "first_result_at",
        )
    )


def backlog(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Count first arrivals, first results and pending transactions for each minute that has an event.

    A result timestamped before its message because of clock skew is counted at the message's timestamp.
    """
    event_times = {
        "arrival": F.col("first_message_at"),
        "answer": F.when(
            F.col("n_results") > 0, F.greatest("first_message_at", "first_result_at")
        ),
    }
    is_arrival = F.col("event") == "arrival"
    minute_counts = (
        summarise_messages_and_results(messages, results)
        .filter(F.col("n_messages") > 0)
        .select(explode_entries(event_times, "event", "time"))
        .filter(F.isnotnull("time"))
        .groupBy(utc.truncate("time", utc.MINUTE).alias("minute_start"))
        .agg(
            F.count_if(is_arrival).alias("n_arrived"),
            F.count_if(~is_arrival).alias("n_answered"),
        )
        .withColumn("net", F.col("n_arrived") - F.col("n_answered"))
    )
    return with_running_sums(
        minute_counts, [], ["minute_start"], {"backlog": "net"}
    ).drop("net")


def daily_latency(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Compute daily approximate percentiles and the exact maximum of the latency from first message to first result."""
    latency_ms = utc.micros_between("first_message_at", "first_result_at") / 1000
    percentiles = F.percentile_approx(latency_ms, [0.5, 0.95, 0.99])
    return (
        coalesce_for_aggregation(summarise_messages_and_results(messages, results))
        .filter(latency_ms.isNotNull())
        .groupBy(utc.date("first_message_at").alias("msg_date"))
        .agg(
            F.count("*").alias("n_transactions"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )
