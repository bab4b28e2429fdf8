"""Exact deduplication with stateful Structured Streaming, using only DataFrame operations.

Documents arrive in a directory as Parquet files. For every digest seen, a RocksDB state store with no TTL keeps the
id and locator (file path and row index) of the first document with that digest, the *reference* (``holder`` column).
A later document with the same digest is a *candidate duplicate*: both texts are fetched by locator and compared byte
for byte to rule out a hash collision. Texts are never stored in state, and each run reads only the new files and the
files that contain their references.

Texts are equal if they are identical after lowercasing A-Z, with null treated as empty. Each group of duplicates
retains the row with the largest ``doc_id``, where null ids sort lowest. Repeated rows are counted individually, and
exactly one row per group is retained. Other columns are never read, and empty input produces empty output.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.files import make_directory, stream_parquet
from tillguard.operators.joins import broadcast_if_small, salted_join
from tillguard.scratch import checkpoint, new_scratch_path

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LEDGER_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, sha256 binary, holder_id long, holder {_LOCATOR_TYPE}, other_text string"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates several megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Candidates that share a digest are verified in groups of about this size, each with a copy of the reference text.
_HITS_PER_CHECK = 64
# Locators include a file path, so their broadcast row limit is lower than for plain keys.
_MAX_BROADCAST_LOCATORS = 100_000


def normalise_text(text: Column) -> Column:
    """Lowercase A-Z in ``text`` and replace null with an empty string."""
    # The built-in lower is much faster than translate, but only equivalent for ASCII text.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    return F.coalesce(
        lowered.otherwise(
            F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        ),
        F.lit(""),
    )


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates the files in ``source``, keeping its state, checkpoint and ledger in ``store``.

    Source files must not be moved, because locators refer to their paths. ``digest_bytes`` is the length of the
    SHA-256 prefix used as the state key; a shorter prefix reduces state size without changing the result.
    ``batch_bytes`` limits the size of a micro-batch.
    """

    spark: SparkSession
    source: str
    store: str
    digest_bytes: int = 16
    batch_bytes: int = 2**44

    def catch_up(self) -> None:
        """Ingest the files added since the last run. An interrupted run is safe to restart."""
        source_df = stream_parquet(
            self.spark, self.source, _DOCUMENT_SCHEMA, self.batch_bytes
        )
        sha256 = F.unhex(F.sha2(normalise_text(F.col("text")), 256))
        # Both branches below reuse this shuffle, so texts are read and hashed once. The struct stops the
        # optimiser from aliasing the columns differently in each branch, which would prevent exchange reuse.
        record = F.struct("doc_id", _build_locator(source_df), sha256.alias("sha256"))
        incoming_df = (
            source_df.select(record.alias("arrival"))
            .repartition("arrival")
            .select("arrival.*")
        )
        incoming_df = incoming_df.withColumn(
            "digest", F.substring("sha256", 1, self.digest_bytes)
        )
        # The batch timestamp is the first sort field, so a later document never replaces the reference.
        timestamped_df = incoming_df.withColumn(
            "claim", F.struct(F.current_timestamp().alias("since"), "doc_id", "locator")
        )
        references_df = timestamped_df.groupBy("digest").agg(
            F.min("claim").alias("held"), F.count("*").alias("n_seen")
        )
        writer = (
            incoming_df.unionByName(references_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(availableNow=True)
        )
        with _override_spark_conf(self.spark, _ROCKSDB_STATE_CONF):
            query = writer.start()
        query.awaitTermination()

    def decisions(self) -> DataFrame:
        """Return the deduplication result for every ingested row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.
        """
        make_directory(self.spark, self._ledger)
        ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)
        records_df = ledger_df.select(
            "doc_id",
            "locator",
            "sha256",
            F.struct("holder_id", "holder", "other_text").alias("group"),
        )
        groups_df = records_df.groupBy("group").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        joined_df = salted_join(
            records_df,
            groups_df.filter("group_size > 1"),
            ["group"],
            ["locator"],
            "left",
        )
        return joined_df.select(
            "doc_id",
            F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.coalesce("keeper.locator", "locator") == F.col("locator")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "locator",
        )

    @property
    def _ledger(self) -> str:
        return f"{self.store}/ledger"

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each incoming row and its reference to the ledger.

        ``batch_df`` contains both the incoming rows and the state rows they updated.
        """
        batch_df = checkpoint(batch_df)
        references_df = batch_df.filter("held IS NOT NULL").select(
            "digest",
            "n_seen",
            F.col("held.doc_id").alias("holder_id"),
            F.col("held.locator").alias("holder"),
        )
        incoming_df = batch_df.filter("held IS NULL").select(
            "doc_id", "locator", "sha256", "digest"
        )
        matched_df = checkpoint(
            salted_join(incoming_df, references_df, ["digest"], ["locator"])
        )
        collisions_df = _find_hash_collisions(matched_df.filter("locator != holder"))
        entries_df = matched_df.join(collisions_df, "locator", "left").drop(
            "digest", "n_seen"
        )
        # Dynamic overwrite keeps retries idempotent: a replayed batch replaces only its own partition.
        writer = entries_df.withColumn("batch", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._ledger, mode="overwrite", partitionBy="batch")


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows with all columns. The input is first staged in the shared scratch directory."""
    spark = documents_df.sparkSession
    scratch_path = new_scratch_path(spark, "exact-dedup")
    staging_path = f"{scratch_path}/landed"
    documents_df.write.parquet(staging_path)
    deduplicator = ExactDeduplicator(spark, staging_path, scratch_path)
    deduplicator.catch_up()
    duplicates_df = broadcast_if_small(
        deduplicator.decisions().filter("NOT kept").select("locator"),
        _MAX_BROADCAST_LOCATORS,
    )
    staged_df = spark.read.schema(documents_df.schema).parquet(staging_path)
    with_locator_df = staged_df.select(
        F.struct("*").alias("document"), _build_locator(staged_df)
    )
    return with_locator_df.join(duplicates_df, "locator", "anti").select("document.*")


def _build_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _find_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates whose normalised text differs from their reference's.

    That text is returned as ``other_text``, which becomes part of their grouping key.
    """
    salt = F.pmod(F.xxhash64("locator"), F.ceil(F.col("n_seen") / _HITS_PER_CHECK))
    salted_df = candidates_df.select("locator", "holder", salt.alias("check"))
    locators_df = salted_df.unionByName(
        salted_df.withColumn("locator", F.col("holder")).distinct()
    )
    locators_df = broadcast_if_small(locators_df, _MAX_BROADCAST_LOCATORS)
    # This collects one path per file, no more than the file listing that any scan of the source needs.
    paths = [
        unquote(row.file)
        for row in locators_df.select("locator.file").distinct().collect()
    ]
    if not paths:
        return candidates_df.select(
            "locator", F.lit(None).cast("string").alias("other_text")
        )
    source_df = candidates_df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(*paths)
    texts_df = (
        source_df.select(_build_locator(source_df), "text")
        .join(locators_df, "locator")
        .withColumn("text", normalise_text(F.col("text")))
    )
    reference_first_window = Window.partitionBy("holder", "check").orderBy(
        F.col("locator") != F.col("holder")
    )
    comparison_df = texts_df.withColumn(
        "held_text", F.first("text").over(reference_first_window)
    )
    return comparison_df.filter("text != held_text").select(
        "locator", F.col("text").alias("other_text")
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
