"""Sharding by extendible hashing.

A bucket holds the documents whose hash starts with its prefix. All documents start in one bucket, and buckets over
the byte limit split on the next bit until all fit. As the corpus grows, a shard therefore either keeps its documents
or splits; documents never move between unrelated shards. The directory is a table indexed by leading hash bits, in
which a shallow bucket occupies several slots.

A document's size is the UTF-8 byte length of its text, or 0 if null. Both id and text are hashed, so duplicate texts,
duplicate ids and null ids do not cause skew. A single document or a group of exact duplicates cannot be split; if it
exceeds the limit, it gets its own shard, marked ``oversized``. Empty buckets and empty tables produce no shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.llm.cluster import lookup, get_unique_column_name
from tillguard.operators.frames import union_all
from tillguard.operators.joins import broadcast_if_small
from tillguard.scratch import checkpoint, materialised

HASH_BITS = 63


def plan_shards(documents_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per shard: ``shard`` name, ``depth``, ``prefix``, ``n_documents``, ``n_bytes`` and ``oversized``.

    The texts are scanned once. Each later pass computes bucket sizes for several levels below those still too large.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    pending_df = materialised(
        documents_df.select(
            _hash_documents(documents_df).alias("hash"), n_bytes.alias("n_bytes")
        ),
        "shard-sizes",
    )
    largest_bytes = pending_df.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    leaf_dfs = []
    while True:
        max_depth = min(
            min_depth + math.ceil(math.log2(max(largest_bytes / max_bytes, 1))) + 2,
            HASH_BITS,
        )
        buckets_df = checkpoint(
            _compute_child_buckets(pending_df, min_depth, max_depth, max_bytes)
        )
        leaf_dfs.append(buckets_df.filter("NOT splits"))
        overfull_df = buckets_df.filter(F.col("splits") & (F.col("depth") == max_depth))
        largest_bytes = overfull_df.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is None:
            break
        pending_df = pending_df.withColumn(
            "prefix", _hash_prefix(F.col("hash"), F.lit(max_depth))
        )
        pending_df = checkpoint(
            lookup(pending_df, overfull_df.select("prefix"), ["prefix"], ["hash"])
        )
        min_depth = max_depth + 1
    shard_name = F.concat(F.lit("b"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
    is_oversized = F.col("n_bytes") > max_bytes
    columns = (
        shard_name.alias("shard"),
        "depth",
        "prefix",
        "n_documents",
        "n_bytes",
        is_oversized.alias("oversized"),
    )
    return union_all(leaf_dfs).select(*columns)


def assign_shards(
    documents_df: DataFrame, shards_df: DataFrame, shard_col: str = "shard"
) -> DataFrame:
    """Add or overwrite ``shard_col`` with the shard name. ``shards_df`` must be the plan for ``documents_df``."""
    n_shards, max_depth = shards_df.agg(F.count("*"), F.max("depth")).first()
    # Two large documents can share a long prefix. Their buckets share a slot to avoid doubling the directory.
    global_depth = min(max_depth or 0, n_shards.bit_length())
    suffix_bits = HASH_BITS - F.col("depth")
    min_hash = F.call_function("shiftleft", F.col("prefix"), suffix_bits)
    max_hash = min_hash + F.call_function(
        "shiftright", F.lit(2**HASH_BITS - 1), F.col("depth")
    )
    slots = F.sequence(
        _hash_prefix(min_hash, F.lit(global_depth)),
        _hash_prefix(max_hash, F.lit(global_depth)),
    )
    entry_col = get_unique_column_name(documents_df, f"{shard_col}_entry".lower())
    directory_df = shards_df.select(
        "shard",
        min_hash.alias("lowest"),
        max_hash.alias("highest"),
        F.explode(slots).alias("slot"),
    )
    directory_df = broadcast_if_small(
        directory_df.select(F.struct("*").alias(entry_col))
    )
    doc_hash = _hash_documents(documents_df)
    bucket = directory_df[entry_col]
    in_slot = _hash_prefix(doc_hash, F.lit(global_depth)) == bucket["slot"]
    joined_df = documents_df.join(
        directory_df,
        in_slot & doc_hash.between(bucket["lowest"], bucket["highest"]),
        "left",
    )
    return joined_df.withColumn(shard_col, bucket["shard"]).drop(entry_col)


def write_shards(documents_df: DataFrame, output_dir: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard to ``output_dir/documents``, which must not exist, and return the manifest.

    All columns are preserved. The partition column is ``shard``, with underscores added to avoid a name collision.
    ``output_dir/manifest`` is written last, so it also serves as a completion marker.
    """
    shards_df = plan_shards(documents_df, max_bytes)
    shard_col = get_unique_column_name(documents_df, "shard")
    sharded_df = assign_shards(documents_df, shards_df, shard_col).repartition(
        max(shards_df.count(), 1), shard_col
    )
    sharded_df.write.parquet(
        f"{output_dir}/documents", partitionBy=shard_col, compression="zstd"
    )
    shards_df.hint("rebalance").write.parquet(f"{output_dir}/manifest")
    return documents_df.sparkSession.read.schema(shards_df.schema).parquet(
        f"{output_dir}/manifest"
    )


def _hash_documents(documents_df: DataFrame) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(documents_df["doc_id"], documents_df["text"]), 64 - HASH_BITS
    )


def _hash_prefix(hash_value: Column, depth: Column) -> Column:
    return F.call_function("shiftright", hash_value, HASH_BITS - depth)


def _compute_child_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return buckets in the depth range that are the root or whose parent splits, flagging whether each ``splits``."""
    agg_exprs = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    stats_df = sizes_df.select(
        "n_bytes", F.col("hash").alias("lowest"), F.col("hash").alias("highest")
    )
    stats_df = stats_df.groupBy(_hash_prefix(F.col("lowest"), F.lit(max_depth))).agg(
        F.count("*").alias("n"), *agg_exprs
    )
    levels_df = stats_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefix = _hash_prefix(F.col("lowest"), F.col("depth")).alias("prefix")
    buckets_df = levels_df.groupBy("depth", prefix).agg(
        F.sum("n").alias("n_documents"), *agg_exprs
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_stats = (
        F.sum("n_bytes").over(sibling_window),
        F.min("lowest").over(sibling_window),
        F.max("highest").over(sibling_window),
    )
    bucket_stats = F.col("n_bytes"), F.col("lowest"), F.col("highest")
    flagged_df = buckets_df.withColumns(
        {
            "splits": should_split(*bucket_stats),
            "parent_splits": should_split(*parent_stats),
        }
    )
    return flagged_df.filter("parent_splits OR depth = 0")
