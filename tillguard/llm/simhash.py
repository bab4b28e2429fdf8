"""Near-duplicate detection using SimHash fingerprints, matched with a binary trie self-join.

Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words`` words is joined with
spaces and hashed with XXH64; a shorter text forms a single shingle. Each fingerprint bit is a majority vote over those
hashes, with ties giving 0. Null, empty and blank texts have fingerprint zero and are matched like any other.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Duplicate input rows are
preserved in the output. ``component_id`` is null only if every id in the component is null. Other columns are never
read, and empty input produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillguard.llm.cluster import lookup
from tillguard.llm.components import connected_components
from tillguard.llm.hamming import find_hamming_pairs
from tillguard.llm.texts import TextBlock, per_text
from tillguard.operators.joins import broadcast_if_small
from tillguard.scratch import checkpoint, materialised

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Row v holds the bits of byte value v, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = 256 * np.arange(8)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long."""
    return per_text(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    fingerprints_df = documents_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialised(fingerprints_df, "fingerprints")
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )
    roots_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes_df = checkpoint(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components_df = nodes_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n").alias("size")
    )
    duplicates_df = lookup(
        nodes_df, components_df.filter("size > 1"), ["root"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    labelled_df = lookup(
        fingerprints_df, duplicates_df, ["fingerprint"], ["doc_id"], "left"
    )
    return labelled_df.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows that share an id, including null, are treated as one document: all are kept if that id is a ``component_id``.
    """
    groups_df = near_duplicate_groups(documents_df, shingle_words, max_distance)
    keep_flags_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")
    )
    dropped_ids_df = broadcast_if_small(
        keep_flags_df.filter("NOT stays").select(F.col("doc_id").alias("dropped_id"))
    )
    return documents_df.join(
        dropped_ids_df,
        documents_df["doc_id"].eqNullSafe(dropped_ids_df["dropped_id"]),
        "anti",
    )


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> pa.Array:
    block = block.lowered()
    bits = np.zeros((len(block), 64), bool)
    for index in range(len(block)):
        words = block.text(index).split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
        )
        # Deriving bit counts from a byte histogram processes 8 values per hash instead of 64.
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
            minlength=8 * 256,
        )
        bits[index] = 2 * (byte_counts.reshape(8, 256) @ _BYTE_TO_BITS).ravel() > len(
            hashes
        )
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
