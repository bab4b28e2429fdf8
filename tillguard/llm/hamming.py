"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a self-join of binary tries.

Two cursors traverse a trie in lockstep. Following different branches adds one to their distance, and a node pair is
pruned, along with all leaf pairs below it, once it exceeds the error budget ``max_distance``.

To distribute the work, fingerprints are partitioned into subtries. By the pigeonhole principle, a matching pair
agrees on at least one of ``max_distance + 1`` disjoint bit groups, so each value of each group gets a subtrie.
Oversized subtries are split again on their remaining bits. Fingerprints are distinct, so this always terminates, and
no pair is missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.llm.cluster import lookup, distribute_package
from tillguard.llm.texts import slice_by_size
from tillguard.operators.frames import union_all
from tillguard.scratch import checkpoint

MAX_LEAVES = 2**16
# The target subtrie size is well below the limit, because the number of node pairs per leaf grows with trie depth.
_TARGET_LEAVES = 2**9
_MIN_GROUP_BITS = 6
# Batch size for both the node pairs expanded in one step and the leaves of the tries traversed together.
_FRONTIER_SIZE = 2**15


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``fingerprint`` values that differ in at most ``max_distance`` bits.

    The values must be distinct and non-null. No task holds a subtrie with more than ``max_leaves`` fingerprints.
    """
    if not 0 <= max_distance <= math.log2(max_leaves):
        raise ValueError("The budget must be between 0 and log2(most_leaves).")
    distribute_package(fingerprints_df.sparkSession)

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tries = batch["leaves"]
            sizes = batch["leaves"].value_lengths().to_numpy()
            for trie_slice in slice_by_size(sizes, _FRONTIER_SIZE):
                for a, b in trie_self_join(
                    tries[trie_slice].flatten().to_numpy(),
                    sizes[trie_slice],
                    max_distance,
                ):
                    yield pa.record_batch({"a": a, "b": b})

    partitioned_df = _partition_into_subtries(
        fingerprints_df.select("fingerprint"), max_distance, max_leaves
    )
    tries = partitioned_df.groupBy("fixed", "value").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("leaves")
    )
    return (
        tries.filter(F.size("leaves") > 1)
        .select("leaves")
        .mapInArrow(join_tries, "a long, b long")
        .distinct()
    )


def trie_self_join(
    leaves: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``max_distance`` in each trie. ``leaves`` concatenates the sorted leaves of each trie.

    A node is a range of leaves, and its children are the subranges whose next bit is 0 and 1. A node pair is stored
    as a column of five integers: the bounds of both ranges and the distance so far. Traversal is depth-first to
    bound memory usage.
    """
    # Flip the sign bit so that bitwise order matches signed integer order.
    paths = leaves.view(np.uint64) ^ np.uint64(2**63)
    zero_prefix_counts: dict[int, np.ndarray] = {}
    ends = np.cumsum(sizes)
    stack = [
        (
            63,
            np.stack(
                [ends - sizes, ends, ends - sizes, ends, np.zeros_like(ends)]
            ).astype(np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        # Two single-leaf nodes have no further branches, so compute their distance directly with a popcount.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a < b) & (np.bitwise_count(paths[a] ^ paths[b]) <= max_distance)
        if is_match.any():
            yield leaves[a[is_match]], leaves[b[is_match]]
        if is_leaf_pair.all():
            continue
        if bit not in zero_prefix_counts:
            is_zero = (paths >> np.uint64(bit)) & np.uint64(1) == 0
            zero_prefix_counts[bit] = np.concatenate([[0], np.cumsum(is_zero)]).astype(
                np.int32
            )
        children = _expand_child_pairs(
            np.compress(~is_leaf_pair, pairs, axis=1),
            zero_prefix_counts[bit],
            max_distance,
        )
        stack += [
            (bit - 1, children[:, start : start + _FRONTIER_SIZE])
            for start in range(0, children.shape[1], _FRONTIER_SIZE)
        ]


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each unordered pair of non-empty child nodes within ``max_distance`` exactly once."""
    a_start, a_end, b_start, b_end, distances = pairs
    a_bounds = (
        a_start,
        a_start + zero_prefix_counts[a_end] - zero_prefix_counts[a_start],
        a_end,
    )
    b_bounds = (
        b_start,
        b_start + zero_prefix_counts[b_end] - zero_prefix_counts[b_start],
        b_end,
    )
    children = []
    for a_bit, b_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
        child = (
            *a_bounds[a_bit : a_bit + 2],
            *b_bounds[b_bit : b_bit + 2],
            distances + (a_bit ^ b_bit),
        )
        is_valid = (
            (child[0] < child[1]) & (child[2] < child[3]) & (child[0] <= child[2])
        )
        candidate_indices = np.flatnonzero(is_valid & (child[4] <= max_distance))
        children.append(np.stack([values[candidate_indices] for values in child]))
    return np.concatenate(children, axis=1)


def _partition_into_subtries(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return one row per fingerprint and subtrie, keyed by the bit mask ``fixed`` and the masked ``value``."""
    pending_df = fingerprints_df.withColumn("fixed", F.lit(0).cast("long"))
    largest_size = fingerprints_df.count()
    free_bits = 64
    completed_dfs = []
    while True:
        required_bits = math.ceil(
            math.log2(
                max(largest_size / min(_TARGET_LEAVES, max_leaves), 2**_MIN_GROUP_BITS)
            )
        )
        # A subtrie still oversized after one split holds similar fingerprints, which only wide bit groups separate.
        width = min(
            free_bits if completed_dfs else required_bits,
            free_bits // (max_distance + 1),
        )
        free_bits -= width
        partitioned_df = pending_df.select(
            "fingerprint",
            F.explode(_extend_masks(F.col("fixed"), max_distance, width)).alias(
                "fixed"
            ),
        )
        # Fixing two groups in either order produces the same subtrie, so deduplicate its fingerprints.
        partitioned_df = partitioned_df.distinct() if completed_dfs else partitioned_df
        partitioned_df = partitioned_df.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("fixed"))
        )
        oversized_df = checkpoint(
            partitioned_df.groupBy("fixed", "value")
            .count()
            .filter(F.col("count") > max_leaves)
        )
        largest_size = oversized_df.agg(F.max("count")).first()[0]
        if largest_size is None:
            return union_all([*completed_dfs, partitioned_df])
        with_counts_df = checkpoint(
            lookup(
                partitioned_df,
                oversized_df,
                ["fixed", "value"],
                ["fingerprint"],
                "left",
            )
        )
        completed_dfs.append(with_counts_df.filter("count IS NULL").drop("count"))
        pending_df = with_counts_df.filter("count IS NOT NULL")


def _extend_masks(fixed_mask: Column, max_distance: int, width: int) -> Column:
    """Return ``max_distance + 1`` masks, each adding a disjoint group of ``width`` free bits to ``fixed_mask``."""
    bits = F.array(*(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    free_bits = F.filter(bits, lambda bit: bit.bitwiseAND(fixed_mask) == 0)
    groups = (
        F.slice(free_bits, group * width + 1, width)
        for group in range(max_distance + 1)
    )
    return F.array(
        *(
            F.aggregate(group, fixed_mask, lambda mask, bit: mask.bitwiseOR(bit))
            for group in groups
        )
    )
