"""Running aggregates over groups of any size.

A window sorts each group in a single task. To avoid that, rows are first split into *slices*: ranges of
(group, sort key) between sampled boundaries, so a large group spans many slices. Windows run within
each slice, and over one summary row per slice to carry values across slices. Neither processes more than
a partition's worth of rows, regardless of group size, and the rows are shuffled once.

Group columns must not be null. Sort order is ascending; negate a numeric column to sort descending. Rows
with the same group and sort key share a slice, so pre-aggregate keys with many ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillguard.policy import SEED
from tillguard.scratch import checkpoint

SLICE_COLUMN = "_slice"

# Slices are hash-partitioned, so partitions are balanced only if each gets several slices.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

Order = Sequence[Column | str]


def with_slice_id(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Checkpoint ``df`` and add a slice id that increases with ``order_by`` within each group.

    The id comes from a binary search over fixed boundaries, so it needs no shuffle and is stable across evaluations.
    """
    df = checkpoint(df)
    sort_key = F.struct(*group_cols, *order_by)
    boundaries, n_boundaries = _compute_slice_boundaries(
        df.select(sort_key.alias("key"))
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = F.lit(
        [2**power for power in reversed(range(max(n_boundaries.bit_length(), 1)))]
    )
    # Make the id non-nullable, or a join would repeat the search for its inferred IS NOT NULL filter.
    return df.withColumn(
        SLICE_COLUMN,
        F.coalesce(F.aggregate(strides, F.lit(0), advance_search), F.lit(0)),
    )


def within_slice_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a window over a group's slice, up to and including the current row and its ties."""
    return Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_by)


def preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the group's slice summaries that precede the current slice."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding_slices(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding slice summaries; 0 for the first slice."""
    return F.coalesce(
        F.sum(value_col).over(preceding_slices_window(group_cols)), F.lit(0)
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    running_sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group sums: ``running_sums`` up to the current row and its ties, and ``totals`` over the whole group.

    Both map an output column name to the source column to sum, which must not be null.
    """
    totals = totals or {}
    sliced_df = with_slice_id(df, group_cols, order_by)
    source_cols = sorted({*running_sums.values(), *totals.values()})
    slice_offsets_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(source).alias(source) for source in source_cols))
        .select(
            *group_cols,
            SLICE_COLUMN,
            *(
                sum_preceding_slices(source, group_cols).alias(f"_before_{name}")
                for name, source in running_sums.items()
            ),
            *(
                F.sum(source).over(Window.partitionBy(*group_cols)).alias(name)
                for name, source in totals.items()
            ),
        )
    )
    return (
        sliced_df.withColumns(
            {
                name: F.sum(source).over(within_slice_window(group_cols, order_by))
                for name, source in running_sums.items()
            }
        )
        .join(slice_offsets_df, [*group_cols, SLICE_COLUMN])
        .select(
            *df.columns,
            *(
                (F.col(f"_before_{name}") + F.col(name)).alias(name)
                for name in running_sums
            ),
            *totals,
        )
    )


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; ``order_by`` must have no ties.

    Equivalent to ``lag`` when ``value`` increases with the sort order.
    """
    sliced_df = with_slice_id(df, group_cols, order_by)
    preceding_max_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(preceding_slices_window(group_cols))
        )
    )
    preceding_rows_window = within_slice_window(group_cols, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.withColumn(output_col, F.max(value).over(preceding_rows_window))
        .join(preceding_max_df, [*group_cols, SLICE_COLUMN])
        .select(*df.columns, F.greatest(output_col, "_carried").alias(output_col))
    )


def longest_streaks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    is_hit: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_hits`` and ``longest_streak`` (the longest run of consecutive hits) per group.

    The columns in ``sums`` and ``maxima`` are aggregated in the same pass and keep their names.
    """
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("n_rows", "n_hits", *sums)),
        *(F.max(name).alias(name) for name in maxima),
    ]
    # Gaps and islands: every miss starts a new run, so the hits within a run are consecutive.
    runs_df = (
        with_slice_id(
            df.withColumns({"n_rows": F.lit(1), "n_hits": is_hit.cast("int")}),
            group_cols,
            order_by,
        )
        .withColumn(
            "misses",
            F.sum(1 - F.col("n_hits")).over(within_slice_window(group_cols, order_by)),
        )
        .groupBy(*group_cols, SLICE_COLUMN, "misses")
        .agg(*agg_exprs)
    )
    slice_summaries_df = runs_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        F.max("n_hits").alias("inner"),
        F.sum(F.when(F.col("misses") == 0, F.col("n_hits"))).alias("opening"),
        F.when(F.max("misses") > 0, F.max_by("n_hits", "misses")).alias(
            "after_last_miss"
        ),
        *agg_exprs,
    )
    # Streaks can span slices: a slice's opening streak extends the hits since the last miss in the preceding slices.
    hits_at_last_miss = (
        F.col("hits_before") + F.col("n_hits") - F.col("after_last_miss")
    )
    carryover_hits = F.col("hits_before") - F.coalesce(
        F.max(hits_at_last_miss).over(preceding_slices_window(group_cols)), F.lit(0)
    )
    return (
        slice_summaries_df.withColumn(
            "hits_before", sum_preceding_slices("n_hits", group_cols)
        )
        .withColumn("longest", F.greatest("inner", carryover_hits + F.col("opening")))
        .groupBy(*group_cols)
        .agg(*agg_exprs, F.max("longest").alias("longest_streak"))
    )


def _compute_slice_boundaries(keys_df: DataFrame) -> tuple[Column, int]:
    """Return a sorted literal array that splits ``key`` evenly, and its length, which the shuffle partition count limits."""
    n_slices = _SLICES_PER_PARTITION * int(
        keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_rows = max(keys_df.count(), 1)
    n_samples = min(n_slices * _SAMPLES_PER_SLICE, n_rows)
    stride = max(n_samples // n_slices, 1)
    boundaries = F.filter(
        F.sort_array(F.collect_list("key")), lambda _, index: (index + 1) % stride == 0
    )
    boundaries_json, n_boundaries = (
        keys_df.sample(n_samples / n_rows, SEED)
        .agg(F.to_json(boundaries), F.size(boundaries))
        .first()
    )
    # JSON loses timestamp precision, which is harmless as long as the boundaries end up sorted.
    return (
        F.sort_array(
            F.from_json(
                F.lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType)
            )
        ),
        n_boundaries,
    )
