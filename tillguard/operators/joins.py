"""Join helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.ordered import with_running_sums
from tillguard.scratch import checkpoint

# A few tens of megabytes at the row width of the key and threshold tables joined here.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of keys pushed down as individual predicates, which lets the scan skip the pages between them.
_MAX_PUSHDOWN_KEYS = 512


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``max_rows`` rows; otherwise a join shuffles it."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prefilter a large table, without a shuffle, before it is aggregated and joined on the columns of ``keys_df``.

    The key ranges are pushed down to the scan. If the keys are small enough to broadcast, only matching rows remain.
    ``keys_df`` is evaluated several times, so it should come from cached or materialised data.
    """
    in_range_df, can_broadcast = _filter_by_key_range(df, keys_df, max_rows)
    return (
        _semi_join(_push_down_key_filter(in_range_df, keys_df), F.broadcast(keys_df))
        if can_broadcast
        else in_range_df
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like ``prefilter_by_keys``, but return only matching rows even if that requires a shuffle."""
    in_range_df, can_broadcast = _filter_by_key_range(df, keys_df, max_rows)
    return (
        _semi_join(_push_down_key_filter(in_range_df, keys_df), F.broadcast(keys_df))
        if can_broadcast
        else _semi_join(in_range_df, keys_df.distinct())
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per join key.

    Each row is salted with a hash of its ``spread_by`` columns. A lookup row is replicated only for the
    salts that occur with its key, so rare keys don't fan out. ``df`` is evaluated twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_salts))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def pair_summaries(summaries: DataFrame, key: str) -> DataFrame:
    """Return every pair of summary rows as the structs ``a`` and ``b``, where ``a`` has the lower key.

    Intended for pairwise model reports, after each model is aggregated to one row. Rows are
    numbered and equi-joined on row number, so the cost is proportional to the output size.
    """
    numbered_df = checkpoint(
        with_running_sums(
            summaries.withColumn("_one", F.lit(1)), [], [key], {"_number": "_one"}
        )
    )
    summary = F.struct(*summaries.columns)
    row_number = F.col("_number")
    preceding_row_numbers = F.explode(F.sequence(F.lit(1), row_number - 1)).alias(
        "_number"
    )
    right_df = numbered_df.filter(row_number > 1).select(
        summary.alias("b"), preceding_row_numbers
    )
    return (
        numbered_df.select(summary.alias("a"), row_number)
        .join(right_df, "_number")
        .select("a", "b")
    )


def _filter_by_key_range(
    df: DataFrame, keys_df: DataFrame, max_rows: int
) -> tuple[DataFrame, bool]:
    """Return the rows within each key's min/max range, and whether ``keys_df`` is small enough to broadcast."""
    # Collect timestamps as epoch microseconds: Python datetimes end at year 9999 and are ambiguous when DST ends.
    timestamp_cols = {name for name, dtype in keys_df.dtypes if dtype == "timestamp"}
    ranges = (F.array(F.min(key), F.max(key)) for key in keys_df.columns)
    n_keys, *bounds = (
        keys_df.withColumns({key: F.unix_micros(key) for key in timestamp_cols})
        .agg(F.count("*"), *ranges)
        .first()
    )
    for key, key_bounds in zip(keys_df.columns, bounds):
        lower, upper = (
            (
                F.timestamp_micros(F.lit(bound).cast("long"))
                if key in timestamp_cols
                else bound
            )
            for bound in key_bounds
        )
        df = df.filter(F.col(key).between(lower, upper))
    return df, n_keys <= max_rows


def _push_down_key_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter on the values of the first key column, if it is a bigint with few enough distinct values to push down."""
    key, dtype = keys_df.dtypes[0]
    values = (
        keys_df.select(key).dropna().distinct().take(_MAX_PUSHDOWN_KEYS + 1)
        if dtype == "bigint"
        else []
    )
    if not 0 < len(values) <= _MAX_PUSHDOWN_KEYS:
        return df
    # Parquet pushdown reduces a long IN list to its min and max. Pairwise ORs keep the expression tree shallow.
    predicates = [f"`{key}` = {value}L" for (value,) in values]
    while len(predicates) > 1:
        predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
    return df.filter(predicates[0])


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, keys_df.columns, "semi").select(*df.columns)
