"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Enough tasks to keep a large cluster busy, and few enough for one task to merge a sketch from each.
MAX_SUMMARY_PARTITIONS = 8192


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run summary. Missing fields are null.

    Converting through Arrow embeds the rows in the query plan, so reading them doesn't start a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def from_values(
    spark: SparkSession, column_ddl: str, values: Iterable[Any]
) -> DataFrame:
    """Create a DataFrame with one column, given as "name type", e.g. for rows a report includes even without data."""
    return from_records(
        spark, [{column_ddl.split()[0]: value} for value in values], column_ddl
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def to_struct_array(
    entries: Mapping[Any, Column], key_name: str, value_name: str
) -> Column:
    """Build an array with one (``key_name``, ``value_name``) struct per entry."""
    return F.array(
        *(
            F.struct(F.lit(key).alias(key_name), column.alias(value_name))
            for key, column in entries.items()
        )
    )


def explode_entries(
    entries: Mapping[Any, Column], key_name: str, value_name: str
) -> Column:
    """Build a generator column that emits one (``key_name``, ``value_name``) row per entry."""
    return F.inline(to_struct_array(entries, key_name, value_name))


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, predicate pushdown duplicates the expression into any filter on the new
    column. A filter cannot be pushed below the generator that produces its column.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, before a single task merges each partition's sketch or top rows.

    With one partition per input file, the cost of the final merge would grow with the data.
    """
    return rows.coalesce(MAX_SUMMARY_PARTITIONS)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
