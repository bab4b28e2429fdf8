"""Per-document token counts from flat token files: contiguous little-endian ids with a separator and no index.

Files are split into blocks that tasks read independently and scan for the separator with NumPy. A document can span
many blocks, so a prefix scan over per-block summaries gives each block the number of documents that ended before it
and the end offset of the last one. Tokens are never shuffled.

A separator ends a document and is not counted, so consecutive separators produce an empty document. Tokens after a
file's last separator form a document with ``terminated`` set to false; documents never span files. Empty files and
empty directories produce no documents. A file that ends partway through a token id raises an error.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillguard.files import resolve_hadoop_path
from tillguard.llm.cluster import distribute_package
from tillguard.scratch import materialised

BLOCK_TOKENS = 2**22

# Maps Hadoop URI schemes to Arrow schemes for file systems that support byte-range reads from a task.
_SEEKABLE = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_BLOCKS_PER_TASK = 32
# The prefix scan has two levels: within spans of this many blocks, then across spans.
_BLOCKS_PER_SPAN = 2**10


def document_token_counts(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document at ``location``.

    ``ordinal`` is the document index and ``start`` is the token offset, both zero-based within the file.
    """
    distribute_package(spark)
    width = np.dtype(dtype).itemsize

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.drop_columns("content").to_pylist()):
                start = block["block"] * block_tokens
                content = batch["content"][row_idx].as_py() or _read_byte_range(
                    block["file"], start * width, block_tokens * width
                )
                ends = start + np.flatnonzero(
                    np.frombuffer(content, dtype) == separator
                )
                if (
                    start + block_tokens >= block["file_tokens"]
                    and block["file_tokens"] - 1 not in ends[-1:]
                ):
                    ends = np.append(ends, block["file_tokens"])
                ends = pa.ListArray.from_arrays([0, len(ends)], ends)
                yield batch.slice(row_idx, 1).drop_columns("content").append_column(
                    "ends", ends
                )

    blocks_df = _list_blocks(spark, location, width, block_tokens)
    separators_df = blocks_df.mapInArrow(
        find_separators, "file string, file_tokens long, block long, ends array<long>"
    )
    separators_df = materialised(separators_df.filter(F.size("ends") > 0), "separators")
    joined_df = separators_df.join(_prefix_scan(separators_df), ["file", "block"])
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("last_end")), 1, F.size("ends")
    ).alias("previous")
    documents_df = joined_df.select(
        "*", F.posexplode(F.arrays_zip(previous_ends, "ends")).alias("place", "span")
    )
    return documents_df.select(
        "file",
        (F.col("n_before") + F.col("place")).alias("ordinal"),
        (F.col("span.previous") + 1).alias("start"),
        (F.col("span.ends") - F.col("span.previous") - 1).alias("n_tokens"),
        (F.col("span.ends") < F.col("file_tokens")).alias("terminated"),
    )


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and a path within it."""
    scheme, _, rest = location.partition(":")
    rest = rest if rest.startswith("//") else f"//{rest}"
    return FileSystem.from_uri(f"{_SEEKABLE[scheme]}:{quote(rest, safe='/:@')}")


def _read_byte_range(location: str, offset: int, n_bytes: int) -> bytes:
    file_system, path = resolve_arrow_path(location)
    with file_system.open_input_file(path) as file:
        return file.read_at(min(n_bytes, file.size() - offset), offset)


def _list_blocks(
    spark: SparkSession, location: str, width: int, block_tokens: int
) -> DataFrame:
    """Return one row per block. ``content`` is populated only for file systems that must be read through Spark."""
    files_df = spark.read.format("binaryFile").load(location).filter("length > 0")
    truncation_error = F.raise_error(F.concat("path", F.lit(" ends inside a token.")))
    file_tokens = F.when(
        F.col("length") % width == 0, F.expr(f"length div {width}")
    ).otherwise(truncation_error)
    files_df = files_df.withColumns({"file": F.col("path"), "file_tokens": file_tokens})
    blocks_df = files_df.withColumn(
        "block",
        F.explode(
            F.sequence(F.lit(0), F.expr(f"(file_tokens - 1) div {block_tokens}"))
        ),
    )
    if (
        urlsplit(resolve_hadoop_path(spark, location)[0].getUri().toString()).scheme
        not in _SEEKABLE
    ):
        block_bytes = block_tokens * width
        small_files_df = blocks_df.filter(F.col("length") <= block_bytes).select(
            "file", "file_tokens", "block", "content"
        )
        large_files = (
            files_df.filter(F.col("length") > block_bytes)
            .select("file", "file_tokens")
            .collect()
        )
        rdds = [
            rdd
            for file, n_tokens in large_files
            for rdd in _split_file(spark, file, n_tokens, width, block_bytes)
        ]
        return (
            small_files_df.union(
                spark.createDataFrame(
                    spark.sparkContext.union(rdds), small_files_df.schema
                )
            )
            if rdds
            else small_files_df
        )
    blocks_df = blocks_df.select(
        "file", "file_tokens", "block", F.lit(None).cast("binary").alias("content")
    )
    return blocks_df.repartition(
        max(
            blocks_df.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
    )


def _split_file(
    spark: SparkSession, file: str, file_tokens: int, width: int, block_bytes: int
) -> list[RDD]:
    """Return RDDs with one row per block of a file, read through Hadoop as fixed-length records.

    Hadoop rejects partial records, so the last split is read with a record length that also divides the file size,
    then reassembled into blocks.
    """

    def assemble_blocks(
        records: Iterator[tuple[int, bytes]],
    ) -> Iterator[tuple[str, int, int, bytearray]]:
        for block_idx, block_records in groupby(
            records, lambda record: record[0] // block_bytes
        ):
            content = bytearray()
            for _, chunk in block_records:
                content += chunk
            yield file, file_tokens, block_idx, content

    body_rdd = _read_fixed_length_records(spark, file, block_bytes, block_bytes)
    tail_rdd = _read_fixed_length_records(
        spark, file, math.gcd(file_tokens * width, block_bytes), block_bytes
    )
    last_split = body_rdd.getNumPartitions() - 1
    return [
        rdd.mapPartitions(assemble_blocks)
        for rdd in (
            _select_partitions(body_rdd, 0, last_split),
            _select_partitions(tail_rdd, last_split, last_split + 1),
        )
    ]


def _read_fixed_length_records(
    spark: SparkSession, file: str, record_bytes: int, split_bytes: int
) -> RDD:
    """Read a file as an RDD of ``(offset, bytes)`` records."""
    # Hadoop parses the input path as a comma-separated list of globs, so escape special characters.
    pattern = spark._jvm.org.apache.hadoop.util.StringUtils.escapeString(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
    )
    hadoop_conf = {
        "mapreduce.input.fileinputformat.inputdir": pattern,
        "mapreduce.input.fileinputformat.split.minsize": str(split_bytes),
        "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes),
        "fixedlengthinputformat.record.length": str(record_bytes),
    }
    return spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf=hadoop_conf,
    )


def _select_partitions(rdd: RDD, start: int, end: int) -> RDD:
    """Prune ``rdd`` to the partitions in ``[start, end)``. No tasks are launched for the others."""
    jvm = rdd.context._jvm
    partition_ids = jvm.PythonUtils.toSeq(list(range(start, end))).toSet()
    pruned_rdd = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        rdd._jrdd.rdd(), partition_ids
    )
    return RDD(pruned_rdd.toJavaRDD(), rdd.context, rdd._jrdd_deserializer)


def _prefix_scan(separators_df: DataFrame) -> DataFrame:
    """For each block, summarise the documents that ended earlier in the same file.

    ``n_before`` is their count and ``last_end`` is the end offset of the last one.
    """
    span = F.expr(f"block div {_BLOCKS_PER_SPAN}").alias("span")
    blocks_df = separators_df.select(
        "file",
        span,
        "block",
        F.size("ends").alias("n"),
        F.array_max("ends").alias("last"),
    )
    spans_df = blocks_df.groupBy("file", "span").agg(
        F.sum("n").alias("n"), F.max("last").alias("last")
    )

    def aggregate_preceding(df: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys[:-1])
            .orderBy(keys[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_before = F.coalesce(F.sum("n").over(window), F.lit(0))
        return df.select(
            *keys,
            n_before.alias(f"{keys[-1]}_n"),
            F.max("last").over(window).alias(f"{keys[-1]}_last"),
        )

    joined_df = aggregate_preceding(blocks_df, "file", "span", "block").join(
        aggregate_preceding(spans_df, "file", "span"), ["file", "span"]
    )
    last_end = F.coalesce("block_last", "span_last", F.lit(-1)).alias("last_end")
    return joined_df.select(
        "file",
        "block",
        (F.col("span_n") + F.col("block_n")).alias("n_before"),
        last_end,
    )
