"""Distributed summation of fixed-size arrays, such as gradients, over the rows of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillguard.llm.cluster import distribute_package

_VALUES_PER_SLICE = 2**16
_SLICE_SCHEMA = "team int, slice int, content binary"
# Maximum number of partial sums merged per slice in one tree aggregation group.
_FAN_IN = 512
_CACHE_LINE_BYTES = 64


def aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that a short row needs only one memory fetch."""
    buffer = np.zeros(
        math.prod(shape) * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialised array and return the sum of those arrays.

    The arrays are sliced and summed on the executors, using tree aggregation when there are many partitions.
    Only the final sum is collected to the driver.
    """
    total = np.zeros(math.prod(shape), dtype)
    for row in aggregate_slices(df, accumulate, shape, dtype).collect():
        total[row.slice : row.slice + _VALUES_PER_SLICE] += np.frombuffer(
            row.content, dtype
        )
    return total.reshape(shape)


def aggregate_slices(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    min_partitions: int | None = None,
) -> DataFrame:
    """Return the ``sum_over_tasks`` result as a DataFrame of ``slice`` offsets and binary ``content``.

    Slices that are zero in every partition are omitted. If ``min_partitions`` is set, shuffles use the larger of it
    and the input partition count. Otherwise Spark chooses the number of partitions.
    """
    distribute_package(df.sparkSession)

    def encode_slice(group_id: int, offset: int, values: np.ndarray) -> pa.RecordBatch:
        keys = pa.array([group_id // _FAN_IN], pa.int32()), pa.array(
            [offset], pa.int32()
        )
        return pa.record_batch(
            [*keys, pa.array([values.tobytes()])], ["team", "slice", "content"]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = aligned_zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for offset in range(0, total.size, _VALUES_PER_SLICE):
            values = total.ravel()[offset : offset + _VALUES_PER_SLICE]
            if values.any():
                yield encode_slice(TaskContext.get().partitionId(), offset, values)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for group_id, offset, content in zip(
                batch["team"].to_pylist(), batch["slice"].to_pylist(), batch["content"]
            ):
                totals[group_id, offset] = totals.get(
                    (group_id, offset), 0
                ) + np.frombuffer(content.as_buffer(), dtype)
        for (group_id, offset), values in totals.items():
            yield encode_slice(group_id, offset, values)

    slices = df.mapInArrow(sum_partition, _SLICE_SCHEMA)
    n_partitions = df.rdd.getNumPartitions()
    repartition_args = (
        [] if min_partitions is None else [max(min_partitions, n_partitions)]
    )
    for _ in range(math.ceil(math.log(max(n_partitions, 2), _FAN_IN))):
        slices = slices.repartition(*repartition_args, "team", "slice").mapInArrow(
            sum_slices, _SLICE_SCHEMA
        )
    return slices
