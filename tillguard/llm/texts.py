"""Vectorised text processing within a task: pack texts into one buffer to split and hash words without Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillguard.llm.cluster import distribute_package

# Intermediate arrays are tens of times larger than the text. At this block size they roughly fit in the CPU cache.
BLOCK_BYTES = 2**18


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


# Words are delimited by ASCII whitespace.
NON_SPACE_MASK = ~make_byte_mask(b"\t\n\v\f\r ")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN + second)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices of about ``target_size``. Only a slice's last item can push it over."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def slice_texts_by_size(texts: pa.Array, target_bytes: int) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        target_bytes,
    )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a block, such as words or lines. ``counts`` holds the number of spans per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class TextBlock:
    """Complete UTF-8 texts in one buffer. Text ``i`` and a trailing newline occupy ``offsets[i]:offsets[i + 1]``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "TextBlock":
        return cls(
            b"\n".join([*texts, b""]),
            np.cumsum([0, *(len(text) + 1 for text in texts)]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def text(self, index: int) -> bytes:
        return self.content[self.offsets[index] : self.offsets[index + 1] - 1]

    def lowered(self) -> "TextBlock":
        """Return a copy with A-Z lowercased and all other characters unchanged."""
        return TextBlock(self.content.lower(), self.offsets)

    def mapped(self, lookup_table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 single-byte values."""
        return np.frombuffer(
            self.content.translate(lookup_table.tobytes()), lookup_table.dtype
        )

    def spans(self, byte_mask: np.ndarray = NON_SPACE_MASK) -> Spans:
        """Return the maximal runs of bytes matching ``byte_mask``, which must exclude the newline byte."""
        boundaries = np.flatnonzero(np.diff(self.mapped(byte_mask), prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return Spans(
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.content), "<u8", self.content + bytes(8), strides=(1,)
        )
        sums = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            n_extra_lanes = (lengths[long_spans] - 1) >> 3
            span_idx = np.repeat(long_spans, n_extra_lanes)
            lane_offsets = 8 * (positions_within_groups(n_extra_lanes) + 1)
            extra_lanes = (
                lanes[starts[span_idx] + lane_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - lane_offsets, 8)]
            )
            np.add.at(
                sums, span_idx, chain(mix64(extra_lanes), lane_offsets.view(np.uint64))
            )
        return chain(sums, lengths.astype(np.uint64))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield ``texts`` in order, in blocks of about ``block_bytes``. Texts are never split, and nulls become empty."""
    for block_slice in slice_texts_by_size(texts, block_bytes):
        yield TextBlock.of(
            [
                text or b""
                for text in texts[block_slice].cast(pa.large_binary()).to_pylist()
            ]
        )


def per_text(
    block_fn: Callable[[TextBlock], pa.Array],
    result_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` to each text block in an Arrow UDF, returning a column with one value per text."""
    distribute_package(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(text)
