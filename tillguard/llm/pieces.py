"""SentencePiece encoding and decoding, with a max-plus parallel scan for very large documents.

A document longer than the chunk size is split at fixed offsets, ignoring word boundaries, and its chunks are
distributed across the cluster. The piece that spans a boundary can depend on distant text, so there are three steps:

1. Compute a transfer matrix between the states at each chunk's two boundaries.
2. Multiply each document's matrices in a balanced tree, then traverse it top-down to resolve every state.
3. Backtrace each chunk's span between those states and concatenate the ids in order.

Smaller documents are a single chunk with known states, so they need only the last step and no shuffle.

The ids match the native encoder's, without BOS or EOS tokens. Null text gives null and empty text an empty array.
Every row, including duplicates, is encoded independently of its id. Other columns are preserved, except that an
existing column with the output name is replaced. Empty input gives empty output.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillguard.files import resolve_hadoop_path
from tillguard.llm.cluster import limit_arrow_batch_bytes, distribute_package
from tillguard.llm.lattice import SPACE_MARK, START_STATE, State, Transfer, lattice_of
from tillguard.llm.texts import slice_by_size, slice_texts_by_size
from tillguard.scratch import materialised

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2**15

# Bytes of text per batch. Larger batches would deduplicate more segments, but use tens of times their size in memory.
_BATCH_BYTES = 2**20
# ``parts`` holds a chunk's left context, text and right context.
_CHUNK_SCHEMA = "key long, position int, parts array<string>"
_ENTRY_FIELDS = "entry_back", "entry_ahead", "exit_back", "exit_ahead"
_MATRIX_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in _ENTRY_FIELDS)}, weight: double>>"


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer with byte fallback. The model file is only vocabulary-sized, so it is broadcast."""

    model: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, location: str | None = None) -> "PieceTokenizer":
        """Load a model from any Hadoop-compatible path, by default from the local directory in ``TOKENIZER_DIR``.

        Also reduces the session's Arrow batch size, because token ids are several times larger than their text and
        a task holds copies of each batch in both the JVM and Python.
        """
        distribute_package(spark)
        limit_arrow_batch_bytes(spark, _BATCH_BYTES)
        location = (
            location
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
        file_system, path = resolve_hadoop_path(spark, location)
        stream = file_system.open(path)
        try:
            return cls(spark.sparkContext.broadcast(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def encode(
        self,
        documents: DataFrame,
        output_col: str = "token_ids",
        chunk_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Return ``documents`` with the token ids of ``text`` in ``output_col``."""
        if chunk_chars < lattice_of(self.model.value).longest:
            raise ValueError("A chunk must be able to hold the longest piece.")
        rows_df = documents.select(F.struct("*").alias("row"))
        is_large = F.coalesce(F.length("row.text") > chunk_chars, F.lit(False))
        small_df = rows_df.filter(~is_large).select(
            "row", self._best_path("row.text", normalise=True).alias("ids")
        )
        # Materialise the generated keys immediately so that recomputation cannot assign different ones.
        large_df = materialised(
            rows_df.filter(is_large).withColumn("key", F.monotonically_increasing_id()),
            "giant-texts",
        )
        ids_df = self._scan(large_df.select("key", "row.text"), chunk_chars)
        joined_df = large_df.join(ids_df, "key", "left").select(
            "row", F.coalesce("ids", F.array()).alias("ids")
        )
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in documents.columns
            if name.lower() != output_col.lower()
        ]
        return small_df.unionByName(joined_df).select(
            *passthrough_cols, F.col("ids").alias(output_col)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, matching the native decoder.

        Text round-trips except for U+2581, which decodes to a space. BOS and EOS tokens are dropped, and invalid UTF-8
        bytes become U+FFFD. Returns null if the array is null or contains a null or out-of-range id.
        """
        model = self.model

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            decoder = _get_decoder(model.value)
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    decoder.decode(id_lists[batch])
                    for batch in slice_by_size(sizes + 1, 2**18)
                ]
            )

        return decode_ids(
            (F.col(ids) if isinstance(ids, str) else ids).cast("array<int>")
        )

    def _best_path(self, text: Column | str, normalise: bool) -> Column:
        model = self.model

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            lattice, encoded = lattice_of(model.value), []
            for batch in slice_texts_by_size(texts, _BATCH_BYTES):
                strings = texts[batch].fill_null("").to_pylist()
                encoded.append(
                    lattice.encode(
                        list(map(lattice.processor.normalize, strings))
                        if normalise
                        else strings
                    )
                )
            ids = pa.concat_arrays(encoded)
            return pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )

        # Mark the UDF nondeterministic so the optimiser does not inline it into every expression that uses the ids.
        return encode_texts.asNondeterministic()(text)

    def _scan(self, texts_df: DataFrame, chunk_chars: int) -> DataFrame:
        """Encode each text in chunks with a parallel scan, returning its ``key`` and ``ids``."""
        model = self.model

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = lattice_of(model.value)
            for batch in batches:
                for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                    yield _split_into_chunks(
                        key,
                        lattice.processor.normalize(text.as_py()),
                        chunk_chars,
                        lattice.longest,
                    )

        @F.arrow_udf(_MATRIX_TYPE)
        def compute_transfer_matrices(parts: pa.Array) -> pa.Array:
            lattice, entries = lattice_of(model.value), []
            for batch in slice_by_size(np.full(len(parts), chunk_chars), _BATCH_BYTES):
                chunks = list(map(tuple, parts[batch].to_pylist()))
                unique_chunks = list(set(chunks))
                matrices = dict(
                    zip(
                        unique_chunks,
                        map(_matrix_to_entries, lattice.transfers(unique_chunks)),
                    )
                )
                entries += [matrices[chunk] for chunk in chunks]
            fields = {
                **dict.fromkeys(_ENTRY_FIELDS, pa.int32()),
                "weight": pa.float64(),
            }
            return pa.array(entries, pa.list_(pa.struct(fields)))

        @F.arrow_udf("array<struct<skip: int, extra: int>>")
        def resolve_boundaries(documents: pa.Array) -> pa.Array:
            """Return how many characters each chunk skips, and takes from the next, to align with piece boundaries."""
            paths = (
                find_best_path_states(
                    [_entries_to_matrix(entries) for entries in matrices.as_py()]
                )
                for matrices in documents
            )
            offsets = [
                [
                    (entry[1], exit_state[1])
                    for entry, exit_state in zip(states, states[1:])
                ]
                for states in paths
            ]
            return pa.array(
                offsets, pa.list_(pa.struct({"skip": pa.int32(), "extra": pa.int32()}))
            )

        def collect_ordered(name: str) -> Column:
            return F.sort_array(F.collect_list(F.struct("position", name)))[name]

        # Both passes over the chunks reuse this shuffle. A document fits in one row, which bounds each group below.
        chunks_df = texts_df.mapInArrow(split_texts, _CHUNK_SCHEMA).filter(
            "key IS NOT NULL AND position IS NOT NULL"
        )
        chunks_df = chunks_df.repartition("key", "position")
        matrices_df = chunks_df.select(
            "key", "position", compute_transfer_matrices("parts").alias("matrix")
        )
        grouped_df = matrices_df.groupBy("key").agg(
            collect_ordered("matrix").alias("matrices")
        )
        bounds_df = grouped_df.select(
            "key",
            F.posexplode_outer(resolve_boundaries("matrices")).alias(
                "position", "stretch"
            ),
        )
        aligned_text = F.expr(
            "substr(parts[1] || left(parts[2], stretch.extra), stretch.skip + 1)"
        )
        encoded_df = chunks_df.join(bounds_df, ["key", "position"]).withColumn(
            "ids", self._best_path(aligned_text, normalise=False)
        )
        # Repartition first to avoid building, and spilling, the lists on both sides of the shuffle.
        encoded_df = encoded_df.select("key", "position", "ids").repartition("key")
        return encoded_df.groupBy("key").agg(
            F.flatten(collect_ordered("ids")).alias("ids")
        )


def max_plus_product(left: Transfer, right: Transfer) -> Transfer:
    """Combine the transfer matrices of two adjacent spans. The product is associative."""
    product: Transfer = {}
    for entry, left_row in left.items():
        row = product[entry] = {}
        for middle, left_weight in left_row.items():
            for exit_state, right_weight in right.get(middle, {}).items():
                row[exit_state] = max(
                    row.get(exit_state, -np.inf), left_weight + right_weight
                )
    return product


def find_best_path_states(matrices: list[Transfer]) -> list[State]:
    """Return the best path's state at every boundary of consecutive chunks, including the start and end."""
    if len(matrices) == 1:
        exit_weights = matrices[0][START_STATE]
        return [START_STATE, max(exit_weights, key=exit_weights.get)]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_path_states(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry, exit_state in zip(pairs, outer_states, outer_states[1:]):
        path_weights = {
            middle: weight + right.get(middle, {}).get(exit_state, -np.inf)
            for middle, weight in left[entry].items()
        }
        states += [entry, max(path_weights, key=path_weights.get)]
    return states + outer_states[len(pairs) :]


def _split_into_chunks(key: int, text: str, size: int, overlap: int) -> pa.RecordBatch:
    parts = [
        (
            text[max(start - overlap, 0) : start],
            text[start : start + size],
            text[start + size : start + size + overlap],
        )
        for start in range(0, len(text), size)
    ]
    schema = pa.schema(
        {"key": pa.int64(), "position": pa.int32(), "parts": pa.list_(pa.string())}
    )
    return pa.record_batch(
        [[key] * len(parts), list(range(len(parts))), parts], schema=schema
    )


def _matrix_to_entries(matrix: Transfer) -> list[tuple]:
    return [
        (*entry, *exit_state, weight)
        for entry, row in matrix.items()
        for exit_state, weight in row.items()
    ]


def _entries_to_matrix(entries: list[dict]) -> Transfer:
    matrix: Transfer = {}
    for entry_back, entry_ahead, exit_back, exit_ahead, weight in map(
        dict.values, entries
    ):
        matrix.setdefault((entry_back, entry_ahead), {})[exit_back, exit_ahead] = weight
    return matrix


class _Decoder:
    """Vectorised decoder. Rows with special ids or invalid UTF-8 fall back to the native decoder one at a time."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        def get_surface_bytes(piece_id: int, is_first: bool) -> bytes | None:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                return None
            return (
                (piece.removeprefix(SPACE_MARK) if is_first else piece)
                .replace(SPACE_MARK, " ")
                .encode()
            )

        # The second half of the table holds each piece's start-of-text form, without the space added by encoding.
        self._size = processor.get_piece_size()
        surfaces = [
            get_surface_bytes(i, is_first)
            for is_first in (False, self._adds_space)
            for i in range(self._size)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())

    def decode(self, rows: pa.ListArray) -> pa.Array:
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        ids = rows.flatten().fill_null(-1).to_numpy().copy()
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        invalid = (ids < 0) | (ids >= self._size)
        ids[offsets[:-1][sizes > 0]] += self._size
        pieces = pa.ListArray.from_arrays(
            offsets,
            self._surfaces.take(pa.array(ids, mask=invalid)),
            mask=rows.is_null(),
        )
        joined = pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
        return pa.array(
            [self._text(content, row) for content, row in zip(joined, rows)],
            pa.string(),
        )

    def _text(self, content: bytes | None, row: pa.ListScalar) -> str | None:
        if content is not None and "�" not in (
            text := content.decode(errors="replace")
        ):
            return text
        ids = row.as_py()
        return (
            self._processor.decode(ids)
            if ids and all(i in range(self._size) for i in ids)
            else None
        )


@lru_cache(maxsize=2)
def _get_decoder(model: bytes) -> _Decoder:
    return _Decoder(model)
