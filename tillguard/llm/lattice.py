"""SentencePiece encoding as a best-path (Viterbi) search over a lattice.

Each edge is a piece that occurs in the text. Its weight is the piece's score, or minus infinity if it forms an unstable
pair with the previous piece. A pair is stable if encoding its concatenated strings returns the same two pieces. A piece
sequence is the BPE encoding of its text if and only if all adjacent pairs are stable (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the max-plus recurrence returns exactly the same ids as the native encoder.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillguard.llm.texts import mix64, slice_by_size, positions_within_groups

SPACE_MARK = "▁"

# Appending this protobuf field to a model disables its character map, dummy prefix and whitespace trimming.
_DISABLE_NORMALISER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Outside the Unicode range, so no piece contains it and it acts as a separator.
_SENTINEL_CODE_POINT = 0x110000
_MEMO_BITS = 22
_BIGRAM_BITS = 20
# Batch size in characters, which limits the number of edges held in memory.
_LATTICE_CHARS = 2**18

# The piece covering the last character before a boundary, as (characters before, characters after) that boundary.
type State = tuple[int, int]
# A sparse max-plus matrix: the best weight from each entry state to each reachable exit state.
type Transfer = dict[State, dict[State, float]]
START_STATE: State = (0, 0)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class _BestPaths:
    """The weight and last piece of the best path ending at each character."""

    weight: np.ndarray
    last: np.ndarray


class PieceLattice:
    """Lattice encoder and lookup tables for a SentencePiece model, which must have byte fallback."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self._literal = SentencePieceProcessor(
            model_proto=model + _DISABLE_NORMALISER_PROTO
        )
        ids = range(self.processor.get_piece_size())
        special_checks = (
            self.processor.is_control,
            self.processor.is_unknown,
            self.processor.is_unused,
            self.processor.is_byte,
        )
        self._strings = [
            (
                ""
                if any(check(i) for check in special_checks)
                else self.processor.id_to_piece(i)
            )
            for i in ids
        ]
        self._byte_ids = np.array(
            [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )
        # The unknown id also marks out-of-vocabulary characters and "no previous piece" at the start of a text.
        self._unknown = self.processor.unk_id()
        if self._unknown in self._byte_ids:
            raise ValueError("The model needs byte fallback.")
        self._scores = np.array([self.processor.get_score(i) for i in ids])
        self._lengths = np.array([max(len(string), 1) for string in self._strings])
        self.longest = int(self._lengths.max())

        prefixes = sorted(
            {
                string[:end]
                for string in self._strings
                for end in range(1, len(string) + 1)
            }
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [(nodes[prefix[:-1]] << 21) + ord(prefix[-1]) for prefix in prefixes]
        )
        piece_ids = {string: i for i, string in enumerate(self._strings)}
        self._piece_at_node = np.array(
            [piece_ids.get(prefix, self._unknown) for prefix in prefixes], np.int32
        )
        self._inside_a_piece = np.zeros(2**_BIGRAM_BITS, bool)
        bigrams = "".join({prefix[-2:] for prefix in prefixes if len(prefix) > 1})
        self._inside_a_piece[_hash_bigrams(to_code_points(bigrams))[::2]] = True
        self._memo = np.full(2**_MEMO_BITS, -1)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids on the best path through each normalised text.

        A bigram that occurs in no piece is always a token boundary, so the lattice splits into short independent
        segments. These are deduplicated and each is encoded once.
        """
        codes = to_code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_split = np.ones(len(codes) + 1, bool)
        is_split[1:-1] = ~self._inside_a_piece[_hash_bigrams(codes)]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(4 * splits), pa.py_buffer(codes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        unique_indices = np.zeros(len(segments.dictionary), np.int64)
        unique_indices[segments.indices.to_numpy()] = np.arange(len(segments))
        starts = splits[unique_indices]
        lengths = splits[unique_indices + 1] - splits[unique_indices]
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in slice_by_size(lengths, _LATTICE_CHARS):
            sequences = codes[
                np.repeat(starts[batch], lengths[batch])
                + positions_within_groups(lengths[batch])
            ]
            encoded.append(self._backtrace(sequences, lengths[batch]))
        ids = pa.concat_arrays(encoded).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(splits, text_offsets)), ids.values
        )

    def transfers(self, chunks: list[tuple[str, str, str]]) -> list[Transfer]:
        """Compute the transfer matrix of each chunk, given ``longest`` characters of context on either side.

        Every path passes through a chunk's first and last split points. The text between them is skipped, because
        it adds the same weight to all entries and cannot change the best path.
        """
        sequences, metadata = [], []
        for index, (before, body, after) in enumerate(chunks):
            codes = to_code_points(body)
            splits = np.flatnonzero(~self._inside_a_piece[_hash_bigrams(codes)]) + 1
            if len(splits):
                codes = np.concatenate(
                    [
                        codes[: splits[0]],
                        np.uint32([_SENTINEL_CODE_POINT]),
                        codes[splits[-1] :],
                    ]
                )
            codes = np.concatenate(
                [to_code_points(before), codes, to_code_points(after)]
            )
            for back, ahead in self._states(
                before, (body[: self.longest] + after)[: self.longest]
            ):
                sequences.append(codes[len(before) - back :])
                metadata.append((index, (back, ahead), len(after)))
        matrices: list[Transfer] = [{} for _ in chunks]
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        for batch in slice_by_size(lengths, _LATTICE_CHARS):
            first_lengths, lookahead = np.array(
                [(sum(entry), n_after) for _, entry, n_after in metadata[batch]]
            ).T
            paths = self._forward(
                np.concatenate(sequences[batch]),
                lengths[batch],
                first_lengths,
                lookahead,
            )
            for (index, entry, n_after), end in zip(
                metadata[batch], np.cumsum(lengths[batch])
            ):
                matrices[index][entry] = {
                    (int(self._lengths[paths.last[pos]]) - ahead, ahead): float(
                        paths.weight[pos]
                    )
                    for ahead, pos in enumerate(range(end - n_after - 1, end))
                    if paths.weight[pos] > -np.inf
                }
        return matrices

    def _states(self, before: str, after: str) -> list[State]:
        """Return a state for each piece that can cover the last character of ``before``."""
        if not before:
            return [START_STATE]
        spans = (
            (back, ahead)
            for back in range(1, len(before) + 1)
            for ahead in range(len(after) + 1)
        )
        spans = [span for span in spans if 1 < sum(span) <= self.longest]
        ids = (
            self.processor.piece_to_id(
                [before[-back:] + after[:ahead] for back, ahead in spans]
            )
            if spans
            else []
        )
        return [
            (1, 0),
            *(span for span, piece in zip(spans, ids) if self._strings[piece]),
        ]

    def _edges(
        self, codes: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece in ``codes`` that fits in the ``remaining`` characters."""
        starts = [np.arange(len(codes))]
        pieces = [np.full(len(codes), self._unknown, np.int32)]
        start, node = starts[0], np.full(len(codes), -1)
        for length in range(1, self.longest + 1):
            node = self._trie.get_indexer((node << 21) + codes[start + length - 1])
            piece = np.where(node >= 0, self._piece_at_node[node], self._unknown)
            if length == 1:
                pieces[0] = piece
            else:
                matches = np.flatnonzero(piece != self._unknown)
                starts.append(start[matches])
                pieces.append(piece[matches])
            active = np.flatnonzero((node >= 0) & (remaining[start] > length))
            start, node = start[active], node[active]
        return np.concatenate(starts), np.concatenate(pieces)

    def _forward(
        self, codes: np.ndarray, lengths: np.ndarray, first_lengths=None, lookahead=None
    ) -> _BestPaths:
        """Run the max-plus forward pass, vectorised over a batch of sequences.

        If given, ``first_lengths`` fixes the length of each sequence's first piece (0 means unconstrained), and no
        piece may start in a sequence's last ``lookahead`` characters.
        """
        offset = positions_within_groups(lengths)
        remaining = np.repeat(lengths, lengths) - offset
        starts, pieces = self._edges(codes, remaining)
        if first_lengths is not None:
            first_len = np.repeat(first_lengths, lengths)[starts]
            valid_start = (offset[starts] >= first_len) | (
                (offset[starts] == 0) & (self._lengths[pieces] == first_len)
            )
            allowed = valid_start & (
                remaining[starts] > np.repeat(lookahead, lengths)[starts]
            )
            starts, pieces = starts[allowed], pieces[allowed]
        steps = offset.astype(np.min_scalar_type(lengths.max()))[starts]
        order = np.argsort(steps, kind="stable")
        bounds = np.cumsum(np.bincount(steps)).tolist()
        starts, pieces = starts[order], pieces[order]
        paths = _BestPaths(
            np.full(len(codes), -np.inf), np.full(len(codes), self._unknown)
        )
        for first, end in zip([0, *bounds], bounds):
            start = starts[first:end]
            piece = pieces[first:end]
            if first == 0:
                weight = np.zeros(len(start))
                previous = np.full(len(start), self._unknown)
            else:
                weight = paths.weight[start - 1]
                previous = paths.last[start - 1]
            stable = np.flatnonzero(self._stable(previous, piece))
            piece = piece[stable]
            end_pos = start[stable] + self._lengths[piece] - 1
            weight = weight[stable] + self._scores[piece]
            improved = weight > paths.weight[end_pos]
            paths.weight[end_pos[improved]], paths.last[end_pos[improved]] = (
                weight[improved],
                piece[improved],
            )
        return paths

    def _backtrace(self, codes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the ids on each sequence's best path. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        last = self._forward(codes, lengths).last
        ends = np.cumsum(lengths)
        n_ids = np.zeros(len(codes), np.int32)
        pos, starts = ends - 1, ends - lengths
        while len(pos):
            n_ids[pos] = 1
            pos = pos - self._lengths[last[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        is_oov = (n_ids > 0) & (last == self._unknown)
        n_ids[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], codes[is_oov], "right"
        )
        ids = np.repeat(last.astype(np.int32), n_ids)
        oov_bytes = codes[is_oov].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_ids)[ends - 1]).astype(np.int32), ids
        )

    def _stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces re-encodes to itself. Results are cached in a fixed-size table."""
        keys = left * len(self._strings) + right
        entries = self._memo[_memo_slots(keys)]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            pairs = [divmod(key, len(self._strings)) for key in new_keys.tolist()]
            encoded = self._literal.encode(
                [self._strings[a] + self._strings[b] for a, b in pairs], num_threads=1
            )
            is_stable = [
                ids == [i for i in pair if i != self._unknown]
                for ids, pair in zip(encoded, pairs)
            ]
            new_entries = 2 * new_keys + is_stable
            self._memo[_memo_slots(new_keys)], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1


@lru_cache(maxsize=2)
def lattice_of(model: bytes) -> PieceLattice:
    """Return the model's lattice, cached per process so that later tasks reuse its pair stability results."""
    return PieceLattice(model)


def _hash_bigrams(codes: np.ndarray) -> np.ndarray:
    """Hash each adjacent pair. A collision only hides a split point, which costs time but does not affect results."""
    return (codes[:-1] * np.uint32(8191) + codes[1:]) & np.uint32(2**_BIGRAM_BITS - 1)


def _memo_slots(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> (64 - _MEMO_BITS)).view(np.int64)
