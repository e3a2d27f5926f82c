"""A byte-level BPE vocabulary that encodes pieces of text to token ids and decodes ids back to bytes."""

import base64
import heapq
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes use the vectorized merge. It is quadratic in length, so longer ones merge individually.
_MATRIX_WIDTH = 48
_DECODE_IDS = 1 << 18


class Vocabulary:
    """BPE tokens indexed by rank. The adjacent pair forming the lowest-ranked token merges first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._results = np.array([*merges.values(), _NO_MERGE], np.int32)
        self._byte_merges = self._merged(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a rank file, or name its folder in TOKENIZER_DIR"
            )
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                }
            )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each non-empty piece as token ids. A piece that is already a token skips merging."""
        data, offsets = flatten_bytes(pieces)
        exact_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        widths = np.where(exact_ids < 0, np.diff(offsets), 0)
        encoded = [
            (np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0, None]),
            *self._merge_short(data, offsets, widths),
        ]
        for row in np.flatnonzero(widths > _MATRIX_WIDTH):
            encoded.append(
                (
                    np.array([row]),
                    self._merge_long(data[offsets[row] : offsets[row + 1]])[None],
                )
            )
        counts = np.zeros(len(pieces), np.int64)
        for rows, ids in encoded:
            counts[rows] = ids.shape[1]
        starts = lengths_to_offsets(counts)
        flat_ids = np.empty(starts[-1], np.int32)
        for rows, ids in encoded:
            flat_ids[starts[rows, None] + np.arange(ids.shape[1])] = ids
        return list_array(flat_ids, counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes, which may not be valid UTF-8."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [
            self._decode_slice(ids[chunk], lengths[chunk])
            for chunk in bounded_slices(lengths, _DECODE_IDS)
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _decode_slice(self, ids: pa.ListArray, lengths: np.ndarray) -> pa.Array:
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return binary_array(data, np.diff(offsets[lengths_to_offsets(lengths)]))

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._results[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, widths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge short pieces in vectorized batches of equal width, widest first.

        Each step applies one merge per row, then moves the merged rows to the batch of the next smaller width.
        """
        encoded = []
        max_width = min(_MATRIX_WIDTH, int(widths.max(initial=1)))
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        merges = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(widths == width)
            piece_bytes = data[offsets[new_rows, None] + np.arange(width)]
            initial_merges = np.full(piece_bytes.shape, _NO_MERGE, np.int32)
            initial_merges[:, :-1] = self._byte_merges[
                piece_bytes[:, :-1], piece_bytes[:, 1:]
            ]
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, self._byte_ids[piece_bytes]])
            merges = np.concatenate([merges, initial_merges])

            merge_col = merges.argmin(axis=1)
            min_rank = merges.ravel()[np.arange(len(rows)) * width + merge_col]
            done = min_rank == _NO_MERGE
            encoded.append((rows[done], ids[done]))
            active = np.flatnonzero(~done)
            keep_mask = np.repeat(~done, width)
            keep_mask[active * width + merge_col[active]] = False
            rows = rows[active]
            merge_col = merge_col[active]
            min_rank = min_rank[active]
            ids = ids.ravel()[keep_mask]
            merges = merges.ravel()[keep_mask]

            merge_idx = np.arange(len(rows)) * (width - 1) + merge_col
            ids[merge_idx] = min_rank
            changed = np.concatenate(
                [merge_idx[merge_col > 0] - 1, merge_idx[merge_col < width - 2]]
            )
            merges[changed] = self._merged(ids[changed], ids[changed + 1])
            ids = ids.reshape(len(rows), width - 1)
            merges = merges.reshape(len(rows), width - 1)
        return encoded

    def _merge_long(self, piece_bytes: np.ndarray) -> np.ndarray:
        """Merge one piece using a min-heap of candidate merges and a doubly linked list of its tokens."""
        ids = self._byte_ids[piece_bytes].tolist()
        size = len(piece_bytes)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        initial_merges = enumerate(
            self._byte_merges[piece_bytes[:-1], piece_bytes[1:]].tolist()
        )
        heap = sorted(
            (rank, pos, ids[pos], ids[pos + 1])
            for pos, rank in initial_merges
            if rank != _NO_MERGE
        )
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or next_pos[pos] == size or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = rank, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    first >= 0
                    and second < size
                    and (pair := ids[first] * self.size + ids[second]) in self._pairs
                ):
                    merged_rank = int(self._results[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, (merged_rank, first, ids[first], ids[second]))
        return np.array([token for token in ids if token >= 0], np.int32)
