"""Executor-side array utilities for size-bounded slicing, ragged arrays and word hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# A batch of complete groups, and the start offset of each group followed by the end offset of the last.
GroupedBatch = tuple[pa.RecordBatch, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values``, returning the index of one occurrence of each distinct value and each element's code."""
    codes, uniques = pd.factorize(values)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(codes))
    return positions, codes


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a byte buffer into values of the given lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(data))],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len(texts) + 1`` boundary offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return binary_array(data.ravel(), np.full(len(data), data.shape[1]))


def unpack_rows(packed: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix. Requires at least one row."""
    return flatten_bytes(packed)[0].view(dtype).reshape(len(packed), -1)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that each cover roughly ``max_bytes`` of text."""
    return bounded_slices(np.diff(flatten_bytes(texts)[1]), max_bytes)


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int
) -> pa.Array:
    """Apply ``func`` to ``texts`` in chunks of roughly ``max_bytes`` to bound memory usage."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in text_slices(texts, max_bytes)]
    )


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS. Python workers outlive tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[GroupedBatch]:
    """Rebatch input sorted by ``key_col`` so that no group spans multiple batches."""

    def build_grouped_batch(chunks: list[pa.RecordBatch]) -> GroupedBatch:
        combined = pa.concat_batches(chunks)
        return combined, np.append(
            np.flatnonzero(mark_run_starts(combined[key_col].to_numpy())), len(combined)
        )

    pending = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            pending and pending[-1][key_col][-1].as_py() != keys[0]
        ):
            yield build_grouped_batch([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield build_grouped_batch(pending)


def slice_groups_by_size(
    batch: pa.RecordBatch, offsets: np.ndarray, sizes: np.ndarray, max_size: int
) -> Iterator[GroupedBatch]:
    """Yield batches of complete groups whose ``sizes`` sum to roughly ``max_size``."""
    for chunk in bounded_slices(sizes, max_size):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        yield batch[
            chunk_offsets[0] : chunk_offsets[-1]
        ], chunk_offsets - chunk_offsets[0]


def group_slices(
    batches: Iterable[pa.RecordBatch], key_col: str, text_col: str, max_bytes: int
) -> Iterator[GroupedBatch]:
    """Rebatch like `iter_complete_groups`, with roughly ``max_bytes`` of ``text_col`` per batch."""
    for batch, offsets in iter_complete_groups(batches, key_col):
        yield from slice_groups_by_size(
            batch,
            offsets,
            np.diff(flatten_bytes(batch[text_col])[1][offsets]),
            max_bytes,
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


class Words(NamedTuple):
    """Tokenized texts: the byte span of each word in ``data``, and the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        if len(long_words := np.flatnonzero(self.lengths > 8)):
            num_tail_blocks = (self.lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, num_tail_blocks)
            byte_offsets = 8 * concat_ranges(np.ones_like(long_words), num_tail_blocks)
            tail_blocks = (
                blocks[self.starts[word_indices] + byte_offsets]
                & _LOW_BYTE_MASKS[
                    np.minimum(self.lengths[word_indices] - byte_offsets, 8)
                ]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
                lengths_to_offsets(num_tail_blocks)[:-1],
            )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        return binary_array(
            self.data[concat_ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Split texts into words on ``separators``, which must include newline because one is appended to each text.

    ``fold_case`` lowercases ASCII letters only.
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    if fold_case:
        data = translate(data, bytes(range(256)).lower())
    starts, lengths = find_true_runs(
        translate(data, bytes(byte not in separators for byte in range(256))).view(bool)
    )
    return Words(
        data,
        starts,
        lengths,
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
    )
