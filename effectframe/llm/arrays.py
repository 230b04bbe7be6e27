"""NumPy views of Arrow text batches, for operators that process every byte or word within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Text is processed in slices of about this size, which bounds temporary arrays regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def row_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices covering about ``target_bytes`` bytes each."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_starts = np.flatnonzero(
        np.diff(counts_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about ``target_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for row_slice in row_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    if not isinstance(batches, list):
        # An exhausted iterator marks the end of the task. The Python worker is reused, so its memory pools would
        # otherwise retain the task's peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    offsets = counts_to_offsets(counts)
    return np.repeat(np.arange(len(counts)), counts), np.arange(
        offsets[-1]
    ) - np.repeat(offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN
        hashes += values[shift : shift + n_windows]
    return mix64(hashes)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets of each text. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a single binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return bytes_to_binary_array(
        np.ascontiguousarray(matrix).ravel().view(np.uint8),
        np.arange(len(matrix) + 1) * row_bytes,
    )


class WordSplitter:
    """Split texts into words on ASCII ``separators``. ``counts`` holds the word count of each text."""

    def __init__(self, texts: pa.Array, separators: bytes):
        self._data, offsets = texts_to_bytes(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self._data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks. Words are read in 8-byte chunks."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))
        lengths = self._ends - self._starts
        hashes = mix64(
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        if len(long_word_idx := np.flatnonzero(lengths > 8)):
            n_extra_chunks = (lengths[long_word_idx] - 1) // 8
            word_idx, chunk_idx = expand_run_lengths(n_extra_chunks)
            word_idx = long_word_idx[word_idx]
            chunk_offsets = 8 * chunk_idx + 8
            chunks = (
                uint64_view[self._starts[word_idx] + chunk_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
            )
            hashes[long_word_idx] += np.add.reduceat(
                mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN),
                counts_to_offsets(n_extra_chunks)[:-1],
            )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids. Within this instance, only equal words share an id."""
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        words = bytes_to_binary_array(self._data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy() + 1
