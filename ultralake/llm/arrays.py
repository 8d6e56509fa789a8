"""NumPy helpers for ragged arrays, stored as flat values plus segment boundary offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_CHUNK_SIZE = 1 << 17


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed, collision-free 64-bit hash of each integer (one SplitMix64 step)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_segments(
    offsets: np.ndarray, segment_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value indices of the selected segments and their offsets within the selection."""
    starts = offsets[segment_indices]
    lengths = offsets[segment_indices + 1] - starts
    return concat_ranges(starts, lengths), lengths_to_offsets(lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. It must not contain nulls."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offset_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class IncrementalEncoder:
    """Dictionary encoder for 64-bit integers. `values` holds the dictionary in first-seen order.

    Unlike Arrow's dictionary encoding, it keeps state across calls and uses little memory.
    """

    def __init__(self, unique_values: np.ndarray):
        self.values = unique_values[:0]
        self._slots = np.full(2, -1, np.int32)
        self._append(unique_values)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Look up the code for each value, returning -1 for unseen values."""
        return _map_in_chunks(self._find, values)

    def number(self, values: np.ndarray) -> np.ndarray:
        """Encode each value, assigning the next available codes to unseen values."""
        return _map_in_chunks(self._number, values)

    def _number(self, values: np.ndarray) -> np.ndarray:
        codes = self._find(values)
        unseen = np.flatnonzero(codes < 0)
        encoded = pa.array(values[unseen]).dictionary_encode()
        codes[unseen] = len(self.values) + encoded.indices.to_numpy()
        self._append(encoded.dictionary.to_numpy())
        return codes

    def _find(self, values: np.ndarray) -> np.ndarray:
        slots = self._first_slots(values)
        codes = self._slots.take(slots)
        if not len(self.values):
            return codes
        collisions = np.flatnonzero((self.values.take(codes) != values) & (codes >= 0))
        while len(collisions):
            slots[collisions] += 1
            codes[collisions] = probed_codes = self._slots.take(
                slots[collisions], mode="wrap"
            )
            collisions = collisions[
                (self.values.take(probed_codes) != values[collisions])
                & (probed_codes >= 0)
            ]
        return codes

    def _append(self, unique_values: np.ndarray) -> None:
        codes = len(self.values) + np.arange(len(unique_values))
        self.values = np.append(self.values, unique_values)
        if 3 * len(self.values) > len(self._slots):
            self._slots = np.full(4 << len(self.values).bit_length(), -1, np.int32)
            codes = np.arange(len(self.values))
        slots = self._first_slots(self.values[codes])
        while len(codes):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = codes[is_free]
            collisions = self._slots[slots] != codes
            codes = codes[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)

    def _first_slots(self, values: np.ndarray) -> np.ndarray:
        hashes = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes >>= np.uint64(65 - len(self._slots).bit_length())
        return hashes.view(np.int64)


def _map_in_chunks(
    encode: Callable[[np.ndarray], np.ndarray], values: np.ndarray
) -> np.ndarray:
    flat = values.ravel()
    codes = np.empty(values.size, np.int32)
    for start in range(0, len(flat), _CHUNK_SIZE):
        codes[start : start + _CHUNK_SIZE] = encode(flat[start : start + _CHUNK_SIZE])
    return codes.reshape(values.shape)


def release_unused() -> None:
    """Return freed memory to the OS. Arrow and NumPy each retain theirs, so peaks would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
