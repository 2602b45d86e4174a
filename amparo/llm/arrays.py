"""Vectorised text processing utilities for byte buffers, ragged arrays, words and hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def read_longs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read ``min(length, 8)`` bytes from each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining shorter, overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


class Words(NamedTuple):
    """Word boundaries for a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = unpack_bytes(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        sums = mix64(read_longs(self.data, self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_idx = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, num_extra)
        offsets = 8 * concat_ranges(np.ones_like(num_extra), num_extra)
        chunks = read_longs(
            self.data, self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            sums, word_idx, mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(sums)
