"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use roughly 20x the input size.
SLICE_BYTES = 2 << 20


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of roughly `max_bytes`, preserving order and never splitting an individual text."""
    for texts in batches:
        for start, stop in iter_slice_bounds(texts, max_bytes):
            yield texts[start:stop]


def iter_slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over the [start, stop) row bounds of slices of roughly `max_bytes`."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    start_rows = np.flatnonzero(is_run_start(byte_offsets // max_bytes)).tolist()
    return zip(start_rows, [*start_rows[1:], len(texts)])


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous bytes and zero-based offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def is_in_duplicate_run(is_first: np.ndarray) -> np.ndarray:
    """Return a mask marking elements in runs of two or more, given a mask of run starts."""
    is_duplicate = ~is_first
    is_duplicate[:-1] |= ~is_first[1:]
    return is_duplicate


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
