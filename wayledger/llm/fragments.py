"""Split texts into overlapping fragments, keyed so that suffixes with a common prefix go to the same partition.

A window is the first `length` bytes of a suffix. Its key is its minimizer: the minimum hash over its anchors
(shorter fixed-length substrings). Identical windows always have the same key. Adjacent windows usually share
a key too, so each run of them is shuffled as a single fragment instead of one record per window.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wayledger.llm.arrays import (
    bytes_and_offsets,
    is_in_duplicate_run,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

# Windows with a hot key are rekeyed using the next longer anchor, and finally the hash of the whole window.
ANCHOR_BYTES = (16, 32)
# A fragment's source location and assigned block. `variant` distinguishes different texts with the same id.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("block", "<i4"),
    ]
)

_STRETCH_BYTES = 10 << 20
_TILE_BYTES = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Fragments:
    texts: pa.LargeBinaryArray
    places: np.ndarray

    def take(self, rows: np.ndarray) -> "Fragments":
        return Fragments(self.texts.take(rows), self.places.take(rows))

    def earliest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of distinct rows with the minimum `doc_id` for their text, and of rows with larger ids."""
        candidates = self._with_equal_ends()
        text_ids = self.texts.take(candidates).dictionary_encode().indices.to_numpy()
        locations = self.places[candidates]
        min_doc_ids = np.full(len(text_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, locations["doc_id"])
        has_min_id = locations["doc_id"] == min_doc_ids[text_ids]
        _, distinct_indices = np.unique(
            locations[has_min_id].view(f"V{LOCATION_DTYPE.itemsize}"), return_index=True
        )
        non_candidates = np.delete(np.arange(len(self.places)), candidates)
        return (
            np.concatenate((non_candidates, candidates[has_min_id][distinct_indices])),
            candidates[~has_min_id],
        )

    def compress(self, bounds: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Compress the texts and locations between consecutive `bounds`.

        Locations are byte-transposed for better compression, since most byte positions are constant.
        """
        data, offsets = bytes_and_offsets(self.texts)
        location_bytes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize)
        compressor = zstandard.ZstdCompressor(3)
        row_ranges = list(zip(bounds[:-1], bounds[1:]))
        texts = [
            compressor.compress(data[offsets[start] : offsets[stop]])
            for start, stop in row_ranges
        ]
        return texts, [
            compressor.compress(location_bytes[start:stop].T.copy())
            for start, stop in row_ranges
        ]

    @staticmethod
    def decompress(texts: bytes, places: bytes) -> "Fragments":
        location_bytes = np.frombuffer(zstandard.decompress(places), np.uint8).reshape(
            LOCATION_DTYPE.itemsize, -1
        )
        return Fragments.from_bytes(
            zstandard.decompress(texts),
            location_bytes.T.copy().view(LOCATION_DTYPE).ravel(),
        )

    @staticmethod
    def from_bytes(data: bytes | np.ndarray, places: np.ndarray) -> "Fragments":
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(places["length"])),
            pa.py_buffer(data),
        ]
        return Fragments(
            pa.Array.from_buffers(pa.large_binary(), len(places), buffers), places
        )

    @staticmethod
    def concatenate(parts: Sequence["Fragments"]) -> "Fragments":
        return Fragments(
            pa.concat_arrays([p.texts for p in parts]),
            np.concatenate([p.places for p in parts]),
        )

    def _with_equal_ends(self) -> np.ndarray:
        """Return the indices of candidate duplicates, matched on a fingerprint of their first and last eight bytes."""
        data, offsets = bytes_and_offsets(self.texts)
        words64 = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        fingerprints = (
            words64[offsets[:-1]] * _ODD_MULTIPLIER + words64[offsets[1:] - 8]
        )
        order = np.argsort(fingerprints)
        return order[is_in_duplicate_run(is_run_start(fingerprints[order]))]


def split_into_fragments(
    batches: Iterable[pa.RecordBatch], length: int, hot_keys: Sequence[np.ndarray]
) -> Iterator[tuple[Fragments, np.ndarray]]:
    """Yield fragments and their keys, covering every window of the (doc_id, variant, data) rows exactly once.

    `hot_keys` lists, for each anchor size, the keys whose windows must be rekeyed. Data is processed in byte
    chunks regardless of row boundaries, so one long text needs no more working memory than many short ones.
    """
    for batch in batches:
        data, offsets = bytes_and_offsets(batch["data"])
        num_windows = max(0, len(data) - length + 1)
        bounds = np.linspace(
            0, num_windows, -(-num_windows // _STRETCH_BYTES) + 1
        ).astype(np.int64)
        for chunk_start, chunk_stop in zip(bounds[:-1], bounds[1:]):
            chunk = data[chunk_start : chunk_stop + length - 1]
            starts, sizes, rows, keys = _find_runs(
                chunk, offsets - chunk_start, length, hot_keys
            )
            if len(starts):
                locations = np.zeros(len(starts), LOCATION_DTYPE)
                locations["doc_id"], locations["variant"] = (
                    batch[name].to_numpy()[rows] for name in ("doc_id", "variant")
                )
                locations["start"], locations["length"] = (
                    chunk_start + starts - offsets[rows],
                    sizes + length - 1,
                )
                yield Fragments.from_bytes(
                    _gather_slices(chunk, starts, locations["length"]), locations
                ), keys


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, hot_keys: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count, row index and key of each run of same-key windows within a text."""
    num_windows = len(data) - length + 1
    change_arrays = []
    key_arrays = []
    for tile_start in range(0, num_windows, _TILE_BYTES):
        keys = _compute_window_keys(
            data[tile_start : tile_start + _TILE_BYTES + length - 1], length, hot_keys
        )
        change_points = np.flatnonzero(is_run_start(keys))
        change_arrays.append(tile_start + change_points)
        key_arrays.append(keys[change_points])
    change_points = np.concatenate(change_arrays)
    keys = np.concatenate(key_arrays)

    bounds = np.concatenate(
        (
            change_points[is_run_start(keys)],
            offsets,
            offsets - length + 1,
            [num_windows],
        )
    )
    bounds = np.sort(bounds[(0 <= bounds) & (bounds <= num_windows)])
    rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    sizes = np.where(bounds[:-1] + length <= offsets[rows + 1], np.diff(bounds), 0)

    # Split runs of more than `length` windows, which only occur in repetitive text.
    num_splits = -(-sizes // length)
    run_ids = np.repeat(np.arange(len(sizes)), num_splits)
    split_offsets = concat_ranges(np.zeros_like(num_splits), num_splits) * length
    starts = bounds[run_ids] + split_offsets
    run_keys = keys[np.searchsorted(change_points, starts, side="right") - 1]
    return (
        starts,
        np.minimum(sizes[run_ids] - split_offsets, length),
        rows[run_ids],
        run_keys,
    )


def _compute_window_keys(
    data: np.ndarray, length: int, hot_keys: Sequence[np.ndarray]
) -> np.ndarray:
    initial_size, *fallback_sizes = (
        min(size, length) for size in (*ANCHOR_BYTES, length)
    )
    keys = _compute_minimizers(data, length, initial_size)
    for anchor_size, level_hot_keys in zip(fallback_sizes, hot_keys):
        starts = np.flatnonzero(is_run_start(keys))
        is_hot = (
            level_hot_keys.take(
                np.searchsorted(level_hot_keys, keys[starts]), mode="clip"
            )
            == keys[starts]
        )
        if is_hot.any():
            needs_rekey = np.repeat(is_hot, np.diff(starts, append=len(keys)))
            keys = np.where(
                needs_rekey, _compute_minimizers(data, length, anchor_size), keys
            )
    return keys


def _compute_minimizers(data: np.ndarray, length: int, anchor_size: int) -> np.ndarray:
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - anchor_size + 1, np.uint64)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes ^= (hashes >> 32) ^ words64[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    num_covered = 1
    num_anchors = length - anchor_size + 1
    while num_covered < num_anchors:
        step = min(num_covered, num_anchors - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    max_length = int(lengths.max())
    padded = sliding_window_view(
        np.concatenate((data, np.zeros(max_length, np.uint8))), max_length
    )
    return padded[starts][np.arange(max_length, dtype=lengths.dtype) < lengths[:, None]]
