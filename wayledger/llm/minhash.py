"""Shingle sets and their one-permutation MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayledger.llm.arrays import mix64, is_run_start
from wayledger.llm.words import Words, window_hashes


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `shingle_size`-word shingles, after ASCII lowercasing.

    A text with fewer words produces a single shingle containing all of them. A text with no words has no shingles.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    starts = words.window_starts(shingle_size)
    shingles = window_hashes(hashes, starts, shingle_size)
    bounds = np.searchsorted(starts, words.offsets)
    for row, count in enumerate(words.counts):
        if 0 < count < shingle_size:
            yield window_hashes(hashes, words.offsets[row : row + 1], count)
        else:
            sorted_shingles = np.sort(shingles[bounds[row] : bounds[row + 1]])
            yield sorted_shingles[is_run_start(sorted_shingles)]


class OnePermutationHasher:
    """Computes MinHash signatures of `bands * rows` values from a single hash per shingle.

    The hash range is split into one bin per value, and each bin keeps its minimum shingle hash
    (Li, Owen and Zhang, "One permutation hashing", 2012). An empty bin probes the others in its own random
    order, which is fixed across sets, and copies the first non-empty bin (Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017). Two sets then match on each value with a
    probability equal to their Jaccard similarity.
    """

    def __init__(self, bands: int, rows: int):
        self._rows = rows
        self._bins = bands * rows
        sort_keys = mix64(np.arange(1, self._bins**2 + 1, dtype=np.uint64)).reshape(
            self._bins, -1
        )
        np.fill_diagonal(sort_keys, 0)
        self._probes = np.argsort(sort_keys, axis=1)
        # Entry [source, bin] is the attempt at which `bin` probes `source`, so a single min() replaces a probe loop.
        self._attempts = np.argsort(self._probes, axis=1).T.astype(np.int16, order="C")

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty shingle set sorted in ascending order."""
        bins = ((shingles >> 32) * np.uint64(self._bins) >> 32).astype(np.intp)
        is_bin_min = is_run_start(bins)
        filled_bins = bins[is_bin_min]
        min_hashes = np.zeros(self._bins, np.uint64)
        min_hashes[filled_bins] = shingles[is_bin_min]
        return min_hashes[
            self._probes[np.arange(self._bins), self._attempts[filled_bins].min(axis=0)]
        ]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket IDs, one row per set and one column per band. Rows for empty sets are meaningless."""
        signatures = np.zeros((len(shingle_sets), self._bins), np.uint64)
        for row, shingles in enumerate(shingle_sets):
            if len(shingles):
                signatures[row] = self.signature(shingles)
        # Salt with the position so that equal values in different bands do not collide.
        salted = (signatures + np.arange(self._bins, dtype=np.uint64)).ravel()
        hashes = window_hashes(
            salted, np.arange(0, len(salted), self._rows), self._rows
        )
        return hashes.view(np.int64).reshape(
            len(shingle_sets), self._bins // self._rows
        )
