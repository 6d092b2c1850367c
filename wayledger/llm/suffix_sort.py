"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. A sample of the suffixes
is ranked first. The requested suffixes are then sorted one bucket at a time by their first PERIOD bytes,
with ties broken by sample rank. Comparisons therefore read at most PERIOD bytes regardless of repeat length,
and the sort's working arrays are only as large as one bucket.
"""

from collections.abc import Iterator

import numpy as np

from wayledger.llm.arrays import is_in_duplicate_run, is_run_start

_PERIOD_BITS = 7
PERIOD = 1 << _PERIOD_BITS
# A difference cover: every remainder modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 3, 7, 17, 40, 55, 64, 75, 85, 104, 109, 117)
BUCKET_SUFFIXES = 1 << 15

# A common prefix this long usually indicates a repeated substring, where a few more bytes would not break the tie.
_SHORT_TIE_BYTES = 12
_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_IS_SAMPLED_AT_OFFSET = np.array(
    [np.roll(_IS_SAMPLED, -remainder) for remainder in range(PERIOD)]
)
# Entry [i, j] is the smallest offset that shifts both remainders i and j into the cover.
_COMMON_SAMPLE_OFFSET = (
    (_IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET)
    .argmax(axis=2)
    .astype(np.uint8)
)


class SuffixSorter:
    """Sorts the suffixes of a single byte string smaller than 256 MB."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        if len(text) >= 1 << 28:
            raise ValueError(f"Cannot sort the suffixes of {len(text)} bytes at once")
        self._length = len(text)
        self._bucket_suffixes = bucket_suffixes
        self._text = np.concatenate(
            (text, np.zeros(PERIOD + 16 - len(text) % 8, np.uint8))
        )
        self._words = self._text.view(">u8").astype(np.uint64)
        self._ranks = np.empty(
            (self._length // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_sample()

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for `starts` in buckets. Suffixes with the same first two bytes share a bucket."""
        rng = np.random.default_rng(0)
        for bucket in self._buckets(starts):
            order = self._sort_by_prefix(bucket)
            while len(order.tied):
                suffixes = order.tied_suffixes
                pivots = order.pivots(rng)
                offsets = _COMMON_SAMPLE_OFFSET[
                    suffixes & (PERIOD - 1), pivots & (PERIOD - 1)
                ]
                order.split(
                    np.sign(
                        self._rank(suffixes + offsets) - self._rank(pivots + offsets)
                    )
                    + 1,
                    key_bits=2,
                )
            yield order.suffixes

    def repeats_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes whose first `length` bytes match those of the previous suffix."""
        # Adjacent sorted suffixes are most likely to differ at the last byte of the prefix, so check it first.
        candidates = np.flatnonzero(
            ~is_run_start(self._text[length - 1 :].take(suffixes))
        )
        prefixes = self._prefixes(length)
        matches_previous = np.zeros(len(suffixes), bool)
        matches_previous[candidates] = (
            prefixes[suffixes.take(candidates)]
            == prefixes[suffixes.take(candidates - 1)]
        )
        return matches_previous

    def _prefixes(self, length: int) -> np.ndarray:
        """Return a sliding-window view with the `length` bytes at each position as a single value."""
        return np.ndarray(
            len(self._text) - length + 1, f"V{length}", self._text, strides=1
        )

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a big-endian uint64 sort key at each position. Two aligned reads are faster than one unaligned read."""
        word_indices = positions >> 3
        bit_offsets = ((positions & 7) << 3).view(np.uint64)
        return self._words.take(word_indices) << bit_offsets | self._words[1:].take(
            word_indices
        ) >> (64 - bit_offsets)

    def _buckets(self, starts: np.ndarray) -> list[np.ndarray]:
        """Range-partition suffixes by their first two bytes into ascending buckets of roughly equal size."""
        prefixes = self._text.take(starts).astype(np.uint16) << 8 | self._text[1:].take(
            starts
        )
        counts = np.bincount(prefixes, minlength=1 << 16)
        is_bucket_start = is_run_start(
            (np.cumsum(counts) - counts) // self._bucket_suffixes
        )
        prefix_to_bucket = (np.cumsum(is_bucket_start) - 1).astype(np.uint16)
        ends = np.cumsum(np.add.reduceat(counts, np.flatnonzero(is_bucket_start)))
        return np.split(
            starts.take(np.argsort(prefix_to_bucket.take(prefixes), kind="stable")),
            ends[:-1],
        )

    def _sort_by_prefix(self, bucket: np.ndarray) -> "_PartialOrder":
        """Sort until the only remaining ties are between suffixes that share their first PERIOD bytes.

        Ties on short prefixes are broken a few bytes at a time using integer keys. The remaining suffixes are
        compared in a single pass once there are few enough to copy PERIOD bytes of each.
        """
        order = _PartialOrder(bucket.astype(np.intp), np.arange(len(bucket)) == 0)
        depth = 0
        while len(order.tied) and depth < PERIOD:
            if depth >= _SHORT_TIE_BYTES and len(order.tied) <= self._bucket_suffixes:
                order.sort_ties(self._prefixes(PERIOD)[order.tied_suffixes])
                break
            key_bytes = order.spare_bits // 8
            order.split(
                self._eight_bytes(order.tied_suffixes + depth) >> (64 - 8 * key_bytes),
                8 * key_bytes,
            )
            depth += key_bytes
        return order

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling, using the fact that the sample repeats every PERIOD bytes."""
        sample = (
            np.arange(0, self._length, PERIOD, dtype=np.int32)[:, None]
            + np.int32(DIFFERENCE_COVER)
        ).ravel()
        tied_suffixes, num_ranked = [], 0
        for bucket in self._buckets(sample[sample < self._length]):
            order = self._sort_by_prefix(bucket)
            self._ranks[_sample_index(order.suffixes)] = num_ranked + _run_starts(
                order.is_first
            )
            num_ranked += len(bucket)
            tied_suffixes.append(order.tied_suffixes)

        tied = np.concatenate(tied_suffixes)
        depth = PERIOD
        while len(tied):
            ranks = self._rank(tied)
            order = _PartialOrder(tied, is_run_start(ranks))
            run_starts = _run_starts(order.is_first)
            order.split(
                self._rank(tied + depth) + depth,
                key_bits=(self._length + depth).bit_length(),
            )
            self._ranks[_sample_index(order.suffixes)] = (
                ranks + _run_starts(order.is_first) - run_starts
            )
            tied, depth = order.tied_suffixes, 2 * depth

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled positions. Ranks past the end are negative, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions >> _PERIOD_BITS
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX.take(
        positions - periods * PERIOD
    )


def _run_starts(is_first: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each element."""
    return np.maximum.accumulate(np.arange(len(is_first)) * is_first)


class _PartialOrder:
    """Suffixes that are sorted except for runs of ties. `tied` holds the indices of the suffixes in those runs."""

    def __init__(self, suffixes: np.ndarray, is_first: np.ndarray):
        self.suffixes = suffixes
        self.is_first = is_first
        self.tied = np.arange(len(suffixes))
        self._keep_ties(suffixes, is_first)

    def pivots(self, rng: np.random.Generator) -> np.ndarray:
        """Choose one random pivot per run and return the pivot for each tied suffix."""
        run_sizes = np.bincount(self._runs)
        pivot_indices = (
            np.cumsum(run_sizes)
            - 1
            - (rng.random(len(run_sizes)) * run_sizes).astype(np.intp)
        )
        return self.tied_suffixes[pivot_indices][self._runs]

    def split(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort each run by `keys`, which holds one non-negative tiebreaker per tied suffix."""
        keys = self._runs.view(np.uint64) << key_bits | keys.astype(
            np.uint64, copy=False
        )
        if key_bits > self.spare_bits:
            self.sort_ties(keys)
            return
        # Packing the index into each key and sorting directly is about three times faster than argsort.
        keys <<= self._place_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        self._rearrange(
            (keys & (1 << self._place_bits) - 1).view(np.int64),
            keys >> self._place_bits,
        )

    def sort_ties(self, keys: np.ndarray) -> None:
        """Sort all tied suffixes by `keys`, which must preserve the boundaries and order of existing runs."""
        sort_order = np.argsort(keys, kind="stable")
        self._rearrange(sort_order, keys.take(sort_order))

    def _rearrange(self, sort_order: np.ndarray, sorted_keys: np.ndarray) -> None:
        is_first = np.ones(len(sort_order), bool)
        is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
        self.suffixes[self.tied] = sorted_suffixes = self.tied_suffixes.take(sort_order)
        self.is_first[self.tied] = is_first
        self._keep_ties(sorted_suffixes, is_first)

    def _keep_ties(self, suffixes: np.ndarray, is_first: np.ndarray) -> None:
        tied_indices = np.flatnonzero(is_in_duplicate_run(is_first))
        self.tied, self.tied_suffixes = self.tied.take(tied_indices), suffixes.take(
            tied_indices
        )
        self._runs = np.cumsum(is_first.take(tied_indices).astype(np.int64)) - 1
        self._place_bits = len(tied_indices).bit_length()
        self.spare_bits = (
            64
            - self._place_bits
            - int(self._runs[-1] if len(tied_indices) else 0).bit_length()
        )
