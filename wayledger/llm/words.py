"""Dictionary-encoded words for a slice of texts, so that each distinct word is processed only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayledger.llm.arrays import lengths_to_offsets, mix64


class Words:
    """Texts tokenized on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

    `ids` holds every word of every text as an index into `vocabulary`. Text `i` has `counts[i]` words
    starting at `offsets[i]`, and `owners` maps each word to its text index. Texts must not be null.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = lengths_to_offsets(is_word)[
            token_lists.offsets.to_numpy()
        ]
        self.counts: np.ndarray = np.diff(self.offsets)
        self.owners: np.ndarray = np.repeat(np.arange(len(texts)), self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text. Each sum is independent of the other texts."""
        totals = np.bincount(self.owners, word_values, len(self.counts))
        return totals.astype(np.float64 if word_values.dtype.kind == "f" else np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that fall within a single text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of the window of `width` uint64 values at each start position."""
    hashes = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + values[starts + offset])
    return hashes
