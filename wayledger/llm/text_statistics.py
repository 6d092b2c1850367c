"""Exact per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayledger.llm.arrays import is_in_duplicate_run, mix64, is_run_start
from wayledger.llm.words import Words, window_hashes

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words within a five-word window that occurs twice or more",
    "n_punctuation": "ASCII punctuation marks, symbols included",
    "n_upper_words": "words of two or more characters without a lower-case letter but with a capital",
    "n_bare_words": "words without a letter or digit",
    "n_echo_words": "words that equal the word before them",
}

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_DUPLICATE_NGRAM_SIZE = 5


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the metrics in STATISTICS for each text. `texts` must not contain nulls."""
    words = Words(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lengths = pc.utf8_length(words.vocabulary)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_by_text(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    def count_characters(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, characters)) for text in encoded]
        )

    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(lengths),
        "n_symbols": count_characters(_SYMBOLS),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": words.sum_by_text(_duplicate_ngram_mask(words)),
        "n_punctuation": count_characters(_PUNCTUATION),
        "n_upper_words": sum_over_words(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 1))
        ),
        "n_bare_words": sum_over_words(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]"))
        ),
        "n_echo_words": words.sum_by_text(
            ~is_run_start(words.ids) & ~is_run_start(words.owners)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _duplicate_ngram_mask(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then compared exactly."""
    starts = words.window_starts(_DUPLICATE_NGRAM_SIZE)
    text_word_keys = mix64((words.owners << 32 | words.ids).view(np.uint64))
    hashes = window_hashes(text_word_keys, starts, _DUPLICATE_NGRAM_SIZE)
    sort_order = np.argsort(hashes)
    candidate_starts = starts[
        sort_order[is_in_duplicate_run(is_run_start(hashes[sort_order]))]
    ]

    word_indices = candidate_starts[:, None] + np.arange(_DUPLICATE_NGRAM_SIZE)
    ngrams = text_word_keys[word_indices].view(f"V{8 * _DUPLICATE_NGRAM_SIZE}").ravel()
    _, ngram_ids, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[word_indices[counts[ngram_ids] > 1]] = True
    return is_covered
