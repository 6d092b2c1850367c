"""Lexicon-based toxicity scoring, with each hit weighted by whether its context suggests abuse or quotation."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, lit, log1p

from wayledger.llm.arrays import bytes_and_offsets, lengths_to_offsets, iter_text_slices
from wayledger.llm.lexicon import Lexicon
from wayledger.llm.rows import valid_utf8_text, with_struct_fields
from wayledger.llm.words import Words

CONTEXT_WORDS = 8
# Abuse is scored on the peak sliding window, so long texts neither dilute dense abuse nor accumulate isolated hits.
WINDOW_WORDS = 200
# Intercept and weights for `feature_columns`, chosen so that a single plain insult scores about 0.5.
DEFAULT_COEFFICIENTS = (-3.5, 5.0, 0.25)

# Context cues for reported speech, negation and second-person address.
_REPORTING_WORDS = (
    "called",
    "calling",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
_NEGATION_WORDS = ("aren't", "isn't", "never", "not", "wasn't")
_SECOND_PERSON_WORDS = ("u", "ur", "you", "you're", "your", "yourself")
# Multipliers applied to a hit's abuse weight when its context contains the corresponding cue.
_IF_IN_QUOTES = 0.25
_IF_REPORTED = 0.5
_IF_DENIED = 0.4
_IF_ADDRESSED = 1.5

_QUOTE_MARKS = "\"'`«»‘’‚“”„"
_SEPARATORS_TO_SPACES = bytes(
    32 if chr(byte) in "(),-./:;?[\\]_{|}" else byte for byte in range(256)
)
_FEATURE_SCHEMA = (
    "n_hits long, n_misspelled long, abuse double, peak_abuse double, quotation double"
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` from 0 to 1 and its features, computed from the full text only.

        `n_hits` counts the words that match a term and `n_misspelled` counts the fuzzy matches. Hit weights are
        split into `abuse` and `quotation`; `peak_abuse` is the maximum over any window of WINDOW_WORDS words.
        Null and empty texts score like any other text with no hits. Rows are scored independently without a
        shuffle, so duplicate rows and null ids are scored normally and empty input gives empty output. Other
        columns are preserved unless they share a name with an output column.
        """
        lexicon = self.lexicon

        @arrow_udf(_FEATURE_SCHEMA)
        def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _extract_features(texts, lexicon) for texts in iter_text_slices(batches)
            )

        # Mark the UDF nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
        features = with_struct_fields(
            docs, features_udf.asNondeterministic()(valid_utf8_text())
        )
        log_odds = sum(
            coef * feature
            for coef, feature in zip(self.coefficients, feature_columns(), strict=True)
        )
        return features.withColumn("score", 1 / (1 + exp(-log_odds)))


def feature_columns() -> list[Column]:
    return [lit(1.0), log1p("peak_abuse"), log1p("quotation")]


def normalize_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, their distinct forms (lowercased, outer punctuation stripped) and each word's form id."""
    data, offsets = bytes_and_offsets(texts)
    translated = pa.py_buffer(data.tobytes().translate(_SEPARATORS_TO_SPACES))
    words = Words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), translated)
    )
    trimmed = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation + _QUOTE_MARKS + "¡¿–—…"
    )
    forms = trimmed.cast(pa.string()).dictionary_encode()
    return words, forms.dictionary, forms.indices.to_numpy()[words.ids]


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    words, forms, form_ids = normalize_words(texts)
    form_weights, form_edits = lexicon.match(forms)
    hits = np.flatnonzero((form_weights > 0)[form_ids])
    text_ids = words.owners[hits]
    weights = form_weights[form_ids[hits]]
    asserted_fraction, targeting_factor = _compute_context_weights(
        words, forms, form_ids, hits
    )

    # Use integer thousandths so that rounding in the cumulative sum cannot make a text depend on preceding texts.
    abuse = np.rint(1000 * weights * asserted_fraction * targeting_factor).astype(
        np.int64
    )
    window_starts = np.searchsorted(
        hits, np.maximum(hits - WINDOW_WORDS + 1, words.offsets[text_ids])
    )
    prefix_sums = lengths_to_offsets(abuse)
    peaks = np.zeros(len(texts), np.int64)
    np.maximum.at(peaks, text_ids, prefix_sums[1:] - prefix_sums[window_starts])

    features = {
        "n_hits": np.bincount(text_ids, minlength=len(texts)),
        "n_misspelled": np.bincount(
            text_ids[form_edits[form_ids[hits]] > 0], minlength=len(texts)
        ),
        "abuse": np.bincount(text_ids, abuse, len(texts)) / 1000,
        "peak_abuse": peaks / 1000,
        "quotation": np.bincount(
            text_ids, weights * (1 - asserted_fraction), len(texts)
        ).astype(np.float64),
    }
    return pa.StructArray.from_arrays(features.values(), features)


def _compute_context_weights(
    words: Words, forms: pa.Array, form_ids: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of each hit that is asserted rather than quoted, and its second-person multiplier."""
    distances = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    text_ids = words.owners[hits, None]
    positions = hits[:, None] + distances
    windows = np.clip(
        positions, words.offsets[text_ids], words.offsets[text_ids + 1] - 1
    )

    def get_context_mask(flags: pa.Array, ids: np.ndarray) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)[ids[windows]] & (
            windows == positions
        )

    def has_cue(cues: tuple[str, ...], min_offset: int, max_offset: int) -> np.ndarray:
        is_cue = get_context_mask(pc.is_in(forms, pa.array(cues)), form_ids)
        return is_cue[:, (min_offset <= distances) & (distances <= max_offset)].any(
            axis=1
        )

    def min_distance(is_quote: np.ndarray, side_mask: np.ndarray) -> np.ndarray:
        return np.where(is_quote & side_mask, np.abs(distances), np.inf).min(axis=1)

    open_quotes = get_context_mask(
        pc.match_substring_regex(words.vocabulary, f"^[{_QUOTE_MARKS}]."), words.ids
    )
    close_quotes = get_context_mask(
        pc.match_substring_regex(words.vocabulary, f"[{_QUOTE_MARKS}]!*$"), words.ids
    )
    is_opened = min_distance(open_quotes, distances <= 0) < min_distance(
        close_quotes, distances < 0
    )
    is_closed = min_distance(close_quotes, distances >= 0) < min_distance(
        open_quotes, distances > 0
    )
    asserted = (
        np.where(is_opened & is_closed, _IF_IN_QUOTES, 1)
        * np.where(has_cue(_REPORTING_WORDS, -CONTEXT_WORDS, 3), _IF_REPORTED, 1)
        * np.where(has_cue(_NEGATION_WORDS, -3, -1), _IF_DENIED, 1)
    )
    return asserted, np.where(
        (asserted == 1) & has_cue(_SECOND_PERSON_WORDS, -4, 2), _IF_ADDRESSED, 1
    )
