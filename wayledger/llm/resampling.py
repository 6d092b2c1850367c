"""Quality-based data selection with importance resampling (DSIR).

Based on Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling", 2023.
Fits generative models over hashed unigrams and bigrams to the target and raw corpora. A document's weight is
its likelihood ratio under the two models, and Gumbel top-k performs weighted sampling without replacement.
"""

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    log,
    shiftrightunsigned,
    width_bucket,
    xxhash64,
)

from wayledger.llm.arrays import bytes_and_offsets, iter_text_slices
from wayledger.llm.rows import valid_utf8_text, text_or_empty, with_struct_fields
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.llm.words import Words, window_hashes

NUM_FEATURES = 1 << 16
# Average pseudocount per feature, distributed like the raw corpus, so unseen target features get nonzero probability.
SMOOTHING = 1.0

_HISTOGRAM_BINS = 4096
_IS_PUNCTUATION = np.array(
    [32 < byte < 127 and not chr(byte).isalnum() for byte in range(256)]
)


def fit_log_ratios(
    raw_df: DataFrame, target_df: DataFrame, num_features: int = NUM_FEATURES
) -> np.ndarray:
    """Compute log(target probability / raw probability) per feature, using all texts in both DataFrames.

    If there is no target text, all log ratios are 0 and resampling is uniform.
    """
    raw_counts = _count_features(raw_df, num_features) + 1
    target_counts = _count_features(target_df, num_features)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed = target_counts + SMOOTHING * num_features * raw_probs
    return (
        np.log(smoothed / smoothed.sum() / raw_probs)
        if target_counts.any()
        else np.zeros(num_features)
    )


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add `n_ngrams` and `log_weight`, the log importance weight of the whole text.

    Null and empty texts get 0, and empty input gives empty output. Existing columns are preserved unless
    they share a name with an output column.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("n_ngrams long, log_weight double")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            text_indices, feature_ids = _hash_ngrams(texts, len(broadcast_ratios.value))
            log_weights = np.bincount(
                text_indices, broadcast_ratios.value[feature_ids], len(texts)
            ).astype(np.float64)
            counts = np.bincount(text_indices, minlength=len(texts))
            yield pa.StructArray.from_arrays(
                [counts, log_weights], ["n_ngrams", "log_weight"]
            )

    return with_struct_fields(docs, compute_weights(valid_utf8_text()))


def add_gumbel_keys(weighted_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`: the log weight plus deterministic Gumbel noise derived from a hash of the id and text."""
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    return weighted_df.withColumn(
        "gumbel_key", col("log_weight") - log(-log((random_bits + 0.5) / 2**52))
    )


def mark_top_k(keyed_df: DataFrame, k: int) -> DataFrame:
    """Add `kept`, true for the `k` largest Gumbel keys, or for all rows if there are fewer than `k`.

    Duplicate rows share a key, so more than `k` rows may be kept if the k-th has duplicates. No global sort
    is needed, and `k` may be as large as the row count. `keyed_df` is read twice.
    """
    threshold = _find_kth_largest(
        materialize_and_clean_shuffles(
            keyed_df.select(col("gumbel_key").alias("value")), "gumbel-keys"
        ),
        k,
    )
    return keyed_df.withColumn("kept", col("gumbel_key") >= threshold)


def _find_kth_largest(values_df: DataFrame, k: int) -> float:
    """Find the k-th largest value by repeatedly narrowing the range of a fixed-size histogram."""
    count, low, high = values_df.agg(
        F.count("value"), F.min("value"), F.max("value")
    ).first()
    if not 0 < k < count:
        return -inf if k > 0 else inf
    while low < high:
        bin_index = width_bucket("value", lit(low), lit(high), _HISTOGRAM_BINS)
        bins = values_df.filter(col("value").between(low, high)).groupBy(bin_index)
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min("value"), F.max("value")).collect()
        )[::-1]:
            if k <= count:
                break
            k -= count
    return low


def _count_features(docs: DataFrame, num_features: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features, np.int64)
        for texts in iter_text_slices(batch[0] for batch in batches):
            counts += np.bincount(
                _hash_ngrams(texts, num_features)[1], minlength=num_features
            )
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"feature": feature_ids, "count": counts[feature_ids]})

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "feature long, count long"
    )
    totals = partial_counts.groupBy("feature").sum("count").toArrow()
    counts = np.zeros(num_features)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _hash_ngrams(texts: pa.Array, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature id of every lowercased unigram and bigram."""
    tokens = Words(_pad_punctuation(pc.utf8_lower(texts)))
    unigram_hashes = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        (unigram_hashes, window_hashes(unigram_hashes, bigram_starts, 2))
    )
    return np.concatenate((tokens.owners, tokens.owners[bigram_starts])), (
        hashes % np.uint64(num_features)
    ).view(np.int64)


def _pad_punctuation(texts: pa.Array) -> pa.Array:
    """Pad each ASCII punctuation mark with spaces so that it becomes a separate token."""
    data, offsets = bytes_and_offsets(texts)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    padded_data = np.insert(
        data, np.stack((punct_positions, punct_positions + 1), axis=1).ravel(), ord(" ")
    )
    padded_offsets = offsets + 2 * np.searchsorted(punct_positions, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(padded_offsets), pa.py_buffer(padded_data)
    )
