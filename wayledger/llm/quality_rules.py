"""Quality filtering: two fixed rules, then an isolation forest over text statistics with a calibrated threshold."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, struct

from wayledger.llm.arrays import iter_text_slices
from wayledger.llm.corpus import get_unanimous_labels, sample_by_id
from wayledger.llm.isolation_forest import IsolationForest
from wayledger.llm.rows import valid_utf8_text, with_struct_fields
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.llm.text_statistics import STATISTICS, text_statistics
from wayledger.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 16_384

_METRIC_COLUMNS = (*STATISTICS, "base_failed")
# Model features, as (numerator, denominator). Raw length is excluded so that long documents are not penalized.
_RATIO_COLUMN_PAIRS = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_bare_words", "n_words"),
    ("n_echo_words", "n_words"),
)
# Ratios that differ by less than this are effectively equal.
_RESOLUTION = 0.05
_THRESHOLD_STEPS = 1000


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `text_statistics.STATISTICS` counts and `base_failed`, which flags too few words or too many repeats.

    Null text is treated as empty, so all its counts are 0 and it fails. Rows are processed independently, regardless
    of length or duplicates. Empty input gives empty output. Other columns are preserved unless they share a name
    with an output column.
    """
    return with_struct_fields(docs, _compute_metrics())


@dataclass(frozen=True)
class QualityFilter:
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls, metrics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityFilter":
        """Fit the filter on rows of `metrics` that pass the fixed rules and have a `quality` of 0 or 1 in `labels`.

        The forest is trained on a hash-based sample of at most `max_examples` high-quality rows. Low-quality rows are
        excluded because they form clusters that would look like inliers. The threshold minimizes misclassifications
        over all labelled rows. If either class is missing, the threshold rejects nothing.
        """
        passing = metrics.filter(~col("base_failed"))
        passing = passing.select(
            col("doc_id").cast("long"), struct(*_METRIC_COLUMNS).alias("measures")
        )
        labelled = materialize_and_clean_shuffles(
            lookup_join(
                passing, get_unanimous_labels(labels, "quality"), ["doc_id"], "inner"
            ),
            "labelled-counts",
        )
        sample = sample_by_id(labelled.filter("label = 1"), max_examples)
        forest = IsolationForest(
            _compute_ratios(sample.select("measures").toArrow()[0].combine_chunks()),
            _RESOLUTION,
        )

        score = _predict_verdicts(forest, 1.0, col("measures"))["anomaly_score"]
        step = ceil(score * _THRESHOLD_STEPS).alias("step")
        histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
        for label, step_index, count in (
            labelled.select("label", step).groupBy("label", "step").count().collect()
        ):
            histogram[label, step_index] = count
        return cls(forest, _find_best_threshold_step(*histogram) / _THRESHOLD_STEPS)

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `kept`. A score equal to the threshold passes; equal texts get the same result."""
        return with_struct_fields(
            metrics,
            _predict_verdicts(self.forest, self.threshold, struct(*_METRIC_COLUMNS)),
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return passing rows unchanged. Metrics are computed within each partition, so no text is shuffled."""
        return docs.filter(
            _predict_verdicts(self.forest, self.threshold, _compute_metrics())["kept"]
        )


def _compute_metrics() -> Column:
    @arrow_udf(
        ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean"
    )
    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts in map(text_statistics, iter_text_slices(batches)):
            n_words = counts["n_words"]
            n_repeat_words = counts["n_repeat_words"]
            counts["base_failed"] = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
            )
            yield pa.StructArray.from_arrays(
                [counts[name] for name in _METRIC_COLUMNS], _METRIC_COLUMNS
            )

    # Mark the UDF nondeterministic so that Spark does not inline it into a downstream filter and evaluate it twice.
    return compute_batch_metrics.asNondeterministic()(valid_utf8_text())


def _predict_verdicts(
    forest: IsolationForest, threshold: float, metrics: Column
) -> Column:
    # Use an iterator UDF, as `_compute_metrics` does, so that Spark can chain both in one Python worker.
    @arrow_udf("anomaly_score double, kept boolean")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = forest.scores(_compute_ratios(batch))
            passes_filter = ~batch.field("base_failed").to_numpy(
                zero_copy_only=False
            ) & (scores <= threshold)
            yield pa.StructArray.from_arrays(
                [scores, passes_filter], ["anomaly_score", "kept"]
            )

    return predict_batches(metrics)


def _compute_ratios(metrics: pa.StructArray) -> np.ndarray:
    counts = {name: metrics.field(name).to_numpy() for name in STATISTICS}
    return np.stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIO_COLUMN_PAIRS
        ],
        axis=1,
    )


def _find_best_threshold_step(bad_counts: np.ndarray, good_counts: np.ndarray) -> int:
    """Return the threshold step with the fewest errors, given per-class score histograms. Ties use the middle step."""
    if not (bad_counts.any() and good_counts.any()):
        return _THRESHOLD_STEPS
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_steps = np.flatnonzero(errors == errors.min())
    return int(best_steps[len(best_steps) // 2])
