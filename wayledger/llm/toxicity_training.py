"""Learn a toxicity lexicon in any language and calibrate its scores from labelled documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    endswith,
    lit,
    log,
    pmod,
    when,
)

from wayledger.llm.arrays import iter_slice_bounds, iter_text_slices
from wayledger.llm.corpus import get_unanimous_labels, sample_labelled_texts
from wayledger.llm.lexicon import MAX_TERM_LETTERS, Lexicon, Term
from wayledger.llm.minhash import iter_shingle_sets
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    ToxicityModel,
    normalize_words,
    feature_columns,
)
from wayledger.operators.latest import first_per_key

# Common English insults, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "moron",
    "scumbag",
    "stupid",
)

MAX_EXAMPLES = 20_000
MAX_CANDIDATES = 20_000
MAX_TERMS = 500
MAX_ORDINARY_WORDS = 50_000

_STEM_LENGTHS = range(4, 9)
# Suffix that marks an entry as a stem. It is unambiguous because words never contain spaces.
_STEM_MARK = " "
# Minimum log-likelihood ratio for an entry: about three toxic documents and no clean ones at a 10% base rate.
_MIN_EVIDENCE = 6.0
_VOTES_PER_DOCUMENT = 2
# Multiple forms of a stem in one document add evidence, but are capped so that no single document dominates.
_FORMS_PER_DOCUMENT = 3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` hash-sampled documents whose `toxic` value in `labels` is 0 or 1.

    A lexicon overfits its training texts, so the coefficients are fitted on a 25% holdout set using a
    lexicon learned from the other examples. Only the final lexicon is learned from all examples.
    Without labels, the model uses the seed terms and the default coefficients.
    """
    examples = _deduplicate_examples(
        sample_labelled_texts(docs, get_unanimous_labels(labels, "toxic"), max_examples)
    )
    is_holdout = pmod(F.hash("doc_id"), lit(4)) == 0
    initial_model = ToxicityModel(
        _learn_lexicon(examples.filter(~is_holdout), seed_terms)
    )
    rows = sorted(
        initial_model.score(examples.filter(is_holdout))
        .select("label", *feature_columns())
        .collect()
    )
    holdout = np.array(rows, float).reshape(-1, 1 + len(DEFAULT_COEFFICIENTS))
    return ToxicityModel(
        _learn_lexicon(examples, seed_terms),
        _fit_logistic(holdout[:, 1:], holdout[:, 0]),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle, which all exact and most near duplicates share."""

    @arrow_udf("binary")
    def min_shingle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [shingles[:1].tobytes() for shingles in iter_shingle_sets(texts, 4)],
                pa.binary(),
            )

    deduplicated = first_per_key(
        examples.withColumn("shingle", min_shingle("text")), ["label", "shingle"]
    )
    return materialize_and_clean_shuffles(
        deduplicated.drop("shingle"), "distinct-examples"
    )


def _learn_lexicon(examples: DataFrame, seed_terms: Sequence[str]) -> Lexicon:
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_entries, "entry string, toxic long, seen long"
    )
    counts = partial_counts.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    counts = materialize_and_clean_shuffles(counts, "entry-counts")
    toxic = col("toxic")
    total = col("seen")

    n_toxic, n_examples = examples.agg(count_if(col("label") == 1), count("*")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    llr = _log_likelihood_term(toxic, total * base_rate) + _log_likelihood_term(
        total - toxic, total * (1 - base_rate)
    )
    significant = counts.filter(
        (toxic >= total * (1 + base_rate) / 2) & (llr >= _MIN_EVIDENCE)
    )
    ranked = significant.orderBy(
        llr.desc(), endswith("entry", lit(_STEM_MARK)), desc("entry")
    )
    candidates = dict(
        ranked.limit(MAX_CANDIDATES).select("entry", toxic / (total + 2)).collect()
    )

    weights = {
        entry: candidates[entry]
        for entry in _select_terms_by_vote(examples, list(candidates))
    }
    weights |= dict.fromkeys(seed_terms, 1.0)
    weights |= dict(
        counts.filter(col("entry").isin(*seed_terms))
        .select("entry", (toxic + 4) / (total + 4))
        .collect()
    )
    terms = [
        Term(entry.rstrip(_STEM_MARK), weight, entry.endswith(_STEM_MARK))
        for entry, weight in weights.items()
    ]
    return Lexicon(terms, _find_benign_near_matches(counts, Lexicon(terms)))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _expand_word_and_stems(forms: pa.Array) -> Iterator[pa.Array]:
    """Yield the forms as whole words, then their stems of each length, with null where a form has no such entry."""
    lengths = pc.utf8_length(forms)
    yield pc.if_else(
        pc.and_(pc.greater(lengths, 0), pc.less_equal(lengths, MAX_TERM_LETTERS)),
        forms,
        None,
    )
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms, 0, stem_length), _STEM_MARK, ""
        )
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray, max_copies: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_copies` of each (text id, value) pair in ascending order, dropping negative values."""
    pairs = np.sort((text_ids << 32 | values)[values >= 0])
    pairs = np.delete(
        pairs, max_copies + np.flatnonzero(pairs[max_copies:] == pairs[:-max_copies])
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice toxic and total counts for each word and stem, counting each form once per document."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"]):
            words, forms, form_ids = normalize_words(batch["text"][start:stop])
            labels = batch["label"][start:stop].to_numpy()
            text_ids, form_ids = _distinct_pairs(words.owners, form_ids)
            for entries in map(pc.dictionary_encode, _expand_word_and_stems(forms)):
                entry_ids = entries.indices.fill_null(-1).to_numpy()[form_ids]
                pair_texts, pair_entries = _distinct_pairs(
                    text_ids, entry_ids, _FORMS_PER_DOCUMENT
                )
                toxic = np.bincount(
                    pair_entries[labels[pair_texts] == 1],
                    minlength=len(entries.dictionary),
                )
                yield pa.record_batch(
                    {
                        "entry": entries.dictionary,
                        "toxic": toxic,
                        "seen": np.bincount(pair_entries),
                    }
                )


def _select_terms_by_vote(examples: DataFrame, ranked_entries: list[str]) -> list[str]:
    """Select the entries that rank among the strongest in at least one toxic document.

    When toxic documents share a passage, all of its rare words appear predictive. Each document votes only
    for its top few entries, which keeps the rest out of the lexicon.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = pa.array(ranked_entries, pa.string())
        unranked = len(ranked_entries)
        for texts in iter_text_slices(batch["text"] for batch in batches):
            words, forms, form_ids = normalize_words(texts)
            ranks = [
                pc.index_in(entries, candidates).fill_null(unranked).to_numpy()
                for entries in _expand_word_and_stems(forms)
            ]
            best_rank = np.min(ranks, axis=0)
            text_ids, choices = _distinct_pairs(
                words.owners, np.where(best_rank < unranked, best_rank, -1)[form_ids]
            )
            rank_in_text = np.arange(len(text_ids)) - np.searchsorted(
                text_ids, text_ids
            )
            yield pa.record_batch(
                {"choice": choices[rank_in_text < _VOTES_PER_DOCUMENT]}
            )

    votes = (
        examples.filter("label = 1")
        .select("text")
        .mapInArrow(emit_votes, "choice long")
        .groupBy("choice")
        .count()
    )
    return [
        ranked_entries[row.choice]
        for row in votes.orderBy(desc("count"), "choice").limit(MAX_TERMS).collect()
    ]


def _find_benign_near_matches(counts: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return words that fuzzy-match a term but occur in at least as many clean documents as toxic ones."""

    @arrow_udf("boolean")
    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.match(words)[1] > 0)

    clean_words = counts.filter(
        (2 * col("toxic") <= col("seen")) & ~endswith("entry", lit(_STEM_MARK))
    )
    most_common = (
        clean_words.filter(is_fuzzy_match("entry"))
        .orderBy(desc("seen"), "entry")
        .limit(MAX_ORDINARY_WORDS)
    )
    return [row.entry for row in most_common.collect()]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, steps: int = 100
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit Gaussian prior around the default coefficients."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(steps):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - predicted) - (coefficients - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
