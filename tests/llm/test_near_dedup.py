import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    ascii_lower,
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)
from wayledger.llm.minhash import OnePermutationHasher
from wayledger.llm.near_dedup import NearDuplicateDetector


def brute_force_near_dedup(rows: list[tuple], shingle_words: int) -> list[tuple]:
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        (
            {
                tuple(w[pos : pos + shingle_words])
                for pos in range(max(1, len(w) - shingle_words + 1))
            }
            if w
            else set()
        )
        for w in word_lists
    ]
    clusters = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    results = []
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        ids = [
            row[0]
            for row, other_cluster in zip(rows, clusters)
            if other_cluster == cluster and row[0] is not None
        ]
        results.append(
            (
                doc_id,
                len(shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return to_sorted_tuples(results)


@pytest.mark.parametrize("size", [5, 100, 5000])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(size):
    hasher = OnePermutationHasher(64, 8)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(60):
        union = rng.integers(0, 2**64, size, np.uint64)
        union_sig, subset_sig = (
            hasher.signature(np.sort(shingles))
            for shingles in (union, union[: size * 4 // 5])
        )
        assert np.isin(union_sig, union).all()
        estimates.append(np.mean(union_sig == subset_sig))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Word"),
        (5, " word\t"),
        (6, "É"),
        (7, "é"),
        (None, "word"),
    ]
    rows += [
        (None, "alone here"),
        (8, "a b c d e f"),
        (9, "a b c d e"),
        (10, "a b c d"),
        (11, "x y"),
        (11, "x y"),
    ]
    rows += [
        (11, "a b c d e f g"),
        (13, long_text),
        (12, long_text[:-50_000]),
        (14, long_text[:300_000]),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    detector = NearDuplicateDetector(shingle_words=2)
    assert to_sorted_tuples(detector.label(docs).collect()) == brute_force_near_dedup(
        rows, 2
    )
    deduped_rows = detector.drop(docs).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        12,
        14,
    ]
    assert preserves_clashing_columns(deduped_rows)


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(2, star_centers=0, first_centers=2),
    ],
)
def test_clusters_near_similarity_threshold_match_brute_force(spark, finder):
    rng = random.Random(6)
    texts = [split_words(generate_text(seed, 70)) for seed in range(3)]
    for i in range(250):
        words = list(rng.choice(texts[: rng.choice([3, 999])]))
        for _ in range(rng.randint(1, 14 // finder.shingle_words)):
            words[rng.randrange(len(words))] = rng.choice(["the", f"new{i}"])
        texts.append(words[: len(words) - rng.randint(0, 3)])
    rows = list(zip(rng.sample(range(999), len(texts)), map(" ".join, texts)))
    expected = brute_force_near_dedup(rows, finder.shingle_words)
    assert 10 < sum(row[3] for row in expected) < 200
    assert (
        to_sorted_tuples(finder.label(make_documents_df(spark, rows)).collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert NearDuplicateDetector().drop(make_documents_df(spark, [])).collect() == []
