import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)
from wayledger.llm import fragments, suffix_dedup
from wayledger.llm.corpus import read_table
from wayledger.llm.jobs import repeated_passages
from wayledger.llm.suffix_dedup import remove_duplicate_substrings
from wayledger.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force_suffix_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen, results = {}, []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in encoded:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_seen[data[start : start + min_bytes]] < doc_id
            ):
                is_removed[start : start + min_bytes] = True
        n_spans = sum(removed for removed, _ in groupby(is_removed.tolist()))
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                len(data) - len(kept_bytes),
                n_spans,
                sha256(kept_bytes).hexdigest(),
            )
        )
    return to_sorted_tuples(results)


def summarize_results(rows: list) -> list[tuple]:
    return to_sorted_tuples(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            sha256(row.kept_bytes).hexdigest(),
        )
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("bucket_suffixes", [16, 4096])
@pytest.mark.parametrize(
    "length",
    [0, 1, 31, 32, 33, 64, PERIOD - 1, PERIOD, PERIOD + 1, 2 * PERIOD, 900, 4000],
)
def test_suffix_arrays_match_naive_sort(length, bucket_suffixes):
    rng = random.Random(length)
    for period in (1, 2, 5, 32, 70, PERIOD, 2 * PERIOD + 6, 900):
        text = (bytes(rng.choices(b"\0ab\xff", k=period)) * length)[:length]
        buckets = SuffixSorter(
            np.frombuffer(text, np.uint8), bucket_suffixes
        ).sorted_buckets(np.arange(length))
        assert np.concatenate(list(buckets)).tolist() == sorted(
            range(length), key=lambda start: text[start:]
        )


def test_repeats_previous_requires_exact_byte_match():
    text = b"abcdefghij" * 2 + b"Xbcdefghij" + b"XbcdXfghij" + b"XbcdXfghi\0" * 2
    is_repeat = SuffixSorter(np.frombuffer(text, np.uint8)).repeats_previous(
        np.arange(0, len(text), 10), 10
    )
    assert is_repeat.tolist() == [False, True, False, False, False, True]


def test_fragments_cover_each_window_once_with_consistent_keys(monkeypatch):
    monkeypatch.setattr(fragments, "_STRETCH_BYTES", 700)
    monkeypatch.setattr(fragments, "_TILE_BYTES", 90)
    texts = [
        text.encode()
        for text in (
            generate_text(1, 300),
            "",
            "x" * 49,
            "y" * 400,
            generate_text(2, 5) + generate_text(1, 300),
        )
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "variant": [0] * len(texts), "data": texts}
    )
    hot_keys = np.unique(
        np.concatenate(
            [keys for _, keys in fragments.split_into_fragments([batch], 50, [])]
        )
    )[::2]
    seen, key_by_window = [], {}
    for fragment_batch, keys in fragments.split_into_fragments([batch], 50, [hot_keys]):
        for text, (doc_id, _, start, *_), key in zip(
            fragment_batch.texts.to_pylist(), fragment_batch.places.tolist(), keys
        ):
            assert texts[doc_id].startswith(text, start) and key not in hot_keys
            for offset in range(len(text) - 49):
                seen.append((doc_id, start + offset))
                assert key_by_window.setdefault(text[offset : offset + 50], key) == key
    assert seen == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 49)
    ]


def test_edge_cases_match_brute_force(spark):
    shared = generate_text(1, 40)
    other = generate_text(2, 40)
    rows = [
        (None, other),
        (1, None),
        (2, ""),
        (3, shared + shared),
        (4, other),
        (None, shared),
    ]
    rows += [
        (5, f"[{shared[:49]}]"),
        (6, f"<{shared[:50]}>"),
        (7, shared[:30]),
        (8, shared[30:60]),
    ]
    rows += [
        (9, shared),
        (9, shared),
        (9, generate_text(3, 30) + shared),
        (9, generate_text(3, 30)),
    ]
    rows += [
        (10, "é" * 40 + "à"),
        (11, "é" * 40 + "è"),
        (-5, "\0" * 5000),
        (12, "\0" * 70),
    ]
    rows += [(13, generate_text(4, 80_000) + other), (14, generate_text(4, 80_000))]
    deduped_rows = remove_duplicate_substrings(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert summarize_results(deduped_rows) == brute_force_suffix_dedup(rows, 50)
    assert [
        (row.removed_spans, row.kept_bytes) for row in deduped_rows if row.doc_id == 6
    ] == [([(1, 51)], b"<>")]
    assert preserves_clashing_columns(deduped_rows)


@pytest.mark.parametrize(
    "addresses",
    [3, suffix_dedup.TARGET_ADDRESSES],
    ids=["shared addresses", "own addresses"],
)
@pytest.mark.parametrize("min_bytes", [9, 50])
def test_deduplicates_frequent_passage_with_small_blocks(
    spark, monkeypatch, min_bytes, addresses
):
    monkeypatch.setattr(suffix_dedup, "TARGET_ADDRESSES", addresses)
    rng = random.Random(5)
    passage = generate_text(0, 25)
    rows = [
        (
            i,
            generate_text(i, 6)
            + passage[: rng.randint(0, 120)]
            + generate_text(-i - 999, 6),
        )
        for i in range(300)
    ]
    rng.shuffle(rows)
    deduped_docs = remove_duplicate_substrings(
        make_documents_df(spark, rows).repartition(8), min_bytes, block_suffixes=500
    )
    assert summarize_results(deduped_docs.collect()) == brute_force_suffix_dedup(
        rows, min_bytes
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_sorted_tuples(
        repeated_passages(spark, sample_dir).collect()
    ) == brute_force_suffix_dedup(rows, 50)
