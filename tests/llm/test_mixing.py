from collections import Counter

import pytest

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from wayledger.llm.jobs import source_mix, build_tiered_weights
from wayledger.llm.mixing import apply_mix, plan_mix

SOURCE_SCHEMA = "source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words_by_source(rows: list, count_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row.source] += count_fn(row)
    return dict(totals)


def test_redistributes_excess_from_capped_sources(spark):
    # Allocate 1,000 words by weights 1, 2, 3, 1. "b" is capped at 30, then "é" at 450; the other two split the rest evenly.
    sizes = {"B": 740, "b": 10, "é": 150, None: 100}
    rows = [
        (100 * s + n, generate_text(n, 10), source)
        for s, source in enumerate(sizes)
        for n in range(sizes[source] // 10)
    ]
    docs = make_documents_df(spark, rows, SOURCE_SCHEMA)
    plan_rows = plan_mix(docs, build_tiered_weights(docs)).collect()
    expected = {"B": 260, "b": 30, "é": 450, None: 260}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(expected)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert count_words_by_source(plan_rows, lambda row: row.taken) == expected
    assert sorted(
        plan_mix(docs.repartition(5), build_tiered_weights(docs)).collect()
    ) == sorted(plan_rows)


def test_each_source_meets_target_with_at_most_one_truncation(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert count_words_by_source(rows, lambda row: row.taken) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        max(count_words_by_source(rows, lambda row: row.taken % row.size > 0).values())
        == 1
    )
    assert all(
        0 <= row.taken / row.size - row.target // row.source_size <= 1 for row in rows
    )


def test_mix_matches_planned_word_counts_on_edge_cases(spark):
    long_text = " \n" + generate_text(0, 200_000).replace("a ", "a\t\n")
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, long_text, "a"),
        (3, " ", "blank"),
        (4, "left out", "unlisted"),
    ]
    rows += [(5, "one two three four", "twins")] * 2
    docs = with_clashing_columns(make_documents_df(spark, rows, SOURCE_SCHEMA))
    weights = spark.createDataFrame(
        [("a", 100_000.0), ("a", 150_000.0), ("twins", 12.0), ("blank", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mix_plan = plan_mix(docs, weights, total_words=250_012)
    mixed_rows = apply_mix(mix_plan).collect()
    assert mix_plan.count() == len(rows)
    assert count_words_by_source(
        mixed_rows, lambda row: len(split_words(row.text))
    ) == {"a": 250_000, "twins": 12}
    duplicates = sorted(
        (row.epoch, row.text) for row in mixed_rows if row.source == "twins"
    )
    assert duplicates == [(0, "one two three four")] * 2 + [(1, "one two")] * 2
    assert all(
        long_text.startswith(row.text) for row in mixed_rows if row.source == "a"
    )
    assert preserves_clashing_columns(mixed_rows)


def test_handles_empty_input(spark):
    empty_docs = make_documents_df(spark, [], SOURCE_SCHEMA)
    assert (
        apply_mix(plan_mix(empty_docs, build_tiered_weights(empty_docs))).collect()
        == []
    )
