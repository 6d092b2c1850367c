from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from wayledger.llm.corpus import SCHEMAS


@pytest.fixture
def write_corpus(spark, folder):
    def write(rows: list[tuple], labels: list[tuple]) -> None:
        docs = [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ]
        spark.createDataFrame(docs, SCHEMAS["documents"]).write.parquet(
            f"{folder}/documents.parquet"
        )
        spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
            f"{folder}/labels.parquet"
        )

    return write


def test_each_stage_processes_previous_stage_output(spark, folder, write_corpus):
    clean = [
        (i, generate_text(i, 100), "a" if i % 3 else None) for i in range(1, 31)
    ] + [(None, generate_text(0, 20_000), "a")]
    # Synthetic low-quality documents.
    low_quality = [
        (40, None, "a"),
        (41, "", "a"),
        (42, "spam " * 99, "a"),
        (43, generate_text(43, 99).replace(" ", "%%% "), "a"),
    ]
    duplicates = [
        (50, generate_text(1, 100).capitalize(), "a"),
        (51, generate_text(2, 100) + " more", "a"),
        clean[3],
    ]
    write_corpus(
        clean + low_quality + duplicates,
        [(i, 1, 0) for i in range(1, 21)] + [(43, 0, 0)],
    )

    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs.collect()
        assert preserves_clashing_columns(results[name])

    ids = {
        name: sorted(row.doc_id or 0 for row in rows) for name, rows in results.items()
    }
    assert ids["quality_rules"] == sorted([*range(31), 4, 50, 51])
    assert ids["exact_dedup"] == [0, *range(2, 31), 50, 51]
    assert ids["near_dedup"] == [0, *range(2, 31), 50]
    word_counts = Counter(
        row.source for row in results["source_mix"] for _ in split_words(row.text)
    )
    assert word_counts == {None: 3000, "a": 20_000} and all(
        row.n_chars == len(row.text) for row in results["source_mix"]
    )
    assert ids["bpe_tokens"] == ids["source_mix"]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in results["bpe_tokens"])


def test_handles_empty_corpus(spark, folder, write_corpus):
    write_corpus([], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
