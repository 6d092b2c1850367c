"""Tests for the quality rules. The low-quality examples are synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col, lit

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from wayledger.llm.corpus import read_table
from wayledger.llm.isolation_forest import IsolationForest
from wayledger.llm.quality_rules import QualityFilter, add_quality_metrics

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        None,
        "",
        "\n\n \n \n",
        "a a a a a",
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        "x\r\nx\nx\n x",
    ]
    texts += ["😀\xa0é <#>", "\x1c\n\x1c"]
    texts += [
        generate_text(1, 200_000) + "\n" + generate_text(1, 30),
        f"a b c d e {generate_text(2, 40)} a b c d e",
    ]
    texts += [
        "".join(rng.choices("ab$  \n\x0b", k=rng.randint(0, 200))) for _ in range(200)
    ]
    rows = add_quality_metrics(
        with_clashing_columns(
            make_documents_df(spark, [(None, text) for text in texts])
        )
    ).collect()
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[name] for name in metric_names) for row in rows] == list(
        map(brute_force, texts)
    )
    assert preserves_clashing_columns(rows)


def test_anomaly_scores_increase_with_distance_from_training_data():
    forest = IsolationForest(np.random.default_rng(0).normal(size=(2000, 2)))
    center, edge, outlier, far_outlier = forest.scores(
        np.array([[0, 0], [2, 0], [4, 0], [40, 0]])
    )
    assert 0 < center < 0.5 and center < edge < outlier < far_outlier < 1


def test_drops_unlabelled_low_quality_patterns_and_keeps_clean_rows(spark):
    clean = (
        [(i, generate_text(i, 20 + 5 * i)) for i in range(60)]
        + [(None, generate_text(70, 50_000))]
        + [(71, generate_text(71, 30))] * 2
    )
    labelled_low_quality = [
        (100 + i, generate_text(i, 50).replace(" ", "$$ ")) for i in range(5)
    ]
    unlabelled_low_quality = [
        (200, generate_text(1, 50).upper().replace(" ", "!! ")),
        (201, generate_text(2, 50).replace(" ", " | ")),
        (202, None),
    ]
    labels = (
        [(i, 1) for i in range(40)]
        + [(doc_id, 0) for doc_id, _ in labelled_low_quality]
        + [(None, 0), (41, None), (39, 0)]
    )
    docs = with_clashing_columns(
        make_documents_df(spark, clean + labelled_low_quality + unlabelled_low_quality)
    ).withColumn("kept", lit("mine"))
    passing_rows = (
        QualityFilter.fit(
            add_quality_metrics(docs), spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        .keep_good(docs)
        .collect()
    )
    assert [(row.doc_id, row.text) for row in passing_rows] == clean
    assert preserves_clashing_columns(passing_rows) and passing_rows[0].kept == "mine"


def test_applies_only_base_rules_without_labels(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 50).replace(" ", "$$ ")), (2, "short")]
    )
    quality_filter = QualityFilter.fit(
        add_quality_metrics(docs.limit(0)), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row.doc_id for row in quality_filter.keep_good(docs).collect()] == [1]
    assert quality_filter.keep_good(docs.limit(0)).collect() == []


def test_held_out_accuracy(spark, large_sample_dir):
    metrics = add_quality_metrics(read_table(spark, large_sample_dir, "documents"))
    labels = read_table(spark, large_sample_dir, "labels")
    predictions = (
        QualityFilter.fit(metrics, labels.filter("doc_id % 2 = 0"))
        .judge(metrics)
        .filter("NOT base_failed")
    )
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
