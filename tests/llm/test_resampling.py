import re
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from wayledger.llm.corpus import read_table
from wayledger.llm.jobs import importance_sample
from wayledger.llm.resampling import (
    NUM_FEATURES,
    add_gumbel_keys,
    fit_log_ratios,
    mark_top_k,
    add_importance_weights,
)


def ngrams(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]", (text or "").lower())
    return tokens + list(zip(tokens, tokens[1:]))


def test_weights_match_unhashed_models_on_edge_cases(spark):
    target_texts = ["The cat sat.", "the cat, the dog " * 200_000]
    texts = [*target_texts, "BUY!! now!!", None, "", "É", "É"]
    raw_docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = add_importance_weights(
        raw_docs,
        fit_log_ratios(raw_docs, make_documents_df(spark, enumerate(target_texts))),
    ).collect()

    raw_counts, target_counts = (
        Counter(gram for text in group for gram in ngrams(text))
        for group in (texts, target_texts)
    )
    raw_model = {
        gram: (count + 1) / (raw_counts.total() + NUM_FEATURES)
        for gram, count in raw_counts.items()
    }
    log_ratios = {
        g: log(
            (target_counts[g] / p + NUM_FEATURES)
            / (target_counts.total() + NUM_FEATURES)
        )
        for g, p in raw_model.items()
    }
    assert [row.log_weight for row in rows] == pytest.approx(
        [sum(map(log_ratios.get, ngrams(text))) for text in texts]
    )
    assert [row.n_ngrams for row in rows] == [len(ngrams(text)) for text in texts]
    assert preserves_clashing_columns(rows)


def test_top_k_matches_full_sort_and_samples_by_weight(spark):
    docs = spark.range(40_000).select(col("id").alias("doc_id"), lit("x").alias("text"))
    keyed = add_gumbel_keys(docs.withColumn("log_weight", col("doc_id") % 2 * log(3)))
    rows = sorted(mark_top_k(keyed, 2000).collect(), key=lambda row: -row.gumbel_key)
    assert [row.kept for row in rows] == [True] * 2000 + [False] * 38_000
    assert sum(row.doc_id % 2 for row in rows[:2000]) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


@pytest.mark.parametrize("k, kept", [(0, 0), (1, 1), (2, 3), (4, 4), (9, 5)])
def test_top_k_includes_ties(spark, k, kept):
    keyed = spark.createDataFrame(
        [(1e12,), (2e-9,), (2e-9,), (1e-9,), (-1e12,)], "gumbel_key double"
    )
    assert mark_top_k(keyed, k).filter("kept").count() == kept


def test_handles_empty_input(spark):
    empty_docs = make_documents_df(spark, [])
    log_ratios = fit_log_ratios(
        make_documents_df(spark, [(1, generate_text(1, 20))]), empty_docs
    )
    assert not log_ratios.any()
    assert (
        mark_top_k(
            add_gumbel_keys(add_importance_weights(empty_docs, log_ratios)), 3
        ).collect()
        == []
    )


def test_selects_high_quality_documents_with_small_target_set(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    labelled_results = importance_sample(
        spark, large_sample_dir, max_target_documents=1000
    ).join(labels, "doc_id")
    retention_rates = dict(
        labelled_results.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.25
