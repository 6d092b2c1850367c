import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import struct

from tests.rows import (
    at,
    collect_by_key,
    event,
    events,
    make_df,
    collect_records,
    values,
)
from tests.sql_comparison import diff_against_sql, open_tables
from wayledger.learning.examples import build_booking_examples
from wayledger.learning.training import score, train_and_score
from wayledger.plans.models import jobs
from wayledger.plans.portable_sql import portable_sql

# Model name -> (job, SQL query for its labelled rows, minimum acceptable ROC AUC).
MODELS = {
    "payments": (jobs.payment_failure_model, "payment_failure_labels", 0.68),
    "bookings": (jobs.booking_cancellation_model, "booking_cancellation_labels", 0.63),
    "journeys": (jobs.automated_traffic_model, "automated_traffic_labels", 0.72),
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_examples_df(spark, rows):
    flat_df = make_df(
        spark, "id int, known_at timestamp, label int, kind string, size double", rows
    )
    return flat_df.select(
        "id", "known_at", "label", struct("kind", "size").alias("features")
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_scores_meet_min_auc_and_are_calibrated(
    spark, large_sample_dir, tmp_path, model
):
    job, _, min_auc = MODELS[model]
    holdout = (
        job(spark, large_sample_dir, str(tmp_path))
        .where("data_split = 'test'")
        .toArrow()
        .to_pandas()
    )
    labels = holdout["label"]
    scores = holdout.iloc[:, -1]
    assert area_under_roc(labels, scores) >= min_auc
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)

    (metrics,) = collect_records(spark.read.parquet(f"{tmp_path}/*/quality"))
    assert metrics["test_rows"] == len(labels)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=0.005
    )


@pytest.mark.parametrize("model", MODELS)
def test_messy_rows_are_labelled_split_and_scored(spark, messy_dir, model):
    job, labels_sql, _ = MODELS[model]
    scored = job(spark, messy_dir).toArrow()
    labelled = scored.drop_columns(scored.column_names[-1])
    assert (
        diff_against_sql(open_tables(messy_dir), labelled, portable_sql(labels_sql))
        == {}
    )
    assert scored.num_rows > 0 and all(
        0 <= value <= 1 for value in scored.columns[-1].to_pylist()
    )


def test_scores_match_saved_model_and_ignore_holdout_labels(spark, folder):
    train_rows = [
        (n, at(), int(n % 4 == 0 or n % 7 == 0), "ab"[n % 2], n / 50) for n in range(80)
    ]
    scores = []
    for label in (0, 1):
        df = make_examples_df(
            spark,
            [
                *train_rows,
                (98, at(days=1), label, "unseen", 1.0),
                (99, at(days=1), label, None, None),
            ],
        )
        scores.append(
            collect_by_key(
                train_and_score(df, at(days=1), folder, "risk"), "id", "risk"
            )
        )
    assert (
        scores[0]
        == scores[1]
        == collect_by_key(
            score(PipelineModel.load(f"{folder}/model"), df), "id", "score"
        )
    )


def test_score_defaults_to_one_half_without_training_rows(spark, folder):
    scored_df = train_and_score(
        make_examples_df(spark, [(1, at(), 1, "a", 1.0)]), at(), folder, "risk"
    )
    assert values(scored_df, "risk") == [0.5]


def test_model_job_handles_empty_tables(spark, empty_dir):
    assert jobs.payment_failure_model(spark, empty_dir).isEmpty()


def test_booking_features_ignore_events_after_creation(spark):
    creation = event("1", ">initialized", payload='{"payment_policy": "pay_now"}')
    second_creation = event(
        "2",
        ">initialized",
        payload='{"payment_policy": "pay_later"}',
        occurred_at=at(hours=1),
    )
    events_df = events(
        spark,
        creation,
        second_creation,
        event("3", ">cancelled", occurred_at=at(hours=2)),
    )
    assert values(
        build_booking_examples(events_df),
        "known_at",
        "label",
        "features.payment_policy",
    ) == [(at(), 1, "pay_now")]
