"""Jobs that train a risk model on a time-based split, save it, and score the training and holdout sets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayledger.learning.examples import (
    build_booking_examples,
    build_journey_examples,
    build_payment_examples,
)
from wayledger.learning.training import train_and_score
from wayledger.payments.facts import add_prior_failure_flag
from wayledger.plans.defaults import MODEL_TEST_FROM
from wayledger.plans.inputs import Inputs
from wayledger.scratch import output_folder


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = MODEL_TEST_FROM,
) -> DataFrame:
    """Predict each settled payment's failure probability from features available at initiation."""
    examples_df = build_payment_examples(
        add_prior_failure_flag(Inputs(spark, data_dir).payments())
    )
    model_dir = f"{output_folder(spark, output_dir)}/payment_failure"
    scored_df = train_and_score(
        examples_df, test_from, model_dir, "failure_probability"
    )
    return scored_df.select("payment_key", "data_split", "label", "failure_probability")


def booking_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = MODEL_TEST_FROM,
) -> DataFrame:
    """Predict each closed booking's cancellation probability from features available at creation."""
    examples_df = build_booking_examples(Inputs(spark, data_dir).log())
    model_dir = f"{output_folder(spark, output_dir)}/booking_cancellation"
    scored_df = train_and_score(examples_df, test_from, model_dir, "cancel_probability")
    booked_at = scored_df["known_at"].alias("booked_at")
    return scored_df.select(
        "reservation_id", booked_at, "data_split", "label", "cancel_probability"
    )


def automated_traffic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = MODEL_TEST_FROM,
) -> DataFrame:
    """Score each journey's similarity to tagged synthetic traffic to detect untagged bots in production."""
    examples_df = build_journey_examples(Inputs(spark, data_dir).log())
    model_dir = f"{output_folder(spark, output_dir)}/automated_traffic"
    scored_df = train_and_score(examples_df, test_from, model_dir, "automation_score")
    return scored_df.select("correlation_id", "data_split", "label", "automation_score")
