"""Labelled examples for each risk model. String features are categorical, and null features are ignored."""

from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    cos,
    count_if,
    datediff,
    floor,
    isnotnull,
    log,
    log1p,
    log2,
    max_by,
    min_by,
    sin,
    struct,
    try_divide,
    when,
)

from wayledger.events.deliveries import (
    EVENT_ORDER,
    filter_booking_events,
    event_dedup,
    has_event_name,
    get_lifecycle_events,
    get_payload_field,
    with_parsed_payload,
)
from wayledger.functions import json_values as js
from wayledger.functions.times import millis_between, utc_day, utc_day_fraction
from wayledger.payments.facts import PRIOR_FAILURE_FLAG, is_failed
from wayledger.statuses import CLOSED_BOOKING_STATUSES

# Amounts are normalized by this baseline so that a missing amount scores like a typical one.
_BASELINE_AMOUNT_USD = 300


def build_payment_examples(facts_df: DataFrame) -> DataFrame:
    """Build examples from settled payments, labelled 1 if failed, using features known at initiation."""
    settled_df = facts_df.filter(
        isnotnull("initiated_at")
        & col("final_status").isin("succeeded", "refunded", "failed")
    )
    features = struct(
        "payment_method",
        "payment_policy",
        PRIOR_FAILURE_FLAG,
        _relative_amount(col("amount_usd")),
        *_encode_time_of_day("initiated_at"),
    )
    return settled_df.select(
        "payment_key", *_example_columns(col("initiated_at"), is_failed(), features)
    )


def build_booking_examples(events_df: DataFrame) -> DataFrame:
    """Build examples from closed bookings, labelled 1 if cancelled, using the booking terms at creation."""
    is_creation = has_event_name("booking_initialized")
    sort_key = struct(*EVENT_ORDER)
    lead_days = datediff(
        js.as_day(get_payload_field("check_in")), utc_day("occurred_at")
    )
    features = struct(
        js.as_text(get_payload_field("payment_policy")).alias("payment_policy"),
        _relative_amount(js.as_money(get_payload_field("total_usd"))),
        _log2_bucket(lead_days).alias("lead_days"),
    )
    creation = when(
        is_creation, struct("occurred_at", features.alias("features"))
    ).alias("creation")
    closed_df = (
        filter_booking_events(
            get_lifecycle_events(
                with_parsed_payload(events_df, only=is_creation), creation
            )
        )
        .groupBy("reservation_id")
        .agg(
            max_by("new_status", sort_key).alias("status"),
            min_by("creation", when(isnotnull("creation"), sort_key)).alias("creation"),
        )
        .filter(isnotnull("creation") & col("status").isin(*CLOSED_BOOKING_STATUSES))
    )
    is_cancelled = col("status") == "cancelled"
    return closed_df.select(
        "reservation_id",
        *_example_columns(
            col("creation.occurred_at"), is_cancelled, col("creation.features")
        ),
    )


def build_journey_examples(events_df: DataFrame) -> DataFrame:
    """Build examples from journeys, labelled 1 if tagged synthetic, using only behavioral and timing features."""
    deliveries_df = events_df.filter(
        col("environment").isin("prod", "synthetic") & isnotnull("correlation_id")
    )
    is_search = has_event_name("search_performed")
    is_click = has_event_name("search_result_clicked")
    browsed_at = when(is_search | is_click, col("occurred_at"))
    journeys_df = (
        event_dedup(
            deliveries_df, "correlation_id", "environment", "event_name", "occurred_at"
        )
        .groupBy("correlation_id")
        .agg(
            bool_or(col("environment") == "synthetic").alias("is_synthetic"),
            F.min("occurred_at").alias("started_at"),
            count_if(is_search).alias("searches"),
            count_if(is_click).alias("clicks"),
            bool_or(has_event_name("booking_initialized")).alias("has_booked"),
            millis_between(F.min(browsed_at), F.max(browsed_at)).alias("browsing_ms"),
        )
    )
    seconds_per_step = try_divide(
        col("browsing_ms") / 1000, col("searches") + col("clicks") - 1
    )
    features = struct(
        log1p("searches").alias("searches"),
        log1p("clicks").alias("clicks"),
        (col("searches") > 0).alias("has_searched"),
        "has_booked",
        _log2_bucket(seconds_per_step).alias("pace"),
        *_encode_time_of_day("started_at"),
    )
    return journeys_df.select(
        "correlation_id",
        *_example_columns(col("started_at"), col("is_synthetic"), features),
    )


def _example_columns(
    known_at: Column, is_positive: Column, features: Column
) -> list[Column]:
    return [
        known_at.alias("known_at"),
        is_positive.cast("int").alias("label"),
        features.alias("features"),
    ]


def _relative_amount(amount: Column) -> Column:
    return log((F.abs(amount.cast("double")) + 1) / _BASELINE_AMOUNT_USD).alias(
        "relative_amount"
    )


def _log2_bucket(value: Column) -> Column:
    """Bin a value into categorical log2 buckets so that a linear model can capture nonlinear effects."""
    return floor(log2(value + 1)).cast("string")


def _encode_time_of_day(timestamp_col: str) -> list[Column]:
    angle = tau * utc_day_fraction(timestamp_col)
    return [sin(angle).alias("time_of_day_sin"), cos(angle).alias("time_of_day_cos")]
