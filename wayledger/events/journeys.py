"""Journey analytics. A journey groups events by `correlation_id` across services, from search to payment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wayledger.events.deliveries import (
    EVENT_ORDER,
    event_dedup,
    has_event_name,
    get_payload_field,
    filter_production,
    with_parsed_payload,
)
from wayledger.events.links import with_company
from wayledger.functions import json_values as js
from wayledger.functions.times import period_start, utc_day
from wayledger.operators.ordered import OrderedGroups

# Maps each funnel step to its event name, in funnel order.
FUNNEL_STEPS = {
    "search": "search_performed",
    "book": "booking_initialized",
    "approve": "booking_approved",
    "pay": "payment_charged",
}
_REACHED_NAMES = {
    "search": "searched",
    "book": "booked",
    "approve": "approved",
    "pay": "paid",
}


def journey_timeline(log: DataFrame, correlation_id: str | None = None) -> DataFrame:
    """Return numbered steps with payload amounts for one or all journeys, across all environments."""
    deliveries = log.filter(isnotnull("correlation_id"))
    if correlation_id is not None:
        deliveries = deliveries.filter(col("correlation_id") == correlation_id)
    output_columns = (
        "occurred_at",
        "event_domain",
        "event_name",
        "entity_type",
        "entity_id",
        "source_service",
        "actor_type",
    )
    amount = js.as_money(get_payload_field("amount_usd")).alias("amount_usd")
    parsed_df = with_parsed_payload(
        deliveries,
        only=js.may_contain_field(col("payload"), "amount_usd"),
        for_amounts=True,
    )
    events = event_dedup(
        parsed_df, "correlation_id", "sequence_number", *output_columns, amount
    )
    steps = OrderedGroups(deliveries, ["correlation_id"], EVENT_ORDER).number(
        events, "step_no"
    )
    timeline = steps.select(
        "correlation_id", "step_no", "event_id", *output_columns, "amount_usd"
    )
    return timeline if correlation_id is None else timeline.orderBy("step_no")


def summarize_journeys(log: DataFrame) -> DataFrame:
    """Summarize each journey's subject user, time range and event names in order of first occurrence.

    Events are pre-aggregated by name and service to keep the collected lists small for any journey.
    """
    event_stats = (
        _get_journey_events(log, "sequence_number", "subject_user_id", "source_service")
        .groupBy("correlation_id", "event_name", "source_service")
        .agg(
            F.min(struct(*EVENT_ORDER, "event_name")).alias("first"),
            F.min(_subject_sort_key()).alias("subject"),
            F.max("occurred_at").alias("ended_at"),
            F.count("*").alias("events"),
        )
    )
    ordered_event_names = sort_array(collect_list("first"))["event_name"]
    return event_stats.groupBy("correlation_id").agg(
        F.min("subject")["subject_user_id"].alias("subject_user_id"),
        F.min("first.occurred_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("event_count"),
        size(collect_set("source_service")).cast("long").alias("service_count"),
        array_join(array_distinct(ordered_event_names), ">").alias("event_path"),
    )


def journey_funnel(
    log: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Count the journeys reaching each step. A step's first occurrence must not precede that of the previous step."""
    journeys = (
        _get_journey_events(log).groupBy("correlation_id").agg(*step_time_aggs(steps))
    )
    totals = journeys.agg(
        *(
            count_if(is_reached).alias(step)
            for step, is_reached in _step_reached_conditions(steps).items()
        )
    )
    counts = [col(step) for step in steps]
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            count.alias("journeys"),
            try_divide(count, previous_count).alias("step_conversion"),
            try_divide(count, counts[0]).alias("overall_conversion"),
        )
        for step_no, (step, count, previous_count) in enumerate(
            zip(steps, counts, [lit(None), *counts]), 1
        )
    ]
    return totals.select(inline(array(*step_structs)))


def compute_weekly_company_funnel(log: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the funnel by the traveler's company and the week of the journey's first search."""
    journeys = (
        _get_journey_events(log, "sequence_number", "subject_user_id")
        .groupBy("correlation_id")
        .agg(
            F.min(_subject_sort_key())["subject_user_id"].alias("subject_user_id"),
            *step_time_aggs(FUNNEL_STEPS)
        )
        .filter(isnotnull("search"))
    )
    week_start = period_start(utc_day("search"), "week").alias("week_start")
    funnel = (
        with_company(journeys, users)
        .groupBy("company_id", week_start)
        .agg(*funnel_count_aggs())
    )
    return funnel.withColumn("conversion", col("paid") / col("searched"))


def compute_hotel_conversion(log: DataFrame, hotels: DataFrame) -> DataFrame:
    """For each clicked hotel, compute the share of journeys with a click that then booked the same hotel."""
    is_click = has_event_name("search_result_clicked") & (col("entity_type") == "hotel")
    hotel_id = when(is_click, col("entity_id")).otherwise(
        js.string_only(get_payload_field("hotel_id"))
    )
    deliveries = with_parsed_payload(
        filter_production(log), only=has_event_name("booking_initialized")
    )
    click_flag = col("is_click")
    hotel_journeys = (
        event_dedup(
            deliveries,
            "correlation_id",
            "occurred_at",
            is_click.alias("is_click"),
            hotel_id.alias("hotel_id"),
        )
        .filter(isnotnull("hotel_id"))
        .groupBy("hotel_id", "correlation_id")
        .agg(
            count_if(click_flag).alias("clicks"),
            F.min(when(click_flag, col("occurred_at"))).alias("first_click"),
            F.max(when(~click_flag, col("occurred_at"))).alias("last_booking"),
        )
        .filter(col("clicks") > 0)
    )
    is_booked = isnotnull("correlation_id") & (
        col("last_booking") >= col("first_click")
    )
    hotel_stats = hotel_journeys.groupBy("hotel_id").agg(
        F.sum("clicks").alias("click_count"),
        F.count("correlation_id").alias("clicking_journeys"),
        count_if(is_booked).alias("booking_journeys"),
    )
    conversion = try_divide("booking_journeys", "clicking_journeys").alias("conversion")
    return hotel_stats.join(hotels, "hotel_id", "left").select(
        "hotel_id", "city", *hotel_stats.columns[1:], conversion
    )


def step_time_aggs(steps: Mapping[str, str]) -> list[Column]:
    """Return aggregate expressions for the earliest timestamp of each step in a journey."""
    return [
        F.min(when(has_event_name(event_name), col("occurred_at"))).alias(step)
        for step, event_name in steps.items()
    ]


def funnel_count_aggs() -> list[Column]:
    """Return aggregates counting the journeys that reached each step. Requires `step_time_aggs(FUNNEL_STEPS)` columns."""
    return [
        count_if(is_reached).alias(_REACHED_NAMES[step])
        for step, is_reached in _step_reached_conditions(FUNNEL_STEPS).items()
    ]


def _get_journey_events(log: DataFrame, *columns: str) -> DataFrame:
    events = event_dedup(
        filter_production(log), "correlation_id", "event_name", "occurred_at", *columns
    )
    return events.filter(isnotnull("correlation_id"))


def _subject_sort_key() -> Column:
    """Return a sort key whose minimum holds the first non-null subject. Approvers can be actors but never subjects."""
    return when(isnotnull("subject_user_id"), struct(*EVENT_ORDER, "subject_user_id"))


def _step_reached_conditions(steps: Mapping[str, str]) -> dict[str, Column]:
    first_step, *remaining_steps = steps
    conditions = {first_step: isnotnull(first_step)}
    for previous_step, step in zip(steps, remaining_steps):
        conditions[step] = conditions[previous_step] & (col(step) >= col(previous_step))
    return conditions
