"""Join events to the entities they reference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from wayledger.events.deliveries import (
    filter_booking_events,
    event_dedup,
    has_event_name,
    get_payload_field,
    filter_production,
    with_parsed_payload,
)
from wayledger.functions import json_values as js
from wayledger.functions.times import millis_between
from wayledger.operators.joins import lookup_join
from wayledger.operators.unions import labelled_union


def enrich_with_entities(
    events: DataFrame, tables_by_type: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each event to the table for its `entity_type`, setting `is_matched` if a matching row exists.

    Each table's first column must be its unique join key. Columns with the same name are merged.
    """
    keyed_tables = {
        entity_type: table.withColumnRenamed(table.columns[0], "entity_id")
        for entity_type, table in tables_by_type.items()
    }
    entities = labelled_union("entity_type", keyed_tables).select(
        lit(True).alias("is_matched"), "*"
    )
    return lookup_join(events, entities, ["entity_id", "entity_type"]).fillna(
        {"is_matched": False}
    )


def with_company(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the `company_id` of the subject user (not the actor), or null for guests."""
    return lookup_join(
        df,
        users.select(col("user_id").alias("subject_user_id"), "company_id"),
        ["subject_user_id"],
    )


def link_charges_to_bookings(log: DataFrame) -> DataFrame:
    """Join each charge to the booking in its payload and compute the delay since that booking's first event.

    Pay-later charges occur days later and outside the booking flow, so the payload holds the only join key.
    """
    is_charge = has_event_name("payment_charged")
    payload_fields = [
        js.as_text(get_payload_field(name)).alias(name)
        for name in ("reservation_id", "payment_policy")
    ]
    deliveries = with_parsed_payload(filter_production(log), only=is_charge)
    events = event_dedup(
        deliveries,
        "entity_type",
        "entity_id",
        "occurred_at",
        when(is_charge, struct(*payload_fields)).alias("charge"),
    )
    charges = events.filter(isnotnull("charge")).select(
        "event_id",
        col("entity_id").alias("payment_id"),
        "charge.*",
        col("occurred_at").alias("charged_at"),
    )
    bookings = (
        filter_booking_events(events)
        .groupBy("reservation_id")
        .agg(F.min("occurred_at").alias("booked_at"))
    )
    joined_df = lookup_join(charges, bookings, ["reservation_id"])
    return joined_df.withColumn("delay_ms", millis_between("booked_at", "charged_at"))
