"""Deduplicate deliveries into events. The log has at-least-once delivery, so nearly every job starts here.

The environment filter is applied before deduplication, and all other filters after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when, xxhash64

from wayledger.functions.json_values import (
    get_field,
    parse_document,
    quote_lossy_numbers,
)
from wayledger.operators.latest import first_per_key
from wayledger.schemas import EVENTS

# The ID comes first because sort comparisons are fastest on the leading key.
ENTITY_KEY = ("entity_id", "entity_type")
EVENT_ORDER = ("occurred_at", "sequence_number", "event_id")
# A replay changes the arrival columns and leaves the content columns unchanged.
ARRIVAL_COLUMNS = ("received_at", "loaded_at")
CONTENT_COLUMNS = tuple(name for name in EVENTS.names if name not in ARRIVAL_COLUMNS)
# `line_id` only exists in a stored log, where bulk-loaded rows (null) sort before feed lines.
DELIVERY_ORDER = (*ARRIVAL_COLUMNS, "line_id")


def filter_production(log: DataFrame, environment: str = "prod") -> DataFrame:
    """Filter out test and bot traffic, which is logged but must be excluded from business metrics."""
    return log.filter(col("environment") == environment)


def filter_lifecycle_deliveries(log: DataFrame, environment: str = "prod") -> DataFrame:
    """Return deliveries that record a booking or payment status transition."""
    return filter_production(log, environment).filter(isnotnull("new_status"))


def event_dedup(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the earliest delivery of each event, ordered by receive time and then load time.

    If `columns` are given, only those and `event_id` are shuffled and returned.
    """
    order_columns = [name for name in DELIVERY_ORDER if name in log.columns]
    if not columns:
        return first_per_key(log, ["event_id"], order_columns)
    return first_per_key(
        log.select("event_id", *order_columns, *columns), ["event_id"], order_columns
    ).drop(*order_columns)


def get_lifecycle_events(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated production status changes with their entity key, sort keys, `new_status` and `columns`."""
    return event_dedup(
        filter_lifecycle_deliveries(log),
        *ENTITY_KEY,
        "occurred_at",
        "sequence_number",
        "new_status",
        *columns
    )


def filter_booking_events(events: DataFrame) -> DataFrame:
    return events.filter(col("entity_type") == "booking").withColumnRenamed(
        "entity_id", "reservation_id"
    )


def content_hash() -> Column:
    """Hash the content columns so exact replays match. Null flags are included because xxhash64 skips nulls."""
    return xxhash64(*CONTENT_COLUMNS, *map(isnull, CONTENT_COLUMNS))


def has_event_name(event_name: str) -> Column:
    return col("event_name") == event_name


def with_parsed_payload(
    log: DataFrame, only: Column | None = None, for_amounts: bool = False
) -> DataFrame:
    """Parse each payload once for `get_payload_field`, optionally limited to rows matching `only`.

    Set `for_amounts` to preserve full numeric precision, at the cost of parsing some numbers as strings.
    """
    payload_json = (
        quote_lossy_numbers(col("payload")) if for_amounts else col("payload")
    )
    payload_df = log.withColumn(
        "parsed_payload", payload_json if only is None else when(only, payload_json)
    )
    return payload_df.withColumn(
        "parsed_payload", parse_document(col("parsed_payload"))
    )


def get_payload_field(path: str) -> Column:
    """Return the JSON value at `path` in the parsed payload, for use with the `json_values` functions."""
    return get_field(col("parsed_payload"), path)
