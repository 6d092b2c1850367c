"""Current entity state. The log does not store it, so each entity's status is derived from its latest event."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from wayledger.events.deliveries import (
    ENTITY_KEY,
    get_lifecycle_events,
    filter_lifecycle_deliveries,
)
from wayledger.functions.values import is_distinct_from
from wayledger.operators.latest import last_per_key
from wayledger.schemas import LONG, STRING, TIMESTAMP, schema_of
from wayledger.sources.tables import DatePartitionedTable
from wayledger.sources.upsert import merge_upsert

ENTITY_STATE_SCHEMA = schema_of(
    entity_type=STRING,
    entity_id=STRING,
    current_status=STRING,
    status_since=TIMESTAMP,
    last_event_id=STRING,
    last_sequence_number=LONG,
)
_VERSION_COLUMNS = (
    "status_since",
    "last_sequence_number",
    "last_event_id",
    "current_status",
)
_REPORTED_COLUMNS = ("current_status", "status_since", "last_event_id")


def aggregate_entity_state(events: DataFrame) -> DataFrame:
    """Return each entity's latest state from the given lifecycle events. `events` may be a streaming DataFrame."""
    states = events.withColumnsRenamed(
        {
            "new_status": "current_status",
            "occurred_at": "status_since",
            "event_id": "last_event_id",
            "sequence_number": "last_sequence_number",
        }
    )
    return last_per_key(
        states.select(ENTITY_STATE_SCHEMA.names), ENTITY_KEY, _VERSION_COLUMNS
    )


def get_current_state(log: DataFrame) -> DataFrame:
    return aggregate_entity_state(get_lifecycle_events(log))


def get_bitemporal_state(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each entity's status at `as_of`, based both on the events loaded by then and on all events known now."""
    log_as_of = log.filter(col("occurred_at") <= as_of)
    known_states, actual_states = (
        get_current_state(deliveries).select(
            *ENTITY_KEY, col("current_status").alias(name)
        )
        for name, deliveries in (
            ("known_status", log_as_of.filter(col("loaded_at") <= as_of)),
            ("actual_status", log_as_of),
        )
    )
    is_mismatch = is_distinct_from("known_status", "actual_status").alias("was_wrong")
    joined = known_states.join(actual_states, list(ENTITY_KEY), "full")
    return joined.select(
        "entity_type", "entity_id", "known_status", "actual_status", is_mismatch
    )


def open_state_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the state table, partitioned by last change date so that merges avoid rewriting long-inactive entities."""
    return DatePartitionedTable(
        spark,
        path,
        ENTITY_STATE_SCHEMA,
        "status_date",
        "status_since",
        cluster_by=ENTITY_KEY,
    )


def merge_state(table: DatePartitionedTable, deliveries: DataFrame) -> DataFrame:
    """Upsert entity state from new deliveries. Replaying an old event never overwrites newer state.

    Returns the whole table with this merge's `merge_action`: inserted, updated or unchanged.
    """
    changes = merge_upsert(
        table,
        aggregate_entity_state(filter_lifecycle_deliveries(deliveries)),
        ENTITY_KEY,
        version=_VERSION_COLUMNS,
    )
    has_reported_change = struct(*_REPORTED_COLUMNS) != struct(
        *(f"replaced.{name}" for name in _REPORTED_COLUMNS)
    )
    action = when(isnull("replaced"), "inserted").when(has_reported_change, "updated")
    merged = table.rows().join(
        changes.select(*ENTITY_KEY, action.alias("merge_action")),
        list(ENTITY_KEY),
        "left",
    )
    return merged.select(
        "entity_type", "entity_id", *_REPORTED_COLUMNS, "merge_action"
    ).fillna({"merge_action": "unchanged"})
