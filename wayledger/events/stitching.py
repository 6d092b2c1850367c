"""Stitch together journeys whose correlation id was lost or changed partway through.

Each event has link keys (`labels`) for the search, booking and payment it refers to. Its graph node
(`anchor`) is its correlation id, falling back to a link key. Most link keys map to a single anchor and
add no connections, so only anchors that share a link key enter the connected components search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from wayledger.events.deliveries import (
    event_dedup,
    get_payload_field,
    filter_production,
    with_parsed_payload,
)
from wayledger.functions import json_values as js
from wayledger.operators.graphs import connected_components
from wayledger.operators.joins import lookup_join
from wayledger.scratch import materialize

# Entities that belong to a single journey. Hotels and users span many journeys, so they cannot be link keys.
_LINKING_ENTITIES = ("search", "booking", "payment")
# Payload fields that reference a linking entity, mapped to its entity type.
_LINKING_FIELDS = {"search_id": "search", "reservation_id": "booking"}


def stitch_journeys(log: DataFrame) -> DataFrame:
    """Assign each event to a journey: all events transitively connected to it by a correlation id or link key.

    `journey_id` is the journey's minimum event id and `journey_events` is its event count.
    """
    events = materialize(_assign_event_anchors(log), "labels")
    components = connected_components(_build_anchor_edges(events)).withColumnRenamed(
        "node", "anchor"
    )
    return lookup_join(
        events.drop("labels"),
        _aggregate_journeys_by_anchor(events, components),
        ["anchor"],
    ).drop("anchor")


def _assign_event_anchors(log: DataFrame) -> DataFrame:
    linking_entity_id = when(
        col("entity_type").isin(*_LINKING_ENTITIES), col("entity_id")
    )
    link_keys = array(
        _make_link_key(col("entity_type"), linking_entity_id),
        *(
            _make_link_key(lit(entity_type), js.string_only(get_payload_field(name)))
            for name, entity_type in _LINKING_FIELDS.items()
        ),
    )
    anchor = coalesce(
        _make_link_key(lit("flow"), col("correlation_id")),
        array_min("labels"),
        _make_link_key(lit("event"), col("event_id")),
    )
    deliveries = with_parsed_payload(
        filter_production(log),
        only=js.may_contain_field(col("payload"), *_LINKING_FIELDS),
    )
    return event_dedup(
        deliveries, "correlation_id", link_keys.alias("labels")
    ).withColumn("anchor", anchor)


def _build_anchor_edges(events: DataFrame) -> DataFrame:
    """Build an edge from each anchor of a link key to that key's minimum anchor, avoiding all-pairs edges."""
    anchor_links = events.select("anchor", explode("labels").alias("label")).filter(
        isnotnull("label")
    )
    shared_keys = (
        anchor_links.groupBy("label")
        .agg(F.min("anchor").alias("least"), F.max("anchor").alias("greatest"))
        .filter(col("least") != col("greatest"))
    )
    return (
        lookup_join(anchor_links, shared_keys, ["label"], "inner")
        .select("anchor", "least")
        .toDF("node", "neighbor")
    )


def _aggregate_journeys_by_anchor(
    events: DataFrame, components: DataFrame
) -> DataFrame:
    """Aggregate events by anchor, then by connected component. An anchor with no component is its own journey."""
    anchor_stats = events.groupBy("anchor").agg(
        F.min("event_id").alias("first_event"), count("*").alias("events")
    )
    anchor_stats = materialize(
        anchor_stats.join(components, "anchor", "left"), "pieces"
    )
    component_stats = (
        anchor_stats.filter(isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("first_event").alias("journey_id"),
            F.sum("events").alias("journey_events"),
        )
    )
    return lookup_join(anchor_stats, component_stats, ["component"]).select(
        "anchor",
        coalesce("journey_id", "first_event").alias("journey_id"),
        coalesce("journey_events", "events").alias("journey_events"),
    )


def _make_link_key(key_type: Column, identifier: Column) -> Column:
    return concat(key_type, lit(":"), identifier)
