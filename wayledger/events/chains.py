"""Status chain validation. Each event records its previous status, which makes missing events detectable."""

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    when,
)

from wayledger.events.deliveries import (
    ENTITY_KEY,
    EVENT_ORDER,
    get_lifecycle_events,
    filter_lifecycle_deliveries,
)
from wayledger.functions.values import is_distinct_from
from wayledger.operators.joins import lookup_join
from wayledger.operators.ordered import OrderedGroups, lag_scan

_GAP_STATUS_COLUMNS = ["expected_previous_status", "claimed_previous_status"]
_ROUTES_SCHEMA = "entity_type string, expected_previous_status string, claimed_previous_status string, route array<string>"


def chain_gaps(log: DataFrame) -> DataFrame:
    """Return events whose `previous_status` differs from the preceding event's `new_status`.

    An entity's first event is not checked. A missing first or last event is not detected.
    """
    event_order = OrderedGroups(
        filter_lifecycle_deliveries(log), ENTITY_KEY, EVENT_ORDER
    )
    events = get_lifecycle_events(
        log, "event_name", col("previous_status").alias("claimed_previous_status")
    )
    lagged_df = event_order.annotate(
        events, expected_previous_status=lag_scan(col("new_status"))
    )
    gaps = lagged_df.filter(
        isnotnull("expected_previous_status") & is_distinct_from(*_GAP_STATUS_COLUMNS)
    )
    return gaps.select(
        "entity_type",
        "entity_id",
        "event_id",
        "event_name",
        "occurred_at",
        *_GAP_STATUS_COLUMNS,
    )


def compare_gaps(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `chain_gaps` results and set `gap_state` to closed, open or new."""
    details = struct("entity_type", "entity_id", *_GAP_STATUS_COLUMNS)
    joined_df = before_df.select("event_id", details.alias("before")).join(
        after_df.select("event_id", details.alias("after")), "event_id", "full"
    )
    gap_state = (
        when(isnull("after"), "closed").when(isnull("before"), "new").otherwise("open")
    )
    gaps = joined_df.withColumns(
        {"gap": coalesce("after", "before"), "gap_state": gap_state}
    )
    return gaps.select("event_id", "gap.*", "gap_state")


def illegal_transitions(log: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return events whose reported transition is not allowed for their entity type, excluding creation events."""
    transitions = get_lifecycle_events(log, "previous_status", "source_service").filter(
        isnotnull("previous_status")
    )
    return transitions.join(
        allowed, ["entity_type", "previous_status", "new_status"], "left_anti"
    ).select(
        "event_id",
        "entity_type",
        "entity_id",
        "previous_status",
        "new_status",
        "occurred_at",
        "source_service",
    )


def infer_missing_transitions(gaps: DataFrame, allowed: DataFrame) -> DataFrame:
    """Find each gap's shortest allowed path from the expected to the claimed status, or null if none exists."""
    routes = allowed.groupBy("entity_type").applyInArrow(
        _find_shortest_routes, _ROUTES_SCHEMA
    )
    return lookup_join(gaps, routes, ["entity_type", *_GAP_STATUS_COLUMNS]).select(
        "event_id",
        "entity_type",
        "entity_id",
        *_GAP_STATUS_COLUMNS,
        (array_size("route") - 1).alias("missing_steps"),
        array_join("route", ">").alias("missing_path"),
    )


def _find_shortest_routes(rules: pa.Table) -> pa.Table:
    """Run breadth-first search on one entity type's transitions. Sorting the edges breaks ties lexicographically."""
    adjacency = defaultdict(list)
    for source, target in sorted(
        zip(rules["previous_status"].to_pylist(), rules["new_status"].to_pylist())
    ):
        adjacency[source].append(target)

    routes = []
    for source in list(adjacency):
        route_to = {source: [source]}
        frontier = deque([source])
        while frontier:
            status = frontier.popleft()
            for target in adjacency[status]:
                if target not in route_to:
                    route_to[target] = [*route_to[status], target]
                    frontier.append(target)
        routes.extend(route_to.values())
    return pa.table(
        {
            "entity_type": pa.repeat(rules["entity_type"][0], len(routes)),
            "expected_previous_status": [route[0] for route in routes],
            "claimed_previous_status": [route[-1] for route in routes],
            "route": routes,
        }
    )
