"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def nulls_first_sort_key(*columns: str) -> Callable[[dict], list]:
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def production_events(deliveries: Iterable[dict]) -> list[dict]:
    deliveries_by_event = group_rows(
        (row for row in deliveries if row["environment"] == "prod"), "event_id"
    )
    return [
        min(rows, key=nulls_first_sort_key("received_at", "loaded_at"))
        for rows in deliveries_by_event.values()
    ]


def group_lifecycle_events(deliveries: Iterable[dict]) -> dict[tuple, list[dict]]:
    status_changes = production_events(
        row for row in deliveries if row["new_status"] is not None
    )
    sorted_changes = sorted(
        status_changes,
        key=nulls_first_sort_key("occurred_at", "sequence_number", "event_id"),
    )
    return group_rows(sorted_changes, "entity_type", "entity_id")


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbors = defaultdict(set)
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    components = []
    while neighbors:
        component, frontier = set(), {next(iter(neighbors))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors.pop(node) for node in frontier)) - component
            )
        components.append(component)
    return components


def compute_causal_positions(deliveries: Iterable[dict]) -> dict[str, int]:
    positions = {}
    sequence_key = nulls_first_sort_key("sequence_number")
    for remaining in group_lifecycle_events(deliveries).values():
        status = None
        for position in range(1, len(remaining) + 1):
            tied = [
                row
                for row in remaining
                if row["occurred_at"] == remaining[0]["occurred_at"]
            ]
            candidates = [
                row
                for service_events in group_rows(tied, "source_service").values()
                for row in service_events
                if sequence_key(row) == min(map(sequence_key, service_events))
            ]
            preferred = [row for row in candidates if row["previous_status"] == status]
            next_event = min(preferred or candidates, key=lambda row: row["event_id"])
            remaining.remove(next_event)
            positions[next_event["event_id"]], status = (
                position,
                next_event["new_status"],
            )
    return positions
