"""Causal ordering by timestamp, sequence number within a service, status links across services, then event ID.

An instant is a group of events with the same entity and timestamp. Nearly all instants contain a single event,
or distinct sequence numbers from one service, and need no tie-breaking. The rest are ambiguous (`is_contested`):
their order depends on the entity's entry status and is resolved in Python while iterating over the sorted rows.
"""

from collections import defaultdict, deque, namedtuple
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    max_by,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wayledger.events.deliveries import (
    ENTITY_KEY,
    EVENT_ORDER,
    get_lifecycle_events,
    filter_lifecycle_deliveries,
)
from wayledger.operators.joins import lookup_join
from wayledger.operators.ordered import OrderedGroups, lead_scan, lag_scan
from wayledger.scratch import materialize

_Event = namedtuple(
    "_Event", "source_service sequence_number event_id previous_status new_status"
)
# An instant is identified by its minimum event ID.
_CONTEXT_COLUMNS = ("instant", "entry_status", "depends_on")
# Maps each possible entry status of an instant to its exit status. The first
# outcome is the default for entry statuses that are not listed.
_OUTCOMES_SCHEMA = "instant string, depends_on string, outcomes array<struct<entry: string, exit: string>>"
_ROWS_PER_BATCH = 10_000


def assign_causal_order(log: DataFrame) -> DataFrame:
    """Number each entity's lifecycle events from 1. Sequence numbers are never compared across services."""
    clock_order = OrderedGroups(
        filter_lifecycle_deliveries(log), ENTITY_KEY, EVENT_ORDER
    )
    events = clock_order.number(
        get_lifecycle_events(log, "previous_status", "source_service"), "clock_no"
    )
    events = materialize(events, "events")
    ties = materialize(_find_timestamp_ties(events), "instants")

    exit_statuses = _resolve_exit_statuses(
        _partition_and_sort_ties(events, ties.where("precedes_contested"))
    )
    ties_with_entry = lookup_join(
        ties, exit_statuses.toDF("depends_on", "exit_status"), ["depends_on"]
    )
    ties_with_entry = ties_with_entry.withColumn(
        "entry_status", coalesce("exit_status", "entry_status")
    )
    ranked_df = _apply_per_instant(
        _partition_and_sort_ties(events, ties_with_entry),
        _rank_tied_events,
        "instant string, event_id string, place long",
    )
    causal_positions = lookup_join(ranked_df, ties, ["instant"]).selectExpr(
        "event_id", "first_no + place AS causal_no"
    )
    return events.join(causal_positions, "event_id", "left").select(
        *(
            "entity_type",
            "entity_id",
            "event_id",
            "occurred_at",
            "previous_status",
            "new_status",
        ),
        coalesce("causal_no", "clock_no").alias("causal_no"),
    )


def _find_timestamp_ties(events: DataFrame) -> DataFrame:
    """Return ambiguous instants with their `entry_status`, or `depends_on` if the previous one is also ambiguous."""
    has_multiple_services = F.min(struct("source_service")) != F.max(
        struct("source_service")
    )
    instants = events.groupBy(*ENTITY_KEY, "occurred_at").agg(
        F.min("event_id").alias("instant"),
        F.min("clock_no").alias("first_no"),
        max_by("new_status", "clock_no").alias("last_status"),
        (
            has_multiple_services
            | (count_distinct(struct("sequence_number")) < count("*"))
        ).alias("is_contested"),
    )
    exit_state = struct(
        when(col("is_contested"), col("instant")).alias("depends_on"),
        when(~col("is_contested"), col("last_status")).alias("entry_status"),
    )
    linked_df = OrderedGroups(events, ENTITY_KEY, ["occurred_at"]).annotate(
        instants,
        handover=lag_scan(exit_state),
        precedes_contested=lead_scan(col("is_contested")),
    )
    return linked_df.where("is_contested").select("*", "handover.*").drop("handover")


def _partition_and_sort_ties(events: DataFrame, instants: DataFrame) -> DataFrame:
    tied_events = lookup_join(
        events, instants, [*ENTITY_KEY, "occurred_at"], "inner"
    ).select(*_CONTEXT_COLUMNS, *_Event._fields)
    return tied_events.repartition("instant").sortWithinPartitions(
        "instant", *_Event._fields
    )


def _apply_per_instant(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each instant's events and context, and return the rows it yields."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            result
            for context, tied_rows in groupby(
                rows, itemgetter(slice(len(_CONTEXT_COLUMNS)))
            )
            for result in func(
                [_Event._make(row[len(_CONTEXT_COLUMNS) :]) for row in tied_rows],
                *context,
            )
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, schema)


def _resolve_exit_statuses(tied_events: DataFrame) -> DataFrame:
    """Compute the exit status of each instant.

    A chain of ambiguous instants can be arbitrarily long, so this uses pointer jumping instead of traversing
    it in one task. Each iteration composes an instant's outcomes with those of its dependency, doubling the
    span covered. An instant is resolved once all entry statuses map to the same exit status.
    """
    outcomes_df = _apply_per_instant(tied_events, _enumerate_outcomes, _OUTCOMES_SCHEMA)
    is_resolved = size(array_distinct("outcomes.exit")) == 1
    while True:
        outcomes_df = materialize(outcomes_df, "outcomes")
        unresolved_df = outcomes_df.where(~is_resolved)
        if unresolved_df.isEmpty():
            return outcomes_df.select("instant", get("outcomes.exit", 0))
        predecessors = outcomes_df.selectExpr(
            "instant AS depends_on", "struct(depends_on, outcomes) AS earlier"
        )
        composed_df = lookup_join(unresolved_df, predecessors, ["depends_on"]).select(
            "instant",
            "earlier.depends_on",
            transform("earlier.outcomes", _compose_outcome).alias("outcomes"),
        )
        outcomes_df = outcomes_df.where(is_resolved).unionByName(composed_df)


def _compose_outcome(earlier: Column) -> Column:
    """Compose an outcome of the preceding span with the current row's `outcomes`."""
    matches = F.filter("outcomes", lambda outcome: outcome["entry"] == earlier["exit"])
    next_outcome = coalesce(get(matches, 0), get("outcomes", 0))
    return struct(earlier["entry"].alias("entry"), next_outcome["exit"].alias("exit"))


def _rank_tied_events(
    events: list[_Event], instant: str, entry: str | None, depends_on: str | None
) -> Iterator[tuple]:
    return (
        (instant, events[index].event_id, rank)
        for rank, index in enumerate(_break_ties(events, entry))
    )


def _enumerate_outcomes(
    events: list[_Event], instant: str, entry: str | None, depends_on: str | None
) -> list[tuple]:
    def get_exit_status(entry_status: object) -> str:
        return events[_break_ties(events, entry_status)[-1]].new_status

    if depends_on is None:
        return [(instant, None, [(None, get_exit_status(entry))])]
    # The entry status only selects the first event, which must have its service's lowest sequence number.
    min_sequence = {
        event.source_service: event.sequence_number for event in reversed(events)
    }
    entry_statuses = sorted(
        {
            e.previous_status
            for e in events
            if e.sequence_number == min_sequence[e.source_service]
        }
        - {None}
    )
    return [
        (
            instant,
            depends_on,
            [
                (None, get_exit_status(object())),
                *((status, get_exit_status(status)) for status in entry_statuses),
            ],
        )
    ]


def _break_ties(events: list[_Event], status: object) -> list[int]:
    """Return event indices in causal order. `events` must be sorted by service and sequence number.

    Candidates are the events with their service's lowest remaining sequence number. Each step picks the
    lowest ID among candidates whose `previous_status` matches `status`, or among all candidates if none match.
    """
    sequence_groups = defaultdict(deque)
    for (service, _), group in groupby(
        range(len(events)), lambda index: events[index][:2]
    ):
        sequence_groups[service].append(set(group))
    candidates = []
    candidates_by_status = defaultdict(list)
    ordered_indices = {}

    def enqueue_next_group(service: str | None) -> None:
        for index in sequence_groups[service][0] if sequence_groups[service] else ():
            event = events[index]
            heappush(candidates, (event.event_id, index))
            heappush(
                candidates_by_status[event.previous_status], (event.event_id, index)
            )

    for service in sequence_groups:
        enqueue_next_group(service)
    while len(ordered_indices) < len(events):
        event_id, index = heappop(candidates_by_status[status] or candidates)
        if event_id not in ordered_indices:
            ordered_indices[event_id] = index
            status, service = events[index].new_status, events[index].source_service
            sequence_groups[service][0].remove(index)
            if not sequence_groups[service][0]:
                sequence_groups[service].popleft()
                enqueue_next_group(service)
    return list(ordered_indices.values())
