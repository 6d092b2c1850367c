import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from tests.brute_force import (
    compute_causal_positions,
    group_rows,
    group_lifecycle_events,
    read_rows,
)
from tests.rows import at, collect_by_key, event, events, collect_records, values
from wayledger.events import clock_skew
from wayledger.events.causal_order import assign_causal_order
from wayledger.events.clock_skew import order_by_status_links
from wayledger.operators.ordered import SLICE_ROWS_SETTING
from wayledger.plans.lifecycle import jobs


def make_sequential_events(spark, *transitions: str):
    return events(
        spark,
        *(
            event(f"e{n:03}", t, occurred_at=at(seconds=n))
            for n, t in enumerate(transitions)
        ),
    )


def test_status_links_override_sequence_numbers_across_services(spark):
    events_df = events(
        spark,
        event("c", ">initialized", sequence_number=70),
        event("b", "initialized>requested", sequence_number=71),
        event(
            "a", "requested>approved", sequence_number=1, source_service="approval-svc"
        ),
    )
    assert collect_by_key(assign_causal_order(events_df), "event_id", "causal_no") == {
        "c": 1,
        "b": 2,
        "a": 3,
    }


@pytest.mark.parametrize("start", ["failed", "processing"])
def test_initial_status_resolves_consecutive_timestamp_ties(spark, start):
    rows = [event("start", f">{start}", sequence_number=None)]
    for n in range(1, 21):
        rows += [
            event(
                f"{n}{transition}",
                transition,
                occurred_at=at(seconds=n),
                source_service=transition,
                sequence_number=n,
            )
            for transition in ("processing>failed", "failed>processing")
        ]
    ordered_df = assign_causal_order(events(spark, *rows))
    assert collect_by_key(
        ordered_df, "event_id", "causal_no"
    ) == compute_causal_positions(rows)
    assert values(ordered_df.filter("causal_no = 41"), "new_status") == [start]


@pytest.mark.usefixtures("any_slicing")
def test_causal_order_matches_brute_force_with_many_ties(spark):
    rng = random.Random(1)
    rows = [
        event(
            f"e{rng.random()}",
            f"{rng.choice(['', 'a', 'b', 'c'])}>{rng.choice('abc')}",
            entity_id=rng.choice(["stuck", f"k{n % 30}", f"k{n % 30}"]),
            occurred_at=at(seconds=rng.randrange(8)),
            source_service=rng.choice(["one", "two", None]),
            sequence_number=rng.choice([1, 2, 10, None]),
        )
        for n in range(600)
    ]
    assert collect_by_key(
        assign_causal_order(events(spark, *rows)), "event_id", "causal_no"
    ) == compute_causal_positions(rows)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_causal_order_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    positions = collect_by_key(
        jobs.event_causal_order(spark, data_dir), "event_id", "causal_no"
    )
    assert positions == compute_causal_positions(read_rows(data_dir, "bi_events"))


def test_clock_skewed_event_is_reordered_after_its_cause(spark):
    events_df = make_sequential_events(
        spark,
        ">initialized",
        "requested>approved",
        "initialized>requested",
        "approved>completed",
    )
    reordered_df = order_by_status_links(events_df).orderBy("clock_no")
    assert values(reordered_df, "true_no", "was_moved") == [
        (1, False),
        (3, True),
        (2, True),
        (4, False),
    ]
    assert all(values(reordered_df, "is_linked"))


def test_out_of_order_retry_loop_is_spliced_into_place(spark):
    events_df = make_sequential_events(
        spark, ">new", "trying>failed", "failed>trying", "new>trying", "trying>paid"
    )
    assert values(order_by_status_links(events_df).orderBy("true_no"), "clock_no") == [
        1,
        4,
        2,
        3,
        5,
    ]


def test_loops_of_all_entities_are_spliced_in_one_pass(spark, monkeypatch):
    transitions = (
        ">new",
        "trying>failed",
        "failed>trying",
        "new>trying",
        "trying>paid",
    )
    entities = [
        {"entity_type": entity_type, "entity_id": entity_id}
        for entity_type in ("booking", "payment")
        for entity_id in "ab"
    ]
    rows = [
        event(f"{entity_no}-{n}", transition, occurred_at=at(seconds=n), **entity)
        for entity_no, entity in enumerate(entities)
        for n, transition in enumerate(transitions)
    ]
    components_spy = Mock(wraps=clock_skew.connected_components)
    monkeypatch.setattr(clock_skew, "connected_components", components_spy)
    reordered_df = order_by_status_links(events(spark, *rows)).orderBy(
        "entity_type", "entity_id", "true_no"
    )
    assert values(reordered_df, "clock_no") == [1, 4, 2, 3, 5] * len(entities)
    # Connected components are computed once at the start and once after each pass.
    assert components_spy.call_count == 2


@pytest.mark.usefixtures("any_slicing")
def test_single_gap_reorders_whole_lifecycle_unless_entity_id_is_null(spark):
    steps = [*range(1, 20), 0]
    rows = [
        event(
            f"{entity}-{n}",
            f"s{n}>s{n + 1}" if n else ">s1",
            entity_id=entity,
            occurred_at=at(seconds=second),
        )
        for entity in ("trip", None)
        for second, n in enumerate(steps)
    ]
    reordered_df = order_by_status_links(events(spark, *rows)).orderBy(
        "entity_id", "clock_no"
    )
    assert values(reordered_df, "true_no") == [*range(1, 21), *(n + 1 for n in steps)]


def test_long_lifecycle_is_reordered_across_slices(spark, set_setting):
    set_setting(SLICE_ROWS_SETTING, 2000)
    steps = [*range(1, 19_999), 20_000, 19_999, *range(20_001, 25_000), 0]
    events_df = make_sequential_events(
        spark, *(f"s{n}>s{n + 1}" if n else ">s1" for n in steps)
    )
    reordered_df = order_by_status_links(events_df).orderBy("clock_no")
    assert values(reordered_df, "true_no", "is_linked") == [
        (n + 1, True) for n in steps
    ]


def test_reordering_puts_creation_first_and_preserves_per_service_order(spark):
    def make_lifecycle(
        entity: str, has_sequence_numbers: bool, *transitions: str
    ) -> list[dict]:
        return [
            event(
                f"{entity}{n}", transition, entity_id=entity, occurred_at=at(seconds=n)
            )
            | {"sequence_number": n if has_sequence_numbers else None}
            for n, transition in enumerate(transitions, 1)
        ]

    retry_transitions = (">new", "new>trying", "failed>trying", "trying>failed")
    rows = make_lifecycle(
        "creation after a gap",
        False,
        "requested>approved",
        ">initialized",
        "approved>completed",
    )
    rows += make_lifecycle("omitted status", False, "new>trying", ">failed")
    rows += make_lifecycle(
        "lost in a retry loop", True, *retry_transitions
    ) + make_lifecycle("skewed in a retry loop", False, *retry_transitions)
    histories = group_rows(
        collect_records(order_by_status_links(events(spark, *rows)).orderBy("true_no")),
        "entity_id",
    )
    assert {
        entity_id: [(row["clock_no"], row["is_linked"]) for row in history]
        for (entity_id,), history in histories.items()
    } == {
        "creation after a gap": [(2, True), (1, False), (3, True)],
        "omitted status": [(1, True), (2, False)],
        "lost in a retry loop": [(1, True), (2, True), (3, False), (4, True)],
        "skewed in a retry loop": [(1, True), (2, True), (4, True), (3, True)],
    }


def test_missing_event_is_flagged_as_gap_without_reordering(spark):
    events_df = make_sequential_events(
        spark,
        ">trying",
        "failed>trying",
        "trying>failed",
        "failed>trying",
        "trying>paid",
    )
    reordered_df = order_by_status_links(events_df).orderBy("true_no")
    assert values(reordered_df, "clock_no") == [1, 2, 3, 4, 5]
    assert values(reordered_df, "is_linked") == [True, False, True, True, True]


@pytest.mark.usefixtures("any_slicing")
def test_shuffled_complete_history_is_reordered_without_gaps(spark):
    rng, rows = random.Random(2), []
    for entity in range(40):
        statuses = ["", *rng.choices("abcd", k=rng.choice([1, 3, 8, 60]))]
        rows += [
            event(
                f"{entity}-{n}",
                f"{old}>{new}",
                entity_id=str(entity),
                occurred_at=at(seconds=rng.randrange(9)),
            )
            for n, (old, new) in enumerate(pairwise(statuses))
        ]
    reordered_rows = collect_records(
        order_by_status_links(events(spark, *rows)).orderBy("true_no")
    )
    assert len(reordered_rows) == len(rows)
    for history in group_rows(reordered_rows, "entity_id").values():
        assert [row["previous_status"] for row in history] == [
            None,
            *(row["new_status"] for row in history[:-1]),
        ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_reordering_numbers_every_event_once_and_never_adds_gaps(
    request, spark, tables
):
    def count_gaps(history: list[dict]) -> int:
        return sum(
            previous["new_status"] != current["previous_status"]
            for previous, current in pairwise(history)
        )

    data_dir = request.getfixturevalue(tables)
    clock_ordered = group_lifecycle_events(read_rows(data_dir, "bi_events"))
    reordered_rows = collect_records(
        jobs.clock_skew_event_order(spark, data_dir).orderBy("true_no")
    )
    link_ordered = group_rows(reordered_rows, "entity_type", "entity_id")
    assert link_ordered.keys() == clock_ordered.keys()
    for entity, history in link_ordered.items():
        assert [row["true_no"] for row in history] == list(
            range(1, len(clock_ordered[entity]) + 1)
        )
        assert (
            sum(not row["is_linked"] for row in history)
            == count_gaps(history)
            <= count_gaps(clock_ordered[entity])
        )
