"""Tests for lifecycle state, gap detection, outcome probabilities and state repair in the event log."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import group_lifecycle_events, read_rows
from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    event,
    events,
    make_df,
    sighting,
    make_raw_reservations_df,
    values,
)
from tests.sql_comparison import diff_against_sql, open_tables
from wayledger.events import chains, reconcile, state, stays
from wayledger.events.deliveries import event_dedup
from wayledger.plans.lifecycle import jobs
from wayledger.plans.portable_sql import portable_sql
from wayledger.schemas import ALLOWED_TRANSITIONS
from wayledger.sources.event_log import EventLog


def test_deduplication_keeps_first_received_delivery(spark):
    events_df = events(
        spark,
        event("a", payload="replay", received_at=at(days=30), loaded_at=None),
        event("a", payload="original"),
        event("b", payload="replay"),
        event("b", payload="original", received_at=None),
    )
    assert collect_by_key(event_dedup(events_df), "event_id", "payload") == {
        "a": "original",
        "b": "original",
    }
    assert collect_multiset(event_dedup(event_dedup(events_df))) == collect_multiset(
        event_dedup(events_df)
    )


def test_current_state_breaks_ties_by_sequence_number_and_ignores_non_production_events(
    spark,
):
    events_df = events(
        spark,
        event("z", ">initialized", sequence_number=1),
        event("a", "initialized>requested", sequence_number=2),
        event("a", "initialized>cancelled", environment="staging", received_at=None),
        *(
            event(str(env), ">lost", environment=env, occurred_at=at(days=1))
            for env in ("PROD", None)
        ),
    )
    assert values(state.get_current_state(events_df), "current_status") == ["requested"]


@pytest.mark.usefixtures("any_slicing")
def test_chain_gaps_flags_missing_event_or_previous_status_but_not_first_event_or_replay(
    spark,
):
    transitions = [
        "initialized>requested",
        "approved>completed",
        "completed>cancelled",
        ">reopened",
    ]
    chain = [
        event(f"e{n}", transition, occurred_at=at(hours=n))
        for n, transition in enumerate(transitions)
    ]
    gaps_df = chains.chain_gaps(events(spark, *chain, *chain))
    assert collect_by_key(
        gaps_df, "event_id", "expected_previous_status", "claimed_previous_status"
    ) == {
        "e1": ("requested", "approved"),
        "e3": ("cancelled", None),
    }


def test_shortest_path_ties_are_broken_lexicographically_by_status(spark):
    # If paths were compared as concatenated strings, "b!>" would sort before "b>".
    rules = ["a>b!", "a>b", "b!>c", "b>d", "c>end", "d>end", "end>a"]
    allowed_df = make_df(
        spark, ALLOWED_TRANSITIONS, [("booking", *rule.split(">")) for rule in rules]
    )
    events_df = events(
        spark, event("1", ">a"), event("2", "end>a"), event("3", "nowhere>a")
    )
    inferred_df = chains.infer_missing_transitions(
        chains.chain_gaps(events_df), allowed_df
    )
    assert collect_by_key(inferred_df, "event_id", "missing_steps", "missing_path") == {
        "2": (3, "a>b>d>end"),
        "3": (None, None),
    }


def test_outcome_probabilities_converge_for_retry_loop(spark):
    transitions = [("trying", "failed")] * 998 + [("failed", "trying")] * 997
    transitions += [("trying", "paid")] * 2 + [("failed", None), ("paid", None)]
    transitions_df = make_df(
        spark, "status string, next_status string", transitions
    ).withColumn("entity_type", lit("payment"))
    probabilities_df = stays.compute_outcome_probabilities(transitions_df)
    assert collect_by_key(
        probabilities_df.filter("status = 'trying'"), "final_status", "probability"
    ) == pytest.approx({"paid": 2 / 3, "failed": 1 / 3})
    assert values(probabilities_df.filter("status = 'paid'"), "final_status") == [
        "paid"
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_outcome_probabilities_match_iterated_markov_chain(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    transition_counts = defaultdict(Counter)
    for (entity_type, _), rows in group_lifecycle_events(
        read_rows(data_dir, "bi_events")
    ).items():
        for status, next_status in pairwise(
            [*(row["new_status"] for row in rows), None]
        ):
            transition_counts[entity_type, status][next_status] += 1
    expected = Counter()
    for entity_type, start_status in transition_counts:
        distribution = {start_status: 1.0}
        for _ in range(1000):
            next_distribution = Counter()
            for status, probability in distribution.items():
                for next_status, count in transition_counts[
                    entity_type, status
                ].items():
                    acc, key = (
                        (next_distribution, next_status)
                        if next_status
                        else (expected, (entity_type, start_status, status))
                    )
                    acc[key] += (
                        probability
                        * count
                        / transition_counts[entity_type, status].total()
                    )
            distribution = next_distribution

    actual = {
        row[:3]: row[3]
        for row in values(jobs.status_outcome_probabilities(spark, data_dir))
    }
    assert actual == pytest.approx(dict(expected))


def test_merged_state_is_independent_of_batching(spark, folder):
    old = event("1", ">requested")
    new = event("2", "requested>approved", occurred_at=at(days=1))
    other = event("3", ">requested", entity_id="other")
    table = state.open_state_table(spark, folder)
    batches = [[old], [new, other], [old, other]]
    actions = [
        collect_by_key(
            state.merge_state(table, events(spark, *b)), "entity_id", "merge_action"
        )
        for b in batches
    ]
    assert actions == [
        {"trip": "inserted"},
        {"trip": "updated", "other": "inserted"},
        {"trip": "unchanged", "other": "unchanged"},
    ]
    assert collect_multiset(table.rows()) == collect_multiset(
        state.get_current_state(events(spark, old, new, other))
    )


def test_state_repair_is_idempotent_and_resolves_all_mismatches(spark, folder):
    log = EventLog(spark, folder)
    log.start_from(
        events(
            spark, event("1", ">requested"), event("2", ">approved", entity_id="fine")
        )
    )
    files_before = list_data_files(f"{folder}/event_log")
    source_statuses = {"trip": "approved", "fine": "approved", "unlogged": "pending"}
    snapshots_df = make_raw_reservations_df(
        spark,
        *(
            sighting(0, status, reservation_id=key)
            for key, status in source_statuses.items()
        ),
    )
    corrections_df = reconcile.state_corrections(
        reconcile.reconcile_bookings(log.read_all(), snapshots_df), lit(at(seconds=1))
    )
    correction_ids = set(values(corrections_df, "event_id"))

    log.append(corrections_df.filter("entity_id = 'trip'"))
    assert values(
        reconcile.apply_state_corrections(log, snapshots_df), "entity_id", "new_status"
    ) == [("unlogged", "requested")]
    assert reconcile.apply_state_corrections(log, snapshots_df).isEmpty()
    assert sorted(values(log.read_all(), "event_id")) == sorted(
        {"1", "2"} | correction_ids
    )
    assert collect_multiset(
        reconcile.reconcile_bookings(log.read_all(), snapshots_df), "outcome"
    ) == {"match": 3}
    assert files_before < list_data_files(f"{folder}/event_log")


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_corrections_match_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    corrections = jobs.state_forward_repair(spark, data_dir).toArrow()
    assert len(set(corrections["event_id"].to_pylist())) == corrections.num_rows
    without_ids = corrections.drop_columns("event_id")
    assert (
        diff_against_sql(
            open_tables(data_dir), without_ids, portable_sql("state_corrections")
        )
        == {}
    )
