import json

import pytest

from tests.brute_force import find_connected_components, production_events, read_rows
from tests.rows import at, collect_by_key, event, events, values
from wayledger.events import journeys
from wayledger.events.stitching import stitch_journeys
from wayledger.plans.journeys.jobs import journey_stitching


def journey(correlation_id: str, *event_names: str) -> list[dict]:
    return [
        event(
            f"{correlation_id}{n}",
            correlation_id=correlation_id,
            event_name=name,
            occurred_at=at(minutes=n),
        )
        for n, name in enumerate(event_names)
    ]


@pytest.mark.usefixtures("any_slicing")
def test_timeline_returns_requested_journey_in_order(spark):
    steps = journey("wanted", *"abcdefgh")
    steps[-1] |= {"payload": '{"amount_usd": "12.5"}', "environment": "staging"}
    events_df = events(spark, *reversed(steps), steps[0], *journey("other", "a"))
    timeline_df = journeys.journey_timeline(events_df, "wanted")
    assert values(timeline_df, "step_no", "event_name") == list(
        enumerate("abcdefgh", 1)
    )
    assert values(timeline_df, "amount_usd") == [None] * 7 + [12.5]


def test_summary_reports_first_non_null_subject_and_distinct_steps(spark):
    steps = journey("f", "search", "click", "search", "approve")
    for step, subject in zip(steps, [None, "traveler", "colleague", None]):
        step |= {"subject_user_id": subject, "actor_id": "approver"}
    summary_df = journeys.summarize_journeys(events(spark, *steps))
    assert values(summary_df) == [
        ("f", "traveler", at(), at(minutes=3), 4, 1, "search>click>approve")
    ]


def test_funnel_step_counts_only_after_previous_step(spark):
    search, book, approve, pay = journeys.FUNNEL_STEPS.values()
    events_df = events(
        spark,
        *journey("whole", search, book, approve, pay),
        *journey("paid early", search, book, pay, approve, pay),
        *journey("skipped", search, approve, pay),
        *journey("looked", search),
        *journey("never searched", book, approve),
    )
    assert values(journeys.journey_funnel(events_df)) == [
        (1, "search", 4, None, 1.0),
        (2, "book", 2, 0.5, 0.5),
        (3, "approve", 2, 1.0, 0.5),
        (4, "pay", 1, 0.5, 0.25),
    ]


def test_stitching_links_shared_keys_but_ignores_hotels_and_cross_type_id_collisions(
    spark,
):
    hotel = {"entity_type": "hotel", "entity_id": "shared hotel"}
    events_df = events(
        spark,
        event("a", correlation_id="first flow", entity_type="search", entity_id="s"),
        event("b", payload='{"search_id": "s"}', **hotel),
        event("c", correlation_id="first flow"),
        event(
            "d",
            correlation_id="second flow",
            entity_type="payment",
            payload='{"reservation_id": "trip"}',
        ),
        event("e", **hotel),
        event("f", correlation_id="trip", **hotel),
    )
    stitched = collect_by_key(
        stitch_journeys(events_df), "event_id", "journey_id", "journey_events"
    )
    assert stitched == dict.fromkeys("abcd", ("a", 4)) | {"e": ("e", 1), "f": ("f", 1)}


def get_link_keys(row: dict) -> list[tuple]:
    try:
        payload = json.loads(row["payload"] or "")
    except ValueError:
        payload = None
    fields = payload if isinstance(payload, dict) else {}
    link_keys = [("event", row["event_id"]), ("flow", row["correlation_id"])]
    link_keys += [
        ("search", fields.get("search_id")),
        ("booking", fields.get("reservation_id")),
    ]
    if row["entity_type"] in ("search", "booking", "payment"):
        link_keys.append((row["entity_type"], row["entity_id"]))
    return [key for key in link_keys if isinstance(key[1], str)]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_stitching_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    rows = production_events(read_rows(data_dir, "bi_events"))
    for component in find_connected_components(
        (("event", row["event_id"]), key) for row in rows for key in get_link_keys(row)
    ):
        event_ids = [
            node_id for node_type, node_id in component if node_type == "event"
        ]
        expected |= dict.fromkeys(event_ids, (min(event_ids), len(event_ids)))
    assert (
        collect_by_key(
            journey_stitching(spark, data_dir),
            "event_id",
            "journey_id",
            "journey_events",
        )
        == expected
    )
