"""Test reports on small hand-built datasets against manually computed results."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    day,
    event,
    events,
    make_df,
    interaction,
    make_raw_payments_df,
    values,
)
from wayledger.events import chains, journeys, links, monitoring, reconcile, stays
from wayledger.payments import metrics
from wayledger.payments.facts import aggregate_to_payments
from wayledger.payments.staging import stg_payments
from wayledger.quality.findings import check_freshness
from wayledger.schemas import ALLOWED_TRANSITIONS, HOTELS, USERS

HOUR_MS = 3_600_000


def payments(spark, *rows):
    return aggregate_to_payments(stg_payments(make_raw_payments_df(spark, *rows)))


def make_charge_event(payment_id: str, payload: str, **overrides) -> dict:
    defaults = {
        "event_name": "payment_charged",
        "entity_type": "payment",
        "entity_id": payment_id,
        "payload": payload,
    }
    return event(payment_id, "processing>succeeded", **defaults | overrides)


def test_enrichment_joins_on_entity_type_and_id(spark):
    events_df = events(
        spark,
        event("booking"),
        event("hotel", entity_type="hotel"),
        event("lost", entity_id="other"),
    )
    entity_tables = {
        "booking": make_df(spark, "id string, company string", [("trip", "acme")]),
        "hotel": make_df(spark, "id string, city string", [("trip", "Oslo")]),
    }
    enriched = collect_by_key(
        links.enrich_with_entities(events_df, entity_tables),
        "event_id",
        "is_matched",
        "company",
        "city",
    )
    assert enriched == {
        "booking": (True, "acme", None),
        "hotel": (True, None, "Oslo"),
        "lost": (False, None, None),
    }


def test_links_charge_to_first_booking_event(spark):
    booking_events = [
        event("made", ">initialized"),
        event("asked", "initialized>requested", occurred_at=at(hours=1)),
    ]
    charge_event = make_charge_event(
        "paid", '{"reservation_id": "trip"}', occurred_at=at(hours=3)
    )
    events_df = events(
        spark, *booking_events, charge_event, make_charge_event("x", "{}")
    )
    assert collect_by_key(
        links.link_charges_to_bookings(events_df), "payment_id", "delay_ms"
    ) == {"paid": 3 * HOUR_MS, "x": None}


def test_validates_transitions_per_entity_type(spark):
    allowed_df = make_df(spark, ALLOWED_TRANSITIONS, [("booking", "a", "b")])
    rows = [
        event("legal", "a>b"),
        event("creation", ">z"),
        event("test", "b>a", environment="staging"),
    ]
    rows += [
        event("backwards", "b>a"),
        event("backwards", "b>a"),
        event("payment", "a>b", entity_type="payment"),
    ]
    assert collect_multiset(
        chains.illegal_transitions(events(spark, *rows), allowed_df), "event_id"
    ) == {"backwards": 1, "payment": 1}


def test_feed_is_stale_past_max_age_or_without_data(spark):
    rows = [
        ("edge", at()),
        ("edge", at(days=-5)),
        ("old", at(milliseconds=-1)),
        ("never", None),
    ]
    feeds_df = make_df(spark, "feed string, landed_at timestamp", rows)
    report_df = check_freshness(
        feeds_df, col("landed_at"), at(days=1), timedelta(days=1), by=["feed"]
    )
    assert collect_by_key(report_df, "feed", "is_stale") == {
        "edge": False,
        "old": True,
        "never": True,
    }


def test_retries_are_numbered_per_payment(spark):
    def make_retry_event(event_id: str, payment_id: str, hour: int) -> dict:
        entity = {"entity_type": "payment", "entity_id": payment_id}
        return event(
            event_id, "failed>processing", occurred_at=at(hours=hour), **entity
        )

    rows = [
        make_retry_event("a", "p", 2),
        make_retry_event("b", "p", 1),
        make_retry_event("b", "p", 1),
        make_retry_event("c", "q", 3),
    ]
    events_df = events(spark, *rows, event("booking", "failed>processing"))
    assert collect_by_key(
        stays.find_payment_retries(events_df), "event_id", "retry_no"
    ) == {"a": 2, "b": 1, "c": 1}


def test_service_lag_ignores_replays_and_null_timestamps(spark):
    rows = [
        event(f"e{minutes}", received_at=at(minutes=minutes)) for minutes in (1, 5, 6)
    ]
    rows += [event("e1", received_at=at(days=1)), event("untimed", received_at=None)]
    report_df = monitoring.compute_service_lag(events(spark, *rows))
    lag_metrics = values(
        report_df,
        "event_count",
        "timed_events",
        "late_events",
        "median_lag_ms",
        "max_lag_ms",
    )
    assert lag_metrics == [(4, 3, 1, 300_000, 360_000)]


def test_approval_latency_is_grouped_by_traveler_company(spark):
    rows = [
        event(booking_id, ">requested", entity_id=booking_id, subject_user_id="u")
        for booking_id in ("2", "24", "25", "open")
    ]
    rows += [
        event(f"ok{h}", "requested>approved", entity_id=str(h), occurred_at=at(hours=h))
        for h in (2, 24, 25)
    ]
    report_df = stays.compute_approval_latency(
        events(spark, *rows),
        make_df(spark, USERS, [{"user_id": "u", "company_id": "acme"}]),
    )
    metric_columns = (
        "requests",
        "still_pending",
        "slow_approvals",
        "median_latency_ms",
        "oldest_pending_since",
    )
    assert collect_by_key(report_df, "company_id", *metric_columns) == {
        "acme": (4, 1, 1, 24 * HOUR_MS, at())
    }


def test_zero_volume_day_is_an_anomaly(spark):
    events_df = events(
        spark, *(event(str(n), loaded_at=at(days=n)) for n in (0, 1, 2, 4))
    )
    daily_volume_df = monitoring.detect_volume_anomalies(
        events_df, baseline_days=2
    ).orderBy("load_date")
    assert values(daily_volume_df, "deliveries", "is_anomaly") == [
        (1, None),
        (1, None),
        (1, False),
        (0, True),
        (1, False),
    ]


def test_conversion_requires_later_booking_of_clicked_hotel(spark):
    def make_journey_events(
        correlation_id: str, booked_hotel_id: str, hour: int
    ) -> list[dict]:
        click = {
            "event_name": "search_result_clicked",
            "entity_type": "hotel",
            "entity_id": "h",
        }
        booking = {
            "payload": f'{{"hotel_id": "{booked_hotel_id}"}}',
            "occurred_at": at(hours=hour),
        }
        rows = event(f"click {correlation_id}", **click), event(
            f"book {correlation_id}", ">initialized", **booking
        )
        return [row | {"correlation_id": correlation_id} for row in rows]

    events_df = events(
        spark,
        *make_journey_events("yes", "h", 1),
        *make_journey_events("too early", "h", -1),
        *make_journey_events("elsewhere", "g", 1),
    )
    report_df = journeys.compute_hotel_conversion(
        events_df, make_df(spark, HOTELS, [("h", "Hotel", "Oslo", 3)])
    )
    assert values(report_df) == [("h", "Oslo", 3, 3, 1, 1 / 3)]


def test_payments_are_reconciled_by_status_and_amount(spark):
    amounts = {"same": "100.009", "cent": "1.0001e2", "refunded": "100", "unknown": "1"}
    events_df = events(
        spark,
        *(
            make_charge_event(payment_id, f'{{"amount_usd": {amount}}}')
            for payment_id, amount in amounts.items()
        ),
    )
    succeeded_rows = map(interaction, ("same", "cent", "unlogged"))
    source_df = payments(
        spark, *succeeded_rows, interaction("refunded", status="refunded")
    )
    assert collect_by_key(
        reconcile.reconcile_payments(events_df, source_df),
        "payment_key",
        "outcome",
        "amount_differs",
    ) == {
        "same": ("match", False),
        "cent": ("match", True),
        "refunded": ("mismatch", False),
        "unknown": ("missing_in_source", None),
        "unlogged": ("missing_in_log", None),
    }


def test_pay_later_is_outstanding_until_a_payment_succeeds(spark):
    payload = '{"payment_policy": "pay_later", "total_usd": 80}'
    rows = []
    for booking_id, status in {
        "owed": "approved",
        "settled": "approved",
        "waiting": "requested",
    }.items():
        rows += [
            event(
                f"1{booking_id}", ">initialized", entity_id=booking_id, payload=payload
            )
        ]
        rows += [event(f"2{booking_id}", f"initialized>{status}", entity_id=booking_id)]
    attempts = [
        interaction("a", reservation_id="owed", status="failed"),
        interaction("b", reservation_id="settled"),
    ]
    outstanding_df = reconcile.find_outstanding_pay_later(
        events(spark, *rows), payments(spark, *attempts), at(hours=49)
    )
    assert values(outstanding_df) == [
        ("owed", "approved", at(), Decimal(80), 1, 1, True)
    ]


def test_dimension_metrics_and_cube_distinguish_nulls_from_totals(spark):
    facts_df = payments(
        spark, interaction("a"), interaction("b", payment_method=None, status="failed")
    )
    by_dimension_df = metrics.metrics_by_dimension(
        facts_df, ["payment_method", "payment_policy"]
    )
    assert collect_by_key(
        by_dimension_df, "dimension_value", "failed_payment_rate"
    ) == {"wallet": 0, None: 1, "pay_now": 0.5}
    cube_df = metrics.metrics_cube(facts_df, ["payment_method"])
    assert set(
        values(cube_df, "grouped_by", "payment_method", "avg_payment_value")
    ) == {
        ("all", None, 50.0),
        ("payment_method", "wallet", 100.0),
        ("payment_method", None, None),
    }


def test_refund_restates_revenue_on_initiated_date(spark):
    refunded_row = interaction("a", status="refunded", updated_at=at(days=1))
    after_df = payments(
        spark, refunded_row, interaction("b", created_at=at(days=1), amount_usd=30.0)
    )
    restated_df = metrics.restatement(payments(spark, interaction("a")), after_df)
    changes = collect_by_key(
        restated_df, "initiated_date", "payments_before", "revenue_change"
    )
    assert changes == {day(0): (1, -100), day(1): (0, 30)}
