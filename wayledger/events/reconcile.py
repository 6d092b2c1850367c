"""Reconcile the event log with the systems of record. This also detects lost events that leave no gap in an event chain."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from wayledger.events.deliveries import (
    EVENT_ORDER,
    filter_booking_events,
    has_event_name,
    get_lifecycle_events,
    get_payload_field,
    with_parsed_payload,
)
from wayledger.events.state import get_current_state
from wayledger.functions import json_values as js
from wayledger.functions.money import money_change
from wayledger.functions.times import shift_timestamp
from wayledger.functions.values import replace_values
from wayledger.operators.reconcile import reconcile_states
from wayledger.payments.facts import is_failed, is_succeeded
from wayledger.schemas import EVENTS
from wayledger.scratch import materialize
from wayledger.sources.event_log import EventLog
from wayledger.sources.tables import Table
from wayledger.statuses import BOOKING_SYNONYMS, PAYMENT_SYNONYMS

AMOUNT_TOLERANCE = Decimal("0.01")
PAY_LATER_TERM = timedelta(hours=48)


def reconcile_bookings(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each booking's status in the log with the latest snapshot, keeping the log's `last_event_id`.

    Snapshots contain only active reservations, so closed bookings are normally missing from the source.
    """
    return _reconcile_states(filter_booking_events(get_current_state(log)), snapshots)


def reconcile_payments(
    log: DataFrame, payments: DataFrame, tolerance: Decimal = AMOUNT_TOLERANCE
) -> DataFrame:
    """Compare each payment's status and last charged amount in the log with the fact table."""
    is_charge = has_event_name("payment_charged")
    sort_key = struct(*EVENT_ORDER)
    amount = js.as_money(get_payload_field("amount_usd")).alias("amount_usd")
    parsed = with_parsed_payload(log, only=is_charge, for_amounts=True)
    log_states = (
        get_lifecycle_events(parsed, is_charge.alias("is_charge"), amount)
        .filter(col("entity_type") == "payment")
        .groupBy(col("entity_id").alias("payment_key"))
        .agg(
            max_by("new_status", sort_key).alias("log_status"),
            max_by("amount_usd", when(col("is_charge"), sort_key)).alias(
                "log_amount_usd"
            ),
        )
    )
    source_states = payments.select(
        "payment_key",
        col("final_status").alias("source_status"),
        col("amount_usd").alias("source_amount_usd"),
    )
    difference = F.abs(money_change(col("source_amount_usd"), col("log_amount_usd")))
    return reconcile_states(
        log_states, source_states, "payment_key", PAYMENT_SYNONYMS
    ).select(
        "payment_key",
        "log_status",
        "source_status",
        "outcome",
        "log_amount_usd",
        "source_amount_usd",
        (difference >= tolerance).alias("amount_differs"),
    )


def state_corrections(reconciled: DataFrame, corrected_at: Column) -> DataFrame:
    """Build a full `state_corrected` event for each booking that is mismatched or missing in the log.

    The event id is derived from the event being corrected, so emitting a correction again is treated as a replay.
    """
    discrepancies = reconciled.filter(
        col("outcome").isin("mismatch", "missing_in_log") & isnotnull("source_status")
    )
    payload = to_json(
        struct("reservation_id", "last_event_id", "source_status", "outcome")
    )
    envelope = {
        "event_id": concat(lit("fix_"), sha2(payload, 256)),
        "event_domain": lit("booking"),
        "event_name": lit("state_corrected"),
        "entity_type": lit("booking"),
        "entity_id": col("reservation_id"),
        "actor_type": lit("system"),
        "actor_id": lit("reconciliation"),
        "previous_status": col("log_status"),
        "new_status": replace_values(col("source_status"), {"pending": "requested"}),
        "occurred_at": corrected_at,
        "received_at": corrected_at,
        "loaded_at": corrected_at,
        "source_service": lit("reconciliation"),
        "environment": lit("prod"),
        "schema_version": lit(1),
        "payload": payload,
    }
    return discrepancies.select(
        [
            envelope.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in EVENTS
        ]
    )


def apply_state_corrections(log: EventLog, snapshots: DataFrame) -> DataFrame:
    """Append and return corrections timestamped just after the log's latest event. Existing events are unchanged."""
    return _append_corrections(
        log, reconcile_bookings(log.table.read_for_update(), snapshots)
    )


def repair_and_confirm(
    log: EventLog, snapshots: DataFrame, alerts_path: str
) -> DataFrame:
    """Reconcile, add new mismatches to an alert table, apply corrections, and reconcile again from the stored log."""
    before = materialize(
        reconcile_bookings(log.table.read_for_update(), snapshots), "reconciled"
    )
    mismatches = before.filter(col("outcome") == "mismatch")
    Table(before.sparkSession, alerts_path, before.schema).append_missing(
        mismatches, narrow_by=("reservation_id",)
    )
    repaired = filter_booking_events(_append_corrections(log, before)).select(
        "reservation_id", "event_id"
    )

    states = materialize(
        filter_booking_events(get_current_state(log.read_all())), "states"
    )
    after = _reconcile_states(states, snapshots).join(states, "reservation_id", "left")
    after = after.select(
        "reservation_id", struct("log_status", "status_since", "outcome").alias("after")
    )
    return (
        before.join(after, "reservation_id")
        .join(repaired, "reservation_id", "left")
        .select(
            "reservation_id",
            "source_status",
            col("log_status").alias("status_before"),
            col("outcome").alias("outcome_before"),
            isnotnull("event_id").alias("was_repaired"),
            col("after.log_status").alias("status_after"),
            "after.status_since",
            col("after.outcome").alias("outcome_after"),
        )
    )


def find_outstanding_pay_later(
    log: DataFrame,
    payments: DataFrame,
    as_of: datetime,
    payment_term: timedelta = PAY_LATER_TERM,
) -> DataFrame:
    """Return approved or completed pay-later bookings with no successful payment, flagging those that are due."""
    is_creation = has_event_name("booking_initialized")
    sort_key = struct(*EVENT_ORDER)
    booking_terms = struct(
        col("occurred_at").alias("booked_at"),
        js.as_money(get_payload_field("total_usd")).alias("total_usd"),
        js.string_only(get_payload_field("payment_policy")).alias("policy"),
    )
    parsed = with_parsed_payload(log, only=is_creation, for_amounts=True)
    events = get_lifecycle_events(
        parsed, when(is_creation, booking_terms).alias("terms")
    )
    bookings = (
        filter_booking_events(events)
        .groupBy("reservation_id")
        .agg(
            max_by("new_status", sort_key).alias("current_status"),
            min_by("terms", when(isnotnull("terms"), sort_key)).alias("terms"),
        )
        .filter(
            (col("terms.policy") == "pay_later")
            & col("current_status").isin("approved", "completed")
        )
    )
    attempt_counts = payments.groupBy("reservation_id").agg(
        count("*").alias("attempts"),
        count_if(is_failed()).alias("failed_attempts"),
        count_if(is_succeeded()).alias("successes"),
    )
    bookings_with_attempts = bookings.join(
        attempt_counts, "reservation_id", "left"
    ).fillna(0, attempt_counts.columns[1:])
    return bookings_with_attempts.filter(col("successes") == 0).select(
        "reservation_id",
        "current_status",
        "terms.booked_at",
        "terms.total_usd",
        "attempts",
        "failed_attempts",
        (col("terms.booked_at") < as_of - payment_term).alias("is_due"),
    )


def _reconcile_states(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    log_states = states.select(
        "reservation_id", "last_event_id", col("current_status").alias("log_status")
    )
    latest_snapshot = snapshots.filter(
        col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )
    source_states = latest_snapshot.groupBy("reservation_id").agg(
        F.max("status").alias("source_status")
    )
    return reconcile_states(
        log_states, source_states, "reservation_id", BOOKING_SYNONYMS
    )


def _append_corrections(log: EventLog, reconciled: DataFrame) -> DataFrame:
    latest_event_micros = (
        log.read_all().agg(unix_micros(F.max("occurred_at"))).first()[0]
    )
    corrected_at = shift_timestamp(
        timestamp_micros(lit(latest_event_micros or 0)), timedelta(milliseconds=1)
    )
    corrections = materialize(
        state_corrections(reconciled, corrected_at), "corrections"
    )
    log.append(corrections)
    return corrections
