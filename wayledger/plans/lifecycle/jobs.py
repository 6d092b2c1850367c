"""Booking and payment lifecycle jobs on the event log: state, history, ordering, gap detection and repair."""

from datetime import datetime, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayledger.events import chains, reconcile, state, stays
from wayledger.events.causal_order import assign_causal_order
from wayledger.events.clock_skew import order_by_status_links
from wayledger.plans.defaults import LATE_DELIVERY_INCIDENT
from wayledger.plans.inputs import Inputs, LogAndFactSource, LogSource
from wayledger.scratch import output_folder
from wayledger.sources.event_log import EventLog
from wayledger.sources.tables import publish_table


def entity_current_state(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Return the current status of each booking and payment, and when it took effect."""
    events_df = Inputs(spark, data_dir, **source).log()
    return state.get_current_state(events_df).drop(
        "last_event_id", "last_sequence_number"
    )


def current_state_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly landed events into the stored state table without rescanning the log."""
    inputs = Inputs(spark, data_dir)
    table = state.open_state_table(
        spark, f"{output_folder(spark, output_dir)}/entity_state"
    )
    if not table.is_built():
        table.replace(state.get_current_state(inputs.log()))
    return state.merge_state(table, inputs.landed_events())


def state_as_of_load(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LATE_DELIVERY_INCIDENT,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Compare the state at `as_of` as known then and as known now, showing the effect of late-arriving events."""
    return state.get_bitemporal_state(Inputs(spark, data_dir, **source).log(), as_of)


def event_time_in_status(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute when each booking and payment entered and exited each status."""
    return stays.compute_time_in_status(Inputs(spark, data_dir, **source).log())


def transition_rates(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute transition rates between statuses, including cancellation and failure rates."""
    return stays.transition_rates(Inputs(spark, data_dir, **source).log())


def status_outcome_probabilities(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Compute outcome probabilities from each booking or payment status, over any number of transitions."""
    return stays.compute_outcome_probabilities(
        stays.compute_time_in_status(Inputs(spark, data_dir, **source).log())
    )


def approval_latency_sla(
    spark: SparkSession,
    data_dir: str,
    target: timedelta = stays.APPROVAL_SLA,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Report approval latency, SLA breaches and pending requests per company."""
    inputs = Inputs(spark, data_dir, **source)
    return stays.compute_approval_latency(
        inputs.log(), inputs.read("app_users"), target
    )


def payment_retry_events(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Find payment retries in the event log, defined as transitions from failed to processing."""
    return stays.find_payment_retries(Inputs(spark, data_dir, **source).log())


def event_causal_order(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Number each entity's events in causal order, using status links to break ties across services."""
    return assign_causal_order(Inputs(spark, data_dir, **source).log())


def clock_skew_event_order(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Order each entity's events by their status links, which take precedence over skewed timestamps."""
    return order_by_status_links(Inputs(spark, data_dir, **source).log())


def status_chain_gaps(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Detect missing lifecycle events from transitions whose previous status differs from the last logged one."""
    return chains.chain_gaps(Inputs(spark, data_dir, **source).log())


def missing_transition_inference(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Infer the shortest path of allowed transitions that closes each chain gap, for services to re-emit."""
    inputs = Inputs(spark, data_dir, **source)
    return chains.infer_missing_transitions(
        chains.chain_gaps(inputs.log()), inputs.read("allowed_transitions")
    )


def chain_gaps_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which chain gaps are closed, left open or introduced by newly landed events."""
    inputs = Inputs(spark, data_dir)
    combined_df = inputs.log().unionByName(
        inputs.landed_events(), allowMissingColumns=True
    )
    return chains.compare_gaps(
        chains.chain_gaps(inputs.log()), chains.chain_gaps(combined_df)
    )


def booking_state_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Reconcile each booking's logged status against the latest snapshot, and store mismatches as alerts."""
    inputs = Inputs(spark, data_dir, **source)
    base_dir = output_folder(spark, output_dir)
    reconciled_df = reconcile.reconcile_bookings(inputs.log(), inputs.snapshots()).drop(
        "last_event_id"
    )
    df = publish_table(reconciled_df, f"{base_dir}/booking_reconciliation")
    publish_table(df.filter(col("outcome") == "mismatch"), f"{base_dir}/booking_alerts")
    return df


def payment_state_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **source: Unpack[LogAndFactSource],
) -> DataFrame:
    """Reconcile logged payment statuses and amounts against the fact table, and store mismatches as alerts."""
    inputs = Inputs(spark, data_dir, **source)
    base_dir = output_folder(spark, output_dir)
    reconciled_df = reconcile.reconcile_payments(inputs.log(), inputs.payments())
    df = publish_table(reconciled_df, f"{base_dir}/payment_reconciliation")
    publish_table(
        df.filter((col("outcome") == "mismatch") | col("amount_differs")),
        f"{base_dir}/payment_alerts",
    )
    return df


def state_forward_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a correction event to the stored log for each booking that does not match the latest snapshot."""
    inputs = Inputs(spark, data_dir)
    event_log = EventLog(spark, output_folder(spark, output_dir))
    event_log.start_from(inputs.log())
    return reconcile.apply_state_corrections(event_log, inputs.snapshots()).select(
        "event_id",
        "event_domain",
        "event_name",
        "entity_type",
        "entity_id",
        "actor_type",
        "environment",
        "previous_status",
        "new_status",
        "occurred_at",
    )
