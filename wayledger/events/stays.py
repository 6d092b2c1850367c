"""Exact status history from the log: time in status, transition rates, approval latency and outcome probabilities."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from wayledger.events.deliveries import (
    ENTITY_KEY,
    EVENT_ORDER,
    filter_booking_events,
    get_lifecycle_events,
    filter_lifecycle_deliveries,
)
from wayledger.events.links import with_company
from wayledger.functions.times import to_millis, millis_between
from wayledger.operators.ordered import OrderedGroups, lead_scan
from wayledger.operators.percentiles import exact_percentiles

APPROVAL_SLA = timedelta(hours=24)


def compute_time_in_status(log: DataFrame, *columns: str) -> DataFrame:
    """Return the status interval started by each lifecycle event, with the event's `columns`.

    Each entity's last interval is open-ended.
    """
    entity_groups = OrderedGroups(
        filter_lifecycle_deliveries(log), ENTITY_KEY, EVENT_ORDER
    )
    with_next_event = entity_groups.annotate(
        get_lifecycle_events(log, *columns),
        next=lead_scan(struct("new_status", "occurred_at")),
    )
    return with_next_event.select(
        "entity_type",
        "entity_id",
        "event_id",
        col("new_status").alias("status"),
        col("next.new_status").alias("next_status"),
        col("occurred_at").alias("entered_at"),
        col("next.occurred_at").alias("left_at"),
        millis_between("occurred_at", "next.occurred_at").alias("duration_ms"),
        *columns,
    )


def get_approval_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return the intervals in which a booking awaits an approval decision. A reopened booking has several."""
    return filter_booking_events(compute_time_in_status(log, *columns)).where(
        col("status") == "requested"
    )


def compute_approval_latency(
    log: DataFrame, users: DataFrame, sla: timedelta = APPROVAL_SLA
) -> DataFrame:
    """Compute approval latency, SLA breaches and the backlog of open requests per company."""
    requests = with_company(get_approval_requests(log, "subject_user_id"), users)
    is_open = isnull("left_at")
    latency = when(col("next_status") == "approved", col("duration_ms"))
    count_conditions = {
        "requests": lit(True),
        "still_pending": is_open,
        "approvals": latency.isNotNull(),
        "slow_approvals": latency > to_millis(sla),
    }
    percentiles = {"median_latency_ms": 0.5, "p95_latency_ms": 0.95}
    report = exact_percentiles(
        requests,
        ["company_id"],
        latency,
        percentiles,
        oldest_pending_since=(F.min, when(is_open, col("entered_at"))),
        **{
            name: (F.sum, when(condition, 1).otherwise(0))
            for name, condition in count_conditions.items()
        },
    )
    return report.select(
        "company_id", *count_conditions, *percentiles, "oldest_pending_since"
    )


def transition_rates(log: DataFrame) -> DataFrame:
    """Count each status transition as reported by the events, with its share of all transitions out of that status.

    A null `previous_status` represents entity creation.
    """
    counts = (
        get_lifecycle_events(log, "previous_status")
        .groupBy("entity_type", "previous_status", "new_status")
        .agg(count("*").alias("transition_count"))
    )
    total_exits = F.sum("transition_count").over(
        Window.partitionBy("entity_type", "previous_status")
    )
    return counts.withColumn("exit_share", col("transition_count") / total_exits)


def find_payment_retries(log: DataFrame) -> DataFrame:
    """Return each payment transition from failed back to processing, numbered per payment."""
    is_retry = (
        (col("entity_type") == "payment")
        & (col("previous_status") == "failed")
        & (col("new_status") == "processing")
    )
    retries = get_lifecycle_events(log, "previous_status", "correlation_id").where(
        is_retry
    )
    numbered = OrderedGroups(log.where(is_retry), ["entity_id"], EVENT_ORDER).number(
        retries, "retry_no"
    )
    return numbered.select(
        "event_id",
        col("entity_id").alias("payment_id"),
        "correlation_id",
        col("occurred_at").alias("retried_at"),
        "retry_no",
    )


def compute_outcome_probabilities(status_intervals: DataFrame) -> DataFrame:
    """Compute the probability that an entity in `status` ends in `final_status`, accounting for retry loops.

    Intervals are aggregated into one small transition matrix per entity type, whose limit is solved exactly.
    """
    transition_counts = status_intervals.groupBy(
        "entity_type", "status", "next_status"
    ).agg(count("*").alias("stays"))
    return transition_counts.groupBy("entity_type").applyInPandas(
        _solve_absorption_probabilities,
        "entity_type string, status string, final_status string, probability double",
    )


def _solve_absorption_probabilities(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve an absorbing Markov chain from transition counts, treating open status intervals as absorbing."""
    statuses = pd.Index(moves["status"].unique())
    num_statuses = len(statuses)
    # A missing next status has index -1, so the extra last column counts the open intervals.
    counts = np.zeros((num_statuses, num_statuses + 1))
    counts[
        statuses.get_indexer(moves["status"]),
        statuses.get_indexer(moves["next_status"]),
    ] = moves["stays"]
    transition_counts = counts[:, :num_statuses]
    absorption_counts = counts[:, num_statuses]
    probabilities = np.linalg.solve(
        np.diag(counts.sum(axis=1)) - transition_counts, np.diag(absorption_counts)
    )

    # Floating-point error can give impossible outcomes a nonzero probability, so select rows by reachability.
    reachable = (transition_counts + np.eye(num_statuses)) > 0
    for _ in range(num_statuses.bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    start_indices, final_indices = np.nonzero(reachable & (absorption_counts > 0))
    return pd.DataFrame(
        {
            "entity_type": moves["entity_type"].iloc[0],
            "status": statuses[start_indices],
            "final_status": statuses[final_indices],
            "probability": probabilities[start_indices, final_indices],
        }
    )
