"""Retry analysis for payments on the same reservation: prior failures, recoveries and retry chains.

These functions sample their input eagerly, so pass them a materialized fact table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from wayledger.functions.times import millis_between, shift_timestamp
from wayledger.operators.graphs import find_roots
from wayledger.operators.joins import (
    count_in_trailing_window,
    join_earliest_after,
    join_latest_before,
    lookup_join,
)
from wayledger.payments.facts import (
    PRIOR_FAILURE_FLAG,
    RETRY_WINDOW,
    is_failed,
    is_succeeded,
)
from wayledger.scratch import materialize


def prior_failure_counts(
    payments: DataFrame, lookback: timedelta = RETRY_WINDOW
) -> DataFrame:
    """For each payment, count the others on its reservation that failed up to `lookback` before its initiation."""
    initiated_at = col("initiated_at")
    resolved_at = col("resolved_at")
    # Clock skew can timestamp a payment's own failure before its initiation.
    is_in_own_window = (resolved_at >= shift_timestamp(initiated_at, -lookback)) & (
        resolved_at < initiated_at
    )
    is_self_match = is_failed() & isnotnull("reservation_id") & is_in_own_window
    attempts = payments.select(
        "payment_key",
        "reservation_id",
        "initiated_at",
        when(is_self_match, 1).otherwise(0).alias("own"),
    )
    counts = count_in_trailing_window(
        attempts,
        payments.filter(is_failed()),
        "reservation_id",
        "initiated_at",
        "resolved_at",
        lookback,
        "failures",
    )
    prior_count = col("failures") - col("own")
    return counts.withColumns(
        {"prior_failures": prior_count, PRIOR_FAILURE_FLAG: prior_count > 0}
    ).drop("own", "failures")


def failure_recoveries(payments: DataFrame) -> DataFrame:
    """Match each failed payment to the first successful one on its reservation initiated after the failure."""
    failures = payments.filter(is_failed()).select(
        "payment_key",
        "reservation_id",
        "amount_usd",
        col("resolved_at").alias("failed_at"),
    )
    successes = payments.filter(is_succeeded()).select(
        "reservation_id", "initiated_at", col("payment_key").alias("recovered_by")
    )
    matched = join_earliest_after(
        failures, successes, "reservation_id", "failed_at", "initiated_at"
    )
    delay = millis_between("failed_at", "initiated_at")
    return matched.withColumn("recovery_delay_ms", delay).drop("initiated_at")


def retry_chains(payments: DataFrame, lookback: timedelta = RETRY_WINDOW) -> DataFrame:
    """Return each payment's parent (the latest prior failure within `lookback`), first attempt and attempt number.

    Failures timestamped before their own initiation are excluded as parents to prevent cycles.
    """
    attempts = payments.select(
        "payment_key", "reservation_id", "initiated_at", is_failed().alias("has_failed")
    )
    failures = payments.filter(
        is_failed() & (col("resolved_at") >= col("initiated_at"))
    ).select("reservation_id", "resolved_at", col("payment_key").alias("parent_key"))
    matched = join_latest_before(
        attempts, failures, "reservation_id", "initiated_at", "resolved_at"
    )
    parent = when(
        col("resolved_at") >= shift_timestamp("initiated_at", -lookback),
        col("parent_key"),
    )
    with_parent = materialize(
        matched.select(
            "payment_key", "reservation_id", "has_failed", parent.alias("parent_key")
        ),
        "parents",
    )

    # Only failed retries can be intermediate nodes; any other retry is a direct child of one or of a root.
    internal_edges = with_parent.filter(
        col("has_failed") & isnotnull("parent_key")
    ).select(
        col("payment_key").alias("node"),
        col("parent_key").alias("parent"),
        lit(1).cast("long").alias("distance"),
    )
    roots = find_roots(internal_edges).withColumnRenamed("node", "parent_key")
    retries = lookup_join(
        with_parent.filter(isnotnull("parent_key")), roots, ["parent_key"]
    ).withColumns(
        {
            "root_key": coalesce("root", "parent_key"),
            "attempt_no": coalesce("distance", lit(0)) + 2,
        }
    )
    first_attempts = with_parent.filter(isnull("parent_key")).withColumns(
        {"root_key": col("payment_key"), "attempt_no": lit(1)}
    )
    columns = ["payment_key", "reservation_id", "parent_key", "root_key", "attempt_no"]
    return retries.select(columns).unionByName(first_attempts.select(columns))
