"""SCD Type 2 reservation status history, with intervals from `valid_from` (inclusive) to `valid_to` (exclusive).

Snapshots are first deduplicated to one row per reservation and date, so the size of each reservation's
window partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from wayledger.functions.money import to_money
from wayledger.functions.values import is_distinct_from
from wayledger.operators.calendars import fill_missing_days
from wayledger.operators.joins import join_latest_before
from wayledger.operators.latest import last_per_key
from wayledger.schemas import RAW_RESERVATIONS, STATUS_HISTORY


def snapshot_window() -> WindowSpec:
    return Window.partitionBy("reservation_id").orderBy("snapshot_date")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per reservation and date, with a decimal amount. On conflict, keep the row that sorts last."""
    deduplicated = last_per_key(
        snapshots.select(RAW_RESERVATIONS.names), ["reservation_id", "snapshot_date"]
    )
    return deduplicated.withColumn("amount_usd", to_money(col("amount_usd")))


def nightly_statuses(snapshots: DataFrame) -> DataFrame:
    """Return the same statuses as `deduplicate_snapshots`, for jobs that need no other attributes."""
    return snapshots.groupBy("reservation_id", "snapshot_date").agg(
        F.max("status").alias("status")
    )


def stg_reservations(snapshots: DataFrame) -> DataFrame:
    """Build the status history, opening an interval when a reservation first appears or changes status.

    Other attributes come from the snapshot that opens the interval. A reservation that drops out of the
    snapshots remains current with its last status.
    """
    return (
        deduplicate_snapshots(snapshots)
        .withColumn("previous_status", lag("status").over(snapshot_window()))
        .filter(is_distinct_from("status", "previous_status"))
        .withColumn("valid_to", lead("snapshot_date").over(snapshot_window()))
        .withColumn("is_current", isnull("valid_to"))
        .withColumnsRenamed({"status": "new_status", "snapshot_date": "valid_from"})
        .select(STATUS_HISTORY.names)
    )


def reservation_company(history: DataFrame) -> DataFrame:
    """Return one company per reservation. The company should never change; if it does, use the lowest ID."""
    return history.groupBy("reservation_id").agg(
        F.min("company_id").alias("company_id")
    )


def status_as_of(df: DataFrame, history: DataFrame, date_column: str) -> DataFrame:
    """Add the `reservation_status` in effect on each row's `date_column`, along with its `status_valid_from` date."""
    interval_starts = history.select(
        "reservation_id",
        col("valid_from").alias("status_valid_from"),
        col("new_status").alias("reservation_status"),
    )
    joined = join_latest_before(
        df,
        interval_starts,
        "reservation_id",
        date_column,
        "status_valid_from",
        inclusive=True,
    )
    return joined.select(*df.columns, "reservation_status", "status_valid_from")


def days_in_status(snapshots: DataFrame) -> DataFrame:
    """Return each status interval's duration in days (null while open) and the number of snapshots it appears in."""
    interval_start = when(
        is_distinct_from("status", "previous_status"), col("snapshot_date")
    )
    intervals = (
        nightly_statuses(snapshots)
        .withColumn("previous_status", lag("status").over(snapshot_window()))
        .withColumn("valid_from", F.max(interval_start).over(snapshot_window()))
        .filter(isnotnull("valid_from"))
        .groupBy("reservation_id", "status", "valid_from")
        .agg(
            count("*").alias("snapshot_days"),
            F.max("snapshot_date").alias("last_seen_on"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("reservation_id").orderBy("valid_from")
            ),
        )
    )
    days = datediff("valid_to", "valid_from").alias("days_in_status")
    return intervals.select(
        "reservation_id",
        "status",
        "valid_from",
        "valid_to",
        days,
        "snapshot_days",
        "last_seen_on",
    )


def daily_status_counts(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count reservations by status and day through the last snapshot, with each day's entries and exits.

    The count is a running total of entries minus exits, which avoids exploding intervals into one row per day.
    """
    boundaries = array(
        struct(col("valid_from").alias("status_date"), lit(True).alias("enters")),
        struct(col("valid_to").alias("status_date"), lit(False).alias("enters")),
    )
    changes = (
        history.select(col("new_status").alias("status"), inline(boundaries))
        .filter(isnotnull("status_date"))
        .groupBy("status", "status_date")
        .agg(
            count_if("enters").alias("entered"),
            count_if(~col("enters")).alias("exited"),
        )
    )
    daily = fill_missing_days(
        changes,
        ["status"],
        "status_date",
        snapshots.agg(F.max("snapshot_date")).scalar(),
    )
    running_total = F.sum(col("entered") - col("exited")).over(
        Window.partitionBy("status").orderBy("status_date")
    )
    counts = daily.select(
        "status_date",
        "status",
        running_total.alias("reservation_count"),
        "entered",
        "exited",
    )
    return counts.filter(greatest("reservation_count", "entered", "exited") > 0)


def cancellation_rates(history: DataFrame) -> DataFrame:
    """Aggregate reservation outcomes and cancelled amounts by company and first-seen month.

    Pending cancellations do not count as cancelled.
    """
    is_current = col("is_current")
    reservations = history.groupBy("reservation_id").agg(
        F.min("company_id").alias("company_id"),
        trunc(F.min("valid_from"), "month").alias("cohort_month"),
        F.max(when(is_current, col("new_status"))).alias("status"),
        F.max(when(is_current, col("amount_usd"))).alias("amount_usd"),
    )
    is_cancelled = col("status") == "cancelled"
    return reservations.groupBy("company_id", "cohort_month").agg(
        count("*").alias("reservation_count"),
        count_if(col("status") == "completed").alias("completed_count"),
        count_if(is_cancelled).alias("cancelled_count"),
        (count_if(is_cancelled) / count("*")).alias("cancellation_rate"),
        F.sum(when(is_cancelled, col("amount_usd"))).alias("cancelled_amount_usd"),
    )
