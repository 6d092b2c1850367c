"""Nightly jobs that capture a reservation snapshot and merge it into the stored status history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wayledger.functions.values import is_distinct_from
from wayledger.operators.checks import OneCurrent
from wayledger.reservations.history import deduplicate_snapshots
from wayledger.schemas import DATE, RAW_RESERVATIONS, STATUS_HISTORY
from wayledger.scratch import materialize
from wayledger.sources.tables import DatePartitionedTable, collect_distinct_days


class HistoryIntegrityError(RuntimeError):
    """Raised when a reservation has zero or multiple current intervals, or would after a merge."""


def snapshot_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, path, RAW_RESERVATIONS, "snapshot_date", cluster_by=["reservation_id"]
    )


def history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the history table, partitioned by `valid_to` so that merges can skip previously closed intervals."""
    return DatePartitionedTable(
        spark, path, STATUS_HISTORY, "valid_to", cluster_by=["reservation_id"]
    )


def iter_snapshots(snapshots: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    for snapshot_date in collect_distinct_days(snapshots, "snapshot_date"):
        yield snapshot_date, snapshots.filter(col("snapshot_date") == snapshot_date)


def capture_snapshot(
    table: DatePartitionedTable, snapshot_date: str, reservations: DataFrame
) -> None:
    """Snapshot the source rows, which are overwritten daily, replacing only the `snapshot_date` partition."""
    table.replace_days(
        reservations.withColumn("snapshot_date", lit(snapshot_date).cast(DATE))
    )


def merge_snapshot(
    table: DatePartitionedTable, snapshot_date: str, snapshot: DataFrame
) -> None:
    """Close the current interval and open a new one for each reservation whose status changed on `snapshot_date`.

    Snapshots must be merged in date order. Merging the same snapshot again is a no-op.
    """
    merge_date = lit(snapshot_date).cast(DATE)
    existing = table.read_for_update().filter(table.on_days([None, snapshot_date]))
    current = existing.filter("is_current").select(
        "reservation_id",
        col("new_status").alias("previous_status"),
        col("valid_from").alias("since"),
    )
    new_intervals = (
        deduplicate_snapshots(snapshot)
        .join(current, "reservation_id", "left")
        .filter(
            is_distinct_from("status", "previous_status")
            & (isnull("since") | (col("since") < merge_date))
        )
        .withColumnsRenamed({"status": "new_status", "snapshot_date": "valid_from"})
        .withColumns({"valid_to": lit(None).cast(DATE), "is_current": lit(True)})
        .select(STATUS_HISTORY.names)
    )
    new_intervals = materialize(new_intervals, "intervals")
    should_close = col("is_current") & isnotnull("changed")
    updated = (
        existing.join(
            new_intervals.select("reservation_id", lit(True).alias("changed")),
            "reservation_id",
            "left",
        )
        .withColumn(
            "valid_to", when(should_close, merge_date).otherwise(col("valid_to"))
        )
        .withColumn("is_current", col("is_current") & ~should_close)
        .drop("changed")
    )
    merged = updated.unionByName(new_intervals)
    require_one_current(merged)
    if not new_intervals.isEmpty():
        table.rewrite_days(merged)


def require_one_current(history: DataFrame) -> None:
    """Raise `HistoryIntegrityError` unless each reservation has exactly one current interval.

    Detecting reservations with no current interval requires the full history.
    """
    violation = OneCurrent("reservation_id").violations(history).first()
    if violation:
        raise HistoryIntegrityError(
            f"Not exactly one current interval: {violation.asDict()}"
        )
