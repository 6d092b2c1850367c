"""Append-only event log, partitioned by the UTC date of `occurred_at` and sorted by event domain and name."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from wayledger.functions.json_values import is_document
from wayledger.schemas import EVENTS, LONG, REQUIRED_EVENT_COLUMNS, STRING, schema_of
from wayledger.sources.tables import DatePartitionedTable, Table

# `line_id` identifies the source feed line and is null for bulk-loaded deliveries.
LOGGED_EVENTS_SCHEMA = schema_of(EVENTS, line_id=LONG)
REJECTED_EVENTS_SCHEMA = schema_of(EVENTS, reason=STRING)


def get_event_table(
    spark: SparkSession, path: str, schema: StructType
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark,
        path,
        schema,
        "event_date",
        "occurred_at",
        cluster_by=("event_domain", "event_name"),
    )


class EventLog:
    """The event log under `base_dir`, created on first append. Retains every delivery, including replays."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = get_event_table(
            spark, f"{base_dir}/event_log", LOGGED_EVENTS_SCHEMA
        )

    def start_from(self, deliveries_df: DataFrame) -> None:
        """Initialize the log with `deliveries_df` as is. Do nothing if the log is already built."""
        if not self.table.is_built():
            self.append(deliveries_df)

    def append(self, events_df: DataFrame) -> None:
        """Append `events_df` idempotently. Fail if a required column contains a null."""
        if "line_id" not in events_df.columns:
            events_df = events_df.withColumn("line_id", lit(None).cast(LONG))
        validated_df = events_df.withColumns(
            {name: _require_non_null(name) for name in REQUIRED_EVENT_COLUMNS}
        )
        # A data erasure may have modified a stored payload; reloading the row must not restore the original.
        self.table.append_missing(
            validated_df, narrow_by=("event_date", "line_id"), editable=("payload",)
        )

    def scan(self, start_date: date, end_date: date) -> DataFrame:
        """Read the deliveries in an inclusive UTC date range without listing files in other partitions."""
        if start_date is None or end_date is None:
            raise ValueError(
                "A scan of the event log needs both a first and a last day"
            )
        return self.between(start_date, end_date).select(EVENTS.names)

    def between(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Like `scan`, but allow open-ended ranges and include `line_id` for ordering deliveries."""
        return self.table.read_days(
            self.table.days_between(start_date, end_date)
        ).select(LOGGED_EVENTS_SCHEMA.names)

    def read_all(self) -> DataFrame:
        """Read the entire log, including `line_id` and `event_date`, for jobs that need the full history."""
        return self.table.read()


def load_deliveries(
    deliveries_df: DataFrame, event_log: EventLog, quarantine: Table
) -> None:
    """Append typed deliveries to the log, quarantining those with missing required values or invalid JSON."""
    is_missing_required = reduce(or_, map(isnull, REQUIRED_EVENT_COLUMNS))
    has_invalid_payload = isnotnull("payload") & ~is_document(col("payload"))
    reason = when(is_missing_required, "missing_required").when(
        has_invalid_payload, "invalid_payload"
    )
    validated_df = deliveries_df.withColumn("reason", reason)
    event_log.append(validated_df.filter(isnull("reason")))
    quarantine.append_missing(
        validated_df.filter(isnotnull("reason")), narrow_by=("event_id",)
    )


def _require_non_null(name: str) -> Column:
    return coalesce(name, raise_error(f"An event lacks its required {name}"))
