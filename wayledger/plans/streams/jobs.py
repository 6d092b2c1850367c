"""Backfills for the streaming jobs. Each replays a raw table in micro-batches and returns the stored output.

For a live feed, start the job class on `sources.landing.read_parquet_stream` instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wayledger.events.stays import APPROVAL_SLA
from wayledger.scratch import output_folder
from wayledger.sources.landing import replay_table
from wayledger.sources.raw import RawLayer
from wayledger.streaming import alerts, events, payments
from wayledger.streaming.alerts import OUT_OF_ORDER_WAIT
from wayledger.streaming.job import StreamJob


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming JSON lines and write each exactly once, to either the event log or the quarantine table."""
    job = events.FeedIngestStream(
        spark, f"{output_folder(spark, output_dir)}/feed_ingest"
    )
    lines = _replay(job, data_dir, "event_feed")
    return lines.select(
        "line_id", "verdict", "event_id", "occurred_at", "event_date", "loaded_at"
    )


def stream_event_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table, regardless of how late duplicates arrive."""
    job = events.EventDedupStream(
        spark, f"{output_folder(spark, output_dir)}/event_dedup"
    )
    return _replay(job, data_dir, "bi_events")


def stream_current_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current status of each booking and payment, handling out-of-order events."""
    job = events.CurrentStateStream(
        spark, f"{output_folder(spark, output_dir)}/current_state"
    )
    return _replay(job, data_dir, "bi_events")


def stream_service_lag_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate delivery counts and lag by service and hour received."""
    job = events.HourlyLagStream(
        spark, f"{output_folder(spark, output_dir)}/hourly_lag"
    )
    return _replay(job, data_dir, "bi_events")


def stream_charge_booking_link(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each charge to its booking's creation event from up to a week earlier, as soon as both have arrived."""
    job = events.ChargeLinkStream(
        spark, f"{output_folder(spark, output_dir)}/charge_links"
    )
    return _replay(job, data_dir, "bi_events")


def stream_chain_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wait: timedelta = OUT_OF_ORDER_WAIT,
) -> DataFrame:
    """Alert on lifecycle events still missing after `wait`, and retract the alerts if the events arrive later."""
    job = alerts.ChainGapAlerts(
        spark, f"{output_folder(spark, output_dir)}/chain_gap_alerts", wait
    )
    return _replay(job, data_dir, "bi_events")


def stream_approval_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: timedelta = APPROVAL_SLA,
) -> DataFrame:
    """Alert on booking requests that exceed the approval SLA, measured in stream time rather than wall-clock time."""
    job = alerts.ApprovalTimeoutAlerts(
        spark, f"{output_folder(spark, output_dir)}/approval_alerts", target
    )
    return _replay(job, data_dir, "bi_events")


def stream_payment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payment changes into a staging table, applying late updates and ignoring stale ones."""
    job = payments.PaymentUpsertStream(
        spark, f"{output_folder(spark, output_dir)}/payment_upsert"
    )
    job.seed(RawLayer(spark, data_dir).read("raw_payments"))
    return _replay(job, data_dir, "raw_payment_updates")


def stream_daily_payment_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily revenue and failure metrics, restating past days when their payments change."""
    job = payments.DailyMetricsStream(
        spark, f"{output_folder(spark, output_dir)}/daily_payment_metrics"
    )
    job.seed(RawLayer(spark, data_dir).read("raw_payments"))
    return _replay(job, data_dir, "raw_payment_updates")


def _replay(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    return job.drain(
        replay_table(
            RawLayer(job.spark, data_dir),
            table_name,
            f"{job.folder}/landing",
            job.reads,
        )
    )
